"""Dashboard views, precomputed for all series so that a page only needs row lookups."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.quality import TOTAL_COLUMNS, sum_discarded_ticks
from tickloom.operators.resources import resource_panel
from tickloom.operators.serving import (
    with_chart_columns,
    get_roster_status,
    trend_points,
    with_daily_mean,
)
from tickloom.operators.signals import get_summaries_for_day, with_labels
from tickloom.session import run_concurrently
from tickloom.sources.journal import Journal
from tickloom.sources.warehouse import Warehouse


def _build_status_view(
    roster_status: DataFrame,
    points: DataFrame,
    metrics: DataFrame,
    totals: dict[str, int],
) -> DataFrame:
    point_counts = points.groupBy("sensor_id").agg(F.count("*").alias("trend_points"))
    return (
        roster_status.select(
            "sensor_id",
            "ticker",
            "status",
            F.col("price").alias("latest_price"),
            "staleness_ms",
        )
        .join(point_counts, "sensor_id", "left")
        .fillna({"trend_points": 0})
        .join(
            metrics.select(
                "sensor_id",
                F.col("status").alias("daily_status"),
                "mean_price",
                "daily_change_pct",
                "avg_rsi",
                "tick_count",
            ),
            "sensor_id",
        )
        .withColumns(
            {name: F.lit(total).cast("bigint") for name, total in totals.items()}
        )
    )


def refresh_dashboard(
    roster: DataFrame,
    container_stats: DataFrame,
    warehouse: Warehouse,
    output_path: str,
    as_of: datetime,
) -> None:
    """Atomically replace the ``status``, ``trend``, ``metrics``, ``resources`` and ``discards`` views.

    If a table is missing or empty, series show as ``NO_DATA`` or ``pending`` and totals default to 0.
    """
    spark, today = warehouse.spark, utc_date(as_of)
    serving_ticks = warehouse.serving.read()
    summaries = warehouse.daily.read([today])
    counters_row = warehouse.counters.read([today]).first()
    totals = {name: counters_row[name] if counters_row else 0 for name in TOTAL_COLUMNS}
    points = trend_points(serving_ticks, as_of)
    metrics = get_summaries_for_day(roster, summaries, today)
    views = {
        "status": _build_status_view(
            get_roster_status(roster, serving_ticks, as_of), points, metrics, totals
        ),
        "trend": with_daily_mean(with_chart_columns(points), summaries, as_of),
        "metrics": with_labels(metrics),
        "resources": resource_panel(container_stats),
        "discards": sum_discarded_ticks(warehouse.counters.read()),
    }

    def write_views(directory: str) -> None:
        run_concurrently(
            spark,
            *(
                partial(view.write.parquet, f"{directory}/{name}")
                for name, view in views.items()
            ),
        )

    Journal(spark, output_path).publish(f"refresh-{uuid.uuid4().hex}", write_views)


def read_view(spark: SparkSession, dashboard_path: str, name: str) -> DataFrame:
    """Read a view from the latest dashboard refresh."""
    latest_path = Journal(spark, dashboard_path).latest()
    if latest_path is None:
        raise FileNotFoundError(
            f"the dashboard at {dashboard_path} has not been refreshed yet"
        )
    return spark.read.parquet(f"{latest_path}/{name}")
