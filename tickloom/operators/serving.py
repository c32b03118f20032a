"""The serving table, with one price per series and millisecond, and the dashboard queries that read it.

Window functions here run over one row per minute or half hour, never over raw ticks, so partition size
depends on the time range rather than on a series' tick volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.functions.times import (
    MICROSECOND,
    elapsed_millis,
    floor_time,
    timestamp_literal,
    micros_between,
    utc_date,
)
from tickloom.operators.lookups import display_name
from tickloom.operators.summaries import SUMMARY_KEY, has_series_id

SERVING_KEY = ["sensor_id", "ts"]
MINUTE_KEY = ["sensor_id", "minute_start"]

TREND_LOOKBACK = timedelta(hours=24)
VIEWPORT_WIDTH = timedelta(hours=12)
MAX_GAP = timedelta(minutes=30)
RECONCILIATION_TOLERANCE = 0.01


def get_latest_writes(
    ticks: DataFrame, by: str = "seq", values: Sequence[str] = ("price",)
) -> DataFrame:
    """Deduplicate ticks by serving key across all feeds, keeping the ``values`` of the one with the greatest ``by``."""
    grouped = ticks.groupBy(
        "sensor_id", floor_time("ts", timedelta(milliseconds=1)).alias("ts")
    )
    return grouped.agg(*(F.max_by(name, by).alias(name) for name in values))


def upsert_writes(serving_df: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the serving table with ``writes`` upserted. ``action`` marks each row as inserted, updated or kept."""
    value_columns = [name for name in writes.columns if name not in SERVING_KEY]
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    return (
        serving_df.select(*SERVING_KEY, F.struct(*value_columns).alias("old"))
        .join(
            writes.select(*SERVING_KEY, F.struct(*value_columns).alias("new")),
            SERVING_KEY,
            "full",
        )
        .select(*SERVING_KEY, F.coalesce(new, old).alias("now"), action.alias("action"))
        .select(*SERVING_KEY, "now.*", "action")
    )


def get_roster_status(
    roster: DataFrame, serving_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each roster series' latest ``ts`` and ``price``, staleness, and status (``ONLINE`` or ``NO_DATA``)."""
    latest_prices = serving_df.groupBy("sensor_id").agg(
        F.max("ts").alias("ts"), F.max_by("price", "ts").cast("double").alias("price")
    )
    return roster.join(latest_prices, "sensor_id", "left").withColumns(
        {
            "display_name": display_name(),
            "status": F.when(F.col("ts").isNull(), "NO_DATA").otherwise("ONLINE"),
            "staleness_ms": elapsed_millis("ts", timestamp_literal(as_of)),
        }
    )


def get_prices_since(serving_df: DataFrame, start: datetime) -> DataFrame:
    """Return the finite prices at or after ``start``. Filters on ``event_date``, if present, for partition pruning."""
    if "event_date" in serving_df.columns:
        serving_df = serving_df.filter(F.col("event_date") >= utc_date(start))
    recent = serving_df.filter(
        (F.col("ts") >= timestamp_literal(start)) & is_finite("price")
    )
    return recent.select(*SERVING_KEY, F.col("price").cast("double"))


def minute_means(ticks: DataFrame) -> DataFrame:
    """Compute the tick count and mean price per series and calendar minute. Minutes without ticks are omitted."""
    minutes = ticks.groupBy(
        "sensor_id", F.date_trunc("minute", "ts").alias("minute_start")
    )
    return minutes.agg(F.count("*").alias("ticks"), F.avg("price").alias("mean_price"))


def update_minute_means(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two ``minute_means`` results, returning updated rows only for the minutes in ``incoming``."""
    old = stored.select(
        *MINUTE_KEY,
        F.col("ticks").alias("old_ticks"),
        F.col("mean_price").alias("old_mean"),
    )
    ticks, mean, old_ticks, old_mean = map(
        F.col, ("ticks", "mean_price", "old_ticks", "old_mean")
    )
    return incoming.join(old, MINUTE_KEY, "left").select(
        *MINUTE_KEY,
        F.coalesce(old_ticks + ticks, ticks).alias("ticks"),
        F.coalesce(
            old_mean + (mean - old_mean) * ticks / (old_ticks + ticks), mean
        ).alias("mean_price"),
    )


def trend_points(
    serving_df: DataFrame, as_of: datetime, lookback: timedelta = TREND_LOOKBACK
) -> DataFrame:
    """Return the per-minute mean prices since ``as_of - lookback``."""
    return minute_means(get_prices_since(serving_df, as_of - lookback))


def with_chart_columns(points: DataFrame) -> DataFrame:
    """Add the chart columns: ``point_no`` in time order, ``x`` as an ISO 8601 string and ``y`` rounded to cents."""
    return points.withColumns(
        {
            "point_no": F.row_number()
            .over(Window.partitionBy("sensor_id").orderBy("minute_start"))
            .cast("bigint"),
            "x": F.date_format("minute_start", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            "y": F.round("mean_price", 2),
        }
    )


def filter_to_viewport(
    points: DataFrame, width: timedelta = VIEWPORT_WIDTH
) -> DataFrame:
    """Keep the points inside each series' chart viewport, which starts at its first point and slides once full."""
    series_window = Window.partitionBy("sensor_id")
    start = F.greatest(
        F.min("minute_start").over(series_window),
        F.max("minute_start").over(series_window) - F.lit(width),
    )
    return (
        points.withColumn("window_start", start)
        .withColumn("window_end", F.col("window_start") + F.lit(width))
        .filter(F.col("minute_start") >= F.col("window_start"))
    )


def with_daily_mean(
    points: DataFrame, summaries: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``daily_mean``: the batch path's mean price for the day of ``as_of``, or null if not yet available."""
    day_summaries = summaries.filter(F.col("summary_date") == utc_date(as_of))
    return points.join(
        day_summaries.select("sensor_id", F.col("mean_price").alias("daily_mean")),
        "sensor_id",
        "left",
    )


def find_gaps(
    serving_df: DataFrame, as_of: datetime, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Find gaps longer than ``max_gap`` up to ``as_of``, including ongoing ones.

    Such a gap cannot fit inside a time bucket of length ``max_gap``, so only the first and last timestamps
    of each bucket are needed.
    """
    next_first_ts = F.lead("first_ts").over(
        Window.partitionBy("sensor_id").orderBy("first_ts")
    )
    return (
        serving_df.filter(F.col("ts") <= timestamp_literal(as_of))
        .groupBy("sensor_id", floor_time("ts", max_gap))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("gap_start"))
        .withColumns(
            {
                "gap_end": F.coalesce(next_first_ts, timestamp_literal(as_of)),
                "ongoing": next_first_ts.isNull(),
            }
        )
        .filter(micros_between("gap_start", "gap_end") > max_gap // MICROSECOND)
        .select(
            "sensor_id",
            "gap_start",
            "gap_end",
            elapsed_millis("gap_start", "gap_end").alias("gap_ms"),
            "ongoing",
        )
    )


def reconcile_daily_means(
    serving_df: DataFrame,
    summaries: DataFrame,
    tolerance: float = RECONCILIATION_TOLERANCE,
) -> DataFrame:
    """Check whether the live and batch means agree within a relative ``tolerance``, per series and day."""
    live = (
        serving_df.filter(is_finite("price"))
        .groupBy("sensor_id", F.to_date("ts").alias("summary_date"))
        .agg(F.count("*").alias("live_count"), F.avg("price").alias("live_mean"))
    )
    batch = summaries.filter(has_series_id() & is_finite("mean_price")).select(
        *SUMMARY_KEY,
        F.col("tick_count").alias("batch_count"),
        F.col("mean_price").alias("batch_mean"),
    )
    live_mean = F.col("live_mean")
    batch_mean = F.col("batch_mean")
    match_status = (
        F.when(batch_mean.isNull(), "live_only")
        .when(live_mean.isNull(), "batch_only")
        .when(F.abs(live_mean - batch_mean) <= tolerance * F.abs(batch_mean), "agree")
        .otherwise("differ")
    )
    return live.join(batch, SUMMARY_KEY, "full").withColumn("verdict", match_status)
