"""Live values, trends and daily metrics for the dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import utc_date
from tickloom.jobs.dashboard import read_view, refresh_dashboard
from tickloom.operators import serving, signals
from tickloom.operators.serving import MINUTE_KEY
from tickloom.operators.summaries import SUMMARY_KEY, has_series_id, merge_served_ticks
from tickloom.plans import AS_OF
from tickloom.scratch import new_scratch_path
from tickloom.sources.inputs import (
    read_table_or_empty,
    read_table,
    read_tables,
    stream_table,
)
from tickloom.sources.warehouse import create_scratch_warehouse
from tickloom.streaming.aggregates import (
    latest_table,
    start_latest_value,
    start_minute_trend,
    trend_table,
)


def _load_trend_points(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return serving.trend_points(read_table(spark, data_dir, "served_ticks"), as_of)


def latest_value(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest served price and status for each series in the roster."""
    status = serving.get_roster_status(
        *read_tables(spark, data_dir, "series_roster", "served_ticks"), as_of
    )
    return status.select("sensor_id", "display_name", "status", "ts", "price")


def staleness(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the age of the latest served tick for each series in the roster."""
    status = serving.get_roster_status(
        *read_tables(spark, data_dir, "series_roster", "served_ticks"), as_of
    )
    return status.select(
        "sensor_id", "ticker", "status", status["ts"].alias("newest_ts"), "staleness_ms"
    )


def series_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last 24 hours of served prices. Downstream ``sensor_id`` filters are pushed down to the scan."""
    return serving.get_prices_since(
        read_table(spark, data_dir, "served_ticks"), as_of - serving.TREND_LOOKBACK
    )


def minute_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each served series' per-minute mean prices over the last 24 hours as numbered chart points."""
    chart = serving.with_chart_columns(_load_trend_points(spark, data_dir, as_of))
    return chart.select(*MINUTE_KEY, "point_no", "x", "y", "mean_price", "ticks")


def trend_viewport(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the per-minute mean prices within each series' 12-hour chart viewport."""
    return serving.filter_to_viewport(
        _load_trend_points(spark, data_dir, as_of).drop("ticks")
    )


def trend_with_daily_mean(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the live per-minute mean prices joined with today's batch mean."""
    summaries = read_table(spark, data_dir, "stored_summaries")
    return serving.with_daily_mean(
        _load_trend_points(spark, data_dir, as_of).drop("ticks"), summaries, as_of
    )


def serving_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps longer than 30 minutes in each served series."""
    return serving.find_gaps(read_table(spark, data_dir, "served_ticks"), as_of)


def batch_live_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the serving table with the daily table per series and day."""
    return serving.reconcile_daily_means(
        *read_tables(spark, data_dir, "served_ticks", "stored_summaries")
    )


def daily_lookup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's summary for each series in the roster, marking missing summaries as pending."""
    return signals.get_summaries_for_day(
        *read_tables(spark, data_dir, "series_roster", "stored_summaries"),
        utc_date(as_of),
    )


def live_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily summaries merged with newer served ticks."""
    return merge_served_ticks(
        *read_tables(spark, data_dir, "stored_summaries", "served_ticks")
    )


def signal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price change, RSI and momentum labels for each daily summary."""
    labelled = signals.with_labels(
        read_table(spark, data_dir, "stored_summaries").filter(has_series_id())
    )
    return labelled.select(
        *SUMMARY_KEY, "change_label", "rsi_label", "momentum_pct", "momentum_label"
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return signals.top_movers(
        *read_tables(spark, data_dir, "stored_summaries", "series_roster")
    )


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish all dashboard views, and return the status view."""
    warehouse = create_scratch_warehouse(spark, adopt=data_dir)
    roster = read_table_or_empty(spark, data_dir, "series_roster")
    stats = read_table_or_empty(spark, data_dir, "container_stats")
    output_dir = f"{warehouse.root}/dashboard"
    refresh_dashboard(roster, stats, warehouse, output_dir, as_of)
    return read_view(spark, output_dir, "status")


def stream_minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of per-minute mean prices, and return it."""
    base_dir = new_scratch_path(spark, "minute-trend")
    table = trend_table(spark, f"{base_dir}/table")
    start_minute_trend(
        stream_table(spark, data_dir, "tick_messages"), table, f"{base_dir}/progress"
    ).awaitTermination()
    return table.read().drop("event_date")


def stream_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of the latest price per series, and return it."""
    base_dir = new_scratch_path(spark, "latest-value")
    table = latest_table(spark, f"{base_dir}/table")
    start_latest_value(
        stream_table(spark, data_dir, "tick_messages"), table, f"{base_dir}/progress"
    ).awaitTermination()
    return table.read()
