"""Running aggregate tables. All are independent of arrival order and never drop late ticks.

Aggregates with one row per series or container use Spark's state store. State for time-keyed aggregates would
grow unbounded, since no watermark is allowed to close a window. Those are merged into their output table
instead, and each micro-batch reads only the series, dates and time ranges it affects.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.moments import moments, aggregate_moments, merge_moments
from tickloom.operators.candles import build_daily_candles, update_daily_candles
from tickloom.operators.messages import decode
from tickloom.operators.resources import resource_panel
from tickloom.operators.serving import MINUTE_KEY, minute_means, update_minute_means
from tickloom.operators.spans import SERIES_KEY
from tickloom.operators.summaries import SUMMARY_KEY
from tickloom.scratch import pin
from tickloom.sources.stored_table import StoredTable
from tickloom.streaming.runs import start_foreach_batch

LATEST_SCHEMA = "sensor_id string, seq bigint, ts timestamp, price double, feed string, ticks bigint"
PANEL_SCHEMA = (
    "container_name string, poll_id bigint, polled_at timestamp, failed boolean, mem_mb double, net_rx_mb double, "
    "net_tx_mb double, cpu_percent double, peak_mem_mb double"
)
BASELINE_SCHEMA = "sensor_id string, n bigint, mean double, variance double"
TREND_SCHEMA = "sensor_id string, minute_start timestamp, ticks bigint, mean_price double, event_date date"
CANDLE_SCHEMA = (
    "sensor_id string, summary_date date, open_price double, close_price double, min_price double, "
    "max_price double, mean_price double, volatility double, tick_count bigint, daily_change double, "
    "daily_change_pct double"
)
_CANDLE_STATE_SCHEMA = (
    "price_variance double, first_tick struct<ts:timestamp,seq:bigint,price:double>, "
    "last_tick struct<ts:timestamp,seq:bigint,price:double>"
)


def latest_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of each series' latest tick by event time and its tick count."""
    return StoredTable(spark, path, LATEST_SCHEMA, key=SERIES_KEY)


def start_latest_value(
    messages: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that updates ``latest_table``. A late tick is counted but never replaces a newer one."""
    latest_df = (
        decode(messages)
        .groupBy("sensor_id")
        .agg(
            F.max(F.struct("ts", "seq", "price", "feed")).alias("newest"),
            F.count("*").alias("ticks"),
        )
        .select("sensor_id", "newest.*", "ticks")
    )
    return start_foreach_batch(
        latest_df, table.upsert, checkpoint, every, output_mode="update"
    )


def panel_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of each container's latest resource metrics and peak memory usage."""
    return StoredTable(spark, path, PANEL_SCHEMA, key=["container_name"])


def start_resource_panel(
    stats: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that updates ``panel_table`` from a stream of container statistics."""
    return start_foreach_batch(
        resource_panel(stats), table.upsert, checkpoint, every, output_mode="update"
    )


def open_baseline_table(
    spark: SparkSession, path: str, initial_model: DataFrame
) -> StoredTable:
    """Open the incrementally updated model table. ``initial_model`` seeds it on creation and is ignored afterwards."""
    table = StoredTable(spark, path, BASELINE_SCHEMA, key=SERIES_KEY)
    table.replace(initial_model, "starting-model")
    return table


def start_baseline(
    messages: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that updates the table from ``open_baseline_table``, including new series and outliers."""
    snapshot_table = StoredTable(table.spark, f"{checkpoint}/start", BASELINE_SCHEMA)
    snapshot_table.replace(table.read(), "before-the-stream")
    initial_df = snapshot_table.read().select("sensor_id", moments().alias("start"))

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        merged_df = batch_df.join(initial_df, "sensor_id", "left").withColumn(
            "now", merge_moments("start", "streamed")
        )
        table.upsert(merged_df.select("sensor_id", "now.*"), run_id)

    moments_df = (
        decode(messages)
        .groupBy("sensor_id")
        .agg(aggregate_moments("price").alias("streamed"))
    )
    return start_foreach_batch(
        moments_df, upsert_batch, checkpoint, every, output_mode="update"
    )


def trend_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of tick counts and mean prices per series and minute."""
    return StoredTable(
        spark, path, TREND_SCHEMA, date_column="event_date", key=MINUTE_KEY
    )


def start_minute_trend(
    messages: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that updates ``trend_table``, correcting earlier minutes when late ticks arrive."""

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        event_date = F.to_date("minute_start")
        updates_df = pin(minute_means(batch_df).withColumn("event_date", event_date))
        merged_df = update_minute_means(
            table.read_near(updates_df, "minute_start"), updates_df
        )
        table.upsert(merged_df.withColumn("event_date", event_date), run_id)

    return start_foreach_batch(
        decode(messages).select("sensor_id", "ts", "price"),
        upsert_batch,
        checkpoint,
        every,
    )


def candle_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of daily open, close, range and volatility per series, with state for incremental merges."""
    return StoredTable(
        spark,
        path,
        f"{CANDLE_SCHEMA}, {_CANDLE_STATE_SCHEMA}",
        date_column="summary_date",
        key=SUMMARY_KEY,
    )


def start_daily_candles(
    messages: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``candle_table`` exact for out-of-order ticks; a late tick may change a day's open."""

    def upsert_batch(batch_df: DataFrame, run_id: str) -> None:
        updates_df = pin(build_daily_candles(batch_df))
        table.upsert(
            update_daily_candles(table.read_near(updates_df), updates_df), run_id
        )

    return start_foreach_batch(
        decode(messages).select("seq", "sensor_id", "ts", "price"),
        upsert_batch,
        checkpoint,
        every,
    )
