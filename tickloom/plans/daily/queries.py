"""Daily summaries and candles, and the batch jobs that maintain the daily table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.batch import cold_start, process_backlog, retire_landed
from tickloom.jobs.daily import backfill, merge_into_daily, rebuild_daily_summaries
from tickloom.operators import candles
from tickloom.operators.summaries import (
    SUMMARY_COLUMNS,
    repair_summaries,
    roll_up_weeks,
    summarise_days,
)
from tickloom.operators.ticks import get_market_ticks
from tickloom.plans import AS_OF
from tickloom.schemas import column_names
from tickloom.scratch import new_scratch_path
from tickloom.sources.inputs import (
    resolve_table_location,
    read_table,
    read_tables,
    stream_table,
)
from tickloom.sources.journal import make_run_id
from tickloom.sources.landing_area import LandingArea
from tickloom.sources.warehouse import create_scratch_warehouse
from tickloom.streaming.aggregates import (
    CANDLE_SCHEMA,
    candle_table,
    start_daily_candles,
)
from tickloom.streaming.batch_runs import run_by_period


def _landing(spark: SparkSession, data_dir: str) -> LandingArea:
    return LandingArea(spark, resolve_table_location(spark, data_dir, "landed_ticks"))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise landed ticks per series and day: OHLC, volatility, and mean RSI, Bollinger bands and momentum."""
    return summarise_days(get_market_ticks(read_table(spark, data_dir, "landed_ticks")))


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate landed ticks into OHLC candles by minute, hour and day."""
    return candles.price_candles(
        get_market_ticks(read_table(spark, data_dir, "landed_ticks"))
    )


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored daily summaries by week."""
    return roll_up_weeks(read_table(spark, data_dir, "stored_summaries"))


def merge_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge the unfiltered summaries of the landed ticks into the daily table, and return the whole table."""
    daily_table = create_scratch_warehouse(spark, adopt=data_dir).daily
    merge_into_daily(
        daily_summary(spark, data_dir), daily_table, make_run_id("merge", as_of), as_of
    )
    return repair_summaries(daily_table.read()).select(*SUMMARY_COLUMNS)


def rebuild_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recompute the dates affected by today's runs from the archive, and return the whole daily table."""
    return rebuild_daily_summaries(
        create_scratch_warehouse(spark, adopt=data_dir), as_of
    )


def backfill_from_feeds(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a daily table and a model from raw feed payloads alone, and return the summaries."""
    return backfill(
        *read_tables(spark, data_dir, "feed_payloads", "feed_symbols"),
        create_scratch_warehouse(spark),
        as_of,
    )


def batch_summary_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Process the whole landing area in one batch run, and return the daily table."""
    warehouse = create_scratch_warehouse(spark, adopt=data_dir)
    process_backlog(_landing(spark, data_dir), warehouse, as_of)
    return repair_summaries(warehouse.daily.read()).select(*SUMMARY_COLUMNS)


def cold_start_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Bootstrap an empty warehouse: calibrate, process the landing backlog, and return the initial daily table."""
    warehouse = create_scratch_warehouse(spark)
    cold_start(_landing(spark, data_dir), warehouse, as_of)
    return warehouse.daily.read().select(*SUMMARY_COLUMNS)


def retire_landing_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Store and retire the landing files that arrived by ``as_of``, and return the outcome for each line."""
    return retire_landed(
        _landing(spark, data_dir),
        create_scratch_warehouse(spark, adopt=data_dir),
        as_of,
    )


def incremental_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing area through one batch run per half day, and return the daily table with its run counts."""
    warehouse = create_scratch_warehouse(spark, adopt=data_dir)
    run_by_period(
        _landing(spark, data_dir), warehouse, warehouse.checkpoint("batch_runs")
    )
    return repair_summaries(warehouse.daily.read()).select(*SUMMARY_COLUMNS, "runs")


def stream_daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of exact daily candles, and return it."""
    base_dir = new_scratch_path(spark, "daily-candles")
    table = candle_table(spark, f"{base_dir}/table")
    start_daily_candles(
        stream_table(spark, data_dir, "tick_messages"), table, f"{base_dir}/progress"
    ).awaitTermination()
    return table.read().select(*column_names(CANDLE_SCHEMA))
