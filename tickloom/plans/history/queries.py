"""Data quality checks and reports on stored ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import archive
from tickloom.operators import monitoring
from tickloom.operators.ticks import (
    count_tick_occurrences,
    union_history,
    get_valid_ticks,
    validate_landed_rows,
)
from tickloom.scratch import new_scratch_path
from tickloom.sources.inputs import read_table, read_tables


def validate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed row's event time and, for invalid rows, the rejection reason."""
    return validate_landed_rows(read_table(spark, data_dir, "landed_ticks"))


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file in the landing backlog."""
    return monitoring.profile_files(read_table(spark, data_dir, "landed_ticks"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order tick arrivals per feed and hour."""
    return monitoring.late_arrivals(read_table(spark, data_dir, "landed_ticks"))


def feed_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price divergence between feeds per series and minute."""
    return monitoring.feed_divergence(
        get_valid_ticks(read_table(spark, data_dir, "landed_ticks"))
    )


def tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct tick with its occurrence counts in the landing area and the archive."""
    return count_tick_occurrences(
        *read_tables(spark, data_dir, "landed_ticks", "archived_ticks")
    )


def daily_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily median and price range per series over the full history."""
    history = union_history(
        *read_tables(spark, data_dir, "landed_ticks", "archived_ticks")
    )
    return monitoring.compute_daily_price_quantiles(get_valid_ticks(history))


def active_series_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active series per hour, per day and overall."""
    return monitoring.estimate_active_series(
        union_history(*read_tables(spark, data_dir, "landed_ticks", "archived_ticks"))
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, rewrite it partitioned by event date and return a report per date."""
    archived = read_table(spark, data_dir, "archived_ticks")
    return archive.compact_archive(
        archived, new_scratch_path(spark, "compact-archive"), "compact"
    )
