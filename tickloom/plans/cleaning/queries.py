"""Fixed and adaptive sigma filters over the landing area, and the outputs of a filter run."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import zero_if_null
from tickloom.functions.times import utc_date
from tickloom.jobs.batch import archive_accepted, update_counters
from tickloom.operators import adaptive, quality, sigma
from tickloom.operators.ticks import is_valid_tick, with_event_time
from tickloom.plans import AS_OF
from tickloom.plans.models.queries import current_model
from tickloom.sources.counter_files import parse_counter_files
from tickloom.sources.inputs import read_table
from tickloom.sources.journal import make_run_id
from tickloom.sources.warehouse import create_scratch_warehouse


def _read_landed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(read_table(spark, data_dir, "landed_ticks"))


def _run_adaptive_filter(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> adaptive.FilterResult:
    ticks = _read_landed_ticks(spark, data_dir).select(
        "seq", "sensor_id", "ts", "price", *extra_columns
    )
    return adaptive.run_filter(ticks, current_model(spark, data_dir))


def sigma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each landed row against its series' stored baseline."""
    scored = sigma.apply_sigma_filter(
        _read_landed_ticks(spark, data_dir), current_model(spark, data_dir)
    )
    return scored.select("seq", "sensor_id", "accepted", "reason", "z_score")


def sigma_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks that would be rejected per series at each of several sigma thresholds."""
    return sigma.sweep_thresholds(
        _read_landed_ticks(spark, data_dir).filter(is_valid_tick()),
        current_model(spark, data_dir),
    )


def chunk_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and variance of each 200-row chunk per series."""
    return adaptive.compute_chunk_moments(_read_landed_ticks(spark, data_dir))


def adaptive_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status that the adaptive filter assigns to each landed row."""
    return _run_adaptive_filter(spark, data_dir).verdicts.select(
        "seq", "sensor_id", "chunk_id", "status"
    )


def adaptive_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the adaptive filter's final model and return it as stored, with the new tick count in ``added``."""
    models = create_scratch_warehouse(spark, adopt=data_dir).models
    run_id = make_run_id("batch", as_of)
    models.publish(_run_adaptive_filter(spark, data_dir).model, run_id, as_of)
    previous_counts = models.current(before=run_id).select(
        "sensor_id", F.col("n").alias("had")
    )
    metrics = {"std_dev": F.sqrt("variance"), "added": F.col("n") - zero_if_null("had")}
    return (
        models.current()
        .join(previous_counts, "sensor_id", "left")
        .withColumns(metrics)
        .drop("written_at", "had")
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the adaptive filter's accepted and discarded counts per chunk, per series and overall."""
    return quality.audit_verdicts(_run_adaptive_filter(spark, data_dir).verdicts)


def locked_out_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that need retraining because their price has drifted persistently from the baseline."""
    return adaptive.locked_out_series(_run_adaptive_filter(spark, data_dir))


def archive_clean_ticks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append the accepted ticks to the archive, and return the whole archive."""
    warehouse = create_scratch_warehouse(spark, adopt=data_dir)
    result = _run_adaptive_filter(spark, data_dir, "time_text", "feed")
    archive_accepted(result.verdicts, warehouse, make_run_id("batch", as_of), as_of)
    return warehouse.archive.read()


def quality_counters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Update the daily counters from a run over the landing area, and return them for the affected dates."""
    result = _run_adaptive_filter(spark, data_dir, "is_calibration", "landed_at")
    return update_counters(
        result.verdicts,
        create_scratch_warehouse(spark, adopt=data_dir),
        make_run_id("batch", as_of),
    )


def read_counters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stored counters for each day of the year to date, with a running total of discarded ticks."""
    today = utc_date(as_of)
    counters = parse_counter_files(read_table(spark, data_dir, "counter_files"))
    return quality.build_counter_calendar(
        counters, date(today.year, 1, 1), today
    ).fillna({"layout": "none"})
