"""Jobs that train and publish a model."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.adaptive import MIN_STREAK, find_trailing_rejections, run_filter
from tickloom.operators.baselines import MODEL_COLUMNS, find_unmodelled_series
from tickloom.operators.sigma import SigmaRule
from tickloom.operators.ticks import union_history, get_valid_ticks, with_event_time
from tickloom.operators.training import (
    LOOKBACK,
    MIN_COVERAGE,
    clip_and_train,
    coverage_seconds,
    get_recent_ticks,
    train,
    with_anomaly_counts,
)
from tickloom.scratch import materialize, pin
from tickloom.session import run_concurrently
from tickloom.sources.journal import make_run_id
from tickloom.sources.model_documents import (
    TRAINED_DOCUMENT_FORMAT,
    parse_document_entries,
    find_unreadable_files,
    with_defaults,
)
from tickloom.sources.model_store import ModelStore
from tickloom.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

IMPORTED_SCHEMA = (
    "file_name string, sensor_id string, written_at timestamp, n bigint, mean double, variance double, "
    "is_latest boolean"
)
UNREADABLE_SCHEMA = "file_name string, written_at timestamp, reason string"


def _train_if_covered(ticks_df: DataFrame, min_coverage: timedelta) -> DataFrame:
    """Train baselines and add ``coverage_seconds``. Return no rows if the ticks span less than ``min_coverage``."""
    trained_df = pin(train(ticks_df))
    span_seconds = coverage_seconds(trained_df)
    if span_seconds is None or span_seconds < min_coverage.total_seconds():
        log.warning(
            "not training: the ticks span %d s of the %d s needed",
            span_seconds or 0,
            min_coverage.total_seconds(),
        )
        trained_df = trained_df.filter(F.lit(False))
    return trained_df.withColumn("coverage_seconds", F.lit(span_seconds).cast("bigint"))


def train_model(
    landed_df: DataFrame,
    archived_df: DataFrame,
    model_store: ModelStore,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
    min_coverage: timedelta = MIN_COVERAGE,
) -> DataFrame:
    """Train on recent ticks, replace the current model and its JSON export, and return the new baselines.

    If the ticks span less than ``min_coverage``, the current model is kept and no rows are returned.
    """
    trained_df = _train_if_covered(
        get_recent_ticks(landed_df, archived_df, as_of, lookback), min_coverage
    )
    if not trained_df.isEmpty():
        model_store.publish(
            trained_df, make_run_id("train", as_of), as_of, TRAINED_DOCUMENT_FORMAT
        )
    return trained_df.select("sensor_id", "n", "mean", "std_dev", "coverage_seconds")


def train_new_series(
    landed_df: DataFrame,
    archived_df: DataFrame,
    model_store: ModelStore,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
    min_coverage: timedelta = MIN_COVERAGE,
) -> DataFrame:
    """Add baselines for landed series missing from the model, leaving existing baselines unchanged.

    Returns every series with its ``origin``: ``kept``, ``trained``, or ``waiting`` (not enough recent ticks).
    """
    run_id = make_run_id("new-series", as_of)
    existing_df = model_store.current(before=run_id).select(
        *MODEL_COLUMNS, F.lit("kept").alias("origin")
    )
    series_df = existing_df
    new_series_df = pin(
        find_unmodelled_series(landed_df, existing_df).select("sensor_id")
    )
    if not new_series_df.isEmpty():
        baselines_df = _train_if_covered(
            get_recent_ticks(landed_df, archived_df, as_of, lookback), min_coverage
        )
        is_trained = F.col("n").isNotNull()
        added_df = new_series_df.join(
            baselines_df.select(*MODEL_COLUMNS), "sensor_id", "left"
        )
        series_df = existing_df.unionByName(
            added_df.withColumn(
                "origin", F.when(is_trained, "trained").otherwise("waiting")
            )
        )
        if not added_df.filter(is_trained).isEmpty():
            model_store.publish(series_df.filter(is_trained), run_id, as_of)
    return series_df.select("sensor_id", "origin", "n", "mean", "variance")


def calibrate(
    ticks_df: DataFrame,
    model_store: ModelStore,
    as_of: datetime,
    min_coverage: timedelta = MIN_COVERAGE,
) -> bool:
    """Publish an initial model if none exists and the warm-up ticks span at least ``min_coverage``.

    Returns whether a model exists afterwards.
    """
    if model_store.exists():
        return True
    trained_df = _train_if_covered(ticks_df, min_coverage)
    if trained_df.isEmpty():
        return False
    model_store.publish(trained_df, "calibrate", as_of)
    return True


def retrain_from_history(
    landed_df: DataFrame,
    archived_df: DataFrame,
    model_store: ModelStore,
    as_of: datetime,
) -> DataFrame:
    """Retrain on the full tick history, replace the model, and return it with anomaly counts for that history."""
    history_df = get_valid_ticks(union_history(landed_df, archived_df))
    trained_df = materialize(train(history_df))
    model_store.publish(trained_df, make_run_id("retrain", as_of), as_of)
    return with_anomaly_counts(trained_df, history_df).select(
        "sensor_id", "n", "mean", "std_dev", "trained_from", "trained_to", "anomalies"
    )


def retrain_locked_out(
    landed_df: DataFrame,
    model_store: ModelStore,
    as_of: datetime,
    min_streak: int = MIN_STREAK,
    rule: SigmaRule = SigmaRule(),
) -> DataFrame:
    """Retrain the baseline of each series with a persistent level shift, leaving the others unchanged.

    A series qualifies if it ends in at least ``min_streak`` prices rejected by the adaptive filter. Its new baseline
    is trained on those prices after removing outliers. Returns the new baselines along with ``old_mean``.
    """
    run_id = make_run_id("locked-out", as_of)
    model_df = model_store.current(before=run_id).select(*MODEL_COLUMNS)
    ticks_df = with_event_time(landed_df).select("seq", "sensor_id", "ts", "price")
    streaks_df = find_trailing_rejections(run_filter(ticks_df, model_df, rule=rule))
    retrained_df = clip_and_train(streaks_df, rule).withColumn(
        "streak_ticks", F.col("n") + F.col("removed")
    )
    retrained_df = retrained_df.filter(F.col("streak_ticks") >= min_streak)
    if not retrained_df.isEmpty():
        baselines_df = retrained_df.withColumn(
            "variance", F.col("std_dev") ** 2
        ).select(*MODEL_COLUMNS)
        model_store.publish(
            model_df.join(retrained_df, "sensor_id", "left_anti").unionByName(
                baselines_df
            ),
            run_id,
            as_of,
        )
    old_means_df = model_df.select("sensor_id", F.col("mean").alias("old_mean"))
    comparison_df = retrained_df.join(old_means_df, "sensor_id", "left")
    return comparison_df.select(
        "sensor_id", "streak_ticks", "old_mean", "n", "mean", "std_dev"
    )


def import_model_documents(
    files_df: DataFrame, output_dir: str, run_id: str
) -> DataFrame:
    """Load JSON model documents into the table ``<output_dir>/entries`` and return it.

    Files that cannot be read are listed in ``<output_dir>/unreadable``.
    """
    spark = files_df.sparkSession
    entries_table = StoredTable(spark, f"{output_dir}/entries", IMPORTED_SCHEMA)
    unreadable_table = StoredTable(spark, f"{output_dir}/unreadable", UNREADABLE_SCHEMA)
    run_concurrently(
        spark,
        lambda: entries_table.replace(
            with_defaults(pin(parse_document_entries(files_df))), run_id
        ),
        lambda: unreadable_table.replace(find_unreadable_files(files_df), run_id),
    )
    return entries_table.read()
