"""Queries that load, train, publish and evaluate the baseline model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.training import (
    import_model_documents,
    retrain_from_history,
    retrain_locked_out,
    train_model,
    train_new_series,
)
from tickloom.operators import baselines, training
from tickloom.operators.ticks import get_valid_ticks
from tickloom.plans import AS_OF
from tickloom.scratch import new_scratch_path
from tickloom.sources.inputs import (
    read_table_or_empty,
    read_table,
    read_tables,
    stream_table,
)
from tickloom.sources.warehouse import create_scratch_warehouse
from tickloom.streaming.aggregates import open_baseline_table, start_baseline


def _read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the landing area and the archive, treating a missing table as empty so training can proceed."""
    return read_table_or_empty(spark, data_dir, "landed_ticks"), read_table_or_empty(
        spark, data_dir, "archived_ticks"
    )


def current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest baseline for each series, with missing values filled."""
    return baselines.current_model(read_table(spark, data_dir, "model_entries"))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each series' baseline drift between consecutive model updates."""
    return baselines.model_drift(read_table(spark, data_dir, "model_entries"))


def import_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the entries of JSON model documents into a table and return it."""
    return import_model_documents(
        read_table(spark, data_dir, "model_files"),
        new_scratch_path(spark, "imported"),
        "import",
    )


def export_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current model as JSON, then read back and return the document."""
    models = create_scratch_warehouse(spark, adopt=data_dir).models
    models.export("export")
    return models.exported()


def new_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series in the landing area that have no model entry."""
    landed, entries, roster = read_tables(
        spark, data_dir, "landed_ticks", "model_entries", "series_roster"
    )
    return baselines.add_roster_flag(
        baselines.find_unmodelled_series(landed, entries), roster
    )


def training_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether the last 5, 15 and 60 minutes contain enough training data, per series and overall."""
    return training.build_coverage_report(*_read_history(spark, data_dir), as_of)


def model_training_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train a model on the last five minutes of ticks, then publish and return it."""
    return train_model(
        *_read_history(spark, data_dir), create_scratch_warehouse(spark).models, as_of
    )


def new_series_training_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Add baselines for unmodelled series in the landing area and return every series with its origin."""
    return train_new_series(
        *_read_history(spark, data_dir),
        create_scratch_warehouse(spark, adopt=data_dir).models,
        as_of,
    )


def train_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train a model on the full history, publish it and return it with per-series anomaly counts."""
    return retrain_from_history(
        *_read_history(spark, data_dir), create_scratch_warehouse(spark).models, as_of
    )


def locked_out_training_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Retrain, publish and return baselines for series whose latest prices are all rejected by the filter."""
    models = create_scratch_warehouse(spark, adopt=data_dir).models
    return retrain_locked_out(
        read_table(spark, data_dir, "landed_ticks"), models, as_of
    )


def merge_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored baselines, incrementally updated with all valid landed ticks."""
    ticks = get_valid_ticks(read_table(spark, data_dir, "landed_ticks"))
    return baselines.update_baselines(current_model(spark, data_dir), ticks)


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines from landed ticks, iteratively removing outliers until none remain."""
    return training.clip_and_train(
        get_valid_ticks(read_table(spark, data_dir, "landed_ticks"))
    )


def retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a three-sigma anomaly detector that is retrained every five minutes."""
    return training.backtest_retraining(
        get_valid_ticks(read_table(spark, data_dir, "landed_ticks"))
    )


def stream_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored baselines from the topic stream and return them, flagging added series with ``is_new``."""
    scratch_dir = new_scratch_path(spark, "running-baseline")
    initial_model = current_model(spark, data_dir)
    table = open_baseline_table(spark, f"{scratch_dir}/table", initial_model)
    start_baseline(
        stream_table(spark, data_dir, "tick_messages"), table, f"{scratch_dir}/progress"
    ).awaitTermination()
    existing_series = initial_model.select("sensor_id", F.lit(False).alias("is_new"))
    return (
        table.read().join(existing_series, "sensor_id", "left").fillna({"is_new": True})
    )
