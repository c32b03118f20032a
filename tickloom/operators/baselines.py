"""The baseline model: one count, mean and variance per series.

*Entries* are the model's write history and may have missing values. A *model* is one complete row per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.moments import moments, aggregate_moments, merge_moments
from tickloom.functions.numbers import finite_or_null, zero_if_null
from tickloom.operators.spans import apply_bounded_window

MODEL_COLUMNS = ["sensor_id", "n", "mean", "variance"]
DRIFT_SIGMAS = 3.5


def resolve_variance(variance: Column, std_dev: Column) -> Column:
    """Return the variance, falling back to the squared standard deviation and then to 0."""
    return F.coalesce(variance, std_dev * std_dev, F.lit(0.0))


def fill_entry_defaults(entries: DataFrame) -> DataFrame:
    """Fill in defaults. Missing and non-finite statistics become 0, as do negative counts and variances."""
    return entries.select(
        "sensor_id",
        "written_at",
        F.greatest("n", F.lit(0)).alias("n"),
        zero_if_null(finite_or_null("mean")).alias("mean"),
        F.greatest(
            F.lit(0.0),
            resolve_variance(finite_or_null("variance"), finite_or_null("std_dev")),
        ).alias("variance"),
    )


def current_model(entries: DataFrame) -> DataFrame:
    """Return each series' latest entry with defaults applied. Values are never forward-filled from older entries."""
    latest = [
        F.max_by(name, "written_at").alias(name) for name in ("n", "mean", "variance")
    ]
    return (
        fill_entry_defaults(entries)
        .groupBy("sensor_id")
        .agg(F.max("written_at").alias("written_at"), *latest)
    )


def first_entries(entries: DataFrame) -> DataFrame:
    """Return each series' earliest entry, without applying defaults."""
    earliest = [
        F.min_by(name, "written_at").alias(name)
        for name in ("mean", "std_dev", "variance", "n")
    ]
    return entries.groupBy("sensor_id").agg(
        F.min("written_at").alias("written_at"), *earliest
    )


def update_baselines(model: DataFrame, ticks: DataFrame) -> DataFrame:
    """Merge ``ticks`` into the model incrementally, without reading history. ``added`` counts them per series."""
    new_moments = ticks.groupBy("sensor_id").agg(
        aggregate_moments("price").alias("new")
    )
    return (
        model.select("sensor_id", moments().alias("old"))
        .join(new_moments, "sensor_id", "full")
        .select(
            "sensor_id",
            merge_moments("old", "new").alias("pooled"),
            zero_if_null("new.n").alias("added"),
        )
        .select("sensor_id", "pooled.*", "added")
    )


def model_drift(entries: DataFrame, sigmas: float = DRIFT_SIGMAS) -> DataFrame:
    """Compute how far each entry shifted a series' mean, in standard deviations of the previous entry."""

    def add_previous(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "previous", F.lag(F.struct("written_at", "mean", "variance")).over(window)
        )

    mean_change = F.col("mean") - F.col("previous.mean")
    shift_sigmas = F.try_divide(mean_change, F.sqrt("previous.variance"))
    return (
        apply_bounded_window(
            fill_entry_defaults(entries), add_previous, rows=1, order=["written_at"]
        )
        .filter(F.col("previous").isNotNull())
        .select(
            "sensor_id",
            "written_at",
            F.col("previous.written_at").alias("previous_at"),
            mean_change.alias("mean_change"),
            shift_sigmas.alias("shift_sigmas"),
            F.coalesce(F.round(F.abs(shift_sigmas), 6) > sigmas, F.lit(False)).alias(
                "drifted"
            ),
        )
    )


def get_observed_series(landed: DataFrame) -> DataFrame:
    """Return every series in the landed data, with its row count and its first and last landing time."""
    return (
        landed.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("landed_rows"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def find_unmodelled_series(landed: DataFrame, model: DataFrame) -> DataFrame:
    """Return the observed series that are missing from ``model`` (a model or its entries)."""
    return get_observed_series(landed).join(
        model.select("sensor_id").distinct(), "sensor_id", "left_anti"
    )


def add_roster_flag(series: DataFrame, roster: DataFrame) -> DataFrame:
    """Add an ``in_roster`` flag indicating whether the dashboard queries the series."""
    roster_flags = roster.select("sensor_id", F.lit(True).alias("in_roster"))
    return series.join(roster_flags, "sensor_id", "left").fillna({"in_roster": False})
