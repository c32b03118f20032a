"""The sigma rule: a price is an outlier if it is too many standard deviations from its series' baseline mean."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.moments import moments
from tickloom.operators.lookups import join_lookup
from tickloom.operators.ticks import is_valid_tick

SWEEP_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 5.0)


@dataclass(frozen=True)
class SigmaRule:
    """Rejects prices more than ``threshold`` standard deviations from the baseline mean.

    Applies only to baselines with at least ``min_ticks`` ticks and positive variance.
    """

    threshold: float = 3.5
    min_ticks: int = 10

    def __post_init__(self) -> None:
        if not self.threshold > 0:
            raise ValueError("the threshold must be positive")

    def applies(self, baseline: Column) -> Column:
        """Return whether ``baseline`` has at least ``min_ticks`` ticks and positive variance."""
        return (baseline["n"] >= self.min_ticks) & (baseline["variance"] > 0)

    def rejects(self, price: Column, baseline: Column) -> Column:
        """Return whether ``price`` is an outlier. A price exactly at the threshold is accepted."""
        exceeds_threshold = F.abs(price - baseline["mean"]) > self.threshold * F.sqrt(
            baseline["variance"]
        )
        return self.applies(baseline) & exceeds_threshold


def z_score(price: Column, baseline: Column) -> Column:
    """Return the signed distance of ``price`` from the mean in standard deviations, or null for zero variance."""
    return F.try_divide(price - baseline["mean"], F.sqrt(baseline["variance"]))


def with_baseline(
    ticks: DataFrame, model: DataFrame, *, only_known: bool = False
) -> DataFrame:
    """Add ``baseline``, the model's moments for each tick's series."""
    return join_lookup(
        ticks,
        model.select("sensor_id", moments().alias("baseline")),
        only_known=only_known,
    )


def apply_sigma_filter(
    df: DataFrame, model: DataFrame, rule: SigmaRule = SigmaRule()
) -> DataFrame:
    """Score timestamped rows against a static model, adding ``accepted``, ``reason`` and ``z_score``."""
    price = F.col("price")
    baseline = F.col("baseline")
    reason = F.col("reason")
    reason_expr = (
        F.when(~is_valid_tick(), "incomplete")
        .when(baseline.isNull(), "unknown_series")
        .when(baseline["n"] < rule.min_ticks, "young_model")
        .when(baseline["variance"] <= 0, "flat_model")
        .when(rule.rejects(price, baseline), "outlier")
        .otherwise("inside")
    )
    return (
        with_baseline(df, model)
        .withColumn("reason", reason_expr)
        .withColumn("accepted", ~reason.isin("incomplete", "outlier"))
        .withColumn(
            "z_score",
            F.when(reason.isin("inside", "outlier"), z_score(price, baseline)),
        )
        .drop("baseline")
    )


def sweep_thresholds(
    ticks: DataFrame,
    model: DataFrame,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    rule: SigmaRule = SigmaRule(),
) -> DataFrame:
    """Count the ticks that each threshold would reject per series, in a single aggregation."""
    score = F.col("score")
    baseline = F.col("baseline")
    rejection_counts = [
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if(score < -threshold).alias("below"),
            F.count_if(score > threshold).alias("above"),
        )
        for threshold in thresholds
    ]
    rejected_pct = 100 * (F.col("below") + F.col("above")) / F.col("ticks")
    return (
        with_baseline(ticks, model, only_known=True)
        .filter(rule.applies(baseline))
        .withColumn("score", F.round(z_score(F.col("price"), baseline), 6))
        .groupBy("sensor_id")
        .agg(F.count("*").alias("ticks"), F.array(*rejection_counts).alias("losses"))
        .select("sensor_id", "ticks", F.inline("losses"))
        .select(
            "sensor_id",
            "threshold",
            "ticks",
            "below",
            "above",
            rejected_pct.alias("rejected_pct"),
        )
    )
