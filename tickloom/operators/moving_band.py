"""Moving band for the live pipeline: an exponentially weighted mean and variance per series.

Every tick, including outliers, updates the state, and the weight of old state decays geometrically. After
``memory(alpha)`` ticks that weight is below the smallest 64-bit float. A long series can therefore be split
into blocks that run in parallel, each overlapping the previous one by that many ticks, with no loss of precision.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickloom.functions.numbers import finite_or_null, zero_if_null
from tickloom.functions.times import timestamp_literal
from tickloom.operators import recurrences
from tickloom.operators.baselines import first_entries
from tickloom.operators.lookups import join_lookup
from tickloom.operators.sigma import SigmaRule, with_baseline
from tickloom.operators.spans import ARRIVAL_ORDER, split_series
from tickloom.scratch import pin

# Initial state for a series whose model entry has no standard deviation or no count.
DEFAULT_SEED_VARIANCE = 1_000_000.0
DEFAULT_SEED_COUNT = 100

SWEEP_WIDTHS = (2.0, 2.5, 2.9, 3.5, 5.0)
CANDIDATE_ALPHAS = (0.1, 0.2, 0.3)
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BandSettings:
    """``alpha`` is the smoothing factor; ``warm_up_alpha`` replaces it while a series has at most ``warm_up_ticks``."""

    alpha: float = 0.1
    width: float = 3.5
    warm_up_alpha: float = 0.5
    warm_up_ticks: int = 20
    variance_floor: float = 0.0001


def memory(alpha: float) -> int:
    """Return the number of ticks after which the weight of earlier state underflows to zero."""
    if not 0 < alpha < 1:
        raise ValueError("a smoothing factor must lie strictly between 0 and 1")
    return math.ceil((math.log(math.ulp(0.0)) - 1) / math.log1p(-alpha))


def get_initial_seeds(entries_df: DataFrame) -> DataFrame:
    """Return each series' initial ``n``, ``mean`` and ``variance`` from its first model entry (``modelled_at``)."""
    return entries_to_seeds(first_entries(entries_df))


def entries_to_seeds(entries_df: DataFrame) -> DataFrame:
    """Convert each model entry to an initial state for its series."""
    std_dev = finite_or_null("std_dev")
    return entries_df.select(
        "sensor_id",
        F.col("written_at").alias("modelled_at"),
        F.coalesce("n", F.lit(DEFAULT_SEED_COUNT)).alias("n"),
        zero_if_null(finite_or_null("mean")).alias("mean"),
        F.when(std_dev != 0, std_dev * std_dev)
        .otherwise(DEFAULT_SEED_VARIANCE)
        .alias("variance"),
    )


def _apply_recurrence(
    blocks_df: DataFrame, recurrence: partial, kept: Sequence[str], added: Sequence[str]
) -> DataFrame:
    """Run a recurrence that appends the ``added`` double columns to the ``kept`` columns, then drop overlap rows."""
    kept = [*kept, "is_context"]
    schema = StructType(
        [
            *blocks_df.select(*kept).schema,
            *(StructField(name, DoubleType()) for name in added),
        ]
    )
    return (
        blocks_df.mapInArrow(partial(recurrence, kept=kept), schema)
        .filter(~F.col("is_context"))
        .drop("is_context")
    )


def compute_moving_band(
    ticks_df: DataFrame,
    seeds_df: DataFrame,
    settings: BandSettings = BandSettings(),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the ticks of the seeded series, with the band state before and after each update.

    Adds ``pre_mean``, ``pre_std`` and ``pre_ok`` for the pre-update band, and ``n``, ``ema_mean``,
    ``ema_variance``, ``lower_band``, ``upper_band`` and ``post_ok`` for the post-update band. A tick is at
    most ``sqrt((1 - alpha) / alpha)`` standard deviations (3 by default) from the post-update mean,
    so with the default width only ``pre_ok`` can be false.
    """
    seed_cols = [
        F.col(name).alias(f"seed_{name}") for name in ("n", "mean", "variance")
    ]
    seeded_df = pin(
        join_lookup(ticks_df, seeds_df.select("sensor_id", *seed_cols), only_known=True)
    )
    prior_count = F.col("seed_n") + F.col("position")
    alpha = F.when(prior_count > settings.warm_up_ticks, settings.alpha).otherwise(
        settings.warm_up_alpha
    )
    blocks_df = split_series(seeded_df, order).in_blocks(
        max(memory(settings.alpha), memory(settings.warm_up_alpha))
    )
    moments_df = _apply_recurrence(
        blocks_df.withColumns({"alpha": alpha, "n": prior_count + 1}).drop(
            "seed_n", "position"
        ),
        partial(recurrences.moving_moments, variance_floor=settings.variance_floor),
        kept=[*ticks_df.columns, "n"],
        added=["pre_mean", "ema_mean", "pre_variance", "ema_variance"],
    )
    price, mean = F.col("price"), F.col("ema_mean")
    pre_std = F.sqrt("pre_variance")
    band_offset = settings.width * F.sqrt("ema_variance")
    band_cols = {
        "pre_std": pre_std,
        "pre_ok": F.abs(price - F.col("pre_mean")) <= settings.width * pre_std,
        "lower_band": mean - band_offset,
        "upper_band": mean + band_offset,
        "post_ok": F.abs(price - mean) <= band_offset,
    }
    return moments_df.withColumns(band_cols).drop("pre_variance")


def get_final_state(band_df: DataFrame) -> DataFrame:
    """Return each series' final state from the output of ``compute_moving_band``, to seed the next batch."""
    return band_df.groupBy("sensor_id").agg(
        F.max("n").alias("n"),
        F.max_by("ema_mean", "n").alias("mean"),
        F.max_by("ema_variance", "n").alias("variance"),
    )


def alerts(band_df: DataFrame) -> DataFrame:
    """Return the ticks outside their pre-update band, with the expected price and z-score."""
    z_score = F.try_divide(F.col("price") - F.col("pre_mean"), "pre_std")
    return band_df.filter(~F.col("pre_ok")).select(
        "seq",
        "sensor_id",
        "ts",
        "price",
        F.col("pre_mean").alias("expected"),
        z_score.alias("z_score"),
    )


def sweep_widths(
    band_df: DataFrame, widths: Sequence[float] = SWEEP_WIDTHS
) -> DataFrame:
    """Count the ticks per series that the pre-update and post-update bands would reject at each width.

    The state does not depend on the width, so one output of ``compute_moving_band`` is reused for all widths.
    """
    price = F.col("price")
    trials = [
        F.struct(
            F.lit(float(width)).alias("width"),
            F.count_if(
                F.abs(price - F.col("pre_mean")) > width * F.col("pre_std")
            ).alias("rejected_pre"),
            F.count_if(
                F.abs(price - F.col("ema_mean")) > width * F.sqrt("ema_variance")
            ).alias("rejected_post"),
        )
        for width in widths
    ]
    counts_df = band_df.groupBy("sensor_id").agg(
        F.count("*").alias("ticks"), F.array(*trials).alias("trials")
    )
    return counts_df.select("sensor_id", "ticks", F.inline("trials"))


def compare_filters(
    ticks_df: DataFrame,
    model_df: DataFrame,
    seeds_df: DataFrame,
    rule: SigmaRule = SigmaRule(),
    settings: BandSettings = BandSettings(),
) -> DataFrame:
    """Count the ticks per series rejected by the fixed baseline only, the moving band only, both or neither."""
    flagged_df = with_baseline(ticks_df, model_df, only_known=True).select(
        "seq",
        "sensor_id",
        "price",
        rule.rejects(F.col("price"), F.col("baseline")).alias("is_outlier"),
    )
    is_baseline_outlier = F.col("is_outlier")
    is_band_outlier = ~F.col("pre_ok")
    return (
        compute_moving_band(flagged_df, seeds_df, settings)
        .groupBy("sensor_id")
        .agg(
            F.count_if(is_baseline_outlier & is_band_outlier).alias("both_reject"),
            F.count_if(is_baseline_outlier & ~is_band_outlier).alias("only_fixed"),
            F.count_if(~is_baseline_outlier & is_band_outlier).alias("only_moving"),
            F.count_if(~is_baseline_outlier & ~is_band_outlier).alias("neither"),
        )
    )


def tune_alpha(
    ticks_df: DataFrame,
    test_start: datetime,
    alphas: Sequence[float] = CANDIDATE_ALPHAS,
) -> DataFrame:
    """Choose each series' smoothing factor by its mean one-step forecast error; ties go to the slowest.

    Ticks received from ``test_from`` on take no part in the choice and measure it afterwards.
    """
    alphas = sorted(alphas)
    error_cols = [f"error_{i}" for i in range(len(alphas))]
    is_test = F.col("is_test")
    in_test_period = F.col("received_at") >= timestamp_literal(test_start)
    flagged_df = pin(
        ticks_df.select("seq", "sensor_id", "price", in_test_period.alias("is_test"))
    )
    blocks_df = split_series(flagged_df, ARRIVAL_ORDER).in_blocks(
        max(map(memory, alphas))
    )
    recurrence = partial(recurrences.forecast_errors, alphas=alphas)
    trials = [
        F.struct(
            F.lit(alpha).alias("alpha"),
            F.count_if(~is_test).alias("train_n"),
            F.avg(F.when(~is_test, F.col(error_col))).alias("train_error"),
            F.count_if(is_test).alias("test_n"),
            F.avg(F.when(is_test, F.col(error_col))).alias("test_error"),
        )
        for alpha, error_col in zip(alphas, error_cols)
    ]

    def is_best(trial: Column) -> Column:
        return trial["train_error"] <= F.array_min("trials.train_error") * (
            1 + TIE_TOLERANCE
        )

    return (
        _apply_recurrence(
            blocks_df,
            recurrence,
            kept=["sensor_id", "is_test", "opens_block"],
            added=error_cols,
        )
        .filter(~F.col("opens_block"))
        .groupBy("sensor_id")
        .agg(F.array(*trials).alias("trials"))
        .select("sensor_id", F.inline(F.slice(F.filter("trials", is_best), 1, 1)))
    )
