"""Train baselines from ticks and evaluate training strategies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import optimizer_barrier
from tickloom.functions.moments import moments
from tickloom.functions.numbers import stable_mean, zero_if_null, sample_variance
from tickloom.functions.times import (
    floor_time,
    timestamp_literal,
    may_be_since,
    utc_date,
)
from tickloom.operators.lookups import join_lookup
from tickloom.operators.sigma import SigmaRule, with_baseline
from tickloom.operators.spans import split_series
from tickloom.operators.ticks import union_history, get_valid_ticks
from tickloom.scratch import materialize

# The training lookback, and the minimum event-time range that the training data must cover.
LOOKBACK = timedelta(minutes=5)
MIN_COVERAGE = timedelta(minutes=5)
REPORTED_LOOKBACK_MINUTES = (5, 15, 60)

ANOMALY_SIGMAS = 3.0
RETRAIN_INTERVAL = timedelta(minutes=5)


def _baseline_aggregates(price: Column | str = "price") -> list[Column]:
    return [
        F.count(price).alias("n"),
        stable_mean(price).alias("mean"),
        sample_variance(price).alias("variance"),
    ]


def _whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def in_training_window(ts: Column, as_of: datetime, lookback: timedelta) -> Column:
    """Return whether a timestamp falls in the training window, which has no upper bound."""
    return ts >= timestamp_literal(as_of - lookback)


def get_recent_ticks(
    landed: DataFrame,
    archived: DataFrame,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the training window's ticks from the landing area and the archive partition for the ``as_of`` date."""
    archived_today = archived.filter(F.col("archive_date") == utc_date(as_of))
    history = union_history(landed, archived_today).filter(
        may_be_since("time_text", as_of - lookback)
    )
    return get_valid_ticks(history).filter(
        in_training_window(F.col("ts"), as_of, lookback)
    )


def train(ticks: DataFrame) -> DataFrame:
    """Compute each series' price count, mean, sample variance, standard deviation and event-time range."""
    return (
        ticks.groupBy("sensor_id")
        .agg(
            *_baseline_aggregates(),
            F.min("ts").alias("trained_from"),
            F.max("ts").alias("trained_to"),
        )
        .withColumn("std_dev", F.sqrt("variance"))
    )


def coverage_seconds(baselines: DataFrame) -> int | None:
    """Return the seconds of event time that a ``train`` result covers across all series, or None if it is empty."""
    return baselines.agg(
        _whole_seconds_between(F.min("trained_from"), F.max("trained_to"))
    ).first()[0]


def filter_by_min_coverage(
    ticks: DataFrame, min_coverage: timedelta = MIN_COVERAGE
) -> DataFrame:
    """Keep ticks once cumulative event-time coverage, in arrival order across all series, reaches ``min_coverage``."""
    spans = split_series(
        ticks.withColumn("all", optimizer_barrier(F.lit(0))),
        ["received_at", "seq"],
        keys=["all"],
    )
    df = spans.carry(spans.rows, F.min("ts"), F.min).withColumnRenamed(
        "carried", "earliest"
    )
    df = spans.carry(df, F.max("ts"), F.max).withColumnRenamed("carried", "latest")
    earliest = F.least("earliest", F.min("ts").over(spans.window))
    latest = F.greatest("latest", F.max("ts").over(spans.window))
    with_coverage = df.withColumn("seconds", _whole_seconds_between(earliest, latest))
    return with_coverage.filter(
        F.col("seconds") >= min_coverage.total_seconds()
    ).select(*ticks.columns)


def build_coverage_report(
    landed: DataFrame,
    archived: DataFrame,
    as_of: datetime,
    lookback_minutes: Sequence[int] = REPORTED_LOOKBACK_MINUTES,
    min_coverage: timedelta = MIN_COVERAGE,
) -> DataFrame:
    """Report whether each series has enough training coverage per lookback. Rows with a null id cover all series."""
    lookbacks = F.explode(F.array(*map(F.lit, lookback_minutes))).alias(
        "lookback_minutes"
    )
    per_series = (
        get_recent_ticks(
            landed, archived, as_of, timedelta(minutes=max(lookback_minutes))
        )
        .select("sensor_id", "ts", lookbacks)
        .filter(
            F.col("ts")
            >= timestamp_literal(as_of)
            - F.make_dt_interval(mins=F.col("lookback_minutes"))
        )
        .groupBy("lookback_minutes", "sensor_id")
        .agg(
            F.count("*").alias("ticks"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    all_lookbacks = landed.sparkSession.range(1, numPartitions=1).select(lookbacks)
    overall = (
        per_series.unionByName(all_lookbacks, allowMissingColumns=True)
        .groupBy("lookback_minutes")
        .agg(
            zero_if_null(F.sum("ticks")).alias("ticks"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    return (
        per_series.unionByName(overall, allowMissingColumns=True)
        .withColumn("coverage_seconds", _whole_seconds_between("first_ts", "last_ts"))
        .withColumn(
            "enough",
            F.coalesce(
                F.col("coverage_seconds") >= min_coverage.total_seconds(), F.lit(False)
            ),
        )
    )


def with_anomaly_counts(
    model: DataFrame, ticks: DataFrame, sigmas: float = ANOMALY_SIGMAS
) -> DataFrame:
    """Add ``anomalies``, each series' count of ``ticks`` more than ``sigmas`` standard deviations from its mean."""
    is_anomaly = SigmaRule(sigmas, min_ticks=0).rejects(
        F.col("price"), F.col("baseline")
    )
    counts = (
        with_baseline(ticks, model)
        .groupBy("sensor_id")
        .agg(F.count_if(is_anomaly).alias("anomalies"))
    )
    return model.join(counts, "sensor_id", "left").fillna({"anomalies": 0})


def clip_and_train(ticks: DataFrame, rule: SigmaRule = SigmaRule()) -> DataFrame:
    """Train robust baselines with iterative sigma clipping: fit, remove outliers, and repeat until none remain.

    ``rounds`` counts the iterations that removed outliers. A series converges once its minimum and maximum
    prices both pass. Its remaining prices always lie within those bounds, so the state between iterations is one
    row per series. Each iteration is a join and an aggregation, so no series has to fit in a single partition.
    """
    price, baseline = F.col("price"), moments()
    has_outliers = F.coalesce(
        rule.rejects(F.col("lowest"), baseline)
        | rule.rejects(F.col("highest"), baseline),
        F.lit(False),
    )
    # Outliers are set to null rather than dropped so that they can still be counted.
    prices = all_prices = materialize(ticks.select("sensor_id", "price"))
    converged = []
    for iteration in count():
        baselines = materialize(
            prices.groupBy("sensor_id").agg(
                *_baseline_aggregates(),
                F.count_if(price.isNull()).alias("removed"),
                F.min(price).alias("lowest"),
                F.max(price).alias("highest"),
            )
        )
        converged.append(
            baselines.filter(~has_outliers).withColumn("rounds", F.lit(iteration))
        )
        unconverged = baselines.filter(has_outliers)
        if unconverged.isEmpty():
            break
        inlier_price = F.when(
            price.between(F.col("lowest"), F.col("highest"))
            & ~rule.rejects(price, baseline),
            price,
        )
        prices = join_lookup(all_prices, unconverged, only_known=True).select(
            "sensor_id", inlier_price.alias("price")
        )
    return reduce(DataFrame.unionByName, converged).select(
        "sensor_id",
        "rounds",
        "removed",
        "n",
        "mean",
        F.sqrt("variance").alias("std_dev"),
    )


def backtest_retraining(
    ticks: DataFrame,
    interval: timedelta = RETRAIN_INTERVAL,
    rule: SigmaRule = SigmaRule(ANOMALY_SIGMAS),
) -> DataFrame:
    """Count each period's anomalies against the series' latest usable baseline from an earlier period.

    The baseline lookup runs over one row per period, so its size depends on the time range, not the tick volume.
    """
    keys = ["sensor_id", "window_start"]
    bucketed = ticks.select(
        "sensor_id", floor_time("ts", interval).alias("window_start"), "price"
    )
    prior_periods = (
        Window.partitionBy("sensor_id")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate = F.when(
        rule.applies(moments()), F.struct("window_start", "n", "mean", "variance")
    )
    models = (
        bucketed.groupBy(*keys)
        .agg(*_baseline_aggregates())
        .select(
            *keys,
            F.last(candidate, ignorenulls=True).over(prior_periods).alias("model"),
        )
    )
    return (
        join_lookup(bucketed, models, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("ticks"),
            F.max("model.window_start").alias("trained_on"),
            F.max("model.mean").alias("mean"),
            F.sqrt(F.max("model.variance")).alias("std_dev"),
            F.sum(rule.rejects(F.col("price"), F.col("model")).cast("int")).alias(
                "anomalies"
            ),
        )
    )
