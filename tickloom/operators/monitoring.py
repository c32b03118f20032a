"""Monitoring reports on tick volume, latency and price consistency across feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import zero_if_null, percent_change
from tickloom.functions.times import elapsed_millis, micros_between
from tickloom.operators.feeds import FEEDS
from tickloom.operators.spans import ARRIVAL_ORDER, EVENT_ORDER, split_series
from tickloom.operators.ticks import (
    is_calibration,
    has_id_and_time,
    is_valid_tick,
    with_event_time,
)
from tickloom.scratch import pin

# Approximate quantiles have a rank error of at most 0.1%; distinct counts have a relative error of about 0.8%.
QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14


def profile_files(landed_df: DataFrame) -> DataFrame:
    """Return row counts by category, the distinct series count and the event time range of each landing file."""
    return (
        with_event_time(landed_df)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_calibration()).alias("calibration_rows"),
            F.count_if(~is_calibration()).alias("normal_rows"),
            F.count_if(is_valid_tick()).alias("usable_rows"),
            F.count_distinct("sensor_id").alias("series"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def late_arrivals(landed_df: DataFrame) -> DataFrame:
    """Count out-of-order (within a series), earlier-day and future-dated ticks per feed and landing hour."""
    spans = split_series(
        with_event_time(landed_df).filter(has_id_and_time()), ARRIVAL_ORDER
    )
    ts, landed_at = F.col("ts"), F.col("landed_at")
    running_max_ts = F.max(ts).over(
        spans.window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.carry(spans.rows, F.max(ts), F.max)
        .withColumn("newest_so_far", F.greatest(running_max_ts, "carried"))
        .groupBy("feed", F.date_trunc("hour", landed_at).alias("hour_start"))
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(F.col("newest_so_far") > ts).alias("out_of_order"),
            F.count_if(F.to_date(ts) < F.to_date(landed_at)).alias("earlier_day"),
            F.count_if(ts > landed_at).alias("ahead"),
            (F.max(micros_between(ts, landed_at)) / 1e6).alias("max_delay_seconds"),
        )
    )


def feed_divergence(ticks_df: DataFrame) -> DataFrame:
    """Return each feed's last price and the spread, for each series and minute priced by at least two feeds."""
    price_cols = [f"{feed}_price" for feed in FEEDS]
    last_prices = [
        F.max_by("price", F.when(F.col("feed") == feed, F.struct(*EVENT_ORDER))).alias(
            name
        )
        for feed, name in zip(FEEDS, price_cols)
    ]
    min_price = F.least(*price_cols)
    max_price = F.greatest(*price_cols)
    return (
        ticks_df.filter(F.col("feed").isin(*FEEDS))
        .groupBy("sensor_id", F.date_trunc("minute", "ts").alias("minute_start"))
        .agg(*last_prices)
        .dropna(thresh=2, subset=price_cols)
        .withColumns(
            {
                "spread": max_price - min_price,
                "spread_pct": percent_change(max_price, min_price),
            }
        )
    )


def _approx_quantiles(
    col_name: str, probabilities: Mapping[str, float]
) -> list[Column]:
    quantiles = F.percentile_approx(
        col_name, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[i].alias(name) for i, name in enumerate(probabilities)]


def compute_latency_percentiles(ticks_df: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 and the exact maximum of event-to-broker latency per feed and hour."""
    return (
        ticks_df.withColumn("delay", elapsed_millis("ts", "received_at"))
        .groupBy("feed", F.date_trunc("hour", "received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("ticks"),
            *_approx_quantiles(
                "delay", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
            F.max("delay").alias("max_ms"),
        )
    )


def compute_daily_price_quantiles(ticks_df: DataFrame) -> DataFrame:
    """Compute the approximate p05, p50 and p95 and the exact minimum and maximum price per series and day."""
    return ticks_df.groupBy("sensor_id", F.to_date("ts").alias("event_date")).agg(
        F.count("*").alias("ticks"),
        F.min("price").alias("min_price"),
        *_approx_quantiles("price", {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
        F.max("price").alias("max_price"),
    )


def estimate_active_series(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct series per ``hour``, per ``day`` and over ``all`` time.

    Hourly HyperLogLog sketches are rolled up into the longer periods, so the input is read once and no ID is shuffled.
    """
    hourly_df = pin(
        with_event_time(df)
        .filter(has_id_and_time())
        .groupBy(
            F.lit("hour").alias("scope"),
            F.date_trunc("hour", "ts").alias("period_start"),
        )
        .agg(
            F.count("*").alias("ticks"),
            # Hash the IDs first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("sensor_id"), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    rollup_exprs = [
        zero_if_null(F.sum("ticks")).alias("ticks"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    grouped_by_day = hourly_df.groupBy(
        F.lit("day").alias("scope"),
        F.date_trunc("day", "period_start").alias("period_start"),
    )
    overall_df = hourly_df.agg(F.lit("all").alias("scope"), *rollup_exprs)
    # An unmerged sketch's estimate depends on input order, so union it with itself to make it deterministic.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return (
        hourly_df.unionByName(grouped_by_day.agg(*rollup_exprs))
        .unionByName(overall_df, allowMissingColumns=True)
        .select(
            "scope",
            "period_start",
            "ticks",
            zero_if_null(estimate).alias("series_estimate"),
        )
    )
