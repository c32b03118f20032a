"""Open-high-low-close (OHLC) candles.

A candle stores its first and last tick as structs and its prices as moments. Two candles for the same period
therefore merge exactly, in any order, which supports both rollups and late-arriving ticks in a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.moments import moments, aggregate_moments, merge_moments
from tickloom.operators.summaries import SUMMARY_KEY, with_daily_change

RESOLUTIONS = ("minute", "hour", "day")


def _candle_aggregates(
    first: Column | str, last: Column | str, low: str, high: str
) -> list[Column]:
    return [
        F.min(first).alias("first_tick"),
        F.max(last).alias("last_tick"),
        F.min(low).alias("min_price"),
        F.max(high).alias("max_price"),
    ]


def _tick_candle_aggregates() -> list[Column]:
    tick = F.struct("ts", "seq", "price")
    return _candle_aggregates(tick, tick, "price", "price")


def price_candles(
    ticks: DataFrame, resolutions: Sequence[str] = RESOLUTIONS
) -> DataFrame:
    """Build candles per series at each calendar resolution, ordered finest first. Only the finest reads the ticks."""
    finest, *coarser = resolutions
    levels = [
        ticks.groupBy(
            "sensor_id", F.date_trunc(finest, "ts").alias("bucket_start")
        ).agg(
            *_tick_candle_aggregates(),
            F.sum("price").alias("total"),
            F.count("*").alias("tick_count"),
        )
    ]
    for unit in coarser:
        levels.append(
            levels[-1]
            .groupBy(
                "sensor_id", F.date_trunc(unit, "bucket_start").alias("bucket_start")
            )
            .agg(
                *_candle_aggregates(
                    "first_tick", "last_tick", "min_price", "max_price"
                ),
                F.sum("total").alias("total"),
                F.sum("tick_count").alias("tick_count"),
            )
        )
    labelled = (
        level.withColumn("resolution", F.lit(unit))
        for unit, level in zip(resolutions, levels)
    )
    return reduce(DataFrame.unionByName, labelled).select(
        "resolution",
        "sensor_id",
        "bucket_start",
        F.col("first_tick.price").alias("open_price"),
        F.col("last_tick.price").alias("close_price"),
        "min_price",
        "max_price",
        (F.col("total") / F.col("tick_count")).alias("mean_price"),
        "tick_count",
    )


def build_daily_candles(ticks: DataFrame) -> DataFrame:
    """Build one mergeable candle per series and UTC event date."""
    ticks_by_day = ticks.groupBy("sensor_id", F.to_date("ts").alias("summary_date"))
    return ticks_by_day.agg(
        *_tick_candle_aggregates(), aggregate_moments("price").alias("prices")
    )


def update_daily_candles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return updated rows for the days in ``incoming``, merged with their ``existing`` candles.

    ``incoming`` comes from ``build_daily_candles``; ``existing`` holds earlier results of this function.
    """
    existing_moments = moments("tick_count", "mean_price", "price_variance").alias(
        "prices"
    )
    existing_candle = F.struct(
        "first_tick", "last_tick", "min_price", "max_price", existing_moments
    )
    merged = incoming.join(
        existing.select(*SUMMARY_KEY, existing_candle.alias("old")), SUMMARY_KEY, "left"
    ).select(
        *SUMMARY_KEY,
        F.least("first_tick", "old.first_tick").alias("first_tick"),
        F.greatest("last_tick", "old.last_tick").alias("last_tick"),
        F.least("min_price", "old.min_price").alias("min_price"),
        F.greatest("max_price", "old.max_price").alias("max_price"),
        merge_moments("old.prices", "prices").alias("prices"),
    )
    n = F.col("prices.n")
    variance = F.col("prices.variance")
    metrics = {
        "open_price": F.col("first_tick.price"),
        "close_price": F.col("last_tick.price"),
        "mean_price": F.col("prices.mean"),
        "price_variance": variance,
        "volatility": F.when(n > 1, F.sqrt(variance * n / (n - 1))),
        "tick_count": n,
    }
    return with_daily_change(merged.withColumns(metrics).drop("prices"))
