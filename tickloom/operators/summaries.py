"""Daily summaries: computing them from ticks, merging runs, and rolling days up to weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.numbers import (
    finite_or_null,
    is_finite,
    zero_if_null,
    percent_change,
    sample_variance,
    weighted_mean,
)
from tickloom.functions.times import parse_time
from tickloom.operators.indicators import (
    STANDARD_INDICATORS,
    Indicator,
    with_indicators,
)
from tickloom.operators.lookups import join_lookup
from tickloom.operators.spans import EVENT_ORDER

SUMMARY_KEY = ["sensor_id", "summary_date"]
SUMMARY_COLUMNS = schemas.column_names(schemas.DAILY_SUMMARY)
METRIC_COLUMNS = [
    name for name in SUMMARY_COLUMNS if name not in (*SUMMARY_KEY, "tick_count")
]
NEUTRAL_RSI = 50.0


def has_series_id() -> Column:
    """Return whether a row has a non-empty series id."""
    return F.col("sensor_id") != ""


def with_daily_change(summaries: DataFrame) -> DataFrame:
    """Add the absolute and percent change from open to close. The percent is 0 unless the open is positive."""
    return summaries.withColumns(
        {
            "daily_change": F.col("close_price") - F.col("open_price"),
            "daily_change_pct": zero_if_null(
                percent_change("close_price", "open_price")
            ),
        }
    )


def _price_aggregates(sort_key: Column | str) -> list[Column]:
    return [
        F.min_by("price", sort_key).alias("open_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    ]


def summarise_days(
    ticks: DataFrame,
    order: Sequence[str] = EVENT_ORDER,
    indicators: Sequence[Indicator] = STANDARD_INDICATORS,
) -> DataFrame:
    """Aggregate price statistics and indicator means per series and UTC event date.

    Indicator windows reset every day. ``volatility`` is the sample standard deviation of the prices.
    """
    dated = ticks.withColumn("summary_date", F.to_date("ts")).select(
        *dict.fromkeys([*SUMMARY_KEY, *order, "price"])
    )
    tick_count = F.count("*")
    # Selecting open and close by a single numeric key instead of the sort columns lets Spark use hash aggregation.
    summaries = (
        with_indicators(
            dated, indicators, order=order, keys=SUMMARY_KEY, with_place=True
        )
        .groupBy(*SUMMARY_KEY)
        .agg(
            *_price_aggregates("place"),
            F.when(tick_count > 1, F.sqrt(sample_variance("price"))).alias(
                "volatility"
            ),
            tick_count.alias("tick_count"),
            F.avg("rsi").alias("avg_rsi"),
            F.avg("upper_band").alias("bollinger_upper"),
            F.avg("lower_band").alias("bollinger_lower"),
            F.avg("momentum").alias("avg_momentum"),
        )
    )
    return with_daily_change(summaries)


def nullify_non_finite_metrics(stored: DataFrame) -> DataFrame:
    """Drop rows without a series id and replace NaN and infinite metrics with null."""
    return stored.filter(has_series_id()).withColumns(
        {name: finite_or_null(name) for name in METRIC_COLUMNS}
    )


def repair_summaries(stored: DataFrame) -> DataFrame:
    """Clean stored summaries for merging: a null or negative count becomes 0 and a missing RSI becomes neutral."""
    return nullify_non_finite_metrics(stored).withColumns(
        {
            "tick_count": F.greatest("tick_count", F.lit(0)),
            "avg_rsi": F.coalesce("avg_rsi", F.lit(NEUTRAL_RSI)),
        }
    )


def _merge_prices(old: Column, new: Column) -> dict[str, Column]:
    """Return expressions that merge a day's price aggregates, assuming the ``new`` ticks follow the ``old``."""
    return {
        "open_price": F.coalesce(old["open_price"], new["open_price"]),
        "close_price": new["close_price"],
        "min_price": F.least(old["min_price"], new["min_price"]),
        "max_price": F.greatest(old["max_price"], new["max_price"]),
        "mean_price": weighted_mean(
            old["mean_price"], old["tick_count"], new["mean_price"], new["tick_count"]
        ),
        "tick_count": old["tick_count"] + new["tick_count"],
    }


def _merge_or_coalesce(old: Column, new: Column, merged: Column) -> Column:
    return (
        F.when(old.isNull(), new).when(new.isNull(), old).otherwise(merged).alias("day")
    )


def merge_summaries(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge one run's summaries into the stored ones. Both inputs must also have ``runs`` and ``processed_at``.

    Keeps the stored open, takes the close and Bollinger bands from ``updates``, and weights the means by tick
    count. Volatility is weighted the same way, so it is an approximation that depends on batch boundaries;
    recompute it from the archive for the exact value.
    """
    value_columns = [*METRIC_COLUMNS, "tick_count", "runs", "processed_at"]
    joined = (
        repair_summaries(stored)
        .select(*SUMMARY_KEY, F.struct(*value_columns).alias("old"))
        .join(
            updates.select(*SUMMARY_KEY, F.struct(*value_columns).alias("new")),
            SUMMARY_KEY,
            "full",
        )
    )
    old, new = F.col("old"), F.col("new")
    merge_exprs = _merge_prices(old, new)
    open_price = merge_exprs["open_price"]
    close_price = merge_exprs["close_price"]
    merge_exprs["daily_change"] = close_price - open_price
    merge_exprs["daily_change_pct"] = F.coalesce(
        percent_change(close_price, open_price), new["daily_change_pct"]
    )
    merge_exprs["runs"] = old["runs"] + new["runs"]
    for name in ("volatility", "avg_rsi", "avg_momentum"):
        merge_exprs[name] = weighted_mean(
            old[name], old["tick_count"], new[name], new["tick_count"]
        )
    merged = F.struct(
        *(merge_exprs.get(name, new[name]).alias(name) for name in value_columns)
    )
    return joined.select(*SUMMARY_KEY, _merge_or_coalesce(old, new, merged)).select(
        *SUMMARY_KEY, "day.*"
    )


def merge_served_ticks(stored: DataFrame, served: DataFrame) -> DataFrame:
    """Return up-to-date daily price aggregates by merging stored summaries with newer served ticks.

    Includes ticks later than the summary's ``processed_at`` (none if it cannot be parsed) and all ticks of days
    without a summary. ``live_ticks`` counts the included ticks.
    """
    summaries = repair_summaries(stored)
    cutoff = parse_time(F.regexp_extract("processed_at", r"(?s)^(.*)Z\z", 1))
    cutoffs = summaries.select(
        *SUMMARY_KEY, cutoff.alias("cutoff"), F.lit(True).alias("is_stored")
    )
    ticks = served.filter(has_series_id() & is_finite("price")).select(
        "sensor_id",
        F.to_date("ts").alias("summary_date"),
        "ts",
        F.col("price").cast("double"),
    )
    new_ticks = join_lookup(ticks, cutoffs, SUMMARY_KEY).filter(
        F.isnull("is_stored") | (F.col("ts") > F.col("cutoff"))
    )
    metrics = F.struct(*_price_aggregates("ts"), F.count("*").alias("tick_count"))
    updates = new_ticks.groupBy(*SUMMARY_KEY).agg(metrics.alias("new"))

    old, new = F.col("old"), F.col("new")
    merge_exprs = _merge_prices(old, new)
    merged = _merge_or_coalesce(
        old, new, F.struct(*(expr.alias(name) for name, expr in merge_exprs.items()))
    )
    joined = summaries.select(*SUMMARY_KEY, F.struct(*merge_exprs).alias("old")).join(
        updates, SUMMARY_KEY, "full"
    )
    return joined.select("*", merged).select(
        *SUMMARY_KEY, "day.*", zero_if_null(new["tick_count"]).alias("live_ticks")
    )


def roll_up_weeks(stored: DataFrame) -> DataFrame:
    """Aggregate daily summaries per series and week (starting Monday), with volatility over all the week's ticks.

    It combines daily counts, means and standard deviations, and is null if a multi-tick day has no volatility.
    """
    n = F.col("tick_count")
    mean = F.col("mean_price")
    day = F.col("summary_date")
    week_window = Window.partitionBy("sensor_id", "week_start")
    daily_sum_squares = F.when(n == 1, 0.0).otherwise(
        (n - 1) * F.col("volatility") ** 2
    )
    has_volatility = (F.count("squares") == F.count("*")) & (F.sum(n) > 1)
    return (
        nullify_non_finite_metrics(stored.filter((n > 0) & is_finite(mean)))
        .withColumn("week_start", F.trunc(day, "week"))
        .withColumn(
            "week_mean", F.sum(n * mean).over(week_window) / F.sum(n).over(week_window)
        )
        .withColumn("squares", daily_sum_squares + n * (mean - F.col("week_mean")) ** 2)
        .groupBy("sensor_id", "week_start")
        .agg(
            F.count("*").alias("day_count"),
            F.sum(n).alias("tick_count"),
            F.min_by("open_price", F.when(F.col("open_price").isNotNull(), day)).alias(
                "open_price"
            ),
            F.max_by(
                "close_price", F.when(F.col("close_price").isNotNull(), day)
            ).alias("close_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.max("week_mean").alias("mean_price"),
            F.when(has_volatility, F.sqrt(F.sum("squares") / (F.sum(n) - 1))).alias(
                "volatility"
            ),
        )
    )
