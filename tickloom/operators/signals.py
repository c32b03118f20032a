"""Dashboard queries over the daily summary table, and backtesting of the signal labels."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.numbers import finite_or_null, is_finite, zero_if_null
from tickloom.functions.times import MICROSECOND
from tickloom.operators.indicators import (
    Momentum,
    Rsi,
    get_required_lookback,
    rsi_signal,
)
from tickloom.operators.lookups import with_display_name
from tickloom.operators.spans import EVENT_ORDER, apply_bounded_window, split_series
from tickloom.operators.summaries import has_series_id
from tickloom.scratch import materialize

MOVERS_PER_DAY = 10
OUTCOME_HORIZON = timedelta(minutes=5)


def get_summaries_for_day(
    roster: DataFrame, summaries: DataFrame, day: date
) -> DataFrame:
    """Return each roster series' stored summary for ``day``, with ``status`` set to ``ready``.

    Series without a summary get null metrics and the status ``pending``.
    """
    day_summaries = summaries.filter(F.col("summary_date") == day)
    return (
        roster.select("sensor_id")
        .join(day_summaries, "sensor_id", "left")
        .withColumn(
            "status",
            F.when(F.col("summary_date").isNull(), "pending").otherwise("ready"),
        )
        .withColumn("summary_date", F.lit(day))
        .select(*schemas.column_names(schemas.STORED_SUMMARIES), "status")
    )


def _sign_label(value: Column) -> Column:
    return F.when(value >= 0, "positive").when(value < 0, "negative")


def with_labels(summaries: DataFrame) -> DataFrame:
    """Add the labels used to colour-code daily change, RSI and momentum."""
    momentum = zero_if_null(finite_or_null("avg_momentum"))
    return summaries.withColumns(
        {
            "change_label": _sign_label(finite_or_null("daily_change")),
            "rsi_label": F.coalesce(
                rsi_signal(finite_or_null("avg_rsi")), F.lit("neutral")
            ),
            "momentum_pct": momentum,
            "momentum_label": _sign_label(momentum),
        }
    )


def top_movers(
    summaries: DataFrame, roster: DataFrame, top_n: int = MOVERS_PER_DAY
) -> DataFrame:
    """Return each day's top gainers and losers by percent change. Spark applies the rank limit before the shuffle."""
    change = F.col("daily_change_pct")
    rank_window = Window.partitionBy("summary_date", "direction").orderBy(
        F.desc("size"), "sensor_id"
    )
    movers = (
        summaries.filter(has_series_id() & is_finite(change) & (change != 0))
        .withColumns(
            {
                "direction": F.when(change > 0, "gain").otherwise("loss"),
                "size": F.abs(change),
            }
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return with_display_name(movers, roster).select(
        "summary_date",
        "direction",
        "place",
        "sensor_id",
        "display_name",
        "daily_change_pct",
    )


def _label_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``rsi`` and ``momentum`` labels to the ticks. Both are null until the RSI window frame is full."""
    rsi, momentum = Rsi(), Momentum()

    def add_labels(df: DataFrame, window: WindowSpec) -> DataFrame:
        has_full_frame = F.lag("price", rsi.ticks - 1).over(window).isNotNull()
        labels = {
            "rsi": F.when(
                has_full_frame,
                F.coalesce(rsi_signal(F.round("rsi", 6)), F.lit("neutral")),
            ),
            "momentum": F.when(has_full_frame, _sign_label(F.col("momentum"))),
        }
        return rsi.add_to(momentum.add_to(df, window), window).withColumns(labels)

    labelled = apply_bounded_window(
        ticks,
        add_labels,
        rows=get_required_lookback([rsi, momentum]),
        order=EVENT_ORDER,
    )
    return labelled.select("sensor_id", *EVENT_ORDER, "price", "rsi", "momentum")


def _with_outcomes(ticks: DataFrame, horizon: timedelta) -> DataFrame:
    """Add ``outcome``, the price of the series' first tick at least ``horizon`` later, and drop ticks without one.

    This is a forward as-of join. Each tick also emits a probe row (``is_question``) at ``ts + horizon``. With ticks
    and probes in reverse time order, each probe matches the last tick seen, so only one value per span has to be
    carried across span boundaries.
    """
    with_probes = ticks.withColumn("is_question", F.explode(F.lit([False, True])))
    event_micros = F.unix_micros("ts") + F.when(
        F.col("is_question"), horizon // MICROSECOND
    ).otherwise(0)
    events = with_probes.withColumns(
        {"time_back": -event_micros, "seq_back": F.bitwise_not("seq")}
    )
    spans = split_series(events, ["time_back", "is_question", "seq_back"])
    last_seen_tick = F.max(
        F.when(~F.col("is_question"), F.struct("time_back", "seq_back", "price"))
    )
    running_window = spans.window.rowsBetween(Window.unboundedPreceding, 0)
    outcome = F.coalesce(last_seen_tick.over(running_window), "carried")["price"]
    matched = spans.carry(spans.rows, last_seen_tick, F.max).withColumn(
        "outcome", outcome
    )
    return matched.filter("is_question AND outcome IS NOT NULL").select(
        *ticks.columns, "outcome"
    )


def backtest_signals(
    ticks: DataFrame, horizon: timedelta = OUTCOME_HORIZON
) -> DataFrame:
    """Count how often the price ``rose`` and ``fell`` after a signal, per series, indicator and label.

    Each signal's price is compared with the first tick at least ``horizon`` later. ``hit_pct`` is the percentage
    of ``signals`` where the price moved in the predicted direction, and is null for neutral labels.
    """
    price = F.col("price")
    outcome = F.col("outcome")
    label = F.col("label")
    hits = F.when(label == "positive", F.col("rose")).when(
        label == "negative", F.col("fell")
    )
    return (
        _with_outcomes(materialize(_label_ticks(ticks)), horizon)
        .unpivot(
            ["sensor_id", "price", "outcome"], ["rsi", "momentum"], "indicator", "label"
        )
        .filter(label.isNotNull())
        .groupBy("sensor_id", "indicator", "label")
        .agg(
            F.count("*").alias("signals"),
            F.count_if(outcome > price).alias("rose"),
            F.count_if(outcome < price).alias("fell"),
        )
        .withColumn("hit_pct", 100 * hits / F.col("signals"))
    )
