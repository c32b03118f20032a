"""Per-tick technical indicators (RSI, Bollinger bands and momentum) and the events they signal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import zero_if_null, percent_change
from tickloom.operators.frames import (
    RollingAggregate,
    with_rolling_aggregates,
    with_rolling_aggregates_arrow,
)
from tickloom.operators.spans import (
    EVENT_ORDER,
    SERIES_KEY,
    apply_bounded_window,
    monotonic_position,
    split_series,
)
from tickloom.scratch import pin

# The fallback gain/loss ratio for a window frame with no losses, and the thresholds beyond which
# the relative strength index (RSI) produces a signal.
ZERO_LOSS_RELATIVE_STRENGTH = 100.0
RSI_OVERBOUGHT = 70
RSI_OVERSOLD = 30


class Indicator:
    """Base class that adds ``columns`` in three steps, so that multiple indicators can share one pass per step."""

    columns: tuple[str, ...]
    lookback: int

    def with_lags(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the columns derived from lagged values."""
        return df

    def frames(self) -> dict[str, RollingAggregate]:
        """Return the rolling aggregates to compute, keyed by output column name."""
        return {}

    def results(self) -> dict[str, Column]:
        """Return the column expressions derived from the lags and rolling aggregates."""
        return {}

    def add_to(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        return _apply_indicators(df, window, [self])


@dataclass(frozen=True)
class Rsi(Indicator):
    """Adds ``price_change``, ``gain``, ``loss`` and ``rsi``, using simple moving averages over ``ticks`` ticks."""

    ticks: int = 15
    columns = ("price_change", "gain", "loss", "rsi")

    @property
    def lookback(self) -> int:
        return self.ticks

    def with_lags(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        change = F.col("price_change")
        return df.withColumn(
            "price_change", F.col("price") - F.lag("price").over(window)
        ).withColumns(
            {
                "gain": F.greatest(F.lit(0.0), change),
                "loss": F.greatest(F.lit(0.0), -change),
            }
        )

    def frames(self) -> dict[str, RollingAggregate]:
        return {
            f"{name}_in_frame": RollingAggregate("sum", name, self.ticks)
            for name in ("gain", "loss")
        }

    def results(self) -> dict[str, Column]:
        relative_strength = F.try_divide("gain_in_frame", "loss_in_frame")
        return {
            "rsi": 100
            - 100
            / (1 + F.coalesce(relative_strength, F.lit(ZERO_LOSS_RELATIVE_STRENGTH)))
        }


@dataclass(frozen=True)
class Bollinger(Indicator):
    """Adds ``sma``, ``std_dev``, ``upper_band`` and ``lower_band`` over the latest ``ticks`` prices."""

    ticks: int = 21
    width: float = 2.0
    columns = ("sma", "std_dev", "upper_band", "lower_band")

    @property
    def lookback(self) -> int:
        return self.ticks - 1

    def frames(self) -> dict[str, RollingAggregate]:
        return {
            "sma": RollingAggregate("avg", "price", self.ticks),
            "std_dev": RollingAggregate("stddev_samp", "price", self.ticks),
        }

    def results(self) -> dict[str, Column]:
        band_offset = self.width * F.col("std_dev")
        return {
            "upper_band": F.col("sma") + band_offset,
            "lower_band": F.col("sma") - band_offset,
        }


@dataclass(frozen=True)
class Momentum(Indicator):
    """Adds ``base_price``, the price ``ticks`` ticks ago, and ``momentum``, the percent change (0 if undefined)."""

    ticks: int = 10
    columns = ("base_price", "momentum")

    @property
    def lookback(self) -> int:
        return self.ticks

    def with_lags(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("base_price", F.lag("price", self.ticks).over(window))

    def results(self) -> dict[str, Column]:
        return {"momentum": zero_if_null(percent_change("price", "base_price"))}


STANDARD_INDICATORS = (Momentum(), Bollinger(), Rsi())


def get_required_lookback(indicators: Sequence[Indicator]) -> int:
    """Return the number of preceding ticks needed to compute all the indicators."""
    return max(indicator.lookback for indicator in indicators)


def _apply_indicators(
    df: DataFrame,
    window: WindowSpec,
    indicators: Sequence[Indicator],
    in_bulk: bool = False,
) -> DataFrame:
    lagged_df = (
        df.withColumn("row_in_window", F.row_number().over(window)) if in_bulk else df
    )
    aggs = {}
    result_exprs = {}
    output_cols = list(df.columns)
    for indicator in indicators:
        lagged_df = indicator.with_lags(lagged_df, window)
        aggs |= indicator.frames()
        result_exprs |= indicator.results()
        output_cols += indicator.columns
    rolling_df = (
        with_rolling_aggregates_arrow(lagged_df, aggs)
        if in_bulk
        else with_rolling_aggregates(lagged_df, window, aggs)
    )
    return rolling_df.withColumns(result_exprs).select(*dict.fromkeys(output_cols))


def with_indicators(
    ticks_df: DataFrame,
    indicators: Sequence[Indicator] = STANDARD_INDICATORS,
    *,
    order: Sequence[str] = EVENT_ORDER,
    keys: Sequence[str] = SERIES_KEY,
    with_place: bool = False,
) -> DataFrame:
    """Add the indicator columns in one shuffle. Windows are partitioned by ``keys``, and frames may be partial.

    ``with_place`` also adds ``place``, a position that increases monotonically with ``order`` within each key.
    """

    def add_indicators(
        df: DataFrame, window: WindowSpec, in_bulk: bool = False
    ) -> DataFrame:
        input_df = (
            df.withColumn("place", monotonic_position(window)) if with_place else df
        )
        return _apply_indicators(input_df, window, indicators, in_bulk)

    add_indicators_arrow = partial(add_indicators, in_bulk=True)
    return apply_bounded_window(
        ticks_df,
        add_indicators,
        rows=get_required_lookback(indicators),
        order=order,
        keys=keys,
        in_bulk=add_indicators_arrow,
    )


def band_breakouts(ticks_df: DataFrame, bands: Bollinger = Bollinger()) -> DataFrame:
    """Return ticks that break out of their Bollinger bands, excluding those that stay outside on the same side."""
    price = F.col("price")
    side = F.when(price > F.col("upper_band"), "above").when(
        price < F.col("lower_band"), "below"
    )

    def with_band_sides(df: DataFrame, window: WindowSpec) -> DataFrame:
        labeled_df = bands.add_to(df, window).withColumn(
            "side", F.when(F.col("std_dev") > 0, side)
        )
        return labeled_df.withColumn("previous_side", F.lag("side").over(window))

    return (
        apply_bounded_window(
            ticks_df, with_band_sides, rows=bands.lookback + 1, order=EVENT_ORDER
        )
        .filter(
            F.col("side").isNotNull()
            & ~F.col("side").eqNullSafe(F.col("previous_side"))
        )
        .select("seq", "sensor_id", "ts", "price", "side", "upper_band", "lower_band")
    )


def rsi_signal(rsi: Column) -> Column:
    """Return ``positive`` above the overbought threshold, ``negative`` below the oversold threshold, else null."""
    return F.when(rsi > RSI_OVERBOUGHT, "positive").when(rsi < RSI_OVERSOLD, "negative")


def find_rsi_episodes(ticks_df: DataFrame, rsi: Rsi = Rsi()) -> DataFrame:
    """Return one row per run of consecutive ticks with the same RSI signal. Partial frames produce no signal.

    Runs are first aggregated within each span. A segment whose run began in an earlier span then inherits the
    latest start before its own span, so an episode of any length is merged from one row per span.
    """
    spans = split_series(ticks_df, EVENT_ORDER, overlap=rsi.lookback + 1)
    window = spans.window
    label = F.col("label")
    tick = F.struct("ts", "seq", "price")
    has_full_frame = F.lag("price", rsi.ticks - 1).over(window).isNotNull()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    segments_df = (
        rsi.add_to(spans.rows, window)
        .withColumn("label", F.when(has_full_frame, rsi_signal(F.round("rsi", 6))))
        .withColumn("opens", ~label.eqNullSafe(F.lag(label).over(window)))
        .filter(label.isNotNull() & ~F.col("is_context"))
        .withColumn(
            "first", F.max(F.when(F.col("opens"), tick)).over(cumulative_window)
        )
        .groupBy(*spans.group, "label", "first")
        .agg(F.max(tick).alias("last"), F.count("*").alias("ticks"))
    )
    return (
        spans.carry(
            pin(segments_df) if spans.is_split else segments_df, F.max("first"), F.max
        )
        .groupBy("sensor_id", "label", F.coalesce("first", "carried").alias("first"))
        .agg(F.max("last").alias("last"), F.sum("ticks").alias("ticks"))
        .select(
            "sensor_id",
            F.col("first.seq").alias("first_seq"),
            "label",
            F.col("first.ts").alias("started_at"),
            F.col("last.ts").alias("ended_at"),
            F.col("first.price").alias("start_price"),
            F.col("last.price").alias("end_price"),
            "ticks",
        )
    )
