"""Example-based tests for technical indicators and daily summaries."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import at, ticks
from tests.compare import assert_rows_equal, collect_dicts
from tickloom.operators.indicators import (
    band_breakouts,
    find_rsi_episodes,
    with_indicators,
)
from tickloom.operators.summaries import merge_summaries, summarise_days

NO_LOSS_RSI = 99.009901


def compute_indicator(prices, column):
    return [
        row[column]
        for row in collect_dicts(with_indicators(ticks(prices)).orderBy("seq"))
    ]


def test_indicators_are_computed_for_partial_windows():
    indicators_df = with_indicators(ticks([10, 12, 11, 11, 14]))
    expected = [
        (0, None, NO_LOSS_RSI, 10.0, None, None, 0.0),
        (1, 2.0, NO_LOSS_RSI, 11.0, 13.828427, 8.171573, 0.0),
        (2, -1.0, 66.666667, 11.0, 13.0, 9.0, 0.0),
        (3, 0.0, 66.666667, 11.0, 12.632993, 9.367007, 0.0),
        (4, 3.0, 83.333333, 11.6, 14.633150, 8.566850, 0.0),
    ]
    actual_df = indicators_df.select(
        "seq", "price_change", "rsi", "sma", "upper_band", "lower_band", "momentum"
    )
    assert_rows_equal(actual_df, expected, tolerance=1e-6)


def test_loss_exits_rsi_window_after_15_ticks():
    assert compute_indicator([10, *range(9, 25)], "rsi")[15:] == pytest.approx(
        [93.333333, NO_LOSS_RSI]
    )


def test_bands_use_21_tick_window_and_momentum_uses_10_tick_lag():
    assert compute_indicator(range(1, 26), "sma")[21] == 12
    assert compute_indicator(range(1, 26), "momentum")[9:11] == [0, 1000]


def test_spike_outside_window_does_not_affect_std_dev():
    assert compute_indicator([1e12] + [0.1] * 21, "std_dev")[-1] == 0


def test_only_first_tick_outside_bands_is_a_breakout():
    breakouts_df = band_breakouts(ticks([0.1] * 30 + [5, 9, -20]))
    assert_rows_equal(
        breakouts_df.select("seq", "side"), [(30, "above"), (32, "below")]
    )


def test_rsi_episode_continues_across_span_boundaries(short_spans):
    episodes_df = find_rsi_episodes(ticks([5.0] * 2000 + [4.0]))
    expected = [
        ("A", 14, "positive", at(14), at(1999), 5.0, 5.0, 1986),
        ("A", 2000, "negative", at(2000), at(2000), 4.0, 4.0, 1),
    ]
    assert_rows_equal(episodes_df, expected)


def test_daily_summary_metrics():
    metrics = (
        10.0,
        14.0,
        10.0,
        14.0,
        11.6,
        1.516575,
        5,
        82.937294,
        13.523643,
        8.776357,
        0.0,
        4.0,
        40.0,
    )
    assert_rows_equal(
        summarise_days(ticks([10, 12, 11, 11, 14])),
        [("A", date(2024, 3, 6), *metrics)],
        tolerance=1e-6,
    )


def test_merged_volatility_is_weighted_mean_across_runs():
    first_df, second_df = (
        summarise_days(ticks(prices)).withColumns(
            {"runs": F.lit(1), "processed_at": F.lit(processed_at)}
        )
        for prices, processed_at in (([10, 12], "early"), ([11, 11, 14], "late"))
    )
    merged_df = merge_summaries(first_df, second_df)
    actual_df = merged_df.select(
        "open_price",
        "close_price",
        "mean_price",
        "volatility",
        "tick_count",
        "runs",
        "processed_at",
    )
    assert_rows_equal(
        actual_df, [(10.0, 14.0, 11.6, 1.604916, 5, 2, "late")], tolerance=1e-6
    )
