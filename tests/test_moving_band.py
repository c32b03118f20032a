"""The moving band Spark operator and its underlying EMA recurrence."""

import math
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import MODEL_SCHEMA, at, make_df, ticks
from tests.by_hand import update_moving_band
from tests.compare import assert_rows_equal, assert_results_equal, collect_tuples
from tickloom.operators import recurrences
from tickloom.operators.moving_band import (
    BandSettings,
    memory,
    get_initial_seeds,
    compute_moving_band,
    tune_alpha,
)
from tickloom.schemas import MODEL_ENTRIES

PRICES = st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=60)


def track_single_tick(seed, price, *columns, settings=BandSettings()):
    return collect_tuples(
        compute_moving_band(
            ticks([price]), make_df(MODEL_SCHEMA, [("A", *seed)]), settings
        ).select(*columns)
    )[0]


def test_spike_is_outside_pre_update_band_but_inside_post_update_band():
    state = track_single_tick(
        (100, 100.0, 4.0),
        200,
        "n",
        "ema_mean",
        "ema_variance",
        "lower_band",
        "upper_band",
    )
    assert state == pytest.approx((101, 110, 903.6, 4.790209, 215.209791))
    assert track_single_tick((100, 100.0, 4.0), 200, "pre_ok", "post_ok") == (
        False,
        True,
    )
    assert track_single_tick(
        (100, 100.0, 4.0), 200, "post_ok", settings=BandSettings(width=2.5)
    ) == (False,)


def test_ema_adapts_faster_during_warm_up():
    assert track_single_tick(
        (20, 100.0, 4.0), 200, "ema_mean", "ema_variance"
    ) == pytest.approx((150, 2502))


def test_variance_is_clamped_to_floor():
    assert track_single_tick((100, 5.0, 0.0001), 5, "ema_variance") == (0.0001,)


def test_seed_uses_first_model_entry_and_ignores_its_variance():
    entries_df = make_df(
        MODEL_ENTRIES,
        [("A", at(0), 5.0, 0.0, 9.0, None), ("A", at(1), 7.0, 1.0, 1.0, 3)],
    )
    assert_rows_equal(
        get_initial_seeds(entries_df), [("A", at(0), 100, 5.0, 1_000_000.0)]
    )


@pytest.mark.parametrize("alpha", [0.01, 0.1, 0.5, 0.99])
def test_state_weight_decays_to_zero_after_memory_length(alpha):
    assert (1 - alpha) ** memory(alpha) == 0


@pytest.mark.parametrize("alpha", [0, 1, -0.1, math.nan])
def test_alpha_must_be_strictly_between_zero_and_one(alpha):
    with pytest.raises(ValueError, match="smoothing factor"):
        memory(alpha)


def test_splitting_series_into_blocks_preserves_results(request):
    rng = Random(2)
    prices = [
        rng.gauss(100, 1) * (1e9 if rng.random() < 0.001 else 1) for _ in range(25_000)
    ]
    ticks_df = ticks(prices + [3.3] * 20_000).withColumn("received_at", F.col("ts"))
    seeds_df = make_df(MODEL_SCHEMA, [("A", 3, -1e12, 1e30)])

    def compute_results():
        return (
            compute_moving_band(ticks_df, seeds_df).orderBy("seq").toArrow(),
            tune_alpha(ticks_df, at(20_000)).toArrow(),
        )

    unsplit_bands, unsplit_tuning = compute_results()
    request.getfixturevalue("short_spans")
    split_bands, split_tuning = compute_results()
    assert split_bands.equals(unsplit_bands)
    assert_results_equal(split_tuning, unsplit_tuning)


def test_tuning_breaks_ties_with_smallest_alpha():
    constant_df = ticks([0.1] * 50).withColumn("received_at", F.col("ts"))
    assert_rows_equal(tune_alpha(constant_df, at(100)), [("A", 0.1, 49, 0.0, 0, None)])


def run_recurrence(prices, batch_rows):
    count = len(prices)
    constant_columns = {
        "alpha": [0.1] * count,
        "seed_mean": [0.0] * count,
        "seed_variance": [1.0] * count,
    }
    table = pa.table(
        {
            "price": prices,
            "opens_block": [True] + [False] * (count - 1),
            **constant_columns,
        }
    )
    return pa.Table.from_batches(
        recurrences.moving_moments(table.to_batches(batch_rows), ["price"], 0.0001)
    )


@hypothesis_settings(deadline=None, database=None)
@given(PRICES, st.integers(1, 20))
def test_recurrence_is_independent_of_batch_size(prices, batch_rows):
    assert run_recurrence(prices, batch_rows).equals(
        run_recurrence(prices, len(prices))
    )


@hypothesis_settings(deadline=None, database=None)
@given(PRICES)
def test_price_is_always_inside_default_post_update_band(prices):
    for row in run_recurrence(prices, 7).to_pylist():
        assert abs(row["price"] - row["ema_mean"]) <= 3.5 * math.sqrt(
            row["ema_variance"]
        )


@pytest.mark.parametrize("batch_rows", [999, 10_000])
def test_scan_matches_reference_loop_with_warm_up_variance_floor_and_resets(batch_rows):
    rng = Random(5)
    seed = {"seed_mean": 50.0, "seed_variance": 1e6}
    rows = []
    expected = []
    for length in (3, 20_000, 1, 500):
        state = 15, 50.0, 1e6
        for step in range(length):
            price = (
                100.0
                if step % 3000 > 2000
                else rng.gauss(100, 1) * (1e6 if rng.random() < 0.001 else 1)
            )
            alpha = 0.1 if state[0] > 20 else 0.5
            rows.append(
                {"price": price, "alpha": alpha, "opens_block": not step, **seed}
            )
            state = update_moving_band(*state, price)
            expected += state[1:]
    batches = recurrences.moving_moments(
        pa.Table.from_pylist(rows).to_batches(batch_rows), [], 0.0001
    )
    actual = collect_tuples(
        pa.Table.from_batches(batches).select(["ema_mean", "ema_variance"])
    )
    assert [value for row in actual for value in row] == pytest.approx(
        expected, rel=1e-9
    )


def test_variance_overflow_does_not_affect_other_series():
    ticks_df = ticks([1e200, 1.0, 1.0]).union(ticks([5.0] * 3, "B")).coalesce(1)
    bands_df = compute_moving_band(
        ticks_df,
        make_df(MODEL_SCHEMA, [(sensor_id, 100, 5.0, 1.0) for sensor_id in "AB"]),
    )
    assert_rows_equal(
        bands_df.filter("seq = 2").select("sensor_id", "ema_variance"),
        [("A", math.inf), ("B", 0.729)],
    )
