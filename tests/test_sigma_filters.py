"""The fixed and adaptive sigma filters."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.builders import MODEL_SCHEMA, TICKS_SCHEMA, at, make_df, ticks
from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tickloom.operators.adaptive import (
    MAX_BROADCAST_CHUNKS_SETTING,
    is_accepted,
    locked_out_series,
    run_filter,
)
from tickloom.operators.sigma import SigmaRule, apply_sigma_filter
from tickloom.operators.training import clip_and_train


@pytest.mark.parametrize(
    ("model", "reasons"),
    [
        ([("A", 10, 100.0, 4.0)], ["inside", "inside", "outlier"]),
        ([("A", 9, 100.0, 4.0)], ["young_model"] * 3),
        ([("A", 10, 100.0, 0.0)], ["flat_model"] * 3),
        ([("a", 10, 100.0, 4.0)], ["unknown_series"] * 3),
    ],
)
def test_bounds_are_inclusive_and_unusable_baselines_reject_nothing(model, reasons):
    result_df = apply_sigma_filter(
        ticks([93, 107, 107.01, None]), make_df(MODEL_SCHEMA, model)
    )
    assert_rows_equal(
        result_df.select("seq", "reason"), enumerate([*reasons, "incomplete"])
    )


def test_baseline_updates_only_between_chunks():
    run = run_filter(
        ticks([9, 11] * 5 + [13.5, 14, 10]), make_df(MODEL_SCHEMA), chunk_size=10
    )
    assert_rows_equal(
        run.verdicts.filter(~is_accepted()).select("price", "chunk_id"), [(14.0, 1)]
    )
    assert_rows_equal(run.model, [("A", 12, 10.291667, 1.769097, 12)], tolerance=1e-6)


def test_constant_series_keeps_zero_variance_and_rejects_nothing():
    run = run_filter(
        ticks([0.1] * 1000 + [7.0]), make_df(MODEL_SCHEMA, [("A", 33, 0.1, 0.0)])
    )
    assert run.verdicts.filter(~is_accepted()).isEmpty()


def test_rows_can_be_filtered_without_updating_model():
    run = run_filter(
        ticks([1, 2, 3, 99]),
        make_df(MODEL_SCHEMA, [("A", 10, 2.0, 1.0)]),
        learn_from=F.col("seq") >= 2,
    )
    assert collect_tuples(run.verdicts.filter(is_accepted()).agg(F.count("*"))) == [
        (3,)
    ]
    assert collect_tuples(run.model.select("n", "added")) == [(11, 1)]


@pytest.mark.parametrize(("limit", "is_shuffled"), [(1, True), (2, False)])
def test_only_chunks_with_outliers_count_towards_broadcast_limit(
    configure, limit, is_shuffled
):
    configure(
        {
            MAX_BROADCAST_CHUNKS_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    ticks_df = ticks([10, 99, 10, None, -99, 10])
    model_df = make_df(MODEL_SCHEMA, [("A", 100, 10.0, 1.0)])
    run = run_filter(ticks_df, model_df, chunk_size=2, learn_from=F.col("seq") < 4)
    assert run.is_shuffled == is_shuffled
    statuses = [
        "accepted",
        "rejected",
        "accepted",
        "incomplete",
        "rejected",
        "accepted",
    ]
    assert_rows_equal(
        run.reusable_verdicts().select("ts", "status"), zip(map(at, range(6)), statuses)
    )


def test_persistent_level_shift_locks_out_series():
    run = run_filter(
        ticks([10, 99, 10] + [50] * 10 + [None]),
        make_df(MODEL_SCHEMA, [("A", 100, 10.0, 1.0)]),
    )
    assert_rows_equal(locked_out_series(run), [("A", 10, at(3), 50.0, 10.0)])


def test_blockwise_filter_converges_to_sequential_result(short_spans, configure):
    configure({"spark.sql.shuffle.partitions": "48"})
    rng, length = Random(1), 1500
    series_prices = {
        "steady": [
            rng.gauss(100, 1) * (1.04 if rng.random() < 0.02 else 1)
            for _ in range(length)
        ],
        "wandering": list(
            accumulate((rng.gauss(0, 0.3) for _ in range(length)), initial=100)
        ),
        "jumps and returns": [
            rng.gauss(108 if 400 < step < 1100 else 100, 1) for step in range(length)
        ],
        "jumps for good": [
            100 + 3.2 * (step > 300) + (step * 7 % 11 - 5) / 5 for step in range(length)
        ],
        "creeping": [
            100 + (step / 300) ** 2 + rng.gauss(0, 1) for step in range(length)
        ],
    }
    ticks_df = make_df(
        TICKS_SCHEMA,
        [
            (seq, name, at(seq), series_prices[name][seq])
            for name in series_prices
            for seq in range(length)
        ],
    )
    reference_model = {
        name: by_hand.Baseline(10, 100.0, 25.0) for name in series_prices
    }
    _, rejected = by_hand.filter_rows(
        collect_dicts(ticks_df), reference_model, chunk_size=20
    )

    run = run_filter(
        ticks_df,
        make_df(MODEL_SCHEMA, [(name, 10, 100.0, 25.0) for name in series_prices]),
        chunk_size=20,
    )
    assert len(rejected) > 700
    assert_rows_equal(
        run.verdicts.filter(~is_accepted()).select(*ticks_df.columns),
        [row.values() for row in rejected],
    )
    assert_rows_equal(
        run.model.drop("added"),
        [(name, *baseline.moments()) for name, baseline in reference_model.items()],
    )


def test_sigma_clipping_removes_outliers_masked_by_larger_ones():
    clipped_df = clip_and_train(
        ticks([5.0] * 50 + [100.0**power for power in range(1, 31)]).coalesce(1)
    )
    assert_rows_equal(clipped_df, [("A", 30, 30, 50, 5.0, 0.0)])


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="threshold"):
        SigmaRule(threshold=0)
    with pytest.raises(ValueError, match="chunk"):
        run_filter(ticks([1]), make_df(MODEL_SCHEMA), chunk_size=0)
