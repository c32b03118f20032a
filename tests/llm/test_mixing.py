"""Test that source mixing meets per-source targets and samples documents without bias."""

import random
from collections import Counter

import pytest

from tests.by_hand import group_rows
from tests.compare import (
    assert_rows_equal,
    assert_results_equal,
    collect_dicts,
    collect_tuples,
)
from tests.llm.corpora import make_corpus_df
from tickloom.llm.mixing import assign_cyclic_weights, plan_mix


def corpus(rows):
    return make_corpus_df(rows, "doc_id bigint, source string, text string")


def weights(*rows):
    return make_corpus_df(rows, "source string, weight double")


def test_weights_cycle_over_sources_in_code_point_order_with_null_last(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sorted_sources = ["", "B", "a", "s10", "s2", "é", "～", "\U0001f600", None]
    docs = corpus((0, source, "") for source in sorted_sources[::-1] * 2)
    assert_rows_equal(
        assign_cyclic_weights(docs, [5, 2, 1]), zip(sorted_sources, [5.0, 2.0, 1.0] * 3)
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap():
    docs = corpus(
        (0, source, "word " * size)
        for source, size in {"a": 10, "b": 100, "c": 445, "d": 445}.items()
    )
    plan = plan_mix(docs, weights(("a", 90), ("b", 5), ("c", 3), ("d", 2)), budget=1.5)
    assert_rows_equal(
        plan.select("source", "target"),
        [("a", 20.0), ("b", 200.0), ("c", 768.0), ("d", 512.0)],
    )
    assert set(
        collect_tuples(
            plan_mix(docs, assign_cyclic_weights(docs, [1]), budget=9).select("copies")
        )
    ) == {(2,)}


@pytest.mark.parametrize("fan_in", [8, 4096])
def test_plan_is_deterministic_and_within_half_a_document_of_each_target(fan_in):
    rng = random.Random(4)
    docs = corpus(
        [(n, rng.choice("aaabc"), "word " * rng.randint(1, 40)) for n in range(1500)]
    )
    source_weights = weights(("a", 3), ("b", 2.5), ("c", 0.5))
    plan = plan_mix(docs, source_weights, 0.9, fan_in=fan_in).toArrow()
    for rows in group_rows(collect_dicts(plan), lambda row: row["source"]).values():
        rate = rows[0]["target"] / rows[0]["source_size"]
        assert (
            abs(sum(row["size"] * row["copies"] for row in rows) - rows[0]["target"])
            <= 20
        )
        assert {row["copies"] for row in rows} == {int(rate), int(rate) + 1}
    assert_results_equal(
        plan_mix(docs.repartition(5), source_weights, 0.9, fan_in=fan_in), plan
    )


def test_sampling_is_unbiased_by_length_and_varies_with_seed():
    docs = corpus((n, "a", "word " * (50 if n % 2 else 1)) for n in range(6000))
    samples = [
        collect_tuples(
            plan_mix(docs, weights(("a", 1)), 0.3, seed=seed).filter("copies = 1")
        )
        for seed in (0, 1)
    ]
    counts_by_size = Counter(size for _, _, size, *_ in samples[0])
    assert counts_by_size[1] == pytest.approx(900, abs=90) and counts_by_size[
        50
    ] == pytest.approx(900, abs=5)
    assert len(set(samples[0]) & set(samples[1])) == pytest.approx(540, abs=90)


def test_edge_case_rows():
    rows = [
        (1, "a", None),
        (2, "a", " \t"),
        (None, "a", "x y z"),
        (3, None, "x"),
        (3, None, "x"),
    ]
    rows += [
        (4, "unweighted", "x"),
        (5, "negative", "x"),
        (6, "wordless", ""),
        (7, "a", "long " * 200_000),
    ]
    source_weights = weights(
        ("a", None),
        ("a", 1),
        ("a", 0),
        (None, 1),
        ("negative", -1),
        ("wordless", 1),
        ("absent", 1),
    )
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 2),
        (3, 1, 2),
        (3, 1, 2),
        (4, 1, 0),
        (5, 1, 0),
        (6, 0, 0),
    ]
    assert_rows_equal(
        plan_mix(corpus(rows), source_weights, 2).select("doc_id", "size", "copies"),
        [*expected, (7, 200_000, 2)],
    )


def test_empty_tables():
    assert plan_mix(corpus([]), assign_cyclic_weights(corpus([]), [1])).isEmpty()
    assert collect_tuples(plan_mix(corpus([(1, "a", "x")]), weights())) == [
        (1, "a", 1, 1, 0.0, 0)
    ]
