"""Test that shard sizes are proportional to their weights and that resharding moves few records."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.by_hand import group_rows
from tests.compare import assert_results_equal, collect_dicts, collect_tuples
from tests.llm.corpora import documents, make_corpus_df
from tickloom.llm.sharding import assign_shards, rendezvous_shard


def compute_shard_ids(spark, *weight_lists):
    return collect_tuples(
        spark.range(20_000).select(
            *(
                rendezvous_shard(F.col("id"), w).alias(str(i))
                for i, w in enumerate(weight_lists)
            )
        )
    )


def assert_contiguous_slots(assignments):
    for rows in group_rows(
        collect_dicts(assignments), lambda row: row["shard"]
    ).values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))


def test_shard_sizes_are_proportional_to_weights(spark):
    assert Counter(compute_shard_ids(spark, [1, 0, 3, 6])) == pytest.approx(
        {(0,): 2000, (2,): 6000, (3,): 12_000}, rel=0.06
    )


def test_keys_only_move_to_added_shard_or_from_removed_shard(spark):
    rows = compute_shard_ids(spark, [1, 2, 1], [1, 2, 1, 1], [0, 2, 1])
    assert all(
        after_add in (before, 3) and before in (after_remove, 0)
        for before, after_add, after_remove in rows
    )
    assert sum(before != after_add for before, after_add, _ in rows) == pytest.approx(
        4000, rel=0.06
    )


def test_slots_are_contiguous_and_independent_of_partitioning_with_hot_key(configure):
    docs_df = make_corpus_df((i if i % 3 else 0, str(i)) for i in range(3000))
    assignments = assign_shards(docs_df, [1, 2, 3]).toArrow()
    assert_contiguous_slots(assignments)
    configure({"spark.sql.shuffle.partitions": "31"})
    assert_results_equal(assign_shards(docs_df.repartition(3), [1, 2, 3]), assignments)


def test_preserves_edge_case_rows():
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "b"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 400_000),
    ]
    docs_df = make_corpus_df(rows).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    sharded_df = assign_shards(docs_df, [1] * 4)
    assert_results_equal(
        sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot")
    )
    assert_contiguous_slots(sharded_df)
    assert sharded_df.select("doc_id", "shard").distinct().count() == 5


def test_handles_empty_input():
    assert assign_shards(documents([]), [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(documents([]), weights)
