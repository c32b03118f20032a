"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

Upsampling a source by 1.4 allocates each document one full copy plus a fractional 0.4 copy. Independent Bernoulli
sampling would miss the target due to variance. Instead, each pair of documents randomly redistributes its fractional
allocations so that one rounds to 0 or 1, preserving the pair's total word count and each document's expected value.
The other document advances to the next round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.numbering import with_position
from tickloom.operators.lookups import join_lookup
from tickloom.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _source_join_key() -> Column:
    """Build a non-null join key from ``source`` that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .select("source", _source_join_key())
        .repartitionByRange("source_key")
    )
    partitioned = materialize(
        sources.withColumns({"all": F.lit(0), "range": F.spark_partition_id()})
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("position") % len(weight_cycle)).cast("int")
    ]
    return with_position(partitioned, "all", "range", ["source_key"]).select(
        "source", weight.alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add a ``target`` word count by weight, iteratively redistributing any budget above a source's cap."""
    cap = (F.col("source_size") * max_copies).cast("double")
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        remaining_per_weight = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        n_capped, next_words_per_weight = sources.agg(
            F.count_if(is_capped), remaining_per_weight
        ).first()
        if n_capped == prev_n_capped or next_words_per_weight is None:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped


def _pivotal_sample(node: pa.Table) -> pa.Table:
    """Run pivotal sampling on a tree node until ``owed`` is 0 or ``size`` for all but at most one document."""
    node = node.sort_by([(name, "ascending") for name in ("draw", "size", "owed")])
    sizes = node["size"].to_numpy()
    allocations = node["owed"].to_numpy().copy()
    rng = np.random.default_rng([node["level"][0].as_py(), node["draw"][0].as_py()])
    while (
        len(
            fractional_indices := np.flatnonzero(
                (allocations > 0) & (allocations < sizes)
            )
        )
        > 1
    ):
        left = fractional_indices[:-1:2]
        right = fractional_indices[1::2]
        pair_totals = allocations[left] + allocations[right]
        left_min = np.maximum(pair_totals - sizes[right], 0)
        left_max = np.minimum(pair_totals, sizes[left])
        is_left_selected = (
            rng.random(len(pair_totals)) * (left_max - left_min)
            < allocations[left] - left_min
        )
        selected = np.where(is_left_selected, left, right)
        unselected = np.where(is_left_selected, right, left)
        allocations[selected] = np.minimum(pair_totals, sizes[selected])
        allocations[unselected] = pair_totals - allocations[selected]
    return node.set_column(
        node.column_names.index("owed"), "owed", pa.array(allocations)
    )


def _round_allocations(allocations: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Round allocations by tree reduction per source, passing each node's remaining fractional row to its parent."""
    is_fractional = (F.col("owed") > 0) & (F.col("owed") < F.col("size"))
    parent_cols = {"node": F.floor(F.col("node") / fan_in), "level": F.col("level") + 1}
    rounded_dfs = []
    while True:
        sampled = allocations.groupBy("source_key", "node").applyInArrow(
            _pivotal_sample, allocations.schema
        )
        if n_nodes <= 1:
            return reduce(DataFrame.union, rounded_dfs, sampled)
        sampled = materialize(sampled)
        rounded_dfs.append(sampled.filter(~is_fractional))
        allocations = sampled.filter(is_fractional).withColumns(parent_cols)
        n_nodes = math.ceil(n_nodes / fan_in)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for every ``source`` to reach its weighted share of words.

    The total budget is ``budget`` times the word count of ``docs``. Each source is capped at ``max_copies`` times
    its own word count, and the excess is redistributed. Returns ``doc_id``, ``source``, ``size`` (the number of
    ``WORD_PATTERN`` matches), ``source_size``, ``target`` and ``copies``. A source's last fractional allocation is
    rounded to the nearest copy, so the source misses its target by at most half of one document. The result is
    deterministic for a given input and ``seed``, regardless of row order.

    Rounding runs as a tree reduction per source, so each task holds at most about ``fan_in`` documents at a time.

    There is one output row per input row, including duplicates and null ids. Null is treated as a separate source.
    Sources without a positive weight get no copies, and sources with multiple weights use the maximum. Null and
    empty texts get no copies. Empty input returns no rows.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "budget must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", "source", _source_join_key(), word_count.alias("size"))
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").alias("weight")
    )
    n_nodes = F.ceil(F.count("*") / fan_in).alias("nodes")
    sources = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), n_nodes
    )
    sources = sources.join(source_weights, "source_key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources = _with_targets(materialize(sources), budget, max_copies).drop("weight")

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    doc_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 1)
    leaves = join_lookup(doc_sizes, sources, ["source_key"]).withColumns(
        {
            "owed": (rate - F.floor(rate)) * F.col("size"),
            "draw": doc_hash,
            "node": doc_hash % F.col("nodes"),
            "level": F.lit(0),
        }
    )
    rounded = _round_allocations(
        leaves, sources.agg(F.max("nodes")).first()[0] or 0, fan_in
    )
    copies = F.when(
        F.col("size") > 0,
        F.floor(rate) + (2 * F.col("owed") >= F.col("size")).cast("long"),
    ).otherwise(0)
    return rounded.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )
