"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import get_shuffle_partitions
from tickloom.llm.numbering import with_position

# Buckets are hash-partitioned, so many are needed per partition to avoid skew.
_BUCKETS_PER_PARTITION = 64


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / float(2**52)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the zero-based index of the shard with the highest rendezvous score for ``key``.

    The score is ``weight / -ln(u)``, where ``u`` is a hash of the key and shard, so shards receive keys in
    proportion to their weights. Scores are independent across shards: adding a shard only moves keys into it, and
    setting a weight to 0 only moves that shard's keys. Null is a valid key. The hash depends on the key's data type.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        return F.struct(
            weight / -F.ln(_hash_to_unit_interval(F.xxhash64(key, shard))),
            shard.alias("shard"),
        )

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key_col: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its gapless, zero-based position within the shard.

    Slots are ordered by a hash of the record. This gives each shard a deterministic pseudorandom order and
    distributes its work across many tasks, even if a single hot key fills the shard.

    Every input row is returned exactly once, including rows with null or very long values. Rows with equal keys
    share a shard, and duplicate rows get adjacent slots. Existing ``shard`` and ``slot`` columns are replaced.
    Empty input returns no rows.
    """
    shard = rendezvous_shard(F.col(key_col), weights)
    n_buckets = math.ceil(
        _BUCKETS_PER_PARTITION
        * get_shuffle_partitions(records)
        * max(weights)
        / sum(weights)
    )
    records = records.drop("shard", "slot")
    sharded = records.select(
        F.struct("*").alias("record"), F.col(key_col).alias("key"), shard.alias("shard")
    )
    hashable_cols = [
        F.col("record")[name]
        for name, dtype in records.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed = sharded.withColumn(
        "draw", _hash_to_unit_interval(F.xxhash64("key", *hashable_cols))
    )
    numbered = with_position(
        hashed.withColumn("lane", F.floor(F.col("draw") * n_buckets)),
        "shard",
        "lane",
        ["draw", "key"],
    )
    return numbered.select("record.*", "shard", F.col("position").alias("slot"))
