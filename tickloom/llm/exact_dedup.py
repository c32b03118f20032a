"""Exact text deduplication using deterministic naming (Karp, Miller and Rosenberg, 1972).

Each text is split into fixed-size blocks. The blocks are sorted and dictionary-encoded with an integer id derived
from their rank (the ``name`` column). Pairs of adjacent ids are encoded the same way, level by level, until one id
remains. Equality is decided only by comparing bytes, so two different texts can never get the same key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import select_texts_by_doc_id, text_bytes
from tickloom.operators.lookups import join_lookup
from tickloom.scratch import materialize, pin, tidy_step

_BLOCK_ID_BYTES = 8

# Blocks are ranked within hash buckets (the "lane" column). A block's id is rank * _HASH_BUCKETS + bucket.
_HASH_BUCKETS = 1 << 24
_BLOCK_REFS_PER_TASK = 1 << 36


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split each ``text`` into blocks of ``width`` bytes.

    Identical blocks in a batch share a reference (``ticket``), and only the first occurrence carries the bytes.
    """
    ref_offset = TaskContext.get().partitionId() * _BLOCK_REFS_PER_TASK
    for batch in batches:
        block_refs: dict[bytes, int] = {}
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            for start in range(0, max(len(text), 1), width):
                block = text[start : start + width]
                next_ref = ref_offset + len(block_refs)
                block_ref = block_refs.setdefault(block, next_ref)
                rows.append(
                    (doc_id, start, block_ref, block if block_ref == next_ref else None)
                )
        ref_offset += len(block_refs)
        if rows:
            *int_columns, blocks = zip(*rows)
            columns = [
                *(np.array(values, np.int64) for values in int_columns),
                pa.array(blocks, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "ticket", "block"])


def _dictionary_encode_blocks(texts_df: DataFrame, width: int) -> DataFrame:
    """Replace every ``width``-byte block of each binary ``text`` with its block id.

    To limit skew, a block is sent to its hash bucket only once per batch. Other occurrences are distributed evenly
    and look up the id by ``ticket``. Sorting by ``doc_id`` keeps those references deterministic across task retries.
    """
    split_blocks = partial(_split_into_blocks, width=width)
    blocks_df = texts_df.sortWithinPartitions("doc_id").mapInArrow(
        split_blocks, "doc_id long, start long, ticket long, block binary"
    )
    has_bytes = F.col("block").isNotNull()
    bucket = F.pmod(
        F.when(has_bytes, F.xxhash64("block")).otherwise(F.xxhash64("doc_id", "start")),
        F.lit(_HASH_BUCKETS),
    )
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("lane").orderBy(F.col("block").asc_nulls_last()))
        .cast("long")
    )
    block_id = F.when(has_bytes, rank * _HASH_BUCKETS + F.col("lane"))
    ranked_df = materialize(
        blocks_df.withColumn("lane", bucket).select(
            "doc_id", "start", "ticket", block_id.alias("name")
        )
    )

    encoded_df = ranked_df.filter(F.col("name").isNotNull())
    duplicates_df = join_lookup(
        ranked_df.filter(F.col("name").isNull()).drop("name"),
        encoded_df.select("ticket", "name"),
        ["ticket"],
    )
    hex_id = F.lpad(F.hex("name"), 2 * _BLOCK_ID_BYTES, "0").alias("digits")
    ordered_hex_ids = F.sort_array(F.collect_list(F.struct("start", hex_id)))["digits"]
    return (
        encoded_df.unionByName(duplicates_df)
        .groupBy("doc_id")
        .agg(F.unhex(F.array_join(ordered_hex_ids, "")).alias("text"))
    )


def assign_content_keys(docs_df: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return each ``doc_id`` with a content key (``level``, ``name``), equal if and only if the texts are identical.

    The longest text needs ``1 + log2(bytes / block_bytes)`` levels. Only the first level shuffles raw text.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    level_dfs = [
        materialize(
            _dictionary_encode_blocks(
                select_texts_by_doc_id(docs_df).select("doc_id", text_bytes()),
                block_bytes,
            )
        )
    ]
    is_fully_encoded = F.length("text") == _BLOCK_ID_BYTES
    while not (pending_df := level_dfs[-1].filter(~is_fully_encoded)).isEmpty():
        level_dfs.append(
            materialize(_dictionary_encode_blocks(pending_df, 2 * _BLOCK_ID_BYTES))
        )
    content_id = F.conv(F.hex("text"), 16, 10).cast("long").alias("name")
    encoded_dfs = (
        df.filter(is_fully_encoded).withColumn("level", F.lit(level))
        for level, df in enumerate(level_dfs)
    )
    return reduce(DataFrame.union, encoded_dfs).select("doc_id", "level", content_id)


def find_exact_duplicates(docs_df: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group identical texts and mark the document with the largest id in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept``. Texts are compared without truncation or
    normalization, and null is treated as empty. Documents are deduplicated with ``corpus.deduplicate_by_doc_id``,
    so a duplicate row counts once. Empty input returns no rows.
    """
    with tidy_step(docs_df.sparkSession):
        keys_df = assign_content_keys(docs_df, block_bytes)
        groups_df = keys_df.groupBy("name", "level").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        members_df = join_lookup(keys_df, groups_df, ["name", "level"]).drop(
            "name", "level"
        )
        return pin(members_df.withColumn("kept", F.col("doc_id") == F.col("keep_id")))
