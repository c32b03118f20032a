"""An exact self-join of documents on the Jaccard similarity of their word shingles.

PartEnum signatures identify candidate sets (see ``shingles``). Candidate pairs are never materialized, because their
number is quadratic in the size of a near-duplicate cluster. Instead, sets are packed into size-bounded *blocks* that
co-locate likely matches. A *tile* groups the sets from one or two blocks that share a signature, and a single task
compares them exactly.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom.llm.batches import is_run_start
from tickloom.llm.components import (
    STAR_EDGES_SCHEMA,
    to_star_edges,
    connected_components,
)
from tickloom.llm.partenum import PartEnum
from tickloom.llm.shingles import Candidates, find_candidates
from tickloom.operators.lookups import join_lookup
from tickloom.scratch import materialize, pin, tidy_step

# Target number of shingles per block. A fixed overhead per set also bounds the number of sets in a block.
BLOCK_SHINGLES_SETTING = "spark.tickloom.blockShingles"
_DEFAULT_BLOCK_SHINGLES = 500_000
_SET_OVERHEAD = 1_000

_MATRIX_CELLS = 1 << 22
_PAIRS_SCHEMA = "left_id long, right_id long, similarity double"


def _compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_first = is_run_start(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    chunk_starts = np.flatnonzero(is_run_start(columns // (_MATRIX_CELLS // len(sets))))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        chunk = np.zeros((len(sets), columns[end - 1] - columns[start] + 1), np.float32)
        chunk[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (chunk @ chunk.T).astype(np.int64)
    return intersection_sizes


def _find_similar_rows(
    tile: pa.Table, scheme: PartEnum
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices and the Jaccard similarity of each similar pair in a tile."""
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    set_sizes = np.array(list(map(len, sets)))
    intersection_sizes = _compute_intersection_sizes(sets)
    union_sizes = set_sizes[:, None] + set_sizes - intersection_sizes
    left, right = np.nonzero(
        np.triu(scheme.is_similar(intersection_sizes, union_sizes), 1)
    )
    return left, right, intersection_sizes[left, right] / union_sizes[left, right]


def _merge_tile_components(tile: pa.Table, scheme: PartEnum) -> pa.Table:
    left, right, _ = _find_similar_rows(tile, scheme)
    components = tile["component"].to_numpy()
    return to_star_edges(components[left], components[right])


def _find_tile_pairs(tile: pa.Table, scheme: PartEnum) -> pa.Table:
    """Return the similar pairs that belong to this tile. A two-block tile returns only cross-block pairs."""
    left, right, similarity = _find_similar_rows(tile, scheme)
    in_tile = tile["other"].to_numpy()[left] == tile["block"].to_numpy()[right]
    min_ids, max_ids = np.sort(
        tile["set_id"].to_numpy()[np.stack([left[in_tile], right[in_tile]])], axis=0
    )
    return pa.table(
        {"left_id": min_ids, "right_id": max_ids, "similarity": similarity[in_tile]}
    )


def _find_cross_component_entries(entries_df: DataFrame) -> DataFrame:
    """Return entries whose signature spans multiple components, with its most frequent component as ``lead``."""
    counts_df = entries_df.groupBy("signature", "component").count()
    lead_component = F.min(F.struct(-F.col("count"), "component"))["component"]
    leads_df = counts_df.groupBy("signature").agg(
        lead_component.alias("lead"), F.count("*").alias("rivals")
    )
    return join_lookup(
        entries_df,
        leads_df.filter("rivals > 1").drop("rivals"),
        ["signature"],
        only_known=True,
    )


def _with_block_counts(
    cross_component_df: DataFrame, blocking_key: Column
) -> DataFrame:
    """Return each set's blocking key (``cell``), based on its smallest ``lead``, and that key's ``blocks`` count."""
    block_capacity = int(
        cross_component_df.sparkSession.conf.get(
            BLOCK_SHINGLES_SETTING, str(_DEFAULT_BLOCK_SHINGLES)
        )
    )
    sets_df = cross_component_df.groupBy("set_id", "component", "n_shingles").agg(
        F.min("lead").alias("lead")
    )
    sets_df = materialize(sets_df.withColumn("cell", blocking_key))
    n_blocks = F.ceil(F.sum(F.col("n_shingles") + _SET_OVERHEAD) / block_capacity)
    return join_lookup(
        sets_df, sets_df.groupBy("cell").agg(n_blocks.alias("blocks")), ["cell"]
    )


def _hash_block_id(seed: int) -> Column:
    return F.xxhash64("cell", F.pmod(F.xxhash64("set_id", F.lit(seed)), "blocks"))


def _assign_sampled_tiles(entries_df: DataFrame) -> DataFrame:
    """Hash each set to up to two blocks of its blocking key. This connects most near-duplicates at linear cost."""
    sets_df = _with_block_counts(
        _find_cross_component_entries(entries_df), F.col("lead")
    )
    return sets_df.select(
        "set_id",
        "component",
        F.explode(
            F.array_distinct(F.array(_hash_block_id(0), _hash_block_id(1)))
        ).alias("tile"),
    )


def _assign_exhaustive_tiles(entries_df: DataFrame) -> DataFrame:
    """Assign each set to every tile where it shares a signature with a set from another component.

    Sets in a signature's ``lead`` component are already connected, so they are paired only with the blocks of the
    other components that share the signature.
    """
    cross_component_df = materialize(_find_cross_component_entries(entries_df))
    is_lead = F.col("component") == F.col("lead")
    blocks_df = _with_block_counts(
        cross_component_df, F.xxhash64("lead", is_lead)
    ).select("set_id", _hash_block_id(0).alias("block"))
    assigned_df = cross_component_df.join(blocks_df, "set_id").withColumn(
        "is_lead", is_lead
    )
    lead_flags_to_match = F.when(F.col("is_lead"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    target_blocks_df = assigned_df.select(
        "signature",
        F.explode(lead_flags_to_match).alias("is_lead"),
        F.col("block").alias("other"),
    ).distinct()
    block_pairs_df = (
        assigned_df.join(target_blocks_df, ["signature", "is_lead"])
        .select("set_id", "component", "block", "other")
        .distinct()
    )
    return block_pairs_df.withColumn(
        "tile",
        F.concat_ws(":", F.least("block", "other"), F.greatest("block", "other")),
    )


def _group_sets_by_tile(tiles_df: DataFrame, candidates: Candidates) -> GroupedData:
    return tiles_df.join(candidates.sets.hint("merge"), "set_id").groupBy("tile")


def _find_component_merges(
    tiles_df: DataFrame, candidates: Candidates, scheme: PartEnum
) -> DataFrame:
    """Return each ``component`` connected to a smaller one by pairs in ``tiles_df``, with the smallest as ``root``."""
    merges_df = connected_components(
        _group_sets_by_tile(tiles_df, candidates).applyInArrow(
            lambda tile: _merge_tile_components(tile, scheme), STAR_EDGES_SCHEMA
        )
    )
    return merges_df.withColumnRenamed("node", "component")


def _relabel_components(df: DataFrame, *merge_passes: DataFrame) -> DataFrame:
    """Initialize ``component`` to ``set_id``, then apply each of ``merge_passes`` in order."""
    df = df.withColumn("component", F.col("set_id"))
    for merges_df in merge_passes:
        df = (
            join_lookup(df, merges_df, ["component"])
            .withColumn("component", F.coalesce("root", "component"))
            .drop("root")
        )
    return df


def find_near_duplicates(
    docs_df: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's smallest id).

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``threshold``. A shingle is
    the 64-bit hash of ``words`` consecutive words, after ASCII lowercasing and splitting on ASCII whitespace.

    A cheap sampled pass merges most clusters. An exhaustive pass then checks every candidate pair that still spans
    two components, so the components are exact while already connected near-duplicates are not compared again.

    A text shorter than ``words`` words is one shingle. Null and blank texts have no shingles and match nothing. Texts
    are never truncated. Documents are deduplicated with ``corpus.deduplicate_by_doc_id``. Empty input returns no rows.
    """
    scheme = PartEnum(threshold)
    with tidy_step(docs_df.sparkSession):
        candidates = find_candidates(docs_df, words, scheme)
        sampled_merges_df = _find_component_merges(
            _assign_sampled_tiles(_relabel_components(candidates.entries)),
            candidates,
            scheme,
        )
        remaining_merges_df = _find_component_merges(
            _assign_exhaustive_tiles(
                _relabel_components(candidates.entries, sampled_merges_df)
            ),
            candidates,
            scheme,
        )
        members_df = _relabel_components(
            candidates.members, sampled_merges_df, remaining_merges_df
        )
        return pin(
            members_df.select(
                "doc_id", "n_shingles", F.col("component").alias("component_id")
            )
        )


def find_similar_pairs(
    docs_df: DataFrame, words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all links defined by ``find_near_duplicates`` as two tables, without expanding identical sets into pairs.

    The first has ``doc_id``, ``n_shingles``, ``set_id`` (the smallest id with the same shingles) and ``n_links``
    (the number of other documents it is similar to). The second has ``left_id`` < ``right_id`` and ``similarity`` for
    each pair of similar sets, so it grows quadratically with the number of distinct near-duplicates in a cluster.
    """
    scheme = PartEnum(threshold)
    with tidy_step(docs_df.sparkSession):
        candidates = find_candidates(docs_df, words, scheme)
        tile_groups = _group_sets_by_tile(
            _assign_exhaustive_tiles(_relabel_components(candidates.entries)),
            candidates,
        )
        pairs_df = pin(
            tile_groups.applyInArrow(
                lambda tile: _find_tile_pairs(tile, scheme), _PAIRS_SCHEMA
            )
        )
        doc_counts_df = candidates.members.groupBy("set_id").count()
        edges_df = pairs_df.selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (linked_id, set_id)"
        )
        match_counts_df = (
            join_lookup(edges_df, doc_counts_df, ["set_id"])
            .select(F.col("linked_id").alias("set_id"), "count")
            .union(doc_counts_df)
        )
        degrees_df = match_counts_df.groupBy("set_id").agg(
            (F.sum("count") - 1).alias("n_links")
        )
        return pin(join_lookup(candidates.members, degrees_df, ["set_id"])), pairs_df
