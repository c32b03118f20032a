"""Distributed connected components for graphs too large for one machine (based on Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import coalesce_batches
from tickloom.operators.lookups import join_lookup
from tickloom.scratch import materialize

STAR_EDGES_SCHEMA = "node long, root long"

_MIN_BATCH_BYTES = 16 * 1024 * 1024


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Convert ``src``-``dst`` edges to star edges, linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_leaf = nodes != nodes[parent]
    return pa.table({"node": nodes[is_leaf], "root": nodes[parent][is_leaf]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _MIN_BATCH_BYTES):
        yield from to_star_edges(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees_df.filter("side = 0 AND degree > 1").isEmpty()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    Input edges must point from a ``node`` to a smaller ``root``. Each iteration contracts edges into stars within
    each task, then redirects every edge from its root to that root's smallest neighbour (pointer jumping). Path
    lengths at least halve per iteration. No task needs to hold all the edges of a node.
    """
    while True:
        edges_df = materialize(
            edges_df.hint("rebalance", "node").mapInArrow(
                _contract_edges, STAR_EDGES_SCHEMA
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        parents_df = edges_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        edges_df = join_lookup(edges_df, parents_df, ["root"]).select(
            "node", F.coalesce("above", "root").alias("root")
        )
