"""Distributed connected components, computed without collecting edges to the driver.

Each iteration replaces an edge's smaller endpoint with that endpoint's smallest neighbour (pointer jumping), which
halves long chains, and then contracts each partition's edges to stars. The edge count never increases.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.operators.lookup import ROW_OVERHEAD_BYTES, lookup_join
from rowmill.sources.scratch import Workspace

EDGE_SCHEMA = "node BIGINT, parent BIGINT"
LINKS_PER_TASK = 500_000

_EDGE_BYTES = 32 + ROW_OVERHEAD_BYTES


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connectivity: one from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def label_components(
    nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add a ``smallest`` column holding the minimum ``first`` value in each node's component.

    ``nodes`` has a unique ``node``, representing ``n_rows`` duplicate rows, and ``first``, of any orderable type.
    Isolated single-row nodes are dropped. ``edges`` is a materialized table with the columns of :data:`EDGE_SCHEMA`.
    """
    stars = _find_roots(edges, workspace)
    roots = stars.union(stars.select("parent", "parent").distinct()).toDF(
        "node", "root"
    )
    members = nodes.join(roots, "node", "left").filter(
        F.col("root").isNotNull() | (F.col("n_rows") > 1)
    )
    members, n_members = workspace.store_with(
        members.withColumn("root", F.coalesce("root", "node")), F.count("*")
    )
    labels = members.groupBy("root").agg(F.min("first").alias("smallest"))
    return lookup_join(
        members, labels, ["root"], spread_by=["node"], n_bytes=n_members * _EDGE_BYTES
    ).drop("root")


def _find_roots(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component."""

    def contract_and_store(
        df: DataFrame, contract_fn: Callable
    ) -> tuple[DataFrame, int, int]:
        stars = df.mapInArrow(contract_fn, f"{EDGE_SCHEMA}, changed BOOLEAN")
        return workspace.store_with(stars, F.count("*"), F.count_if("changed"))

    # Map-side contraction leaves each node with one edge per batch, regardless of its degree.
    stars, n_edges, n_changed = contract_and_store(
        edges.select("node", "parent", F.lit(True)), _contract_batches
    )
    while n_changed:
        grandparents = (
            stars.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        shortcuts = lookup_join(
            stars,
            grandparents,
            ["parent"],
            "left",
            spread_by=["node"],
            n_bytes=n_edges * _EDGE_BYTES,
        )
        shortcuts = shortcuts.select(
            "node", F.coalesce("above", "parent"), F.col("above").isNotNull()
        )
        previous_stars = stars
        repartitioned = shortcuts.repartition(
            math.ceil(n_edges / LINKS_PER_TASK), "node"
        )
        stars, n_edges, n_changed = contract_and_store(
            repartitioned, _contract_partition
        )
        workspace.release(previous_stars)
    return stars.select("node", "parent")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right, parent_updated = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        node, parent = contract_to_stars(left, right)
        changed = parent_updated.any() or len(np.unique(left)) < len(left)
        yield pa.record_batch(
            {"node": node, "parent": parent, "changed": np.full(len(node), changed)}
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        yield from _contract_batches([pa.concat_batches(partition_batches)])
