"""Near-duplicate detection for embeddings using an exact subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``. When they are
rotated and split into equal blocks, at least one block must be within its share of that distance budget. Each block is
range-joined within its budget, and the candidate pairs, each assigned to its first matching block, are verified on the
full vectors.

The range join shuffles only a block's eight coordinates, keyed by grid cell. Full vectors are sent only to tiles where
they are candidates. Pairs are never materialized as rows: each tile returns edge counts and a spanning forest.
Identical vectors are deduplicated first, and cells that are still oversized, for example because of many
near-duplicates, are split into bounded-size tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.llm.components import label_components, contract_to_stars
from rowmill.llm.frames import runs
from rowmill.llm.subspaces import (
    BLOCK_DIMS,
    Grid,
    block_distance_budget,
    quantize,
    count_blocks,
    rotation_matrix,
    squared_distances,
)
from rowmill.operators.lookup import lookup_join, materialize_with_size
from rowmill.sources.scratch import Workspace

CELL_ROWS = 1024
TILE_ROWS = 2048

_STRIP_ROWS = 128
_NODE_KEYS = ["key", "check"]
_TILE_KEYS = ["pool", "cell", "low_slice", "high_slice"]
_GRID_COLUMNS = ["n_dims", "depth", "spread"]


def group_similar_vectors(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Cluster rows by matching those with the same label and a cosine similarity of at least ``threshold``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label`` columns; other columns are ignored. For each row, returns
    ``vec_id``, ``n_links`` (the number of other rows it matches directly), ``component_id`` (the smallest id in its
    connected component) and ``kept`` (true if that id is its own). Similarities are computed in double precision, and
    there are no false negatives.

    A row matches nothing if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different lengths never match. Duplicate rows match each other and each produces an output row.
    A row with a null id can match, but ``component_id`` is null only if the component has no other id.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    vector, label = F.col("embedding"), F.col("label")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    keys = dict(
        zip(
            _NODE_KEYS,
            (F.when(is_valid, F.xxhash64(label, vector)), F.xxhash64(vector, label)),
        )
    )
    keyed_vectors = embeddings.select(
        F.col("vec_id").cast("bigint"), vector, label
    ).withColumns(keys)

    with Workspace(embeddings.sparkSession, "vectors") as workspace:
        duplicate_groups = keyed_vectors.filter(F.col("key").isNotNull()).groupBy(
            *_NODE_KEYS, label, vector
        )
        nodes = duplicate_groups.agg(
            F.min("vec_id").alias("first"), F.count("*").alias("n_rows")
        )
        nodes = workspace.store(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )
        cell_assignments = workspace.store(
            _assign_grid_cells(nodes, threshold, workspace)
        )
        candidates = (
            _build_tiles(cell_assignments, workspace)
            .groupBy(*_TILE_KEYS)
            .applyInArrow(*_make_range_join(threshold))
        )
        candidates = candidates.join(
            cell_assignments.select("node", *_GRID_COLUMNS, "coordinates"), "node"
        )
        candidates = candidates.join(nodes.select("node", "n_rows", vector), "node")
        edges = workspace.store(
            candidates.groupBy(*_TILE_KEYS).applyInArrow(
                *_make_pair_verifier(threshold)
            )
        )
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = label_components(nodes.drop(label, vector), edges, workspace).join(
            degrees, "node", "left"
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1
        components, n_bytes = materialize_with_size(
            components.select(*_NODE_KEYS, n_links.alias("n_links"), "smallest"),
            "groups",
        )

    component_id = F.coalesce("smallest", "vec_id")
    return lookup_join(
        keyed_vectors,
        components,
        _NODE_KEYS,
        "left",
        spread_by=["vec_id"],
        n_bytes=n_bytes,
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _assign_grid_cells(
    nodes: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Compute each vector's coordinates and its cells in every block, using one grid per (label, length) pool."""
    pool_keys = ["label", "n_dims"]
    unit_vectors = nodes.select(
        "node",
        "label",
        F.size("embedding").alias("n_dims"),
        _l2_normalize(F.col("embedding")).alias("unit"),
    )
    centroid = vector_to_array(Summarizer.mean(array_to_vector(F.col("unit"))))
    pools = (
        unit_vectors.groupBy(*pool_keys)
        .agg(F.count("*").alias("size"), centroid.alias("centre"))
        .filter("size > 1")
    )
    grid_exprs = {
        "pool": F.monotonically_increasing_id(),
        "depth": F.greatest(F.ceil(F.log2(F.col("size") / CELL_ROWS)), F.lit(0)),
        "spread": F.sqrt(
            F.greatest(1 - _squared_norm(F.col("centre")), F.lit(0.0)) / F.col("n_dims")
        ),
    }
    members = lookup_join(
        unit_vectors,
        workspace.store(pools.withColumns(grid_exprs)),
        pool_keys,
        spread_by=["node"],
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = {}
        for batch in (batch.sort_by("pool") for batch in batches):
            for pool in (
                batch[begin:end] for begin, end in runs(batch["pool"].to_numpy())
            ):
                n_dims, depth, spread = (
                    pool[name][0].as_py() for name in _GRID_COLUMNS
                )
                if n_dims not in rotations:
                    rotations[n_dims] = rotation_matrix(n_dims)
                points = quantize(
                    (_to_matrix(pool["unit"]) - _to_matrix(pool["centre"][:1]))
                    @ rotations[n_dims]
                )
                cells = _compute_cell_ids(
                    points,
                    Grid.of(depth, spread),
                    block_distance_budget(threshold, n_dims),
                )
                new_cols = {
                    "coordinates": [row.tobytes() for row in points],
                    "cells": cells,
                }
                yield pa.record_batch(
                    {name: pool[name] for name in ("node", "pool", *_GRID_COLUMNS)}
                    | new_cols
                )

    grid_schema = "n_dims INT, depth BIGINT, spread DOUBLE"
    schema = f"node BIGINT, pool BIGINT, {grid_schema}, coordinates BINARY, cells ARRAY<BIGINT>"
    return members.select("node", "pool", *_GRID_COLUMNS, "unit", "centre").mapInArrow(
        assign_cells, schema
    )


def _compute_cell_ids(points: np.ndarray, grid: Grid, budget: int) -> pa.ListArray:
    """Return each point's cell ids across all blocks. A cell id modulo the number of blocks gives its block index."""
    n_blocks = count_blocks(points.shape[1])
    nearby_cells = [
        grid.cells_near(block, budget) for block in np.hsplit(points, n_blocks)
    ]
    rows = np.concatenate([rows for rows, _ in nearby_cells])
    cell_ids = np.concatenate(
        [
            cells * n_blocks + block_idx
            for block_idx, (_, cells) in enumerate(nearby_cells)
        ]
    )
    offsets = np.cumsum([0, *np.bincount(rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, cell_ids[np.argsort(rows, kind="stable")])


def _build_tiles(cell_assignments: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign points to tiles. Cells are split into slices of about ``TILE_ROWS``, and a tile holds one or two slices."""
    block_bytes = 2 * BLOCK_DIMS
    block_idx = F.col("cell") % (F.octet_length("coordinates") / block_bytes).cast(
        "int"
    )
    points = cell_assignments.withColumn("cell", F.explode("cells"))
    point = F.substring(
        "coordinates", (block_idx * block_bytes + 1).cast("int"), block_bytes
    )
    points = points.select("node", "pool", "cell", *_GRID_COLUMNS, point.alias("point"))

    slice_counts = points.groupBy("pool", "cell").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("n_slices")
    )
    points = lookup_join(
        points,
        workspace.store(slice_counts.filter("n_slices > 1")),
        _TILE_KEYS[:2],
        "left",
        spread_by=["node"],
    )
    n_slices = F.coalesce("n_slices", F.lit(1))
    points = points.withColumn("slice", F.pmod(F.xxhash64("node"), n_slices))
    points = points.withColumn("partner", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    slice_exprs = {
        "low_slice": F.least("slice", "partner"),
        "high_slice": F.greatest("slice", "partner"),
    }
    return points.withColumns(slice_exprs).drop("n_slices", "partner")


def _make_range_join(threshold: float) -> tuple:
    """Return an ``applyInArrow`` function and schema for filtering a tile to the points in its candidate pairs."""
    output_cols = [*_TILE_KEYS, "slice", "node"]

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for rows, columns, _ in _iter_candidate_pairs(
            tile, _decode_points(tile["point"]), threshold
        ):
            is_candidate[rows] = is_candidate[columns] = True
        return tile.select(output_cols).filter(is_candidate)

    return filter_candidates, ", ".join(f"{name} BIGINT" for name in output_cols)


def _make_pair_verifier(threshold: float) -> tuple:
    """Return an ``applyInArrow`` function and schema for finding each matched node's parent and degree in a tile."""

    def verify_pairs(tile: pa.Table) -> pa.Table:
        n_dims = tile["n_dims"][0].as_py()
        blocks = np.hsplit(_decode_points(tile["coordinates"]), count_blocks(n_dims))
        *previous_blocks, current_block = blocks[
            : tile["cell"][0].as_py() % len(blocks) + 1
        ]
        vectors = _to_matrix(tile["embedding"].combine_chunks())
        # Scaling by a power of two prevents overflow when squaring and preserves cosine similarity exactly.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        weights = tile["n_rows"].to_numpy()
        nodes = tile["node"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        parent = np.arange(len(tile))
        for rows, columns, pair_mask in _iter_candidate_pairs(
            tile, current_block, threshold
        ):
            for block in previous_blocks:
                if pair_mask.any():
                    pair_mask &= squared_distances(
                        block[rows], block[columns]
                    ) > block_distance_budget(threshold, n_dims)
            if pair_mask.any():
                pair_mask &= (
                    vectors[rows]
                    @ vectors[columns].T
                    / np.outer(norms[rows], norms[columns])
                    >= threshold
                )
                n_links[rows] += pair_mask @ weights[columns]
                n_links[columns] += weights[rows] @ pair_mask
                left, right = np.nonzero(
                    pair_mask & (parent[rows, None] != parent[columns])
                )
                old_roots, new_roots = contract_to_stars(
                    parent[rows[left]], parent[columns[right]]
                )
                parent[old_roots] = new_roots
                parent = parent[parent]
        return pa.table(
            {"node": nodes, "parent": nodes[parent], "n_links": n_links}
        ).filter(n_links > 0)

    return verify_pairs, "node BIGINT, parent BIGINT, n_links BIGINT"


def _iter_candidate_pairs(
    tile: pa.Table, points: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a tile's pairs within the block's distance budget, in chunks of (row indices, column indices, pair mask)."""
    n_dims, depth, spread, cell, low_slice, high_slice = (
        tile[name][0].as_py() for name in (*_GRID_COLUMNS, *_TILE_KEYS[1:])
    )
    grid = Grid.of(depth, spread)
    budget = block_distance_budget(threshold, n_dims)
    left_idx, right_idx = (
        np.flatnonzero(tile["slice"].to_numpy() == slice_id)
        for slice_id in (low_slice, high_slice)
    )
    for begin in range(0, len(left_idx), _STRIP_ROWS):
        rows = left_idx[begin : begin + _STRIP_ROWS]
        columns = right_idx[begin:] if low_slice == high_slice else right_idx
        pair_mask = squared_distances(points[rows], points[columns]) <= budget
        pair_mask = np.triu(pair_mask, 1) if low_slice == high_slice else pair_mask
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        pair_mask = pair_mask[row_mask][:, column_mask]
        pair_mask &= grid.holds_midpoints(
            cell // count_blocks(n_dims), points[rows], points[columns]
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        if row_mask.any():
            yield rows[row_mask], columns[column_mask], pair_mask[row_mask][
                :, column_mask
            ]


def _l2_normalize(vector: Column) -> Column:
    def divide_by_scalar(elements: Column, divisor: Column) -> Column:
        return F.zip_with(
            elements, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
        )

    scaled = divide_by_scalar(
        vector, F.greatest(F.array_max(vector), -F.array_min(vector))
    )
    return divide_by_scalar(scaled, F.sqrt(_squared_norm(scaled)))


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _decode_points(points: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(points.to_pylist()), "<i2").reshape(len(points), -1)
