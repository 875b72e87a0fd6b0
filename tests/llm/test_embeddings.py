import numpy as np
import pytest

from rowmill.llm import embeddings, jobs
from rowmill.llm.embeddings import group_similar_vectors
from rowmill.llm.jobs_sql import VECTOR_GROUPS_SQL
from rowmill.llm.subspaces import Grid, squared_distances
from tests.llm.support import (
    make_df,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_same_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


@pytest.mark.parametrize(("n_dims", "threshold"), [(64, 0.98), (13, 0.9)])
def test_matches_brute_force_on_fine_grid_with_oversized_cells(
    spark, monkeypatch, no_broadcasts, n_dims, threshold
):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 16)
    monkeypatch.setattr(embeddings, "TILE_ROWS", 70)
    monkeypatch.setattr(embeddings, "_STRIP_ROWS", 25)
    rng = np.random.default_rng(n_dims)
    # A third of the rows cluster around one centroid; noise puts cosine similarities on both sides of the threshold.
    centroids = rng.standard_normal((80, n_dims))[
        np.maximum(0, rng.integers(-40, 80, 420))
    ]
    vectors = (
        centroids + rng.standard_normal(centroids.shape) * (1 - threshold) ** 0.5
    ) * rng.uniform(0.1, 9, (420, 1))
    vectors[:30] = vectors[30:40].repeat(3, axis=0)
    ids = rng.permutation(420).tolist()
    labels = (rng.random(420) < 0.8).astype(int)

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(420, dtype=bool)
    )
    groups = find_connected_components(ids, lambda i, j: adjacency[i, j])
    expected = [
        (vec_id, n, group, vec_id == group)
        for vec_id, n, group in zip(ids, adjacency.sum(axis=1).tolist(), groups)
    ]
    df = make_df(spark, zip(ids, vectors.tolist(), labels.tolist()), VECTOR_SCHEMA)
    assert_same_rows(group_similar_vectors(df, threshold), expected)


def test_each_near_pair_is_assigned_to_exactly_one_shared_cell():
    points = np.random.default_rng(3).normal(0, 500, (150, 8)).astype(np.int16)
    grid = Grid.of(depth=11, spread=0.03)
    max_squared_distance = 1200**2
    row_indices, cells = grid.cells_near(points, max_squared_distance)
    assignment_counts = np.zeros((150, 150), int)
    for cell in np.unique(cells):
        members = row_indices[cells == cell]
        assignment_counts[np.ix_(members, members)] += grid.holds_midpoints(
            cell, points[members], points[members]
        )
    is_near = squared_distances(points, points) <= max_squared_distance
    assert is_near.sum() > 1000 and (assignment_counts[is_near] == 1).all()


def test_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (10, [1.0, 0.0], None),
        (11, [1.0, 0.0], None),
        (12, [1.0, 0.0], 2),
        (13, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(14, [-1.0, 0.0], 1), (None, [0.0, 1.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(2, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [1.0, -0.0], 1)]
    rows += [(1, [1e300, 1e298], 1), (None, [1e-300, 0.0], 1)]
    duplicates = [(vec_id, 4, 1, vec_id == 1) for vec_id in (2, 2, 3, 1, None)]
    assert_same_rows(
        group_similar_vectors(
            with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
        ),
        singletons + duplicates,
    )


def test_cosine_similarity_threshold_is_inclusive(spark):
    df = make_df(
        spark,
        [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], 1), (3, [4.0, -3.000001], 1)],
        VECTOR_SCHEMA,
    )
    assert_same_rows(
        group_similar_vectors(df, 0.8),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_empty_table(spark):
    assert group_similar_vectors(make_df(spark, [], VECTOR_SCHEMA)).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.find_near_duplicate_vectors(spark, data_dir), data_dir, VECTOR_GROUPS_SQL
    )
