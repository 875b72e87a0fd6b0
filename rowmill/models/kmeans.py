"""k-means clustering by squared Euclidean distance."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowmill.functions.literals import array_literal, create_local_df
from rowmill.functions.vectors import (
    nearest_centre,
    nearest_centre_batch,
    min_squared_distance,
    nearest_centre_from_column,
)
from rowmill.models.base import PointModel, validate_feature_count, to_ml_dataset
from rowmill.operators.columns import with_column_evaluated_once
from rowmill.operators.sampling import DEFAULT_SEED
from rowmill.sources.scratch import cached

_GROUP_N_INIT = 3

# Number of distances computed per batch, sized to fit in the CPU cache.
_DISTANCES_PER_BATCH = 2**16

# Rounding error bound for squared distances computed from dot products, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class KMeansModel(PointModel):
    """Predicts the index of the nearest centre; ties go to the lowest index."""

    centres: list[list[float]]

    kind = "kmeans"

    def prediction(self) -> Column:
        return nearest_centre("features", self.centres)

    def predict_points(self, points: np.ndarray) -> np.ndarray:
        return nearest_centre_batch(points, self.centres)

    def accepts(self, n_features: Column | int) -> Column | bool:
        return n_features == len(self.centres[0])

    def to_entry(self) -> dict:
        return {"vectors": self.centres}

    @classmethod
    def from_table(cls, model_df: DataFrame, first_row: Row) -> Self:
        return cls(first_row.vectors)


def train_kmeans(
    df: DataFrame, k: int, max_iterations: int = 20, seed: int = DEFAULT_SEED
) -> KMeansModel:
    """Fit ``k`` cluster centres to ``features``, or fewer if there are fewer than ``k`` distinct points."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    # Spark ML requires k >= 2; for k = 1, one iteration from any centre converges to the mean. Use the row solver
    # because the block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=max(k, 2), maxIter=max_iterations if k > 1 else 0, seed=seed, solver="row"
    )
    with cached(df):
        validate_feature_count(df)
        model = KMeansModel(
            [
                centre.tolist()
                for centre in estimator.fit(to_ml_dataset(df)).clusterCenters()[:k]
            ]
        )
        return model if k > 1 else refine_centres(model, df, 1)


def fit_kmeans_group(
    points: np.ndarray, k: int, max_iterations: int, seed: int = DEFAULT_SEED
) -> KMeansModel:
    """Fit like :func:`train_kmeans` within one task, keeping the best of several greedy k-means++ restarts."""
    rng = np.random.default_rng(seed)
    median = np.median(points, axis=0)
    runs = []
    # Append each point's squared norm and a 1, so that one matrix product gives its squared distances to all centres.
    augmented = np.column_stack(
        [points - median, np.square(points - median).sum(axis=1), np.ones(len(points))]
    )
    for _ in range(_GROUP_N_INIT):
        centres, labels = _run_lloyd(
            points,
            augmented,
            median,
            _init_kmeans_plus_plus(points, augmented, k, rng),
            max_iterations,
        )
        residuals = points - centres.take(labels, axis=0)
        runs.append((np.square(residuals, out=residuals).sum(), centres.tolist()))
    return KMeansModel(min(runs)[1])


def _squared_distances(centre_offsets: np.ndarray, augmented: np.ndarray) -> np.ndarray:
    return (
        np.column_stack(
            [
                -2 * centre_offsets,
                np.ones(len(centre_offsets)),
                np.square(centre_offsets).sum(axis=1),
            ]
        )
        @ augmented.T
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, augmented: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` distinct points as initial centres using greedy k-means++.

    Each centre after the first is the best of four candidates, sampled in proportion to their squared distance from
    the nearest existing centre.
    """
    centre_indices = [rng.integers(len(points))]
    min_distances = np.square(points - points[centre_indices[0]]).sum(axis=1)
    while (
        len(centre_indices) < k and (cumulative_weights := min_distances.cumsum())[-1]
    ):
        candidates = cumulative_weights.searchsorted(
            rng.random(4) * cumulative_weights[-1], side="right"
        )
        distances = _squared_distances(augmented[candidates, :-2], augmented)
        best = np.minimum(distances, min_distances, out=distances).sum(axis=1).argmin()
        centre_indices.append(candidates[best])
        # Recompute near-zero distances directly: duplicates of a selected point must have a distance of exactly 0.
        nearby = np.flatnonzero(
            distances[best]
            <= _ROUNDING_TOLERANCE**0.5 * augmented[centre_indices[-1], -2]
        )
        distances[best, nearby] = np.minimum(
            min_distances[nearby],
            np.square(points[nearby] - points[centre_indices[-1]]).sum(axis=1),
        )
        min_distances = distances[best]
    return points[centre_indices]


def _run_lloyd(
    points: np.ndarray,
    augmented: np.ndarray,
    median: np.ndarray,
    centres: np.ndarray,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final centres and each point's cluster label.

    A point's distances are recomputed only when the centres have moved enough to close the margin between its nearest
    and second-nearest centre.
    """

    def cluster_stats(labels: np.ndarray, samples: np.ndarray) -> np.ndarray:
        return np.transpose(
            [
                np.bincount(labels, feature, len(centres))
                for feature in (None, *samples.T)
            ]
        )

    def cluster_means(stats: np.ndarray) -> np.ndarray:
        return np.where(
            stats[:, :1], stats[:, 1:] / np.maximum(stats[:, :1], 1), centres
        )

    labels, margins = _find_nearest_with_margins(
        centres - median, augmented, np.arange(len(points))
    )
    stats = cluster_stats(labels, points)
    for _ in range(max_iterations - 1):
        previous_centres, centres = centres, cluster_means(stats)
        shifts = np.linalg.norm(centres - previous_centres, axis=1)
        margins -= (shifts + shifts.max()).take(labels)
        stale_indices = np.flatnonzero(margins <= 0)
        nearest, margins[stale_indices] = _find_nearest_with_margins(
            centres - median, augmented, stale_indices
        )
        if not (is_reassigned := nearest != labels[stale_indices]).any():
            break
        reassigned = stale_indices[is_reassigned]
        nearest = nearest[is_reassigned]
        stats += cluster_stats(nearest, points[reassigned]) - cluster_stats(
            labels[reassigned], points[reassigned]
        )
        labels[reassigned] = nearest
    return cluster_means(cluster_stats(labels, points)), labels


def _find_nearest_with_margins(
    centre_offsets: np.ndarray, augmented: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each point in ``indices``, return its nearest centre and a lower bound on the margin to the next nearest."""
    nearest = np.empty(len(indices), int)
    margins = np.empty(len(indices))
    batch_size = 1 + _DISTANCES_PER_BATCH // len(centre_offsets)
    for start in range(0, len(indices), batch_size):
        batch_slice = slice(start, start + batch_size)
        batch = augmented.take(indices[batch_slice], axis=0)
        distances = _squared_distances(centre_offsets, batch)
        min_distances = distances.min(axis=0)
        nearest[batch_slice] = (distances == min_distances).argmax(axis=0)
        distances[nearest[batch_slice], np.arange(len(batch))] = np.inf
        error = _ROUNDING_TOLERANCE * (batch[:, -2] + np.abs(min_distances))
        margins[batch_slice] = np.sqrt(
            np.maximum(distances.min(axis=0) - error, 0)
        ) - np.sqrt(np.abs(min_distances) + error)
    return nearest, margins


def refine_centres(
    model: KMeansModel, df: DataFrame, max_iterations: int
) -> KMeansModel:
    """Warm-start from a model on new data, preserving cluster indices. Spark ML does not accept initial centres.

    Each iteration moves every centre to the mean of its points; empty clusters keep their centre. Tasks aggregate
    map-side, so only one row per centre and task is shuffled.
    """
    centres = model.centres
    mean_expr = F.expr(
        f"array({', '.join(f'avg(get(features, {i}))' for i in range(len(centres[0])))})"
    )
    with cached(df):
        for _ in range(max_iterations):
            with_centres_df = with_column_evaluated_once(
                df, "centres", array_literal(list(chain(*centres)), "double")
            )
            assigned_df = with_centres_df.select(
                nearest_centre_from_column("features", "centres", centres).alias(
                    "cluster"
                ),
                "features",
            )
            means = dict(assigned_df.groupBy("cluster").agg(mean_expr).collect())
            new_centres = [
                means.get(cluster, centre) for cluster, centre in enumerate(centres)
            ]
            if new_centres == centres:
                break
            centres = new_centres
    return KMeansModel(centres)


def compute_cluster_costs(models: Sequence[KMeansModel], df: DataFrame) -> DataFrame:
    """Compute the per-cluster cost of each model in a single pass over the data.

    Return one row per ``model`` (its index) and ``cluster``, with the ``centre``, the number of assigned points
    (``n_points``) and the sum of their squared distances to the centre (``cost``).
    """
    assignments = [
        F.struct(
            F.lit(index).alias("model"),
            model.prediction().alias("cluster"),
            F.lit(1).alias("n_points"),
            min_squared_distance("features", model.centres).alias("cost"),
        )
        for index, model in enumerate(models)
    ]
    # Add a zero row per cluster so that empty clusters still appear in the result.
    zero_rows = [
        {"model": index, "cluster": cluster, "n_points": 0, "cost": 0.0}
        for index, model in enumerate(models)
        for cluster in range(len(model.centres))
    ]
    centres = array_literal([model.centres for model in models], "array<array<double>>")
    return (
        df.select(
            *(
                assignment.alias(f"model_{index}")
                for index, assignment in enumerate(assignments)
            )
        )
        .select(F.inline(F.array("*")))
        .unionByName(
            create_local_df(
                df.sparkSession,
                zero_rows,
                "model INT, cluster INT, n_points INT, cost DOUBLE",
            )
        )
        .groupBy("model", "cluster")
        .agg(F.sum("n_points").alias("n_points"), F.sum("cost").alias("cost"))
        .select(
            "model",
            "cluster",
            F.get(F.get(centres, "model"), "cluster").alias("centre"),
            "n_points",
            "cost",
        )
    )
