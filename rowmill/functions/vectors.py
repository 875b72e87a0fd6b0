"""Column expressions that score a numeric array column against a model's constant vectors.

Small models are unrolled into plain arithmetic, so scoring runs in one generated loop with no shuffle and no
Python. The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is ten times slower, so wide or
large models are scored with NumPy on Arrow batches instead.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmill.functions.literals import double_sql

Vector = Sequence[float]

MAX_UNROLLED_WIDTH = 40
MAX_UNROLLED_VECTORS = 40


def dot(column: str, weights: Vector) -> Column:
    """Compute the dot product of the feature column and ``weights``."""
    if _can_unroll([weights]):
        return F.expr(_dot_sql(column, weights))
    vector = np.array(weights)
    return _score_with_udf(
        column, lambda points: (points * vector).sum(axis=1), "double"
    )


def predict_class(column: str, weights: Sequence[Vector], biases: Vector) -> Column:
    """Return the class index that maximizes ``bias + weights . features``. Ties go to the lowest index."""
    if _can_unroll(weights):
        return _argmin(
            [
                f"-({double_sql(bias)} + ({_dot_sql(column, w)}))"
                for w, bias in zip(weights, biases)
            ]
        )
    matrix = np.array(weights)
    return _score_with_udf(
        column, lambda points: predict_class_batch(points, matrix, biases), "int"
    )


def predict_class_batch(
    points: np.ndarray, weights: Sequence[Vector], biases: Vector
) -> np.ndarray:
    """Compute :func:`predict_class` for each row of a NumPy matrix."""
    return _running_argmin(
        -(bias + (points * w).sum(axis=1)) for w, bias in zip(weights, biases)
    )[0]


def nearest_centre_batch(points: np.ndarray, centres: Sequence[Vector]) -> np.ndarray:
    """Compute :func:`nearest_centre` for each row of a NumPy matrix."""
    return _nearest_index_and_distance(points, np.array(centres))[0]


def nearest_centre(column: str, centres: Sequence[Vector]) -> Column:
    """Return the index of the nearest centre by Euclidean distance. Ties go to the lowest index."""
    if _can_unroll(centres):
        return _argmin(
            [
                _squared_distance_sql(column, map(double_sql, centre))
                for centre in centres
            ]
        )
    matrix = np.array(centres)
    return _score_with_udf(
        column, lambda points: _nearest_index_and_distance(points, matrix)[0], "int"
    )


def nearest_centre_from_column(
    column: str, centres_column: str, centres: Sequence[Vector]
) -> Column:
    """Compute :func:`nearest_centre`, reading the flattened ``centres`` from ``centres_column``.

    Literals are inlined in the generated code. Reading the centres from a column lets them change between
    iterations without recompiling it.
    """
    if not _can_unroll(centres):
        return nearest_centre(column, centres)
    indices = np.arange(np.size(centres)).reshape(len(centres), -1)
    return _argmin(
        [
            _squared_distance_sql(
                column, (f"get(`{centres_column}`, {i})" for i in row)
            )
            for row in indices
        ]
    )


def min_squared_distance(column: str, centres: Sequence[Vector]) -> Column:
    """Return the squared Euclidean distance to the nearest centre."""
    if _can_unroll(centres):
        return F.expr(
            _least_sql(
                [
                    _squared_distance_sql(column, map(double_sql, centre))
                    for centre in centres
                ]
            )
        )
    matrix = np.array(centres)
    return _score_with_udf(
        column, lambda points: _nearest_index_and_distance(points, matrix)[1], "double"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _can_unroll(vectors: Sequence[Vector]) -> bool:
    return (
        len(vectors) <= MAX_UNROLLED_VECTORS and len(vectors[0]) <= MAX_UNROLLED_WIDTH
    )


def _dot_sql(column: str, weights: Vector) -> str:
    return " + ".join(
        f"get(`{column}`, {i}) * {double_sql(weight)}"
        for i, weight in enumerate(weights)
    )


def _squared_distance_sql(column: str, centre: Iterable[str]) -> str:
    return " + ".join(
        f"power(get(`{column}`, {i}) - {value}, 2)" for i, value in enumerate(centre)
    )


def _least_sql(scores: Sequence[str]) -> str:
    return scores[0] if len(scores) == 1 else f"least({', '.join(scores)})"


def _argmin(scores: Sequence[str]) -> Column:
    # Each score appears twice on purpose: Spark's subexpression elimination evaluates it once in a separate
    # method, which keeps every generated method small enough to be JIT-compiled.
    return F.expr(
        f"int(array_position(array({', '.join(scores)}), {_least_sql(scores)}) - 1)"
    )


def _score_with_udf(
    column: str, score_fn: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    @F.arrow_udf(return_type)
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(score_fn(as_matrix(features)))

    return score_batch(F.col(column).cast("array<double>"))


def _nearest_index_and_distance(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _running_argmin(np.square(points - centre).sum(axis=1) for centre in centres)


def _running_argmin(scores: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and value of each row's minimum score, consuming one score array at a time."""
    min_index, min_score = np.int32(0), np.inf
    for index, score in enumerate(scores):
        min_index = np.where(score < min_score, np.int32(index), min_index)
        min_score = np.fmin(min_score, score)
    return min_index, min_score
