"""Multinomial naive Bayes, with classes taken from the labels in the training data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowmill.functions.literals import array_literal
from rowmill.functions.vectors import predict_class, predict_class_batch
from rowmill.models.base import (
    EmptyTrainingDataError,
    PointModel,
    InvalidTrainingDataError,
)

# Finite substitute for log(0) during scoring, so that a zero count contributes 0 instead of NaN.
_LOG_OF_ZERO = -1e290


@dataclass(frozen=True)
class NaiveBayesModel(PointModel):
    """Predicts the label that maximizes ``log_prior + features @ log_likelihoods``; ties go to the lowest label."""

    labels: list[int] | list[float]
    log_priors: list[float]
    log_likelihoods: list[list[float]]

    kind = "naive-bayes"

    def prediction(self) -> Column:
        weights = [
            [max(weight, _LOG_OF_ZERO) for weight in row]
            for row in self.log_likelihoods
        ]
        label_type = (
            "bigint"
            if all(isinstance(label, int) for label in self.labels)
            else "double"
        )
        return F.get(
            array_literal(self.labels, label_type),
            predict_class("features", weights, self.log_priors),
        )

    def predict_points(self, points: np.ndarray) -> np.ndarray:
        weights = np.maximum(self.log_likelihoods, _LOG_OF_ZERO)
        return np.array(self.labels)[
            predict_class_batch(points, weights, self.log_priors)
        ]

    def accepts(self, n_features: Column | int) -> Column | bool:
        return n_features == len(self.log_likelihoods[0])

    def to_entry(self) -> dict:
        return {
            "labels": list(map(repr, self.labels)),
            "priors": self.log_priors,
            "vectors": self.log_likelihoods,
        }

    @classmethod
    def from_table(cls, model_df: DataFrame, first_row: Row) -> Self:
        label_strings = first_row.labels or map(str, range(len(first_row.priors)))
        labels = [
            int(text) if text.lstrip("-").isdigit() else float(text)
            for text in label_strings
        ]
        return cls(labels, first_row.priors, first_row.vectors)


def train_naive_bayes(rows: DataFrame, smoothing: float = 1.0) -> NaiveBayesModel:
    """Train on ``label`` and non-negative ``features`` in a single aggregation, without caching.

    ``smoothing`` is added to each class's row count and to each of its feature sums. Spark ML is not used
    because it would reindex non-consecutive labels.
    """
    if not 0 <= smoothing < math.inf:
        raise ValueError(f"smoothing must be a number from 0, not {smoothing!r}")
    return build_model_from_stats(aggregate_class_stats(rows).toArrow(), smoothing)


def aggregate_class_stats(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the row count ``n`` and sum ``total`` (null if any value is invalid) per group, label and feature."""
    features = F.col("features").cast("array<double>")
    exploded_df = rows.select(
        *group_cols, "label", F.posexplode_outer(features).alias("pos", "value")
    )
    all_valid = F.count_if(
        (F.col("value") >= 0) & (F.col("value") < math.inf)
    ) == F.count("*")
    total = F.when(all_valid, F.sum("value")).alias("total")
    return exploded_df.groupBy(*group_cols, "label", "pos").agg(
        F.count("*").alias("n"), total
    )


def build_model_from_stats(stats: pa.Table, smoothing: float) -> NaiveBayesModel:
    """Build a model from one group's :func:`aggregate_class_stats` output."""
    labels, class_counts, feature_sums = _compute_class_sums(stats)
    all_integers = all(abs(label) < 2**63 and label == int(label) for label in labels)
    labels = list(map(int if all_integers else float, labels))
    return NaiveBayesModel(
        labels,
        _log_normalize(class_counts + smoothing),
        _log_normalize(feature_sums + smoothing),
    )


def _compute_class_sums(stats: pa.Table) -> tuple[list[float], np.ndarray, np.ndarray]:
    """Return the sorted labels with their row counts and feature sums. The result is the same size as the model."""
    if not len(stats):
        raise EmptyTrainingDataError
    if stats["total"].null_count:
        raise InvalidTrainingDataError(
            "naive Bayes needs features that are finite and not negative"
        )

    stats = stats.sort_by([("label", "ascending"), ("pos", "ascending")])
    labels, feature_counts = np.unique(stats["label"].to_numpy(), return_counts=True)
    if not np.isfinite(labels).all():
        raise InvalidTrainingDataError("some rows have no finite label")
    row_counts = stats["n"].to_numpy()
    if (
        np.ptp(feature_counts)
        or np.ptp(row_counts.reshape(len(labels), -1), axis=1).any()
    ):
        raise InvalidTrainingDataError("rows must be equally wide")
    return (
        labels.tolist(),
        row_counts[:: feature_counts[0]],
        stats["total"].to_numpy().reshape(len(labels), -1),
    )


def _log_normalize(counts: np.ndarray) -> list:
    """Normalize each row of counts to log probabilities."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            counts > 0, np.log(counts / counts.sum(axis=-1, keepdims=True)), -math.inf
        ).tolist()
