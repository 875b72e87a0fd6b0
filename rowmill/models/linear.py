"""Linear classifiers without an intercept: logistic regression and the support vector machine."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowmill.functions.vectors import predict_class, predict_class_batch, dot
from rowmill.models.base import PointModel, validate_feature_count, to_ml_dataset
from rowmill.models.hinge import minimise_by_passes, minimise_hinge
from rowmill.models.lbfgs import minimize
from rowmill.sources.scratch import cached

SVM_REG_PARAM = 0.01


@dataclass(frozen=True)
class LogisticModel(PointModel):
    """Logistic regression model that predicts the highest-scoring class, breaking ties by lowest class index.

    ``weights`` holds one weight vector per class, starting at class 1. Class 0 is the reference class and scores 0.
    """

    weights: list[list[float]]

    kind = "logistic-regression"

    @property
    def class_weights(self) -> list[list[float]]:
        """The weight vectors of all classes, including the zero vector for class 0."""
        return [[0.0] * len(self.weights[0]), *self.weights]

    def prediction(self) -> Column:
        return predict_class(
            "features", self.class_weights, [0.0] * len(self.class_weights)
        )

    def predict_points(self, points: np.ndarray) -> np.ndarray:
        return predict_class_batch(
            points, self.class_weights, [0.0] * len(self.class_weights)
        )

    def probability(self) -> Column:
        """Return the probability of class 1. Only binary models are supported."""
        if len(self.weights) != 1:
            raise ValueError(f"the model has {len(self.class_weights)} classes, not 2")
        return 1 / (1 + F.exp(-dot("features", self.weights[0])))

    def accepts(self, n_features: Column | int) -> Column | bool:
        return n_features == len(self.weights[0])

    def to_entry(self) -> dict:
        return {"vectors": self.weights}

    @classmethod
    def from_table(cls, model_df: DataFrame, header: Row) -> Self:
        return cls(header.vectors)


@dataclass(frozen=True)
class SvmModel(PointModel):
    """Linear SVM that predicts 1 for a positive margin and 0 otherwise."""

    weights: list[float]

    kind = "svm"

    def margin(self) -> Column:
        """Return the dot product of the weights and features."""
        return dot("features", self.weights)

    def prediction(self) -> Column:
        return (F.nanvl(self.margin(), F.lit(0.0)) > 0).cast("int")

    def predict_points(self, points: np.ndarray) -> np.ndarray:
        return ((points * self.weights).sum(axis=1) > 0).astype(int)

    def accepts(self, n_features: Column | int) -> Column | bool:
        return n_features == len(self.weights)

    def to_entry(self) -> dict:
        return {"vectors": [self.weights]}

    @classmethod
    def from_table(cls, model_df: DataFrame, header: Row) -> Self:
        return cls(header.vectors[0])


def train_logistic(
    rows: DataFrame, n_classes: int = 2, max_iterations: int = 100
) -> LogisticModel:
    """Train unregularized logistic regression on the ``label`` and ``features`` columns."""
    family = "binomial" if n_classes == 2 else "multinomial"
    estimator = LogisticRegression(
        family=family, fitIntercept=False, regParam=0.0, maxIter=max_iterations
    )
    with cached(rows):
        validate_feature_count(rows, n_classes)
        train_df = to_ml_dataset(rows, n_classes)
        weights = _fit_with_constant_features(
            train_df, lambda df: estimator.fit(df).coefficientMatrix.toArray()
        )
    return LogisticModel(
        (weights if n_classes == 2 else weights[1:] - weights[0]).tolist()
    )


def train_svm(
    rows: DataFrame, max_iterations: int = 100, penalty: float = SVM_REG_PARAM
) -> SvmModel:
    """Train a linear SVM on 0/1 labels, minimizing mean hinge loss plus the L2 term ``penalty / 2 * ||w||^2``."""
    if not penalty > 0:
        raise ValueError(f"the penalty must be above 0, not {penalty!r}")
    with cached(rows):
        return SvmModel(
            minimise_hinge(
                rows, validate_feature_count(rows, 2), penalty, max_iterations + 1
            ).tolist()
        )


def fit_logistic_group(
    points: np.ndarray, labels: np.ndarray, n_classes: int, max_iterations: int
) -> LogisticModel:
    """Fit like :func:`train_logistic`, but in memory within one task. Features are whitened to speed up convergence."""
    scale = np.where(points.any(axis=0), np.abs(points).max(axis=0), 1)
    _, singular_values, components = np.linalg.svd(points / scale, full_matrices=False)
    rank_mask = singular_values > 1e-12 * singular_values[0]
    whitening = (
        components[rank_mask]
        / singular_values[rank_mask, np.newaxis]
        / scale
        * len(points) ** 0.5
    )
    whitened = whitening @ points.T
    one_hot = np.arange(n_classes)[:, np.newaxis] == labels

    def log_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.vstack(
            [
                np.zeros(len(points)),
                weights.reshape(n_classes - 1, len(whitened)) @ whitened,
            ]
        )
        scores -= np.logaddexp.reduce(scores)
        return -scores[one_hot].mean(), (
            (np.exp(scores) - one_hot)[1:] @ whitened.T
        ).ravel() / len(points)

    solution = minimize(
        log_loss,
        np.zeros((n_classes - 1) * len(whitened)),
        max_iterations,
        tolerance=1e-10,
    )
    return LogisticModel(
        (solution.reshape(n_classes - 1, len(whitened)) @ whitening).tolist()
    )


def fit_svm_group(rows: pa.Table, n_features: int, max_iterations: int) -> SvmModel:
    """Fit like :func:`train_svm`, but in memory within one task."""
    batches = rows.to_batches(max_chunksize=10_000)
    weights = minimise_by_passes(
        lambda func: sum(map(func, batches)),
        n_features,
        SVM_REG_PARAM,
        max_iterations + 1,
    )
    return SvmModel(weights.tolist())


def _fit_with_constant_features(
    train_df: DataFrame, fit: Callable[[DataFrame], np.ndarray]
) -> np.ndarray:
    """Fit a weight matrix that also covers constant features, which are commonly used as an intercept term.

    Spark ML assigns weight 0 to zero-variance features. Appending an all-zero row gives them nonzero variance.
    Without an intercept, that row's loss is independent of the weights.
    """
    stddevs = train_df.agg(Summarizer.std(F.col("features"))).first()[0].toArray()
    if stddevs.all() and (weights := fit(train_df)).any(axis=0).all():
        return weights
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(stddevs)))
    return fit(
        train_df.union(
            train_df.sparkSession.range(0, 1, 1, 1).select(zero_vector, F.lit(0.0))
        )
    )
