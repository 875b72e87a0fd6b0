"""Base classes and utilities shared by all models and trainers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.literals import create_local_df
from rowmill.functions.numbers import all_finite
from rowmill.functions.vectors import as_matrix
from rowmill.operators.columns import with_column_evaluated_once
from rowmill.session import get_broadcast_limit
from rowmill.sources.tables import MODEL_SCHEMA

_INDEXED_VALUE_BYTES = 16


class InvalidTrainingDataError(ValueError):
    """Raised when the training data cannot be used to fit a model."""


class EmptyTrainingDataError(InvalidTrainingDataError):
    """Raised when the training data has no rows with features."""

    def __init__(self) -> None:
        super().__init__("there are no features to learn from")


class Model(ABC):
    """A trained model. ``kind`` identifies the trainer, and ``reads`` is the input column for training and scoring."""

    kind: ClassVar[str]
    reads: ClassVar[str]

    @abstractmethod
    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``prediction`` for each row."""

    @abstractmethod
    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with a subset of the model schema's columns."""

    @classmethod
    @abstractmethod
    def from_table(cls, model_df: DataFrame, first_row: Row) -> Self:
        """Load the model stored in ``model_df``. ``first_row`` holds only the fixed-size fields of its first row."""


class PointModel(Model):
    """A fixed-size model that scores a numeric ``features`` array with a single column expression."""

    reads = "features"

    @abstractmethod
    def prediction(self) -> Column:
        """Build the prediction expression for rows whose feature count the model :meth:`accepts`."""

    @abstractmethod
    def predict_points(self, points: np.ndarray) -> np.ndarray:
        """Compute the :meth:`prediction` for each row of a feature matrix, locally within a task."""

    @abstractmethod
    def accepts(self, n_features: Column | int) -> Column | bool:
        """Return whether the model can score rows with ``n_features`` features."""

    @abstractmethod
    def to_entry(self) -> dict:
        """Serialize the model to a single row of the model schema."""

    def predict(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        n_features = F.size("features")
        error_message = F.format_string(
            f"the {self.kind} model cannot score a row of %d features", n_features
        )
        validated = F.when(self.accepts(n_features), F.col("features")).otherwise(
            F.raise_error(error_message)
        )
        return with_column_evaluated_once(df, "features", validated).select(
            *keep_cols, self.prediction().alias("prediction")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, [self.to_entry()], MODEL_SCHEMA)


def predict(
    first: Model | DataFrame, second: Model | DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Score a DataFrame with a model, passed in either order. Return ``keep_cols`` and a ``prediction`` per row."""
    model, df = (first, second) if isinstance(first, Model) else (second, first)
    if not isinstance(model, Model) or not isinstance(df, DataFrame):
        raise TypeError("predict takes one model and one DataFrame")
    return model.predict(df, keep_cols)


def require_row_key(key_cols: Sequence[str]) -> list[str]:
    """Require at least one key column, which join-based models need to group their results by input row."""
    if not key_cols:
        raise ValueError("name the columns that identify a row")
    return list(key_cols)


def sum_over_batches(
    df: DataFrame, sum_batch: Callable[[pa.RecordBatch], np.ndarray], n_values: int
) -> np.ndarray:
    """Sum the equal-length vectors that ``sum_batch`` returns for each batch. Each task emits one partial sum.

    ``n_values`` is the total number of elements across the partial sums. If their size exceeds the broadcast limit,
    they are aggregated with a shuffle before being collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(sum_batch(batch) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(len(total)), "total": total})

    sums_df = df.mapInArrow(sum_partition, "place BIGINT, total DOUBLE")
    if n_values * _INDEXED_VALUE_BYTES > get_broadcast_limit(df.sparkSession):
        sums_df = sums_df.groupBy("place").sum("total")
    return np.bincount(*(column.to_numpy() for column in sums_df.toArrow().columns))


def to_ml_dataset(df: DataFrame, n_classes: int | None = None) -> DataFrame:
    """Convert ``features``, and ``label`` if ``n_classes`` is given, to the format Spark ML expects."""
    columns = [array_to_vector("features").alias("features")]
    if n_classes is not None:
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        columns.append(
            F.col("label").cast("double").alias("label", metadata=label_metadata)
        )
    return df.select(columns)


def validate_feature_count(df: DataFrame, n_classes: int | None = None) -> int:
    """Validate the training data and return the number of features.

    All ``features`` arrays must have the same length and contain only finite values. If ``n_classes`` is given, every
    ``label`` must be a valid class index.
    """
    if n_classes is not None and n_classes < 2:
        raise ValueError(f"a classifier needs at least 2 classes, not {n_classes}")
    label = F.col("label")
    n_features = F.size("features")
    is_valid_label = (
        F.lit(True)
        if n_classes is None
        else label.between(0, n_classes - 1) & (label == F.rint(label))
    )
    min_features, max_features, n_non_finite, n_invalid_labels = df.agg(
        F.min(n_features),
        F.max(n_features),
        F.count_if(~all_finite(F.col("features")).eqNullSafe(True)),
        F.count_if(~is_valid_label.eqNullSafe(True)),
    ).first()
    return _validate_training_stats(
        min_features, max_features, n_non_finite, n_invalid_labels, n_classes
    )


def to_validated_matrix(table: pa.Table, n_classes: int | None = None) -> np.ndarray:
    """Validate one group's rows as in :func:`validate_feature_count` and return their ``features`` as a matrix."""
    features = table["features"].combine_chunks()
    labels = table["label"].to_numpy()
    lengths = pc.min_max(features.value_lengths()).as_py()
    non_finite_rows = (
        pc.list_parent_indices(features)
        .filter(pc.invert(pc.is_finite(features.flatten())))
        .unique()
    )
    n_valid_labels = (
        np.sum((labels >= 0) & (labels < n_classes) & (labels == np.rint(labels)))
        if n_classes
        else len(table)
    )
    _validate_training_stats(
        lengths["min"],
        lengths["max"],
        len(non_finite_rows),
        len(table) - n_valid_labels,
        n_classes,
    )
    return as_matrix(features)


def _validate_training_stats(
    min_features: int,
    max_features: int,
    n_non_finite: int,
    n_invalid_labels: int,
    n_classes: int | None,
) -> int:
    if not max_features:
        raise EmptyTrainingDataError
    if min_features != max_features:
        raise InvalidTrainingDataError(
            f"rows must be equally wide, but have from {min_features} to {max_features} features"
        )
    if n_non_finite:
        raise InvalidTrainingDataError(
            f"{n_non_finite} rows have a feature that is no finite number"
        )
    if n_invalid_labels:
        raise InvalidTrainingDataError(
            f"{n_invalid_labels} rows have a label that is no class from 0 to {n_classes - 1}"
        )
    return max_features
