"""Saving and loading models.

Models are stored as Parquet rows, with one schema shared by all kinds. A fixed-size model takes one row; itemsets
and word vectors can span any number of rows, so they are written and read in parallel. A model is stored either in
its own directory or as an entry, keyed by ``path``, in a catalog table such as ``saved_models``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.messages import INVALID_MODEL_KIND
from rowmill.models.base import Model, PointModel
from rowmill.models.bayes import NaiveBayesModel
from rowmill.models.itemsets import ItemsetModel
from rowmill.models.kmeans import KMeansModel
from rowmill.models.linear import LogisticModel, SvmModel
from rowmill.models.tree import TreeModel
from rowmill.models.words import WordVectorModel
from rowmill.sources.model_folders import read_model_folder, with_kind
from rowmill.sources.tables import write_table

MODEL_KINDS: dict[str, type[Model]] = {
    model.kind: model
    for model in (
        KMeansModel,
        ItemsetModel,
        LogisticModel,
        WordVectorModel,
        TreeModel,
        SvmModel,
        NaiveBayesModel,
    )
}

# Tasks that parse flows validate against these names, so the model classes are not serialized into their closures.
_KIND_NAMES = tuple(MODEL_KINDS)


def require_kind(kind: object) -> str:
    """Validate that ``kind`` is one of :data:`MODEL_KINDS` and return it."""
    if kind not in _KIND_NAMES:
        raise ValueError(
            f"{INVALID_MODEL_KIND} {kind!r} is not one of {', '.join(_KIND_NAMES)}"
        )
    return kind


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write ``model`` to a new directory."""
    write_table(with_kind(model.to_table(spark), model.kind), path)


def load_model(spark: SparkSession, path: str, kind: str) -> Model:
    """Load a model of the expected ``kind`` from the directory ``path``, saved by :func:`save_model` or by MLlib."""
    return model_from_rows(read_model_folder(spark, path), path, kind)


def load_catalogued_model(catalog_df: DataFrame, path: str, kind: str) -> Model:
    """Load the model registered under ``path`` in a catalog table. It must be of the expected ``kind``."""
    return model_from_rows(catalog_df.filter(F.col("path") == path), path, kind)


def model_from_rows(df: DataFrame, path: str, kind: str) -> Model:
    """Deserialize a model of the expected ``kind`` from ``df``. ``path`` is only used in error messages."""
    model_class = MODEL_KINDS[require_kind(kind)]
    if issubclass(model_class, PointModel):
        array_columns = ("vectors", "priors", "nodes", "labels")
        header = df.select(
            "kind",
            *(F.when(F.col("kind") == kind, F.col(c)).alias(c) for c in array_columns),
        ).first()
    else:
        vector_size = F.max(F.array_size(F.get("vectors", 0))).alias("vector_size")
        header = df.agg(
            F.max("kind").alias("kind"), F.max("n_rows").alias("n_rows"), vector_size
        ).first()
    if header is None or header.kind is None:
        raise FileNotFoundError(f"there is no model at {path}")
    if header.kind != kind:
        raise ValueError(f"the model at {path} is of kind {header.kind}, not {kind}")
    return model_class.from_table(df, header)
