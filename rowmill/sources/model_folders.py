"""Loading of single-model folders, in this library's format or the legacy ``pyspark.mllib`` format."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.literals import create_local_df
from rowmill.sources import paths
from rowmill.sources.tables import MODEL_SCHEMA, read_table

_METADATA_SCHEMA = "class STRING, numFeatures INT, algo STRING, distanceMeasure STRING"


def read_model_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the model at ``path`` as a DataFrame with the model schema.

    MLlib models that use unsupported features, such as an intercept, are rejected because their predictions
    would differ after conversion.
    """
    if not paths.exists(spark, paths.join(path, "metadata")):
        return read_table(spark, path, MODEL_SCHEMA)
    metadata = spark.read.json(
        paths.escape_glob(paths.join(path, "metadata")), _METADATA_SCHEMA
    ).first()
    layout = _MLLIB_LAYOUTS.get(metadata and metadata["class"])
    if layout is None:
        raise ValueError(f"the model at {path} is of no known kind")
    data = read_table(spark, paths.join(path, "data"))
    if (
        metadata.algo == "Regression"
        or metadata.distanceMeasure == "cosine"
        or data.filter(layout.refused_if).head()
    ):
        raise ValueError(
            f"the {layout.kind} model at {path} was trained with settings that are not supported"
        )
    return with_kind(layout.convert(data, metadata), layout.kind)


def with_kind(df: DataFrame, kind: str) -> DataFrame:
    """Add any missing model schema columns as nulls and set the model's ``kind``.

    FP-Growth and Word2Vec models may have no rows, so they get a placeholder row that records the kind.
    """
    placeholder_df = create_local_df(
        df.sparkSession, [{}] if kind in ("fpgrowth", "word2vec") else [], MODEL_SCHEMA
    )
    return df.unionByName(placeholder_df, allowMissingColumns=True).withColumn(
        "kind", F.lit(kind)
    )


def _extract_centres(data: DataFrame, metadata: Row) -> DataFrame:
    indexed_centres = F.collect_list(
        F.struct("id", vector_to_array(data["point"]).alias("centre"))
    )
    return data.agg(F.sort_array(indexed_centres)["centre"].alias("vectors"))


def _extract_weights(data: DataFrame, metadata: Row) -> DataFrame:
    """Split the weights by class. MLlib concatenates the weights of classes 1 and up into one vector."""
    weights = F.col("weights")
    n_features = metadata.numFeatures
    start_indices = F.sequence(F.lit(1), F.size(weights), F.lit(n_features))
    weights_by_class = F.transform(
        start_indices, lambda start: F.slice(weights, start, n_features)
    )
    intercept_error = F.raise_error("models with intercepts are not supported")
    vectors = F.when(F.size(weights) % n_features == 0, weights_by_class).otherwise(
        intercept_error
    )
    return data.select(vector_to_array(weights).alias("weights")).select(
        vectors.alias("vectors")
    )


def _extract_likelihoods(data: DataFrame, metadata: Row) -> DataFrame:
    labels_sql = "transform(labels, label -> if(label = rint(label), string(bigint(label)), string(label)))"
    return data.selectExpr(
        f"{labels_sql} AS labels", "pi AS priors", "theta AS vectors"
    )


def _extract_nodes(data: DataFrame, metadata: Row) -> DataFrame:
    node_sql = "struct(nodeId AS node_id, split.feature, split.threshold, int(predict.predict) AS prediction)"
    return data.selectExpr(f"sort_array(collect_list({node_sql})) AS nodes")


def _extract_itemsets(data: DataFrame, metadata: Row) -> DataFrame:
    return data.selectExpr(
        "array(struct(cast(items AS ARRAY<STRING>) AS members, freq)) AS itemsets"
    )


def _extract_word_vectors(data: DataFrame, metadata: Row) -> DataFrame:
    return data.selectExpr(
        "array(word) AS words", "array(cast(vector AS ARRAY<DOUBLE>)) AS vectors"
    )


class _MllibLayout(NamedTuple):
    """Conversion rules for an MLlib model class. A model is rejected if any stored row matches ``refused_if``."""

    kind: str
    convert: Callable[[DataFrame, Row], DataFrame]
    refused_if: str = "false"


_MLLIB_LAYOUTS = {
    f"org.apache.spark.mllib.{class_name}": layout
    for class_name, layout in {
        "clustering.KMeansModel": _MllibLayout("kmeans", _extract_centres),
        "fpm.FPGrowthModel": _MllibLayout("fpgrowth", _extract_itemsets),
        "feature.Word2VecModel": _MllibLayout("word2vec", _extract_word_vectors),
        "tree.DecisionTreeModel": _MllibLayout(
            "decision-tree", _extract_nodes, "split.featureType != 0"
        ),
        "classification.NaiveBayesModel": _MllibLayout(
            "naive-bayes", _extract_likelihoods, "modelType != 'multinomial'"
        ),
        "classification.SVMModel": _MllibLayout(
            "svm", _extract_weights, "intercept != 0 OR NOT threshold <=> 0"
        ),
        "classification.LogisticRegressionModel": _MllibLayout(
            "logistic-regression",
            _extract_weights,
            "intercept != 0 OR NOT threshold <=> 0.5",
        ),
    }.items()
}
