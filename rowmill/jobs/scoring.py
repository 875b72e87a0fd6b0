"""Batch scoring jobs for saved models. Each job parses, scores and writes in a single scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.jobs import inputs
from rowmill.models.base import predict
from rowmill.sources.scratch import resolve_output_path
from rowmill.sources.tables import write_table


def score_kmeans_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "zones",
    output: str | None = None
) -> DataFrame:
    """Write each point's nearest cluster using a saved k-means model."""
    kmeans_model = inputs.load_point_model(spark, data_dir, model, "kmeans")
    scored_df = predict(
        kmeans_model, inputs.load_points(spark, data_dir, source), ["line_id"]
    )
    return write_table(
        scored_df.withColumnRenamed("prediction", "cluster"),
        resolve_output_path(spark, output, "scores"),
    )


def score_logistic_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "risk",
    output: str | None = None
) -> DataFrame:
    """Write each point's class 1 probability and predicted class using a saved binary logistic regression model."""
    lr_model = inputs.load_point_model(spark, data_dir, model, "logistic-regression")
    probability = lr_model.probability()
    prediction = lr_model.prediction()
    return _score_points(
        spark, data_dir, source, output, probability=probability, prediction=prediction
    )


def score_multiclass_logistic_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "grades",
    output: str | None = None
) -> DataFrame:
    """Write each point's predicted class using a saved logistic regression model with any number of classes."""
    lr_model = inputs.load_point_model(spark, data_dir, model, "logistic-regression")
    return _score_points(
        spark, data_dir, source, output, prediction=lr_model.prediction()
    )


def score_tree_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "triage",
    output: str | None = None
) -> DataFrame:
    """Write each point's predicted class using a saved decision tree."""
    tree_model = inputs.load_point_model(spark, data_dir, model, "decision-tree")
    return _score_points(
        spark, data_dir, source, output, prediction=tree_model.prediction()
    )


def score_svm_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "screen",
    output: str | None = None
) -> DataFrame:
    """Write each point's margin and predicted class using a saved support vector machine."""
    svm_model = inputs.load_point_model(spark, data_dir, model, "svm")
    return _score_points(
        spark,
        data_dir,
        source,
        output,
        margin=svm_model.margin(),
        prediction=svm_model.prediction(),
    )


def score_naive_bayes_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "topics",
    output: str | None = None
) -> DataFrame:
    """Write each count row's predicted class using a saved naive Bayes model. Input labels do not affect predictions."""
    nb_model = inputs.load_saved_model(spark, data_dir, model, "naive-bayes")
    scored_df = predict(
        nb_model, inputs.load_labelled_counts(spark, data_dir, source), ["line_id"]
    )
    return write_table(
        scored_df.select("line_id", F.col("prediction").cast("int")),
        resolve_output_path(spark, output, "scores"),
    )


def score_with_many_models(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Write zone, risk, screen and triage predictions as separate columns, reading and cleaning the points once."""
    predictions = {
        column: inputs.load_point_model(spark, data_dir, model_name, kind).prediction()
        for column, model_name, kind in (
            ("zone", "zones", "kmeans"),
            ("risk", "risk", "logistic-regression"),
            ("screen", "screen", "svm"),
            ("triage", "triage", "decision-tree"),
        )
    }
    return _score_points(spark, data_dir, source, output, **predictions)


def _score_points(
    spark: SparkSession,
    data_dir: str,
    source: str | None,
    output: str | None,
    **scores: Column
) -> DataFrame:
    scored_df = (
        inputs.load_points(spark, data_dir, source).withColumns(scores).drop("features")
    )
    return write_table(scored_df, resolve_output_path(spark, output, "scores"))
