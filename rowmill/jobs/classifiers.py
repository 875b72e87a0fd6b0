"""Jobs that train classifiers, either to save them or to score data in the same run."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.literals import create_local_df
from rowmill.jobs import inputs
from rowmill.jobs.inputs import FOUR_CLASS_LAYOUT, TWO_CLASS_LAYOUT
from rowmill.models.base import predict
from rowmill.models.bayes import train_naive_bayes
from rowmill.models.linear import train_logistic, train_svm
from rowmill.models.tree import train_tree
from rowmill.operators.sampling import key_is_sampled
from rowmill.session import map_concurrently
from rowmill.sources.scratch import cached, resolve_output_path
from rowmill.sources.tables import write_table

_BAYES_PARAMETERS_SCHEMA = (
    "label BIGINT, feature INT, log_prior DOUBLE, log_likelihood DOUBLE"
)


def train_logistic_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    max_iterations: int = 100,
) -> DataFrame:
    """Train and save a binary logistic regression model, and return its feature weights."""
    output = resolve_output_path(spark, output, "logistic")
    examples = inputs.load_training_examples(
        spark, data_dir, TWO_CLASS_LAYOUT, source
    ).drop("line_id")
    model = inputs.save_and_reload(
        spark,
        train_logistic(examples, TWO_CLASS_LAYOUT.n_classes, max_iterations),
        output,
    )
    return _weights_to_df(spark, model.weights).drop("label")


def train_multiclass_logistic_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    max_iterations: int = 100,
) -> DataFrame:
    """Train and save a four-class logistic regression model, and return its weights. Class 0 weights are zero."""
    output = resolve_output_path(spark, output, "multiclass-logistic")
    examples = inputs.load_training_examples(
        spark, data_dir, FOUR_CLASS_LAYOUT, source
    ).drop("line_id")
    model = inputs.save_and_reload(
        spark,
        train_logistic(examples, FOUR_CLASS_LAYOUT.n_classes, max_iterations),
        output,
    )
    return _weights_to_df(spark, model.class_weights)


def train_svm_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    max_iterations: int = 100,
) -> DataFrame:
    """Train and save a linear SVM, and return its feature weights."""
    output = resolve_output_path(spark, output, "svm")
    examples = inputs.load_training_examples(
        spark, data_dir, TWO_CLASS_LAYOUT, source
    ).drop("line_id")
    model = inputs.save_and_reload(spark, train_svm(examples, max_iterations), output)
    return _weights_to_df(spark, [model.weights]).drop("label")


def train_tree_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    max_depth: int = 5,
) -> DataFrame:
    """Train and save a four-class decision tree, and return its nodes."""
    output = resolve_output_path(spark, output, "tree")
    examples = inputs.load_training_examples(
        spark, data_dir, FOUR_CLASS_LAYOUT, source
    ).drop("line_id")
    model = inputs.save_and_reload(
        spark, train_tree(examples, FOUR_CLASS_LAYOUT.n_classes, max_depth), output
    )
    schema = "node_id INT, feature INT, threshold DOUBLE, n_rows BIGINT, prediction INT"
    return create_local_df(spark, [asdict(node) for node in model.nodes], schema)


@inputs.empty_if_no_training_data(_BAYES_PARAMETERS_SCHEMA)
def train_naive_bayes_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    smoothing: float = 1.0,
) -> DataFrame:
    """Train a naive Bayes model on the count rows, save it, and return its log priors and log likelihoods."""
    output = resolve_output_path(spark, output, "naive-bayes")
    model = inputs.save_and_reload(
        spark,
        train_naive_bayes(
            inputs.load_labelled_counts(spark, data_dir, source), smoothing
        ),
        output,
    )
    parameters = [
        {
            "label": label,
            "feature": feature,
            "log_prior": log_prior,
            "log_likelihood": log_likelihood,
        }
        for label, log_prior, log_likelihoods in zip(
            model.labels, model.log_priors, model.log_likelihoods
        )
        for feature, log_likelihood in enumerate(log_likelihoods)
    ]
    return create_local_df(spark, parameters, _BAYES_PARAMETERS_SCHEMA)


def classify_points_logistic(
    spark: SparkSession,
    data_dir: str,
    *,
    training_source: str | None = None,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train a four-class logistic regression model on the labelled points and write predictions for new points."""
    output = resolve_output_path(spark, output, "point-classes")
    points = inputs.load_points(spark, data_dir, source)
    examples = inputs.load_training_examples(
        spark, data_dir, FOUR_CLASS_LAYOUT, training_source
    ).drop("line_id")
    return write_table(
        predict(
            train_logistic(examples, FOUR_CLASS_LAYOUT.n_classes), points, ["line_id"]
        ),
        output,
    )


def classify_points_svm(
    spark: SparkSession,
    data_dir: str,
    *,
    training_source: str | None = None,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train a binary SVM and write predictions for new points."""
    output = resolve_output_path(spark, output, "point-classes")
    points = inputs.load_points(spark, data_dir, source)
    examples = inputs.load_training_examples(
        spark, data_dir, TWO_CLASS_LAYOUT, training_source
    ).drop("line_id")
    return write_table(predict(train_svm(examples), points, ["line_id"]), output)


@inputs.empty_if_no_training_data("line_id BIGINT, label INT, leaf INT, prediction INT")
def classify_rows_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train a two-class decision tree and write the leaf and prediction for each training row."""
    output = resolve_output_path(spark, output, "tree-classes")
    with cached(
        inputs.load_training_examples(spark, data_dir, TWO_CLASS_LAYOUT, source)
    ) as examples:
        tree = train_tree(examples, TWO_CLASS_LAYOUT.n_classes)
        scored_df = examples.withColumns(
            {"leaf": tree.leaf(), "prediction": tree.prediction()}
        )
        return write_table(scored_df.drop("features"), output)


@inputs.empty_if_no_training_data("label BIGINT, prediction BIGINT, n_rows BIGINT")
def naive_bayes_confusion(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    smoothing: float = 0.5,
) -> DataFrame:
    """Train a naive Bayes model and return its confusion matrix on the training data."""
    examples = inputs.load_labelled_counts(spark, data_dir, source)
    scored_df = predict(train_naive_bayes(examples, smoothing), examples, ["label"])
    return scored_df.groupBy("label", "prediction").agg(F.count("*").alias("n_rows"))


def compare_classifiers(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Train three binary classifiers on the same data and count each one's correct predictions on that data."""
    trainers = [
        train_logistic,
        train_svm,
        partial(train_tree, n_classes=TWO_CLASS_LAYOUT.n_classes),
    ]
    with cached(
        inputs.load_training_examples(spark, data_dir, TWO_CLASS_LAYOUT, source).drop(
            "line_id"
        )
    ) as examples:
        # Materialize the cache with a count so the concurrent trainers don't each compute the input.
        n_rows = examples.count()
        models = map_concurrently(spark, lambda train: train(examples), trainers)
        matches_df = examples.select(
            [
                (model.prediction() == F.col("label")).alias(model.kind)
                for model in models
            ]
        )
        n_correct = matches_df.agg(*map(F.count_if, matches_df.columns)).first()
    metrics = [
        {"model": model.kind, "n_rows": n_rows, "n_correct": n}
        for model, n in zip(models, n_correct)
    ]
    return create_local_df(
        spark, metrics, "model STRING, n_rows BIGINT, n_correct BIGINT"
    )


@inputs.empty_if_no_training_data(
    "line_id BIGINT, in_sample BOOLEAN, label INT, prediction INT"
)
def train_on_sample_score_all(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    fraction: float = 0.5,
) -> DataFrame:
    """Train a binary logistic regression model on a deterministic sample and write predictions for all rows."""
    output = resolve_output_path(spark, output, "sample-trained-classes")
    examples = inputs.load_training_examples(spark, data_dir, TWO_CLASS_LAYOUT, source)
    examples = examples.withColumn("in_sample", key_is_sampled(["line_id"], fraction))
    model = train_logistic(examples.filter("in_sample").select("label", "features"))
    return write_table(
        predict(model, examples, ["line_id", "in_sample", "label"]), output
    )


def _weights_to_df(
    spark: SparkSession, weights: Sequence[Sequence[float]]
) -> DataFrame:
    rows = [
        {"label": label, "feature": feature, "weight": weight}
        for label, class_weights in enumerate(weights)
        for feature, weight in enumerate(class_weights)
    ]
    return create_local_df(spark, rows, "label INT, feature INT, weight DOUBLE")
