"""Cleaning, training and scoring as three chained tasks that communicate only through persisted outputs.

Each task can be scheduled independently. Its output is published to the final path only once complete, so a task
has finished if and only if its output exists.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.fields import FIELDS, get_field
from rowmill.jobs import inputs
from rowmill.models.base import predict
from rowmill.models.bayes import NaiveBayesModel, train_naive_bayes
from rowmill.models.store import load_model, save_model
from rowmill.operators.casting import cast_rows, split_label
from rowmill.operators.rows import slice_columns
from rowmill.sources import paths
from rowmill.sources.delimited import read_delimited, write_delimited
from rowmill.sources.scratch import new_scratch_path
from rowmill.sources.tables import SEPARATORS, read_table, write_table

_SEPARATOR = SEPARATORS["count_lines"]
_STAGING_MARKER = ".draft-"
_PREDICTIONS_SCHEMA = "line_id BIGINT, label BIGINT, prediction BIGINT"


@inputs.empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def chained_tasks_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Clean the count rows, train naive Bayes on them and score them, resuming any incomplete run.

    Writes ``clean``, ``model`` and ``predictions`` directories under ``output``. Fails if ``output`` contains a
    completed run, or if it exists but no run was started in it.
    """
    output_dir = output or new_scratch_path(spark, "chained-tasks")
    if "clean" not in (
        name.partition(_STAGING_MARKER)[0]
        for name in paths.list_names(spark, output_dir)
    ):
        paths.require_new(spark, output_dir)
    clean, model, predictions = (
        paths.join(output_dir, name) for name in ("clean", "model", "predictions")
    )
    if not paths.exists(spark, clean):
        clean_task(inputs.load_counts(spark, data_dir, source), clean)
    if not paths.exists(spark, model):
        train_task(spark, clean, model)
    score_task(spark, clean, model, predictions)
    return read_table(spark, predictions, _PREDICTIONS_SCHEMA)


def clean_task(df: DataFrame, clean: str) -> None:
    """Write the cleaned count rows as delimited text, with the line ID as the first field."""
    with _staged_output(df.sparkSession, clean) as staging_path:
        write_delimited(
            df.select(F.concat(F.array("line_id"), FIELDS).alias(FIELDS)),
            staging_path,
            _SEPARATOR,
        )


def train_task(spark: SparkSession, clean: str, model: str) -> None:
    """Train a naive Bayes model on the output of :func:`clean_task` and save it."""
    with _staged_output(spark, model) as staging_path:
        save_model(spark, train_naive_bayes(_read_clean(spark, clean)), staging_path)


def score_task(spark: SparkSession, clean: str, model: str, predictions: str) -> None:
    """Score the output of :func:`clean_task` with the saved model and write the predictions."""
    with _staged_output(spark, predictions) as staging_path:
        bayes_model = load_model(spark, model, NaiveBayesModel.kind)
        write_table(
            predict(bayes_model, _read_clean(spark, clean), ["line_id", "label"]),
            staging_path,
        )


def _read_clean(spark: SparkSession, clean: str) -> DataFrame:
    df = read_delimited(spark, clean, _SEPARATOR).select(
        get_field(0).cast("bigint").alias("line_id"), FIELDS
    )
    return split_label(cast_rows(slice_columns(df, 1, None), "int"), inputs.COUNT_WIDTH)


@contextmanager
def _staged_output(spark: SparkSession, path: str) -> Iterator[str]:
    staging_path = (
        paths.require_new(spark, path).rstrip("/") + _STAGING_MARKER + uuid.uuid4().hex
    )
    yield staging_path
    paths.publish(spark, staging_path, path)
