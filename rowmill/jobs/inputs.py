"""Layouts of the uploaded files, and loaders that parse and clean them for jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.fields import FIELDS, distinct_items, non_empty_fields
from rowmill.functions.literals import create_local_df
from rowmill.models.base import Model, EmptyTrainingDataError, PointModel
from rowmill.models.store import load_catalogued_model, load_model, save_model
from rowmill.operators.casting import cast_rows, filter_finite_rows, split_label
from rowmill.operators.columns import with_column_evaluated_once
from rowmill.operators.rows import split_lines, filter_by_width
from rowmill.sources.delimited import read_numbered_lines
from rowmill.sources.tables import LINE_SCHEMA, SEPARATORS, load_table, read_table

POINT_WIDTH = 8
COUNT_WIDTH = 20


class RecordField(IntEnum):
    """Field positions in a complete line of ``record_lines``."""

    RECORD_NO = 0
    TIME = 1
    DEVICE = 2
    SITE = 3
    ACTION = 4
    STATE = 5
    UNITS = 6
    MILLIS = 7
    AMOUNT = 8
    REMARK = 9


@dataclass(frozen=True)
class LabelledPointLayout:
    """Layout of a table of points with a class label in ``[0, n_classes)`` at ``label_position``."""

    table: str
    label_position: int
    n_classes: int


FOUR_CLASS_LAYOUT = LabelledPointLayout("labelled_lines", label_position=3, n_classes=4)
TWO_CLASS_LAYOUT = LabelledPointLayout("twoclass_lines", label_position=0, n_classes=2)


def lines(
    spark: SparkSession, data_dir: str, table: str, source: str | None = None
) -> DataFrame:
    """Load ``line_id``, ``owner_id``, ``path`` and ``line`` from a line table, or from ``source`` if given."""
    if source is None:
        return load_table(spark, data_dir, table)
    if source.rstrip("/").endswith(".parquet"):
        return read_table(spark, source, LINE_SCHEMA)
    return read_numbered_lines(spark, source).withColumn(
        "owner_id", F.lit(None).cast("bigint")
    )


def load_rows(
    spark: SparkSession, data_dir: str, table: str, source: str | None = None
) -> DataFrame:
    """Load :func:`lines` and split each line into ``fields``."""
    return split_lines(lines(spark, data_dir, table, source), SEPARATORS[table])


def load_records(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Load the record files with :func:`load_rows`, including incomplete records."""
    return load_rows(spark, data_dir, "record_lines", source)


def parse_points(rows_df: DataFrame) -> DataFrame:
    """Return ``(line_id, features)`` for rows that consist of ``POINT_WIDTH`` finite numbers."""
    return filter_finite_rows(filter_by_width(rows_df, POINT_WIDTH)).select(
        "line_id", F.col(FIELDS).alias("features")
    )


def load_points(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Load the valid unlabelled points."""
    return parse_points(load_rows(spark, data_dir, "point_lines", source))


def load_labelled_points(
    spark: SparkSession,
    data_dir: str,
    layout: LabelledPointLayout,
    source: str | None = None,
) -> DataFrame:
    """Load valid points as ``(line_id, label, features)``, accepting any finite number as a label."""
    numeric_df = filter_finite_rows(
        filter_by_width(
            load_rows(spark, data_dir, layout.table, source), POINT_WIDTH + 1
        )
    )
    return split_label(numeric_df, layout.label_position).select(
        "line_id", "label", "features"
    )


def load_training_examples(
    spark: SparkSession,
    data_dir: str,
    layout: LabelledPointLayout,
    source: str | None = None,
) -> DataFrame:
    """Return the rows from :func:`load_labelled_points` that have a valid class label."""
    valid_df = load_labelled_points(spark, data_dir, layout, source).filter(
        F.col("label").isin(*range(layout.n_classes))
    )
    return valid_df.withColumn("label", F.col("label").cast("int"))


def load_counts(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Load ``(line_id, fields)`` for rows whose counts and label are all present and are non-negative integers."""
    complete_df = filter_by_width(
        load_rows(spark, data_dir, "count_lines", source), COUNT_WIDTH + 1
    )
    return cast_rows(complete_df, "int").select("line_id", FIELDS)


def load_labelled_counts(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return the rows from :func:`load_counts` as ``(line_id, label, features)``."""
    return split_label(load_counts(spark, data_dir, source), COUNT_WIDTH)


def load_baskets(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Load non-empty baskets as ``(line_id, items)``."""
    baskets_df = with_column_evaluated_once(
        load_rows(spark, data_dir, "basket_lines", source), "items", distinct_items()
    )
    return baskets_df.filter(F.size("items") > 0).select("line_id", "items")


def load_sentences(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Load sentences as ``(line_id, words)``, including blank lines."""
    sentences_df = with_column_evaluated_once(
        load_rows(spark, data_dir, "sentence_lines", source),
        "words",
        non_empty_fields(),
    )
    return sentences_df.select("line_id", "words")


def load_saved_model(
    spark: SparkSession, data_dir: str, name_or_path: str, kind: str
) -> Model:
    """Load a model of the given ``kind`` from an absolute path or URI, or by name from ``saved_models``."""
    if name_or_path.startswith("/") or ":/" in name_or_path:
        return load_model(spark, name_or_path, kind)
    return load_catalogued_model(
        load_table(spark, data_dir, "saved_models"), name_or_path, kind
    )


def load_point_model(
    spark: SparkSession, data_dir: str, name_or_path: str, kind: str
) -> PointModel:
    """Load a model with :func:`load_saved_model` and validate that it accepts ``POINT_WIDTH`` features."""
    model = load_saved_model(spark, data_dir, name_or_path, kind)
    if not model.accepts(POINT_WIDTH):
        raise ValueError(
            f"the model {name_or_path} cannot score points of {POINT_WIDTH} features"
        )
    return model


def save_and_reload(spark: SparkSession, model: Model, path: str) -> Model:
    """Save and reload a model, so that a job reports on the same model that downstream jobs will load."""
    save_model(spark, model, path)
    return load_model(spark, path, model.kind)


def empty_if_no_training_data(
    schema: str,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Make a job with no valid training rows return an empty DataFrame with ``schema``. No model is saved."""

    def decorator(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except EmptyTrainingDataError:
                return create_local_df(spark, [], schema)

        return wrapper

    return decorator
