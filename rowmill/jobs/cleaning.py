"""Jobs that cast dirty text to numbers and report the rows dropped in the process."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.fields import FIELDS
from rowmill.jobs import inputs
from rowmill.operators.casting import CAST_METHODS, build_cast_report, cast_rows
from rowmill.sources.scratch import resolve_output_path
from rowmill.sources.tables import write_table


def clean_points_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    method: str = "float"
) -> DataFrame:
    """Write the point rows whose fields all parse as floats, and return each written value with its position."""
    output = resolve_output_path(spark, output, "clean-points")
    clean_df = cast_rows(
        inputs.load_rows(spark, data_dir, "point_lines", source), method
    )
    output_df = write_table(clean_df.select("line_id", FIELDS), output)
    return output_df.select("line_id", F.posexplode(FIELDS).alias("pos", "number"))


def clean_counts_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    method: str = "int"
) -> DataFrame:
    """Write the count rows whose fields all parse as non-negative integers."""
    output = resolve_output_path(spark, output, "clean-counts")
    clean_df = cast_rows(
        inputs.load_rows(spark, data_dir, "count_lines", source), method
    )
    return write_table(clean_df.select("line_id", FIELDS), output).withColumnRenamed(
        FIELDS, "numbers"
    )


def dropped_row_report(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    methods: Sequence[str] = CAST_METHODS
) -> DataFrame:
    """Report the number of rows kept and silently dropped for each count file and cast method."""
    return build_cast_report(
        inputs.load_rows(spark, data_dir, "count_lines", source),
        ["owner_id", "path"],
        "line_id",
        methods,
    )


def label_and_features(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    label: int = inputs.FOUR_CLASS_LAYOUT.label_position
) -> DataFrame:
    """Split the labelled points into the label and features columns that every classifier expects."""
    return inputs.load_labelled_points(
        spark, data_dir, replace(inputs.FOUR_CLASS_LAYOUT, label_position=label), source
    )
