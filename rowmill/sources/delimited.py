"""Delimited text files: literal separators, no quoting, no header, and any number of fields per row.

Rows read here have a ``position`` column that orders them by file name and position within the file. It adds no cost
unless it is used, whereas consecutive line numbers require materializing the lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.fields import FIELDS, join_fields, validate_separator
from rowmill.functions.text import text_lines, remove_line_feeds
from rowmill.messages import INVALID_SOURCE_TYPE
from rowmill.operators.columns import text_fields
from rowmill.operators.lookup import lookup_join, materialize_with_size
from rowmill.operators.partitions import row_index_in_partition
from rowmill.operators.rows import split_lines
from rowmill.operators.sorting import with_exclusive_prefix_sum
from rowmill.sources import line_ranges, paths
from rowmill.sources.charsets import (
    canonical_charset,
    has_multibyte_newlines,
    with_decoded_column,
)
from rowmill.sources.scratch import materialize
from rowmill.sources.whole_files import read_whole_files, scan_files

SOURCE_TYPES = ("file", "folder")

_BYTE_ORDER_MARK = "\ufeff"


def require_source_type(source_type: object) -> str:
    """Validate that ``source_type`` is one of :data:`SOURCE_TYPES` and return it."""
    if source_type not in SOURCE_TYPES:
        raise ValueError(
            f"{INVALID_SOURCE_TYPE} {source_type!r} is not one of {', '.join(SOURCE_TYPES)}"
        )
    return source_type


def read_lines(spark: SparkSession, path: str, charset: str = "utf-8") -> DataFrame:
    """Read a text file, or all files under a folder, as one ``(position, line)`` row per line."""
    charset = canonical_charset(spark, charset)
    if has_multibyte_newlines(charset):
        files_df = scan_files(spark, path)
        is_large = F.col("length") > line_ranges.RANGE_BYTES
        ranges_df = line_ranges.read_line_ranges(
            files_df.filter(is_large).drop("content"), charset
        )
        ranges_df = ranges_df.unionByName(
            files_df.filter(~is_large).select(
                "file", F.lit(0).alias("block"), "content"
            )
        )
        decoded_df = with_decoded_column(
            ranges_df, "text", F.col("content"), F.lit(charset)
        )
        lines_df = decoded_df.select(
            "file",
            "block",
            F.posexplode(text_lines(F.col("text"))).alias("serial", "line"),
        )
    else:
        raw_df = spark.read.text(
            paths.escape_glob(paths.require_existing(spark, path)),
            recursiveFileLookup=True,
        )
        undecoded_df = raw_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            "value",
        )
        # The text reader passes bytes through unchanged, so files in these charsets stay splittable.
        lines_df = with_decoded_column(
            undecoded_df, "line", F.col("value"), F.lit(charset)
        )
    return lines_df.select(
        F.struct("file", "block", "serial").alias("position"), "line"
    )


def read_numbered_lines(
    spark: SparkSession, path: str, charset: str = "utf-8"
) -> DataFrame:
    """Read one ``(line_id, path, line)`` row per line, numbered from 1 across all files in name order.

    Positions depend on the input splits, which change as executors are added or removed. The files are therefore
    scanned once, and both the lines and the per-split line counts come from the materialized result.
    """
    df = materialize(
        read_lines(spark, path, charset).select("position.*", "line"), "lines"
    )
    splits_df = df.groupBy("file", "block").agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("n_lines")
    )
    splits_df, n_bytes = materialize_with_size(splits_df, "splits")
    splits_df = with_exclusive_prefix_sum(
        splits_df.orderBy("file", "block"), "n_lines", "lines_before"
    )
    joined_df = lookup_join(
        df, splits_df, ["file", "block"], spread_by=["serial"], n_bytes=n_bytes
    )
    line_id = F.col("lines_before") + (F.col("serial") - F.col("first_serial")) + 1
    return joined_df.select(
        line_id.alias("line_id"), F.col("file").alias("path"), "line"
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str,
    charset: str = "utf-8",
    source_type: str = "file",
) -> DataFrame:
    """Read delimited text as ``(position, fields)`` rows.

    Source type ``file`` yields one row per line. ``folder`` yields one row per file, where each file contains a
    single record that may span multiple lines.
    """
    validate_separator(separator)
    if require_source_type(source_type) == "folder":
        return parse_whole_file_records(
            read_whole_files(spark, path).withColumnRenamed("file", "position"),
            separator,
            charset,
        )
    return split_lines(read_lines(spark, path, charset), separator).select(
        "position", FIELDS
    )


def parse_whole_file_records(
    files_df: DataFrame, separator: str, charset: str
) -> DataFrame:
    """Parse each file as a single record, replacing ``content`` with ``fields``."""
    charset = canonical_charset(files_df.sparkSession, charset)
    decoded_df = with_decoded_column(files_df, "line", F.col("content"), F.lit(charset))
    return split_lines(
        decoded_df.withColumn("line", remove_line_feeds(F.col("line"))), separator
    ).drop("content", "line")


def write_lines(
    lines_df: DataFrame, path: str, allow_line_breaks: bool = False
) -> None:
    """Write the ``line`` column as UTF-8 text files to a new folder, preserving row order.

    Embedded line breaks would be read back as line endings, so they raise an error unless ``allow_line_breaks`` is set.
    """
    line = F.col("line")
    # Readers strip a leading byte order mark (BOM), so prepend a second one if a file's first line starts with one.
    is_first_line = row_index_in_partition() == 0
    has_invalid_line_break = F.lit(not allow_line_breaks) & (
        line.contains("\n") | line.contains("\r")
    )
    text = (
        F.when(has_invalid_line_break, F.raise_error("a field holds a line break"))
        .when(
            is_first_line & line.startswith(_BYTE_ORDER_MARK),
            F.concat(F.lit(_BYTE_ORDER_MARK), line),
        )
        .otherwise(line)
    )
    lines_df.select(text).write.mode("errorifexists").text(
        paths.require_new(lines_df.sparkSession, path)
    )


def write_delimited(df: DataFrame, path: str, separator: str) -> None:
    """Write each row as one line, in the format that :func:`read_delimited` reads."""
    write_lines(df.select(join_fields(text_fields(df), separator).alias("line")), path)
