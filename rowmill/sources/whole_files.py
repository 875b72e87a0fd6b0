"""Whole-file readers for directories of small files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.fields import FIELDS, split_fields_by_column
from rowmill.functions.text import ascii_lower, text_lines, remove_line_feeds
from rowmill.operators.lookup import lookup_join
from rowmill.session import get_shuffle_partitions
from rowmill.sources import paths
from rowmill.sources.charsets import with_decoded_column

# Charsets that an uploaded file may declare; the first is the default.
SUPPORTED_CHARSETS = ("utf-8", "gbk", "iso-8859-1", "utf-16")


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan ``path`` recursively, returning ``file`` (full path), ``length`` and ``content`` for each non-empty file.

    Files are read only if the ``content`` column is used.
    """
    pattern = paths.escape_glob(paths.require_existing(spark, path))
    scan = spark.read.load(pattern, format="binaryFile", recursiveFileLookup=True)
    # Without coalescing, Spark starts a task and writes an output file for every few dozen files, however small.
    n_tasks = max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    return scan.select(F.col("path").alias("file"), "length", "content").coalesce(
        n_tasks
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` recursively into one ``(file, content)`` row per file, even if empty; ``file`` is the full path."""
    non_empty = scan_files(spark, path).drop("length")
    empty = _list_input_files(non_empty).join(
        non_empty.select("file"), "file", "left_anti"
    )
    return non_empty.unionByName(empty.withColumn("content", F.lit(b"")))


def read_declared_files(manifest: DataFrame, base_dir: str) -> DataFrame:
    """Look up each manifest entry's file under ``base_dir`` and add ``found`` and ``content`` columns.

    Uses Spark's native scan, so it works on any file system. No content is shuffled if the manifest can be broadcast.
    """
    spark = manifest.sparkSession
    scan = scan_files(spark, base_dir).select(
        "file", F.lit(True).alias("found"), "content"
    )
    declared = manifest.withColumn(
        "file",
        F.concat(F.lit(paths.join(paths.qualify_path(spark, base_dir), "")), "name"),
    )
    matched = lookup_join(scan, declared, ["file"], spread_by=["file"])
    listing = _list_input_files(scan).select(
        "file", F.lit(True).alias("found"), F.lit(b"").alias("content")
    )
    unmatched = declared.join(scan.select("file"), "file", "left_anti").join(
        listing, "file", "left"
    )
    return matched.unionByName(unmatched.fillna({"found": False})).select(
        *manifest.columns, "found", "content"
    )


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return files that are missing, have an unsupported ``charset`` or have no ``sep``, each with its ``reason``."""
    return (
        files.drop("content")
        .withColumn("reason", _rejection_reason())
        .filter(F.col("reason").isNotNull())
        .drop("found")
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse each valid file into one row of ``fields`` by removing line feeds and splitting on its ``sep``."""
    fields = split_fields_by_column(remove_line_feeds(F.col("text")), "sep")
    return _decode_valid_files(files).withColumn(FIELDS, fields).drop("text")


def parse_file_rows(files: DataFrame) -> DataFrame:
    """Parse each valid file into one row per line, with a 1-based ``line_no`` and ``fields``."""
    lines = _decode_valid_files(files).select(
        "*", F.posexplode(text_lines(F.col("text"))).alias("line_no", "line")
    )
    columns = {
        "line_no": F.col("line_no").cast("bigint") + 1,
        FIELDS: split_fields_by_column("line", "sep"),
    }
    return lines.withColumns(columns).drop("text", "line")


def _list_input_files(scan: DataFrame) -> DataFrame:
    """List every input ``file`` of a scan, including the empty files that the scan skips. The paths stay in the JVM."""
    spark = scan.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing = spark._jsparkSession.createDataset(
        paths.to_java_list(spark, scan._jdf.inputFiles()), encoder
    )
    decoded = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    return DataFrame(listing.toDF(), spark).select(
        F.regexp_replace(decoded, "^([^/]*:)///", "$1/").alias("file")
    )


def _declared_charset() -> Column:
    return ascii_lower(F.coalesce("charset", F.lit(SUPPORTED_CHARSETS[0])))


def _rejection_reason() -> Column:
    no_separator = F.coalesce("sep", F.lit("")) == ""
    unknown_charset = ~_declared_charset().isin(*SUPPORTED_CHARSETS)
    return (
        F.when(unknown_charset, "unknown charset")
        .when(no_separator, "no separator")
        .when(~F.col("found"), "missing")
    )


def _decode_valid_files(files: DataFrame) -> DataFrame:
    valid_files = files.filter(_rejection_reason().isNull())
    return with_decoded_column(
        valid_files, "text", F.col("content"), _declared_charset()
    ).drop("content")
