"""Jobs that read or write delimited text files."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.fields import FIELDS, get_field
from rowmill.jobs import inputs
from rowmill.jobs.inputs import RecordField
from rowmill.operators.casting import cast_rows
from rowmill.operators.distinct import distinct_values
from rowmill.operators.rows import slice_columns, filter_by_width
from rowmill.plans.flow import describe_chain
from rowmill.plans.runner import run_flow
from rowmill.sources import paths
from rowmill.sources.delimited import (
    read_delimited,
    read_lines,
    read_numbered_lines,
    write_delimited,
)
from rowmill.sources.folders import OwnerFolders
from rowmill.sources.scratch import cached, resolve_output_path
from rowmill.sources.tables import SEPARATORS, load_table, read_table, write_table
from rowmill.sources.uploads import DATA
from rowmill.sources.whole_files import (
    parse_file_records,
    parse_file_rows,
    read_declared_files,
    find_rejected_files,
)

RECORD_SEPARATOR = SEPARATORS["record_lines"]

# Name and schema of the manifest table that describes how to read a folder of small files.
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "file_id BIGINT, name STRING, charset STRING, sep STRING"


def prepare_records_job(
    spark: SparkSession,
    root: str,
    *,
    owner_id: int = 0,
    source: str = "records",
    output: str = "prepared",
) -> DataFrame:
    """Write the time, device, site and action of an owner's successful records to text files, sorted by time.

    The job runs as a declarative flow, so ``source`` and ``output`` are relative to ``<root>/<owner_id>/data``. The
    first row of each step is saved next to the output as a preview. Returns the written lines with their row numbers.
    """
    folders = OwnerFolders(spark, root, owner_id)
    preview_path = paths.require_new(
        spark, folders.location(DATA, output) + ".previews"
    )
    read_options = {"type": "file", "charset": "utf-8", "separator": RECORD_SEPARATOR}
    success_predicate = f"lambda row: len(row) == {len(RecordField)} and row[{RecordField.STATE}] == 'ok'"
    flow = describe_chain(
        [
            ("read", "data-instream", {"path": source, **read_options}),
            ("successful", "filter", {"lambda": success_predicate}),
            (
                "cut",
                "split-col",
                {"start": str(RecordField.TIME), "end": str(RecordField.STATE)},
            ),
            (
                "by_time",
                "sort",
                {"columns": "0", "ascending": "True", "tieSeparator": RECORD_SEPARATOR},
            ),
            (
                "write",
                "data-outstream",
                {"path": output, "separator": RECORD_SEPARATOR},
            ),
        ]
    )
    write_table(run_flow(flow, folders).preview_table(spark), preview_path)
    return read_numbered_lines(spark, folders.location(DATA, output)).select(
        F.col("line_id").alias("row_no"), "line"
    )


def branching_records_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse the complete records once and write three text outputs: failures, sites and loads."""
    output = resolve_output_path(spark, output, "record-branches")
    with cached(
        filter_by_width(
            inputs.load_records(spark, data_dir, source), len(RecordField)
        ).select(FIELDS)
    ) as records:
        branches = {
            "failures": records.filter(get_field(RecordField.STATE) == "fail"),
            "sites": distinct_values(records, RecordField.SITE),
            "loads": cast_rows(
                slice_columns(records, RecordField.UNITS, RecordField.MILLIS + 1), "int"
            ),
        }
        for branch, branch_df in branches.items():
            write_delimited(branch_df, paths.join(output, branch), RECORD_SEPARATOR)
    output_dfs = (
        read_lines(spark, paths.join(output, name)).withColumn("branch", F.lit(name))
        for name in branches
    )
    return reduce(DataFrame.union, output_dfs).select("branch", "line")


def delimited_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    separator: str = "\t",
) -> DataFrame:
    """Write the records with a different separator, then read them back."""
    output = resolve_output_path(spark, output, "delimited-records")
    write_delimited(inputs.load_records(spark, data_dir, source), output, separator)
    return read_delimited(spark, output, separator).select(FIELDS)


def merge_folder_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge small single-record files into one table.

    Reads the files in ``stored_files`` or, if ``source`` is given, those listed in that folder's ``_manifest`` table.
    Writes two tables under ``output``: ``rows``, and ``refused``, which lists each unreadable file and the reason.
    """
    return _convert_files(
        spark,
        data_dir,
        source,
        output,
        lambda df: parse_file_records(df).select("file_id", FIELDS),
    )


def transcode_files_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the lines of files with different charsets and separators into one table.

    Inputs and outputs are the same as for :func:`merge_folder_job`.
    """
    return _convert_files(
        spark,
        data_dir,
        source,
        output,
        lambda df: parse_file_rows(df).select("file_id", "line_no", FIELDS),
    )


def _convert_files(
    spark: SparkSession,
    data_dir: str,
    source: str | None,
    output: str | None,
    read: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    output = resolve_output_path(spark, output, "merged-files")
    if source is None:
        files_df = load_table(spark, data_dir, "stored_files").withColumn(
            "found", F.lit(True)
        )
    else:
        files_df = read_declared_files(
            read_table(spark, paths.join(source, MANIFEST), MANIFEST_SCHEMA), source
        )
    write_table(find_rejected_files(files_df), paths.join(output, "refused"))
    return write_table(read(files_df), paths.join(output, "rows"))
