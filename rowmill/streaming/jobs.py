"""Jobs that incrementally update an output as lines and queue entries arrive.

Each job streams its table from ``data_dir``, or from the landing directory ``source`` if given. A call processes
all available data in micro-batches of ``files_per_batch`` files and returns the full output. Calling it again with
the same ``output`` resumes from the checkpoint. With ``follow``, the job runs until its query is stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.fields import get_field
from rowmill.jobs import inputs
from rowmill.jobs.inputs import RecordField
from rowmill.operators.casting import cast_rows
from rowmill.operators.rows import slice_columns, split_lines, filter_by_width
from rowmill.sources import paths
from rowmill.sources.scratch import new_scratch_path
from rowmill.sources.tables import SEPARATORS, table_path
from rowmill.streaming.distinct import deduplicate_stream_values
from rowmill.streaming.files import append_stream_to_table, start, stream_table
from rowmill.worker.queue import Worker

FILES_PER_BATCH = 1000


def stream_clean_records(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Append the device, units and millis of every complete record whose units and millis are valid integers."""
    records = filter_by_width(
        _stream_ragged_rows(spark, data_dir, "record_lines", source, files_per_batch),
        len(RecordField),
    )
    records = records.withColumn("device", get_field(RecordField.DEVICE))
    parsed = cast_rows(
        slice_columns(records, RecordField.UNITS, RecordField.MILLIS + 1), "int"
    )
    cleaned = parsed.select(
        "line_id", "device", get_field(0).alias("units"), get_field(1).alias("millis")
    )
    return append_stream_to_table(
        cleaned, output or new_scratch_path(spark, "clean-records"), follow
    )


def stream_score_points(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "zones",
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Score each incoming point with a saved k-means model and append its cluster assignment."""
    kmeans_model = inputs.load_point_model(spark, data_dir, model, "kmeans")
    points = inputs.parse_points(
        _stream_ragged_rows(spark, data_dir, "point_lines", source, files_per_batch)
    )
    scored = points.select("line_id", kmeans_model.prediction().alias("cluster"))
    return append_stream_to_table(
        scored, output or new_scratch_path(spark, "scored-points"), follow
    )


def stream_distinct_values(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Append each distinct device exactly once, when its first record arrives."""
    records = _stream_ragged_rows(
        spark, data_dir, "record_lines", source, files_per_batch
    )
    return append_stream_to_table(
        deduplicate_stream_values(records, RecordField.DEVICE, "device"),
        output or new_scratch_path(spark, "devices"),
        follow,
    )


def resume_task_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    root: str | None = None,
    time_limit: float = 0,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Process the queue entries that have arrived since the worker at ``root`` last ran.

    Returns every task's status, number of completed runs and whether it has ended, from the stored task table.
    The table is rewritten whenever the query terminates; use :meth:`Worker.tasks` for the current state in between.
    """
    worker = Worker(
        spark,
        data_dir,
        root or new_scratch_path(spark, "worker"),
        time_limit=time_limit,
    )
    queue = stream_table(
        spark,
        source or table_path(data_dir, "task_queue"),
        "task_queue",
        files_per_batch,
    )
    writer = queue.writeStream.foreachBatch(
        lambda batch_df, _: worker.work_off(batch_df)
    )
    start(
        spark, writer, paths.join(worker.root, "checkpoint"), follow
    ).awaitTermination()
    return worker.store_tasks().select(
        "task_id", "status", "runs", F.col("endtime").isNotNull().alias("ended")
    )


def _stream_ragged_rows(
    spark: SparkSession,
    data_dir: str,
    table: str,
    source: str | None,
    files_per_batch: int,
) -> DataFrame:
    lines = stream_table(
        spark, source or table_path(data_dir, table), table, files_per_batch
    )
    return split_lines(lines, SEPARATORS[table])
