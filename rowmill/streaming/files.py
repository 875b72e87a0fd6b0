"""Streaming sources and sinks for directories of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowmill.session import session_settings
from rowmill.sources import paths
from rowmill.sources.tables import SCHEMAS, read_table

# State grows with the number of distinct values, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read ``path`` as a stream, oldest files first, using the declared schema of ``table``."""
    pattern = paths.escape_glob(paths.require_existing(spark, path))
    if paths.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not the path of a single file.
        parent_dir, _, file_name = pattern.rpartition("/")
        pattern = f"{parent_dir or '.'}/{{{file_name}}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, follow: bool
) -> StreamingQuery:
    """Start or resume a query from ``checkpoint``. It stops after processing available data unless ``follow`` is set."""
    trigger = {"processingTime": "1 second"} if follow else {"availableNow": True}
    with session_settings(spark, _STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def append_stream_to_table(
    stream_df: DataFrame, output: str, follow: bool = False
) -> DataFrame:
    """Append a stream's new rows to the table at ``output`` and return the full table.

    The checkpoint is stored inside ``output`` so that it stays with the data. Later calls resume from it.
    """
    spark = stream_df.sparkSession
    checkpoint = paths.join(output, "_checkpoint")
    if not paths.exists(spark, checkpoint):
        paths.require_new(spark, output)
    start(
        spark,
        stream_df.writeStream.format("parquet").option("path", output),
        checkpoint,
        follow,
    ).awaitTermination()
    return read_table(spark, output, stream_df.schema)
