"""Schemas and I/O for Parquet tables: owners' uploads and tasks, and job outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowmill.sources import paths

LINE_SCHEMA = (
    "line_id BIGINT, owner_id BIGINT, path STRING, sent_at TIMESTAMP_NTZ, line STRING"
)

# Field separator for each table of raw lines.
SEPARATORS = {
    "record_lines": "|",
    "point_lines": ",",
    "labelled_lines": ",",
    "twoclass_lines": "\t",
    "count_lines": ";",
    "basket_lines": ",",
    "sentence_lines": " ",
}

# Only models saved by this library have labels and n_rows; both are null for other models.
MODEL_SCHEMA = (
    "kind STRING, vectors ARRAY<ARRAY<DOUBLE>>, priors ARRAY<DOUBLE>, words ARRAY<STRING>, "
    "nodes ARRAY<STRUCT<node_id INT, feature INT, threshold DOUBLE, prediction INT, n_rows BIGINT>>, "
    "itemsets ARRAY<STRUCT<members ARRAY<STRING>, freq BIGINT>>, labels ARRAY<STRING>, n_rows BIGINT"
)

TASK_SCHEMA = (
    "task_id BIGINT, subtime TIMESTAMP_NTZ, endtime TIMESTAMP_NTZ, status STRING, flow STRING, "
    "owner_id BIGINT, title STRING, note STRING, log STRING, is_deleted BOOLEAN"
)

SCHEMAS = {
    **dict.fromkeys(SEPARATORS, LINE_SCHEMA),
    "stored_files": (
        "file_id BIGINT, owner_id BIGINT, folder STRING, file_name STRING, charset STRING, sep STRING, "
        "sent_at TIMESTAMP_NTZ, content BINARY"
    ),
    "saved_models": f"path STRING, owner_id BIGINT, {MODEL_SCHEMA}",
    "tasks": TASK_SCHEMA,
    "code_tasks": TASK_SCHEMA,
    "task_queue": "entry_id BIGINT, task_id BIGINT",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``, which may be a single file or a directory."""
    return paths.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table registered in ``SCHEMAS`` with its declared schema."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet table at ``path``. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(paths.escape_glob(paths.require_existing(spark, path)))


def write_table(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and return the stored table."""
    spark = rows.sparkSession
    rows.write.mode("errorifexists").parquet(
        paths.require_new(spark, path), partitionBy=partition_by
    )
    return read_table(spark, path, rows.schema)
