"""Intermediate results persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rowmill.session import dropping_shuffle_files
from rowmill.sources import paths
from rowmill.sources.tables import write_table


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without the setting, because only there every task sees a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared directory."""
    return paths.join(
        get_shared_folder(spark), "rowmill", f"{label}-{uuid.uuid4().hex}"
    )


def resolve_output_path(
    spark: SparkSession, requested_path: str | None, label: str
) -> str:
    """Return ``requested_path``, failing fast if it already exists, or a new scratch path if it is None."""
    return (
        new_scratch_path(spark, label)
        if requested_path is None
        else paths.require_new(spark, requested_path)
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing a table to the shared directory."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


class Workspace:
    """Context manager for the intermediate tables of a multi-step job. Deletes any remaining tables on exit.

    Once a table is stored, its upstream shuffle files are deleted immediately rather than at Spark's next garbage
    collection. Peak disk usage is therefore that of the largest step, not the sum of all steps.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._label = spark, label
        self._tables: dict[DataFrame | str, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release(*self._tables)

    def new_folder(self) -> str:
        """Return a unique path for the caller to write to, and register it for cleanup."""
        path = new_scratch_path(self._spark, self._label)
        return self._tables.setdefault(path, path)

    def store(
        self, rows: DataFrame, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Materialize ``rows`` as an intermediate table, truncating the lineage."""
        path = self.new_folder()
        with dropping_shuffle_files(self._spark):
            table = write_table(rows, path, partition_by)
        self._tables[table] = self._tables.pop(path)
        return table

    def store_with(
        self, rows: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, *tuple[int, ...]]:
        """Store ``rows`` and return the table, then ``aggregates`` from the same pass. Null aggregates become 0."""
        observation = Observation()
        table = self.store(
            rows.observe(
                observation, *(agg.alias(f"_{i}") for i, agg in enumerate(aggregates))
            )
        )
        return table, *(value or 0 for value in observation.get.values())

    def replace(self, old_table: DataFrame, rows: DataFrame) -> DataFrame:
        """Store ``rows``, then delete ``old_table`` if this workspace owns it."""
        table = self.store(rows)
        self.release(*self._tables.keys() & {old_table})
        return table

    def release(self, *tables: DataFrame | str) -> None:
        """Delete the given tables, which must be owned by this workspace."""
        for table in tables:
            paths.delete_owned_folder(self._spark, self._tables.pop(table))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lost blocks are recomputed, and an existing cache is left in place."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
