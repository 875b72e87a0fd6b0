"""Loaders for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rowmill.operators.partitions import repartition_to_cores
from rowmill.sources.tables import read_table, table_path


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table with all its columns."""
    return read_table(spark, table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table with enough partitions to use all cores."""
    return repartition_to_cores(
        load_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
