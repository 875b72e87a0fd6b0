"""Pipeline that turns raw documents into a token store for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels and benchmark tables.
Every stage except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession

from rowmill.llm.decontamination import find_contamination
from rowmill.llm.frames import project_packed_columns, unpack
from rowmill.llm.jobs import (
    balance_documents,
    classify_documents,
    write_and_list_token_store,
)
from rowmill.llm.mixing import draw_mixture
from rowmill.llm.simhash import drop_near_duplicates
from rowmill.llm.tables import load_corpus_table, load_documents
from rowmill.sources.scratch import Workspace, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the co-trained classifiers flag as low quality or toxic."""
    labels = load_corpus_table(spark, sf_dir, "labels")
    return unpack(
        classify_documents(
            project_packed_columns(docs, "doc_id", "text", "source", "lang"), labels
        ).filter("keep")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents in which at least 5% of the text overlaps the benchmark."""
    benchmark = load_corpus_table(spark, sf_dir, "benchmark")
    return unpack(
        find_contamination(
            project_packed_columns(docs, "doc_id", "text"), benchmark
        ).filter("NOT contaminated")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and languages and upsample small ones, weighting each by the square root of its size."""
    return draw_mixture(
        docs, balance_documents(docs, load_corpus_table(spark, sf_dir, "labels"))
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token store and return each document's location in it."""
    return write_and_list_token_store(docs, output)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing to target weights", mix_to_weights),
    ("token-id output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet between stages.

    The token store is written to the new directory ``output``, or by default under ``spark.checkpoint.dir``.
    """
    *transform_stages, (_, export_stage) = STAGES
    docs = load_documents(spark, sf_dir)
    with Workspace(spark, "corpus") as workspace:
        for _, stage in transform_stages:
            docs = workspace.replace(docs, stage(spark, docs, sf_dir))
        return materialize(export_stage(spark, docs, sf_dir, output), "corpus-listing")
