"""Jobs that run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.literals import array_literal
from rowmill.llm.decontamination import find_contamination
from rowmill.llm.domains import train_domain_model
from rowmill.llm.embeddings import group_similar_vectors
from rowmill.llm.frames import sample_ids
from rowmill.llm.language import identify_languages, learn_profiles
from rowmill.llm.mixing import Mixture, fit_mixture
from rowmill.llm.page_archives import read_pages, write_pages
from rowmill.llm.quality import co_train, score_documents
from rowmill.llm.simhash import group_near_duplicates
from rowmill.llm.substrings import remove_repeated_passages
from rowmill.llm.tables import load_corpus_table, load_documents
from rowmill.llm.token_counts import length_histogram
from rowmill.llm.token_store import read_token_store, write_token_store
from rowmill.sources.scratch import resolve_output_path


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on a 75% split of the documents and predict the language of every document."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = load_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "lang", "text"
    )
    profiles = learn_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), profiles).drop("text")


def find_near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = group_near_duplicates(load_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_near_duplicate_vectors(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Group embeddings within each label by cosine similarity and mark one per group to keep."""
    return group_similar_vectors(
        load_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the IDs of the matched items."""
    matches = find_contamination(
        load_documents(spark, data_dir), load_corpus_table(spark, data_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return matches.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    path = resolve_output_path(spark, output, "archives")
    write_pages(load_corpus_table(spark, data_dir, "pages"), path)
    return read_pages(spark, path).drop("url", "html")


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and retention at each length limit."""
    return length_histogram(load_documents(spark, data_dir), tokenizer)


def report_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove passages found in an earlier document, and report word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_passages(load_documents(spark, data_dir), window)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write documents to a token store, then read them back through its index to report offsets and checksums."""
    return write_and_list_token_store(
        load_corpus_table(spark, data_dir, "documents"), output, tokenizer
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train quality and toxicity classifiers and return each document's probabilities and ``keep`` flag."""
    classified = classify_documents(
        load_documents(spark, data_dir), load_corpus_table(spark, data_dir, "labels")
    )
    return classified.select(
        "doc_id",
        "p_quality",
        "p_quality_content",
        "p_quality_metadata",
        "p_toxic",
        "keep",
    )


def plan_mixture(
    spark: SparkSession, data_dir: str, domain: str = "lang", exponent: float = 0.5
) -> DataFrame:
    """Return per-document domain posteriors, and sampling rates and copy counts that rebalance domains and sources."""
    docs = load_documents(spark, data_dir)
    labels = load_corpus_table(spark, data_dir, "labels")
    mixture = balance_documents(docs, labels, domain, exponent)
    posteriors = F.map_from_arrays(
        array_literal(list(mixture.domains), "string"), "posteriors"
    )
    rates = mixture.rates.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return rates.select(
        "doc_id",
        "source",
        "n_tokens",
        posteriors.alias("posteriors"),
        "rate",
        "n_copies",
    )


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality`` and ``toxic`` probabilities, and a ``keep`` flag for likely high-quality, non-toxic documents."""
    scored = score_documents(docs, co_train(docs, labels, targets=("quality", "toxic")))
    return scored.withColumn(
        "keep", (F.col("p_quality") >= 0.5) & (F.col("p_toxic") <= 0.5)
    )


def balance_documents(
    docs: DataFrame,
    labels: DataFrame,
    domain: str = "lang",
    exponent: float = 0.5,
    max_labelled: int = 200_000,
) -> Mixture:
    """Fit a mixture that weights domains and sources by their token counts raised to ``exponent``.

    A model for the ``domain`` column is trained on the documents in ``labels``, sampled to at most ``max_labelled``.
    """
    labelled = docs.join(
        sample_ids(labels.select("doc_id").distinct(), max_labelled),
        "doc_id",
        "left_semi",
    )
    return fit_mixture(docs, train_domain_model(labelled, domain), exponent=exponent)


def write_and_list_token_store(
    docs: DataFrame, output: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Write a token store, then read it back to report each document's offset, length and checksum."""
    store = write_token_store(
        docs, resolve_output_path(docs.sparkSession, output, "tokens"), tokenizer
    )
    stored = read_token_store(docs.sparkSession, store.path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )
