"""Jobs that train word vectors and use them to find synonyms and to embed and cluster sentences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.jobs import inputs
from rowmill.models.kmeans import train_kmeans
from rowmill.models.synonyms import find_nearest_words
from rowmill.models.words import count_words, train_word_vectors
from rowmill.sources.scratch import materialize, resolve_output_path
from rowmill.sources.tables import write_table


def train_word_vectors_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    size: int = 32,
) -> DataFrame:
    """Train and save vectors for words that occur at least five times."""
    output = resolve_output_path(spark, output, "word-vectors")
    model = inputs.save_and_reload(
        spark,
        train_word_vectors(inputs.load_sentences(spark, data_dir, source), size),
        output,
    )
    return model.vectors.select("word", "n_uses", "vector")


def learned_word_synonyms(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    size: int = 32,
    n: int = 5,
) -> DataFrame:
    """Train word vectors on the sentences and return the ``n`` nearest neighbours of each vocabulary word."""
    return find_nearest_words(
        train_word_vectors(inputs.load_sentences(spark, data_dir, source), size), n
    )


def saved_word_synonyms(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "lexicon",
    n: int = 5,
) -> DataFrame:
    """Use a saved model to find the ``n`` nearest neighbours of each in-vocabulary word in the sentences."""
    word_counts_df = count_words(inputs.load_sentences(spark, data_dir, source))
    return find_nearest_words(
        inputs.load_saved_model(spark, data_dir, model, "word2vec"), n, word_counts_df
    )


def score_sentences_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "lexicon",
    output: str | None = None,
) -> DataFrame:
    """Write each sentence's mean word vector and in-vocabulary word count using a saved model."""
    output = resolve_output_path(spark, output, "sentence-vectors")
    return write_table(_sentence_vectors(spark, data_dir, source, model), output)


@inputs.empty_if_no_training_data("line_id BIGINT, cluster INT")
def cluster_sentences(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "lexicon",
    output: str | None = None,
    k: int = 10,
    max_iterations: int = 20,
) -> DataFrame:
    """Cluster sentences by mean word vector and write the assignments, skipping those with no in-vocabulary words."""
    output = resolve_output_path(spark, output, "sentence-clusters")
    vectors_df = _sentence_vectors(spark, data_dir, source, model).filter(
        F.col("n_known") > 0
    )
    points_df = materialize(
        vectors_df.select("line_id", F.col("vector").alias("features")),
        "sentence-vectors",
    )
    kmeans_model = train_kmeans(points_df.select("features"), k, max_iterations)
    return write_table(
        points_df.select("line_id", kmeans_model.prediction().alias("cluster")), output
    )


def _sentence_vectors(
    spark: SparkSession, data_dir: str, source: str | None, model: str
) -> DataFrame:
    word2vec_model = inputs.load_saved_model(spark, data_dir, model, "word2vec")
    return word2vec_model.sentence_vectors(
        inputs.load_sentences(spark, data_dir, source), ["line_id"]
    )
