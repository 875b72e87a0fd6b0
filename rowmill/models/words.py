"""Skip-gram word vectors and mean-pooled sentence vectors.

The vectors stay in a DataFrame throughout training. Sentences are hash-partitioned into rounds and blocks. In each
round, every block is joined to the vectors of its words and trained in one task, then the updates are merged by word.
A task holds only its block's words, and the full vocabulary is never collected.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmill.models.base import Model, require_row_key
from rowmill.models.skipgram import train_block
from rowmill.operators.lookup import lookup_join, measure_bytes
from rowmill.operators.partitions import cogroup_with_partitions
from rowmill.operators.sampling import DEFAULT_SEED
from rowmill.session import get_broadcast_limit
from rowmill.sources.scratch import Workspace, materialize

INITIAL_LEARNING_RATE = 0.025
WINDOW, MIN_USES = 5, 5

# Block size scales with the square root of the input size within these bounds; rounds with that of the block count.
MIN_BLOCK_WORDS = 25_000
MAX_BLOCK_WORDS = 2_000_000
MAX_ROUNDS = 16

# Up to this many words, all blocks are trained in parallel and merged in a single round.
MAX_GROUP_WORDS = 16 * MIN_BLOCK_WORDS - 1

# Approximate number of occurrences needed for a word's vector to converge.
_CONVERGENCE_USES = 30


@dataclass(frozen=True)
class WordVectorModel(Model):
    """Word vectors of dimension ``size``, kept distributed at any scale in a ``(word, vector, n_uses)`` DataFrame.

    The prediction for a sentence is the mean vector of its ``words``.
    """

    vectors: DataFrame
    size: int

    kind = "word2vec"
    reads = "words"

    def sentence_vectors(
        self, sentences_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return each sentence's word count (``n_words``), in-vocabulary count (``n_known``) and mean ``vector``.

        Out-of-vocabulary words count as zero vectors. No shuffle is needed if the vocabulary can be broadcast.
        """
        key_columns = require_row_key(key_columns)
        vectors_df = self.vectors.select("word", "vector")
        if (n_bytes := measure_bytes(vectors_df)) <= get_broadcast_limit(
            sentences_df.sparkSession
        ):
            means = _make_mean_vector_function(vectors_df, self.size)("words")
            return sentences_df.select(*key_columns, means.alias("_means")).select(
                *key_columns, "_means.*"
            )
        words_df = sentences_df.select(
            *key_columns, F.explode_outer("words").alias("word")
        )
        return (
            lookup_join(
                words_df,
                vectors_df,
                ["word"],
                "left",
                spread_by=key_columns,
                n_bytes=n_bytes,
            )
            .groupBy(*key_columns)
            .agg(
                F.count("word").cast("int").alias("n_words"),
                F.count("vector").cast("int").alias("n_known"),
                _build_elementwise_array(
                    "coalesce(try_divide(sum(get(vector, {i})), count(word)), 0D)",
                    self.size,
                ).alias("vector"),
            )
        )

    def predict(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        return self.sentence_vectors(df, key_columns).select(
            *key_columns, F.col("vector").alias("prediction")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return to_model_entries(self.vectors)

    @classmethod
    def from_table(cls, model_df: DataFrame, header: Row) -> Self:
        entries_df = model_df.select(
            F.inline(F.arrays_zip("words", "vectors")), "n_rows"
        )
        return cls(entries_df.toDF("word", "vector", "n_uses"), header.vector_size or 0)


def to_model_entries(vectors_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert word vectors to the model storage schema."""
    return vectors_df.select(*by, F.array("word"), F.array("vector"), "n_uses").toDF(
        *by, "words", "vectors", "n_rows"
    )


def count_words(sentences_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each ``word`` as ``n_uses``, optionally per group."""
    words_df = sentences_df.select(*by, F.explode("words").alias("word"))
    return words_df.groupBy(*by, "word").agg(F.count("*").alias("n_uses"))


def train_word_vectors(
    sentences_df: DataFrame,
    size: int,
    window: int = WINDOW,
    min_count: int = MIN_USES,
    seed: int = DEFAULT_SEED,
) -> WordVectorModel:
    """Train a vector for every word that occurs at least ``min_count`` times in ``words``, in a single epoch.

    Sentences are partitioned by a hash of all their columns, so the model depends on the data and the seed, not on the
    cluster. Add an ID column to avoid skew if a sentence may be heavily duplicated.
    """
    if size < 1 or window < 1:
        raise ValueError(
            f"vectors need at least 1 number and a window at least 1 word, not {size} and {window}"
        )
    with Workspace(sentences_df.sparkSession, "skip-gram") as workspace:
        hashed_df = sentences_df.select(
            F.xxhash64(F.lit(seed), "*").alias("draw"), "words"
        )
        hashed_df, n_words = workspace.store_with(hashed_df, F.sum(F.size("words")))
        vocabulary_df = count_words(hashed_df).filter(F.col("n_uses") >= min_count)
        weights_df = vocabulary_df.withColumn("weights", _init_weights(size, seed))
        n_blocks = max(
            1, math.sqrt(n_words / MIN_BLOCK_WORDS), n_words / MAX_BLOCK_WORDS
        )
        n_rounds = min(MAX_ROUNDS, math.isqrt(int(n_blocks)))
        block_id = F.pmod(F.xxhash64("draw"), F.lit(math.ceil(n_blocks / n_rounds)))
        for i in range(n_rounds):
            blocks_df = hashed_df.filter(
                F.pmod("draw", F.lit(n_rounds)) == i
            ).withColumn("block", block_id)
            lr_range = INITIAL_LEARNING_RATE * (
                1 - i / n_rounds
            ), INITIAL_LEARNING_RATE * (1 - (i + 1) / n_rounds)
            updates_df = _compute_block_updates(
                blocks_df, weights_df, math.ceil(n_blocks / n_rounds), window, lr_range
            )
            merged_df = _merge_updates(weights_df, updates_df)
            weights_df = (
                workspace.replace(weights_df, merged_df)
                if i + 1 < n_rounds
                else merged_df
            )
        vector = F.slice("weights", 1, size).cast("array<double>").alias("vector")
        return WordVectorModel(
            materialize(weights_df.select("word", vector, "n_uses"), "word-vectors"),
            size,
        )


def train_word_vectors_by(
    sentences_df: DataFrame, by: Sequence[str], n_tasks: int
) -> DataFrame:
    """Train like :func:`train_word_vectors` for each group of ``(position, words)`` rows, using the group's ``size``.

    Each group must have at most :data:`MAX_GROUP_WORDS` words.
    """
    hashed_df = sentences_df.withColumn(
        "draw", F.xxhash64(F.lit(DEFAULT_SEED), "position", "words")
    )
    vocabulary_df = count_words(hashed_df, [*by, "size"]).filter(
        F.col("n_uses") >= MIN_USES
    )
    weights_df = vocabulary_df.withColumn(
        "weights", _init_weights(F.col("size"), DEFAULT_SEED)
    )
    n_words = F.sum(F.size("words")).over(Window.partitionBy(*by))
    n_blocks = F.greatest(F.lit(1), F.ceil(F.sqrt(n_words / MIN_BLOCK_WORDS)))
    blocks_df = hashed_df.select(
        *by, "draw", "words", F.pmod(F.xxhash64("draw"), n_blocks).alias("block")
    )
    merged_df = _merge_updates(
        weights_df,
        _compute_block_updates(
            blocks_df, weights_df, n_tasks, WINDOW, (INITIAL_LEARNING_RATE, 0.0), by
        ),
        by,
    )
    vector = F.slice("weights", 1, (F.size("weights") / 2).cast("int")).cast(
        "array<double>"
    )
    return merged_df.select(*by, "word", vector.alias("vector"), "n_uses")


def _init_weights(size: Column | int, seed: int) -> Column:
    """Return a word's initial weights: a small pseudo-random word vector followed by a zero context vector."""

    def random_weight(index: Column) -> Column:
        return (F.pmod(F.xxhash64(F.lit(seed), "word", index), F.lit(1000)) - 499.5) / (
            1000 * size
        )

    word_vector = F.transform(F.sequence(F.lit(1), F.lit(size)), random_weight)
    return F.concat(word_vector, F.array_repeat(F.lit(0.0), size)).cast("array<float>")


def _compute_block_updates(
    blocks_df: DataFrame,
    weights_df: DataFrame,
    n_blocks: int,
    window: int,
    lr_range: tuple[float, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each block's weight updates. Even the most frequent word produces only one row per block."""

    def train(sentences: pa.Table, vocab: pa.Table) -> pa.Table:
        sentences = sentences.sort_by("draw")
        updates = train_block(
            sentences,
            vocab.sort_by("word"),
            window,
            lr_range,
            seed=sentences["draw"][0].as_py(),
        )
        for name in by:
            updates = updates.append_column(
                name, pa.repeat(sentences[name][0], len(updates))
            )
        return updates

    keys = [*by, "block"]
    vocab_df = blocks_df.select(
        *(F.col(key).alias(key) for key in keys), F.explode("words").alias("word")
    ).distinct()
    vocab_df = vocab_df.join(weights_df.hint("merge"), [*by, "word"])
    update_schema = StructType.fromDDL(
        "word STRING, n_seen BIGINT, change ARRAY<FLOAT>"
    )
    schema = StructType([*update_schema, *blocks_df.select(*by).schema])
    return cogroup_with_partitions(
        blocks_df, vocab_df, keys, 2 * n_blocks
    ).applyInArrow(train, schema)


def _merge_updates(
    weights_df: DataFrame, updates_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Apply the block updates to the weights, scaled to approximate training the blocks sequentially.

    In effect, updates are summed for rare words and averaged for words that converge within each block.
    """

    def estimate_convergence(count: Column) -> Column:
        return -F.expm1(-count / _CONVERGENCE_USES)

    scale = estimate_convergence(F.sum("n_seen")) / F.sum(
        estimate_convergence(F.col("n_seen"))
    )
    total_delta = vector_to_array(Summarizer.sum(array_to_vector(F.col("change"))))
    deltas_df = updates_df.groupBy(*by, "word").agg(
        scale.alias("share"), total_delta.alias("total")
    )
    new_weights = F.zip_with(
        "weights", "total", lambda w, delta: w + F.col("share") * delta
    ).cast("array<float>")
    joined_df = weights_df.join(deltas_df.hint("merge"), [*by, "word"], "left")
    return joined_df.select(
        *by, "word", "n_uses", F.coalesce(new_weights, "weights").alias("weights")
    )


def _make_mean_vector_function(
    vectors_df: DataFrame, size: int
) -> Callable[[str], Column]:
    """Build a UDF returning a sentence's word counts and mean vector. ``vectors_df`` is broadcast and must be small."""
    table = vectors_df.toArrow()
    matrix = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), size)
    )
    broadcast_vocab = vectors_df.sparkSession.sparkContext.broadcast(
        (table["word"].combine_chunks(), matrix.T.copy())
    )

    @F.arrow_udf("n_words INT, n_known INT, vector ARRAY<DOUBLE>")
    def compute_mean_vectors(sentences: pa.Array) -> pa.Array:
        vocabulary, dims = broadcast_vocab.value
        vocab_indices = pc.index_in(sentences.flatten(), vocabulary)
        word_ids = vocab_indices.drop_null().to_numpy()
        row_ids = (
            pc.list_parent_indices(sentences)
            .filter(vocab_indices.is_valid())
            .to_numpy()
        )
        n_words = sentences.value_lengths().fill_null(0).to_numpy()
        sums = np.reshape(
            [np.bincount(row_ids, dim[word_ids], len(n_words)) for dim in dims],
            (size, len(n_words)),
        )
        offsets = np.arange(len(n_words) + 1, dtype=np.int32) * size
        means = pa.ListArray.from_arrays(
            offsets, (sums / np.maximum(n_words, 1)).T.ravel()
        )
        n_known = np.bincount(row_ids, minlength=len(n_words)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [n_words, n_known, means], ["n_words", "n_known", "vector"]
        )

    return compute_mean_vectors.asNondeterministic()


def _build_elementwise_array(template: str, size: int) -> Column:
    return F.expr(
        f"array({', '.join(template.format(i=i) for i in range(size))})"
    ).cast("array<double>")
