"""Token statistics computed from an exact histogram of document lengths.

A single pass over the corpus counts documents by token length. Totals, quantiles and the effect of truncating to any
context limit are then derived from suffix sums over the histogram, without rescanning the documents.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmill.functions.literals import array_literal, create_local_df
from rowmill.llm.frames import utf8
from rowmill.llm.tokenizer import read_tokenizer, make_encoder_getter
from rowmill.sources.scratch import materialize

# Suffix sums are partitioned into bands of this many lengths. A text has under 2^31 tokens, giving at most 2^18 bands.
BAND_WIDTH = 8192


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each ``text`` in full and return one row per distinct length ``n_tokens``.

    ``tokenizer`` is the path to the tokenizer file. ``n_docs`` counts the documents of that length, while
    ``docs_longer`` and ``tokens_longer`` count the longer documents and their tokens. ``quantile`` is the fraction of
    documents at or below that length, and ``truncated_tokens`` is what remains of ``total_tokens`` after truncating
    all ``total_docs`` documents to it. Null texts have length 0, duplicate rows are counted separately, and empty
    input returns no rows.
    """
    spark = docs.sparkSession
    get_encoder = make_encoder_getter(spark, read_tokenizer(spark, tokenizer))

    @F.arrow_udf("int")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [ids.value_lengths() for ids in get_encoder().encode(texts)], pa.int32()
        ).combine_chunks()

    lengths = docs.select(count_tokens(utf8("text")).cast("bigint").alias("n_tokens"))
    return with_suffix_sums(
        materialize(
            lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths"
        )
    )


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Build the histogram from a materialized table of ``n_tokens`` and ``n_docs``, e.g. summed across corpora."""
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    banded = counts.select(length, n_docs, F.floor(length / BAND_WIDTH).alias("band"))
    band_totals = (
        banded.groupBy("band").agg(F.sum(n_docs), F.sum(length * n_docs)).collect()
    )
    offsets, total_docs, total_tokens = [], 0, 0
    for band, docs_in_band, tokens_in_band in sorted(band_totals, reverse=True):
        offsets.append(
            {"band": band, "docs_above": total_docs, "tokens_above": total_tokens}
        )
        total_docs, total_tokens = (
            total_docs + docs_in_band,
            total_tokens + tokens_in_band,
        )
    offsets = create_local_df(
        counts.sparkSession,
        offsets,
        "band BIGINT, docs_above BIGINT, tokens_above BIGINT",
    )

    suffix_window = (
        Window.partitionBy("band")
        .orderBy(length.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    docs_longer = F.col("docs_above") + F.coalesce(
        F.sum(n_docs).over(suffix_window), F.lit(0)
    )
    tokens_longer = F.col("tokens_above") + F.coalesce(
        F.sum(length * n_docs).over(suffix_window), F.lit(0)
    )
    total_docs, total_tokens = (
        F.lit(total).cast("bigint") for total in (total_docs, total_tokens)
    )
    return banded.join(F.broadcast(offsets), "band").select(
        length,
        n_docs,
        docs_longer.alias("docs_longer"),
        tokens_longer.alias("tokens_longer"),
        F.try_divide(total_docs - docs_longer, total_docs).alias("quantile"),
        (total_tokens - tokens_longer + length * docs_longer).alias("truncated_tokens"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` after truncating to each distinct ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    limit = F.col("context_limit")
    in_limit = F.col("n_tokens") <= limit
    docs_cut = F.min(
        F.when(in_limit, F.col("docs_longer")).otherwise(F.col("total_docs"))
    )
    tokens_lost = (
        F.min(F.when(in_limit, F.col("tokens_longer")).otherwise(F.col("total_tokens")))
        - limit * docs_cut
    )
    by_limit = histogram.withColumn(
        "context_limit", F.explode(array_literal(limits, "bigint"))
    ).groupBy(limit)
    tokens_kept = F.max("total_tokens") - tokens_lost
    return by_limit.agg(
        docs_cut.alias("docs_cut"),
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each distinct ``share``, return the smallest ``n_tokens`` that covers at least that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("a share must lie between 0 and 1")
    # Use decimals to avoid floating-point error: 0.7 of ten documents must be exactly seven.
    decimal_probabilities = array_literal(
        [f"{Decimal(str(p)):f}" for p in probabilities], "decimal(16, 15)"
    )
    exploded = histogram.withColumn("share", F.explode(decimal_probabilities))
    candidates = exploded.filter(
        F.col("total_docs") - F.col("docs_longer")
        >= F.col("share") * F.col("total_docs")
    )
    return candidates.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
