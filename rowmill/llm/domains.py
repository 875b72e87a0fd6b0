"""Soft domain membership from a naive Bayes classifier, trained and applied using only DataFrame operations."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.literals import array_literal
from rowmill.llm.frames import document_keys
from rowmill.operators.lookup import lookup_join, materialize_with_size

MAX_DOMAINS = 256
N_BUCKETS = 2**16

_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainModel:
    """Domain labels, their log priors, and a table (of size ``n_bytes``) of log likelihoods by word bucket and domain."""

    domains: list[str]
    log_priors: list[float]
    likelihoods: DataFrame
    n_bytes: int


def train_domain_model(
    labelled_docs: DataFrame,
    domain_col: str,
    docs_per_domain: int = 20_000,
    max_domains: int = MAX_DOMAINS,
) -> DomainModel:
    """Train a classifier for ``domain_col`` on hashed ``text`` words, using about ``docs_per_domain`` rows per domain.

    Rows with a null domain are dropped, duplicates are counted each time, and empty input produces a model with no
    domains. Every document is scored against every domain, so ``max_domains`` guards against high-cardinality columns
    such as ids: exceeding it raises ``ValueError`` rather than dropping domains.
    """
    training_docs = labelled_docs.select(
        F.col(domain_col).cast("string").alias("domain"), "text"
    ).filter(F.col("domain").isNotNull())
    doc_counts = dict(
        training_docs.groupBy("domain")
        .count()
        .orderBy("domain")
        .limit(max_domains + 1)
        .collect()
    )
    if len(doc_counts) > max_domains:
        raise ValueError(
            f"{domain_col} has more than {max_domains} values; raise max_domains if they are all meant"
        )
    domain_idx = (
        F.array_position(array_literal(list(doc_counts), "string"), F.col("domain")) - 1
    ).cast("int")
    n_docs = F.get(array_literal(list(doc_counts.values()), "bigint"), domain_idx)
    sample = training_docs.filter(
        F.pmod(F.xxhash64("text"), n_docs) < docs_per_domain
    ).select(domain_idx.alias("place"), "text")
    tokens = sample.select("place", F.explode(_split_words()).alias("word")).filter(
        F.col("word") != ""
    )

    count_cols = [f"in_{idx}" for idx in range(len(doc_counts))]
    count_exprs = (
        F.count_if(F.col("place") == idx).alias(name)
        for idx, name in enumerate(count_cols)
    )
    bucket_counts = tokens.groupBy(_word_bucket().alias("bucket")).agg(
        F.count("*").alias("n_uses"), *count_exprs
    )
    bucket_counts, n_bytes = materialize_with_size(bucket_counts, "domain-words")
    n_buckets, n_tokens, *domain_totals = bucket_counts.agg(
        F.count("*"), *map(F.sum, ["n_uses", *count_cols])
    ).first()
    # Smooth towards the overall word frequencies to avoid a bias towards small domains.
    pseudocount = _SMOOTHING * max(1, n_buckets)
    log_likelihoods = {
        name: F.log(
            (F.col(name) + pseudocount * F.col("n_uses") / (n_tokens or 1))
            / ((total or 0) + pseudocount)
        )
        for name, total in zip(count_cols, domain_totals)
    }
    log_priors = [
        math.log(count / sum(doc_counts.values())) for count in doc_counts.values()
    ]
    return DomainModel(
        list(doc_counts),
        log_priors,
        bucket_counts.withColumns(log_likelihoods).drop("n_uses"),
        n_bytes,
    )


def membership_keys() -> dict[str, Column]:
    """Return the key columns that identify a document in the output of :func:`predict_domains`."""
    keys = document_keys()
    return keys | {"text_key": F.xxhash64(keys["text_key"], "source")}


def predict_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return the keys, ``n_rows``, ``n_tokens`` and ``posteriors`` for each distinct ``doc_id``, ``source`` and text.

    Text is tokenized on ASCII whitespace. Words in a document are strongly correlated, so their summed log likelihood
    is divided by the square root of the token count. Documents with no known words fall back to the priors.
    """
    keys = membership_keys()
    keyed_docs = docs.select("doc_id", "source", "text").withColumns(keys)
    group_cols = [*keys, "doc_id", "source"]
    tokens = keyed_docs.select(
        *group_cols, F.posexplode_outer(_split_words()).alias("position", "word")
    )
    tokens = tokens.select(
        *group_cols,
        "position",
        F.when(F.col("word") != "", _word_bucket()).alias("bucket"),
    )
    tokens = lookup_join(
        tokens,
        model.likelihoods,
        ["bucket"],
        "left",
        spread_by=list(keys),
        n_bytes=model.n_bytes,
    )

    sum_exprs = (
        F.coalesce(F.sum(f"in_{idx}"), F.lit(0.0)) for idx in range(len(model.domains))
    )
    doc_stats = tokens.groupBy(*group_cols).agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_rows"),
        F.count("bucket").alias("n_uses"),
        F.array(*sum_exprs).cast("array<double>").alias("sums"),
    )
    doc_stats = doc_stats.withColumn("n_tokens", F.expr("n_uses div n_rows"))
    temperature = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
    scores = F.zip_with(
        "sums",
        array_literal(model.log_priors, "double"),
        lambda log_lik, log_prior: log_lik / temperature + log_prior,
    )
    scored = doc_stats.withColumn("scores", scores).withColumn(
        "best", F.array_max("scores")
    )
    scored = scored.withColumn(
        "odds", F.transform("scores", lambda score: F.exp(score - F.col("best")))
    )
    scored = scored.withColumn(
        "total", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    )
    posteriors = F.transform("odds", lambda odds: odds / F.col("total"))
    return scored.select(
        *group_cols, "n_rows", "n_tokens", posteriors.alias("posteriors")
    )


def _split_words() -> Column:
    """Split ``text`` into words, keeping empty tokens. Splitting on a space is several times faster than on a regex."""
    normalized_text = F.col("text")
    for whitespace_char in "\t\n\x0b\x0c\r":
        normalized_text = F.replace(normalized_text, F.lit(whitespace_char), F.lit(" "))
    return F.split(normalized_text, " ")


def _word_bucket() -> Column:
    return F.xxhash64("word").bitwiseAND(N_BUCKETS - 1)
