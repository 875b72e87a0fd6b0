"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text, or of all texts in a language, by descending frequency.
Profiles are compared by out-of-place distance: the sum of the absolute rank differences of the text's n-grams.
N-grams are one to three characters long and are extracted from lowercased runs of letters, space-padded on both sides.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmill.llm.frames import text_chunks, utf8, with_computed_columns
from rowmill.session import BROADCAST_LIMIT, get_broadcast_limit

UNDETERMINED = "und"

# Each n-gram is encoded as a single integer with this many bits per code point.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHUNK_SIZE = 256 * 1024
_PROFILE_ROW_BYTES = 64


def learn_profiles(
    labelled: DataFrame, profile_size: int = 1000
) -> dict[str, list[str]]:
    """Return the ``profile_size`` most frequent n-grams per ``lang``, counted over the full text of its documents.

    Duplicate rows are all counted. Rows with a null language or no letters are ignored, and an empty table produces
    no profiles. Frequency ties are broken by n-gram length, then by code points.
    """
    texts = labelled.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), utf8("text").alias("text")
    )
    counts = texts.mapInArrow(
        _count_ngrams_by_language, "lang STRING, gram BIGINT, n BIGINT"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    max_rows = max(
        get_broadcast_limit(labelled.sparkSession) // _PROFILE_ROW_BYTES,
        256 * profile_size,
    )
    ranked = (
        totals.withColumn("rank", rank)
        .filter(F.col("rank") <= profile_size)
        .limit(max_rows + 1)
        .collect()
    )
    if len(ranked) > max_rows:
        raise ValueError(
            f"lang has too many values for every task to hold their profiles; see {BROADCAST_LIMIT}"
        )
    profiles: dict[str, list[str]] = {}
    for row in sorted(ranked, key=lambda row: (row["lang"], row["rank"])):
        profiles.setdefault(row["lang"], []).append(_decode_ngram(row["gram"]))
    return profiles


def identify_languages(
    docs: DataFrame, profiles: Mapping[str, Sequence[str]], profile_size: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is closest to the top ``profile_size`` n-grams of ``text``.

    An n-gram missing from a profile gets the maximum penalty. ``score`` is 1 for identical rankings and 0 when no
    n-grams are shared. Ties are broken by language name. Texts that are null or have no letters get ``und`` and 0,
    as do all texts if ``profiles`` is empty. Each row is classified independently on its full text.
    """
    languages = sorted(profiles)
    encoded_profiles = [
        np.array(list(map(_encode_ngram, profiles[language])), np.int64)
        for language in languages
    ]
    max_penalty = max([profile_size, *map(len, encoded_profiles)])
    # The last row is a sentinel for out-of-vocabulary n-grams. A rank of -1 means the profile lacks the n-gram.
    vocabulary = np.unique(
        np.concatenate([*encoded_profiles, [np.iinfo(np.int64).max]])
    )
    rank_matrix = np.full((len(vocabulary), len(languages)), -1, np.int32)
    for language_index, ngrams in enumerate(encoded_profiles):
        rank_matrix[np.searchsorted(vocabulary, ngrams), language_index] = np.arange(
            len(ngrams)
        )

    def predict_language(text: bytes) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:profile_size]]
        indices = np.searchsorted(vocabulary, top_ngrams)
        ranks = rank_matrix[np.where(vocabulary[indices] == top_ngrams, indices, -1)]
        distances = np.where(
            ranks < 0, max_penalty, np.abs(ranks - np.arange(len(top_ngrams))[:, None])
        ).sum(axis=0)
        best_index = distances.argmin()
        return languages[best_index], 1 - distances[best_index] / (
            max_penalty * len(top_ngrams)
        )

    return with_computed_columns(
        docs, predict_language, "lang_pred STRING, score DOUBLE", utf8("text")
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), 8 * _CHUNK_SIZE
            ):
                ngrams, counts = _count_ngrams(b" ".join(texts.to_pylist()))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct encoded n-grams in ascending order, and their counts."""
    padded = f" {text.decode(errors='replace').lower()}  "
    parts = [
        _count_chunk_ngrams(padded[start : start + _CHUNK_SIZE + 2])
        for start in range(0, len(padded) - 2, _CHUNK_SIZE)
    ]
    if len(parts) == 1:
        return parts[0]
    ngrams, counts = map(np.concatenate, zip(*parts))
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_chunk_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that begin before the last two characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    codes = np.where(is_letter, codes, _SPACE).astype(np.int64)
    unigrams = codes[:-2]
    bigrams = unigrams << _CODE_POINT_BITS | codes[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | codes[2:]
    first, second = is_letter[:-2], is_letter[1:-1]
    return np.unique(
        np.concatenate([unigrams[first], bigrams[first | second], trigrams[second]]),
        return_counts=True,
    )


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(character) << _CODE_POINT_BITS * position
        for position, character in enumerate(reversed(gram))
    )


def _decode_ngram(encoded: int) -> str:
    codes = (
        encoded >> _CODE_POINT_BITS * position & (1 << _CODE_POINT_BITS) - 1
        for position in (2, 1, 0)
    )
    return "".join(chr(code) for code in codes if code)
