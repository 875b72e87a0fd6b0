"""Cross-document substring deduplication using prefix doubling (Karp, Miller and Rosenberg).

A window of words can recur in another document only if both of its halves do, so only the first level scans every
position, using short windows. Each later level doubles the length of the duplicate windows, until none remain or the
target length is reached. Longer repeats are fully covered by their windows of that length.

Only the first level reads the text. It fingerprints each window with a 64-bit hash of its words; later levels identify
a window by the fingerprints of its two halves.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm.exchange import PACKET_DDL, Exchange
from rowmill.llm.frames import (
    join_lookup,
    text_chunks,
    union_all,
    unpack,
    utf8,
    with_computed_columns,
)
from rowmill.llm.hashing import mix64, window_hashes, word_hashes
from rowmill.operators.lookup import materialize_with_size
from rowmill.sources.scratch import Workspace

SPANS_TYPE = "ARRAY<STRUCT<begin: INT, end: INT>>"

# ``twin`` is a text hash that distinguishes different texts with the same id.
_WINDOW_DTYPE = np.dtype(
    [
        ("left", "<u8"),
        ("right", "<u8"),
        ("doc", "<i8"),
        ("twin", "<i8"),
        ("start", "<i4"),
        ("state", "u1"),
    ]
)

# Window states: no known duplicate, also in another document, or also in a document with a smaller id.
_ALONE, _SHARED, _LATER = 0, 1, 2

_CHUNK_BYTES = 2_500_000
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, doublings: int = 2, passes: int = 2
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and matched exactly, always against the original input. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (zero-based, end-exclusive ranges of word positions) and ``kept_text``, the
    remaining words joined by single spaces.

    Null text is treated as empty. Repeats within a document, or between rows with the same id, are not removed, and
    duplicate rows get identical results. Rows with a null id are excluded from matching and keep all their words.

    The first level halves ``window`` ``doublings`` times, and is shuffled in ``passes`` sequential passes.
    """
    if window < 1 or doublings < 0 or passes < 1:
        raise ValueError(
            "window and passes must be positive, and doublings not negative"
        )
    n_ids, n_distinct_ids = docs.agg(
        F.count("doc_id"), F.count_distinct("doc_id")
    ).first()
    has_duplicate_ids = n_distinct_ids < n_ids
    text_key = F.xxhash64("text") if has_duplicate_ids else F.lit(0).cast("bigint")
    keys = {"doc": F.col("doc_id").cast("bigint"), "twin": text_key}
    texts = (
        docs.select(*keys.values(), utf8("text"))
        .toDF(*keys, "text")
        .where(F.col("doc").isNotNull())
    )

    with Workspace(docs.sparkSession, "windows") as workspace:
        texts = workspace.store(texts.distinct()) if has_duplicate_ids else texts
        spans, n_bytes = materialize_with_size(
            _find_repeated_spans(texts, window, doublings, passes, workspace), "repeats"
        )
    removed = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    docs_with_spans = unpack(
        join_lookup(docs, keys, spans, n_bytes), removed_spans=removed
    )
    schema = "n_words BIGINT, n_removed BIGINT, kept_text BINARY"
    deduplicated = with_computed_columns(
        docs_with_spans, _cut, schema, utf8("text"), F.col("removed_spans")
    )
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def _find_repeated_spans(
    texts: DataFrame, window: int, doublings: int, passes: int, workspace: Workspace
) -> DataFrame:
    """Find the spans to remove. Each level shuffles candidates by fingerprint and stores duplicates by document."""
    spark = texts.sparkSession
    length = math.ceil(window / 2**doublings)
    n_windows = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD

    def find_duplicates(
        candidates: DataFrame, by_hash: Exchange, by_doc: Exchange, is_last: bool
    ) -> tuple[DataFrame, int]:
        duplicates = by_hash.reduce(
            candidates,
            lambda windows: by_doc.pack(_select_duplicate_windows(windows, is_last)),
            PACKET_DDL,
        )
        return workspace.store_with(duplicates, F.sum("n_records"))

    by_hash = Exchange.sized(
        spark, _WINDOW_DTYPE, _fingerprint_partition_key, n_windows / passes
    )
    by_doc = Exchange.sized(spark, _WINDOW_DTYPE, _doc_partition_key, n_windows)
    parts = (
        _emit_initial_windows(texts, length, by_hash, part, passes)
        for part in range(passes)
    )
    level_dfs, counts = zip(
        *(find_duplicates(part, by_hash, by_doc, length == window) for part in parts)
    )
    n_windows = sum(counts)

    while n_windows and length < window:
        step = min(length, window - length)
        length += step
        by_hash = Exchange.sized(
            spark, _WINDOW_DTYPE, _fingerprint_partition_key, n_windows
        )
        candidates = _extend_windows(union_all(level_dfs), step, by_doc, by_hash)
        by_doc = Exchange.sized(spark, _WINDOW_DTYPE, _doc_partition_key, n_windows)
        duplicates, n_windows = find_duplicates(
            candidates, by_hash, by_doc, length == window
        )
        workspace.release(*level_dfs)
        level_dfs = [duplicates]
    schema = f"doc BIGINT, twin BIGINT, spans {SPANS_TYPE}"
    return by_doc.reduce(
        union_all(level_dfs), lambda windows: _windows_to_spans(windows, window), schema
    )


def _emit_initial_windows(
    texts: DataFrame, length: int, by_hash: Exchange, part: int, n_parts: int
) -> DataFrame:
    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_row = 0
            for chunk in text_chunks(batch["text"], _CHUNK_BYTES):
                rows = batch.slice(first_row, len(chunk))
                first_row += len(chunk)
                yield by_hash.pack(
                    _mark_duplicate_windows(
                        _extract_windows(rows, length, part, n_parts)
                    )
                )

    return texts.mapInArrow(emit_windows, PACKET_DDL)


def _extract_windows(
    batch: pa.RecordBatch, length: int, part: int, n_parts: int
) -> np.ndarray:
    hashes = [word_hashes(text.split()) for text in batch["text"].to_pylist()]
    word_counts = np.array(list(map(len, hashes)))
    fingerprints = window_hashes(np.concatenate(hashes), length)
    positions = np.flatnonzero((fingerprints >> 32) * n_parts >> 32 == part)
    row_indices = np.repeat(np.arange(len(batch)), word_counts)[positions]
    starts = positions - (np.cumsum(word_counts) - word_counts)[row_indices]
    in_bounds = starts + length <= word_counts[row_indices]
    windows = np.zeros(in_bounds.sum(), _WINDOW_DTYPE)
    windows["left"], windows["start"] = (
        fingerprints[positions[in_bounds]],
        starts[in_bounds],
    )
    for key in ("doc", "twin"):
        windows[key] = batch[key].to_numpy()[row_indices[in_bounds]]
    return windows


def _extend_windows(
    duplicates: DataFrame, step: int, by_doc: Exchange, by_hash: Exchange
) -> DataFrame:
    """Merge each duplicate window with the one ``step`` words later, if all windows in between are duplicates too."""

    def extend(windows: np.ndarray) -> pa.RecordBatch:
        windows, positions = _sort_by_doc_position(windows)
        left_indices = np.flatnonzero(positions[step:] == positions[:-step] + step)
        extended = windows.take(left_indices)
        extended["right"] = windows["left"][left_indices + step]
        return by_hash.pack(_mark_duplicate_windows(extended))

    return by_doc.reduce(duplicates, extend, PACKET_DDL)


def _mark_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Update each window's state in place from the windows with the same fingerprint. States never decrease."""
    groups = _factorize_pairs(windows["left"], windows["right"])
    doc_ids = windows["doc"].copy()
    min_ids, max_ids = (
        np.full(len(windows), bound)
        for bound in (np.iinfo(np.int64).max, np.iinfo(np.int64).min)
    )
    np.minimum.at(min_ids, groups, doc_ids)
    np.maximum.at(max_ids, groups, doc_ids)
    new_states = np.where(
        doc_ids > min_ids[groups],
        _LATER,
        np.where(doc_ids < max_ids[groups], _SHARED, _ALONE),
    )
    windows["state"] = np.maximum(windows["state"], new_states)
    return windows


def _select_duplicate_windows(windows: np.ndarray, is_last: bool) -> np.ndarray:
    """Return shared windows with new fingerprints or, at the last level, the windows to remove, which need none."""
    duplicates = windows.take(
        np.flatnonzero(
            _mark_duplicate_windows(windows)["state"]
            >= (_LATER if is_last else _SHARED)
        )
    )
    duplicates["left"] = (
        0 if is_last else mix64(duplicates["left"]) ^ duplicates["right"]
    )
    duplicates["right"], duplicates["state"] = 0, _ALONE
    return duplicates


def _fingerprint_partition_key(windows: np.ndarray) -> np.ndarray:
    """Compute partition keys from fingerprints, salting windows already marked ``_LATER`` on the map side.

    This limits skew: even a passage that fills a third of the corpus sends only one document per chunk to its bucket.
    """
    salt = np.where(
        windows["state"] == _LATER, windows["doc"] * 31 + windows["start"], 0
    ).view(np.uint64)
    return mix64(mix64(windows["left"] + salt) ^ windows["right"])


def _doc_partition_key(windows: np.ndarray) -> np.ndarray:
    return mix64(windows["doc"] ^ windows["twin"])


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(first, second)`` pair as a zero-based integer code."""
    codes = pd.factorize(first)[0]
    return (
        pd.factorize(codes * len(first) + pd.factorize(second)[0])[0]
        if second.any()
        else codes
    )


def _sort_by_doc_position(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return windows sorted by document and start, and their global positions, with large gaps between documents."""
    positions = (
        _factorize_pairs(windows["doc"], windows["twin"]) << 32 | windows["start"]
    )
    order = np.argsort(positions)
    return windows.take(order), positions[order]


def _windows_to_spans(windows: np.ndarray, length: int) -> pa.RecordBatch:
    """Merge overlapping or adjacent windows into word spans, returning one row per document."""
    windows, positions = _sort_by_doc_position(windows)
    is_span_start = np.diff(positions, prepend=-length - 1) > length
    first = windows[is_span_start]
    last = windows[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [first["start"].copy(), last["start"] + length], ["begin", "end"]
    )
    doc_offsets = np.flatnonzero(np.diff(positions[is_span_start] >> 32, prepend=-1))
    span_lists = pa.ListArray.from_arrays(
        np.append(doc_offsets, len(spans)).astype(np.int32), spans
    )
    return pa.record_batch(
        {
            "doc": first["doc"][doc_offsets],
            "twin": first["twin"][doc_offsets],
            "spans": span_lists,
        }
    )


def _cut(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    words, kept_words, position = text.split(), [], 0
    for span in spans:
        kept_words += words[position : span["begin"]]
        position = span["end"]
    kept_words += words[position:]
    return len(words), len(words) - len(kept_words), b" ".join(kept_words)
