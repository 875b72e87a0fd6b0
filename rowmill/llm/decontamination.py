"""Benchmark contamination detection in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of every ``w`` consecutive k-gram hashes is selected as a fingerprint, so two texts that share ``w + k - 1``
consecutive words have the same fingerprint at the same offset in that span. Document fingerprints are joined to
benchmark fingerprints and each hit is extended word by word, so the result is exact despite hash collisions.

Items generated from one template share fingerprints. A hit on such a hot fingerprint is first expanded to its
surrounding windows, whose hashes select the candidate items. The cost of a hit therefore does not grow with the number
of items that share the fingerprint.

The benchmark side of the join is broadcast, in bounded-size parts if it is large, so the join shuffles no documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm.frames import (
    join_lookup,
    document_keys,
    union_all,
    unpack,
    utf8,
    with_computed_columns,
)
from rowmill.llm.hashing import normalized_words, window_hashes, word_hashes
from rowmill.operators.lookup import materialize_with_size, measure_bytes
from rowmill.session import get_broadcast_limit
from rowmill.sources.scratch import Workspace

# Minimum size budget for a benchmark part, even if the session's broadcast limit is lower.
MIN_PART_BYTES = 1024 * 1024

# A fingerprint is considered hot if it occurs more than this many times in the benchmark.
MAX_SHARERS = 8

_HIT_STATS_SCHEMA = (
    "n_words BIGINT, n_hit BIGINT, hit_spans ARRAY<STRUCT<begin: INT, end: INT>>"
)
_INDEX_BYTES_PER_BYTE = 4

# Sorted hashes and a parallel array of (item index, position) postings.
_HashTable = tuple[np.ndarray, np.ndarray]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Flag the words in each document that fall within ``window`` consecutive words shared with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. A non-empty item shorter than ``window`` must match in full.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (zero-based, end-exclusive word ranges), ``item_ids`` (matched item ids
    as distinct sorted strings) and ``contaminated`` (true if at least one in ``words_per_hit`` words is matched).

    Null text has no words, and an empty benchmark matches nothing. Items with the same id count as one. An item with a
    null id can match but is omitted from ``item_ids``. Each row of ``docs`` is evaluated independently of its id.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    part_bytes = max(get_broadcast_limit(docs.sparkSession), MIN_PART_BYTES)
    n_parts = math.ceil(measure_bytes(items) * _INDEX_BYTES_PER_BYTE / part_bytes)
    result = (
        _scan_documents(docs, items, window)
        if n_parts <= 1
        else _scan_documents_in_parts(docs, items, window, n_parts)
    )
    n_hit = F.col("n_hit")
    return result.withColumn(
        "contaminated", (n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))
    )


def winnow(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprints of the word hashes and their positions, at least one in any ``span`` consecutive words."""
    kgram_hashes = window_hashes(hashes, (span + 1) // 2)
    n_windows = max(0, len(hashes) - span + 1)
    starts = np.arange(n_windows)
    is_selected = np.zeros(len(kgram_hashes), bool)
    is_selected[
        starts + kgram_hashes[starts[:, None] + np.arange(span // 2 + 1)].argmin(axis=1)
    ] = True
    return kgram_hashes[is_selected], np.flatnonzero(is_selected)


def _build_index(items: Sequence[tuple[str | None, bytes]], window: int) -> dict:
    """Index the items by fingerprint and by the hashes of the windows around hot fingerprints.

    The ``crowded`` entry maps each hot fingerprint to its window lengths, which vary only for short items.
    """
    spans = set()
    fingerprint_entries = []
    window_entries = []
    hot_window_lengths = defaultdict(set)
    for item_idx, (_, text) in enumerate(items):
        if words := normalized_words(text):
            # Round short items' spans down to a power of two so that documents need only a few fingerprint sets.
            span = window if len(words) >= window else 1 << len(words).bit_length() - 1
            spans.add(span)
            fingerprint_entries.append(
                (item_idx, *_item_fingerprints(words, span, window))
            )
    fingerprint_table = sorted_hashes, _ = _build_hash_table(fingerprint_entries)
    for item_idx, values, positions in fingerprint_entries:
        if (
            is_hot := sorted_hashes.searchsorted(values, "right")
            - sorted_hashes.searchsorted(values)
            > MAX_SHARERS
        ).any():
            hashes = word_hashes(normalized_words(items[item_idx][1]))
            length = min(window, len(hashes))
            starts = np.unique(
                np.clip(
                    positions[is_hot, None] - np.arange(length), 0, len(hashes) - length
                )
            )
            window_entries.append(
                (item_idx, window_hashes(hashes, length)[starts], starts)
            )
            for fingerprint in values[is_hot].tolist():
                hot_window_lengths[fingerprint].add(length)
    tables = {
        "by_print": fingerprint_table,
        "by_window": _build_hash_table(window_entries),
        "crowded": dict(hot_window_lengths),
    }
    return {"items": items, "spans": sorted(spans), **tables}


def _build_hash_table(
    entries: Sequence[tuple[int, np.ndarray, np.ndarray]],
) -> _HashTable:
    """Build a sorted lookup table from (item index, hashes, positions) entries."""
    hashes = np.concatenate(
        [np.empty(0, np.uint64), *(values for _, values, _ in entries)]
    )
    postings = (
        np.column_stack([np.full_like(positions, item_idx), positions])
        for item_idx, _, positions in entries
    )
    order = np.argsort(hashes, kind="stable")
    return (
        hashes[order],
        np.concatenate([np.empty((0, 2), np.int32), *postings], dtype=np.int32)[order],
    )


def _probe_hash_table(
    table: _HashTable, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """For each hash found in the table, yield its index in ``values`` and its (item index, position) postings."""
    sorted_hashes, postings = table
    starts = sorted_hashes.searchsorted(values)
    for idx in np.flatnonzero(
        sorted_hashes.take(starts, mode="clip") == values
    ).tolist():
        yield idx, postings[
            starts[idx] : sorted_hashes.searchsorted(values[idx], "right")
        ]


def _item_fingerprints(
    words: list[bytes], span: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an item's fingerprints, deduplicated by context because identical contexts match the same windows."""
    fingerprints, positions = winnow(word_hashes(words), span)
    padded = [b""] * window + words
    first_idx_by_context: dict[bytes, int] = {}
    for idx, position in enumerate(positions.tolist()):
        first_idx_by_context.setdefault(
            b" ".join(padded[position : position + 2 * window]), idx
        )
    unique_indices = list(first_idx_by_context.values())
    return fingerprints[unique_indices], positions[unique_indices]


def _scan_documents(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    local_items = [
        (item_id, bytes(text))
        for item_id, text in items.select("item_id", utf8("text")).collect()
    ]
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_index(local_items, window)
    )

    def scan_text(text: bytes) -> tuple:
        words = normalized_words(text)
        matches = list(_find_matching_spans(words, broadcast_index.value, window))
        item_ids = {item_id for item_id, _ in matches} - {None}
        return len(words), *_merge_spans(span for _, span in matches), sorted(item_ids)

    return with_computed_columns(
        docs, scan_text, f"{_HIT_STATS_SCHEMA}, item_ids ARRAY<STRING>", utf8("text")
    )


def _scan_documents_in_parts(
    docs: DataFrame, items: DataFrame, window: int, n_parts: int
) -> DataFrame:
    """Scan the documents once per benchmark part, materializing and merging only the hits."""
    keys = document_keys()
    part_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    keyed_docs = docs.select("doc_id", "text").withColumns(keys)
    array_cols = ("hit_spans", "item_ids")
    with Workspace(docs.sparkSession, "hits") as workspace:
        scans = (
            _scan_documents(keyed_docs, items.filter(part_id == part), window)
            for part in range(n_parts)
        )
        hits = union_all(
            workspace.store(scan.filter("n_hit > 0").select(*keys, *array_cols))
            for scan in scans
        )
        agg_exprs = (
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
            for name in array_cols
        )
        hits, n_bytes = materialize_with_size(
            hits.groupBy(*keys).agg(*agg_exprs), "hits"
        )
    docs_with_hits = unpack(
        join_lookup(docs, keys, hits, n_bytes),
        **{name: F.coalesce(name, F.array()) for name in array_cols},
    )

    def compute_hit_stats(text: bytes, spans: list[dict]) -> tuple:
        return len(normalized_words(text)), *_merge_spans(
            (span["begin"], span["end"]) for span in spans
        )

    return with_computed_columns(
        docs_with_hits,
        compute_hit_stats,
        _HIT_STATS_SCHEMA,
        utf8("text"),
        F.col("hit_spans"),
    )


def _find_fingerprint_hits(
    words: list[bytes], index: dict
) -> Iterator[tuple[int, int, int]]:
    """Yield (document position, item index, item position) for each fingerprint a document shares with an item."""
    hashes = word_hashes(words)
    for span in index["spans"]:
        fingerprints, positions = winnow(hashes, span)
        for hit_idx, postings in _probe_hash_table(index["by_print"], fingerprints):
            position = int(positions[hit_idx])
            lengths = index["crowded"].get(int(fingerprints[hit_idx]))
            candidates = (
                _find_items_sharing_window(
                    hashes, position, lengths, index["by_window"]
                )
                if lengths
                else postings.tolist()
            )
            for item_idx, item_position in candidates:
                yield position, item_idx, item_position


def _find_items_sharing_window(
    hashes: np.ndarray, position: int, lengths: set[int], window_table: _HashTable
) -> set[tuple[int, int]]:
    """Return (item index, aligned position) pairs for items that contain a document window covering ``position``."""
    candidates = set()
    for length in lengths:
        begin = max(0, position - length + 1)
        for offset, postings in _probe_hash_table(
            window_table, window_hashes(hashes[begin : position + length], length)
        ):
            candidates.update(
                (item_idx, start + position - begin - offset)
                for item_idx, start in postings.tolist()
            )
    return candidates


def _find_matching_spans(
    words: list[bytes], index: dict, window: int
) -> Iterator[tuple[str | None, tuple[int, int]]]:
    """Yield (item id, document span) for runs of matching words that together cover every shared window.

    Every shared window has its own hit, so a hit is extended backwards by at most one window, and is skipped if its
    item already covers the surrounding words. This keeps the runtime linear even when both texts repeat a single word.
    """
    words_by_item, covered_by_item = {}, {}
    for position, item_idx, item_position in _find_fingerprint_hits(words, index):
        min_begin = max(0, position - window)
        offset = position - item_position
        covered_begin, covered_end = covered_by_item.get(item_idx, (0, 0))
        if (
            covered_begin <= min_begin
            and min(len(words), position + window) <= covered_end
        ):
            continue
        item_id, text = index["items"][item_idx]
        item_words = words_by_item.get(item_idx) or words_by_item.setdefault(
            item_idx, normalized_words(text)
        )
        begin = end = position
        while (
            begin > max(min_begin, offset)
            and words[begin - 1] == item_words[begin - 1 - offset]
        ):
            begin -= 1
        while (
            end < min(len(words), offset + len(item_words))
            and words[end] == item_words[end - offset]
        ):
            end += 1
        if end - begin >= min(window, len(item_words)):
            can_merge = begin <= covered_end
            covered_by_item[item_idx] = (
                (min(begin, covered_begin), max(end, covered_end))
                if can_merge
                else (begin, end)
            )
            yield item_id, (begin, end)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> tuple[int, list[tuple[int, int]]]:
    """Merge overlapping or adjacent spans, returning the number of covered positions and the merged spans."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((begin, end))
    return sum(end - begin for begin, end in merged), merged
