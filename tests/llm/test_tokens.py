"""Tests for token encoding, the length histogram and the token store."""

import math
import os
import random
import zlib
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowmill.llm import jobs, token_counts, tokenizer
from rowmill.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from rowmill.llm.token_store import TokenStore, read_token_store, write_token_store
from rowmill.llm.tokenizer import DEFAULT_TOKENIZER, Encoder
from rowmill.session import session_settings
from tests.llm.support import make_df, generate_text, with_conflicting_columns
from tests.support.compare import as_tuples, assert_same_rows
from tests.support.tables import read_rows

FOLDER = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(FOLDER / DEFAULT_TOKENIZER))
EDGE_CASE_ROWS = [
    (4, None),
    (-3, ""),
    (9, generate_text(0, 30_000)),
    (7, "b"),
    (7, "a"),
    (7, "a"),
    (None, "no id"),
    (0, "é😀 \n"),
]
EDGE_CASE_ROWS += [(10 + n, generate_text(n, n % 7)) for n in range(42)]


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_cached_piece_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokenizer, "REMEMBERED_PIECES", 300)
    monkeypatch.setattr(tokenizer, "_CHUNK_BYTES", 2000)
    parts = [*"  \n\n\t\r\x0b\x0c\x1c\x00\x85\xa0\u1680\u2003\u2028\u3000'.,!<|é猫😀²"]
    parts += ["\n\n", "  ", "the", "s", "ll", "12"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(parts + ["<|endoftext|>"] * (n % 9 == 0), k=n % 25))
        for n in range(6000)
    ]
    encoder = Encoder((FOLDER / name).read_text())
    reference = Tokenizer.from_file(str(FOLDER / name))
    actual = [
        ids for chunk in encoder.encode(pa.array(texts)) for ids in chunk.to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_histogram_truncated_totals_and_quantiles_match_reference(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "BAND_WIDTH", 4)
    lengths = sorted(len(reference_token_ids(text)) for _, text in EDGE_CASE_ROWS)

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def make_expected_row(n_tokens, n_docs):
        longer = [length for length in lengths if length > n_tokens]
        quantile = 1 - len(longer) / len(lengths)
        return (
            n_tokens,
            n_docs,
            len(longer),
            sum(longer),
            quantile,
            count_retained_tokens(n_tokens),
            len(lengths),
            sum(lengths),
        )

    histogram = length_histogram(
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        histogram, [make_expected_row(*pair) for pair in Counter(lengths).items()]
    )
    limits = [*range(30), 2048, 10**12]
    totals = [
        (
            limit,
            sum(n > limit for n in lengths),
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
        )
        for limit in limits
    ]
    assert_same_rows(truncated_totals(histogram, limits), totals)
    probabilities = [percent / 100 for percent in range(101)]
    quantiles = [
        (p, lengths[max(0, math.ceil(Fraction(str(p)) * len(lengths)) - 1)])
        for p in probabilities
    ]
    assert_same_rows(length_quantiles(histogram, probabilities), quantiles)


def test_empty_input_returns_empty_histogram(spark):
    histogram = length_histogram(make_df(spark, []))
    for result in (
        histogram,
        truncated_totals(histogram, [8]),
        length_quantiles(histogram, [1]),
    ):
        assert result.collect() == []


@pytest.mark.parametrize(("end_id", "dtype"), [(0, "<u2"), (70_000, "<u4")])
def test_token_store_round_trips_all_documents(spark, tmp_path, end_id, dtype):
    path = tmp_path / "a store"
    write_token_store(
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS)),
        str(path),
        end_id=end_id,
    )
    (path / "shards/000000000-of-a-lost-attempt.bin").write_bytes(b"\x01\x02")
    sorted_rows = sorted(
        EDGE_CASE_ROWS,
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    sequences = [[*reference_token_ids(text), end_id] for _, text in sorted_rows]
    keys = [
        (doc_id, [prev_id for prev_id, _ in sorted_rows[:i]].count(doc_id))
        for i, (doc_id, _) in enumerate(sorted_rows)
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (*key, offset, len(ids), ids)
        for key, offset, ids in zip(keys, offsets, sequences)
    ]
    assert_same_rows(read_token_store(spark, str(path)), expected)

    store = TokenStore.open(str(path))
    shard_bytes = b"".join(
        (path / f"shards/{name}.bin").read_bytes() for name in store.manifest["shards"]
    )
    assert np.frombuffer(shard_bytes, dtype).tolist() == [
        token for ids in sequences for token in ids
    ]
    assert [store.get(*key).tolist() for key in keys] == sequences
    assert (
        all(store.get(missing_id) is None for missing_id in range(100, 600))
        and store.get(7, 3) is None
    )

    lookup_df = make_df(spark, [(7,), (7,), (12345,), (51,)], "doc_id INT")
    fetched_df = read_token_store(spark, str(path), lookup_df)
    assert_same_rows(
        fetched_df, [row for row in expected if row[:2] in ((7, 0), (51, 0))]
    )
    with pytest.raises(FileExistsError):
        write_token_store(make_df(spark, EDGE_CASE_ROWS), str(path))


def test_duplicate_ids_are_numbered_consecutively_across_shards(spark, tmp_path):
    rows = [(1, "a")] * 5 + [(2, "the same")] * 150 + [(None, None)] * 45
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = write_token_store(make_df(spark, rows), str(tmp_path / "store"))
    assert len(store.manifest["shards"]) == 8
    keys = as_tuples(
        read_token_store(spark, store.path).orderBy("start").select("doc_id", "copy")
    )
    assert keys == [
        (doc_id, copy)
        for doc_id, n_rows in ((None, 45), (1, 5), (2, 150))
        for copy in range(n_rows)
    ]


def test_empty_token_store_returns_no_documents(spark, tmp_path):
    store = write_token_store(make_df(spark, []), str(tmp_path / "none"))
    assert store.get(1) is None and read_token_store(spark, store.path).collect() == []


def test_token_jobs_match_sequential_encoding(spark, data_dir):
    docs = sorted(
        (row["doc_id"], [*reference_token_ids(row["text"]), 0])
        for row in read_rows(data_dir, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), 0)
        for (doc_id, ids), offset in zip(docs, offsets)
    ]
    assert_same_rows(jobs.export_token_ids(spark, data_dir), expected)
    counts_df = jobs.count_tokens(spark, data_dir).select("n_tokens", "n_docs")
    assert dict(counts_df.collect()) == Counter(len(ids) - 1 for _, ids in docs)
