import random
import re

import numpy as np
import pytest

from rowmill.llm import decontamination, jobs
from rowmill.llm.decontamination import find_contamination, winnow
from rowmill.llm.jobs_sql import CONTAMINATION_SQL
from tests.llm.support import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def reference_result(doc_id, text, items):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        contaminated,
    )


def assert_matches_reference(spark, rows, items):
    results = find_contamination(
        with_conflicting_columns(make_df(spark, rows)),
        with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA)),
    ).collect()
    assert_conflicting_columns_preserved(results)
    positions = (
        [position for span in row.hit_spans for position in range(*span)]
        for row in results
    )
    actual = [
        (r.doc_id, r.n_words, r.n_hit, hits, r.item_ids, r.contaminated)
        for r, hits in zip(results, positions)
    ]
    assert_same_rows(actual, [reference_result(*row, items) for row in rows])


def make_edge_case_tables():
    rng = random.Random(0)
    items = [
        (n_words, generate_text(n_words, n_words))
        for n_words in (1, 2, 3, 7, 8, 12, 13, 14, 100)
    ]
    items += [
        (200, None),
        (201, "?!"),
        (None, "no id at all"),
        (14, generate_text(99, 20)),
        items[0],
        (202, "ha " * 30),
    ]
    items += [(203, "Ünï_code É9 a-b"), (204, " ".join(rng.choices("xy", k=60)))]
    long_item = generate_text(100, 100).split()
    rows = [
        (n, f"start {' '.join(long_item[n : 2 * n]).upper()}, end")
        for n in (11, 12, 13, 14, 40)
    ]
    rows += [
        (100 + i, f"{generate_text(i, 30)}\n{text}")
        for i, (_, text) in enumerate(items)
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, "ha " * 14),
        (3, "ha " * 12),
        rows[2],
        (4, "ÜnÏ code É9 a b. Ünï CODE É9 A B"),
    ]
    rows += [
        (5, " ".join(rng.choices("xy", k=3000))),
        (6, "z " * 40_000 + generate_text(13, 13)),
    ]
    rows += [
        (7, "z " * 247 + generate_text(13, 13)),
        (7, "z " * 248 + generate_text(13, 13)),
    ]
    return rows, items


@pytest.fixture(params=[decontamination.MAX_SHARERS, 0], ids=["usual", "all crowded"])
def crowding(request, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_SHARERS", request.param)


def test_edge_cases_match_brute_force_ngram_search(spark, crowding):
    assert_matches_reference(spark, *make_edge_case_tables())


def test_partitioned_benchmark_matches_reference(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(decontamination, "MIN_PART_BYTES", 1500)
    assert_matches_reference(spark, *make_edge_case_tables())


@pytest.mark.parametrize("span", [1, 2, 8, 13])
def test_winnowing_selects_fingerprint_in_every_window(span):
    hashes = np.random.default_rng(span).integers(0, 2**63, 500).astype(np.uint64)
    fingerprints, positions = winnow(hashes, span)
    for start in range(501 - span):
        (window_fingerprint,), (position,) = winnow(hashes[start : start + span], span)
        assert (window_fingerprint, start + position) in set(
            zip(fingerprints, positions)
        )
    assert span < 13 or len(fingerprints) < 150


def test_long_repeated_word_runs_in_document_and_benchmark(spark, crowding):
    assert_matches_reference(
        spark,
        [(1, "la " * 50_000 + "end " + "la " * 12)],
        [(1, "la " * 30_000), (2, "la " * 9)],
    )


def test_small_vocabulary_with_random_overlaps_of_varying_length(spark, crowding):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("xy", [1, rng.choice([1, 6])], k=rng.randint(0, 120)))
        for _ in range(400)
    ]
    items = [(n, text[: 2 * n]) for n, text in enumerate(texts[:40], 5)]
    assert_matches_reference(spark, list(enumerate(texts[40:])), items[::4])


def test_benchmark_items_with_shared_template(spark):
    template = "which of the following is the best answer to the question below"
    items = [(n, f"{template} q{n % 150} {generate_text(n, 20)}") for n in range(300)]
    items += [
        (300 + n, f"{' '.join(template.split()[: 8 + n % 4])} s{n}") for n in range(20)
    ]
    rows = [
        (1, f"{generate_text(1, 30)} {template} nothing"),
        (2, f"{template} q7"),
        (3, items[9][1]),
        (4, items[305][1]),
    ]
    assert_matches_reference(spark, rows, items)

    index = decontamination._build_index(
        [(str(n), text.encode()) for n, text in items], 13
    )
    assert (
        len(
            list(
                decontamination._find_fingerprint_hits(
                    rows[0][1].encode().split(), index
                )
            )
        )
        < 30
    )


def test_empty_tables(spark):
    assert_matches_reference(spark, [(1, "some words")], [])
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_documents_are_not_shuffled(spark, small_dir):
    docs, items = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(find_contamination(docs, items).filter("NOT contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.report_contamination(spark, small_dir), small_dir, CONTAMINATION_SQL
    )
