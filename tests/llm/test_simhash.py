import random

import pytest
import xxhash

from rowmill.llm import jobs, simhash
from rowmill.llm.simhash import drop_near_duplicates, fingerprint, group_near_duplicates
from tests.llm.support import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    find_connected_components,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

LONG_TEXT = generate_text(1, 30_000)
EDGE_CASE_ROWS = [
    *[
        (5, LONG_TEXT),
        (3, LONG_TEXT.upper() + " more"),
        (None, LONG_TEXT),
        (7, None),
        (6, ""),
        (8, " \t\n"),
    ],
    *[
        (9, "One"),
        (10, "one\x0btwo"),
        (11, "É\xa0b c d"),
        (12, "twice"),
        (12, "twice"),
        (12, "other"),
        (None, "alone"),
    ],
]


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(ids, fingerprints, radius=3):
    return find_connected_components(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    )


def signed(number):
    return number - (number >> 63 << 64)


def test_edge_case_groups_match_brute_force(spark):
    ids = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    fingerprints = [reference_fingerprint(text) for _, text in EDGE_CASE_ROWS]
    groups = group_near_duplicates(
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        groups,
        list(zip(ids, map(signed, fingerprints), reference_groups(ids, fingerprints))),
    )


def test_fingerprint_bit_is_zero_on_tie():
    first_hash, second_hash = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c", b"b c d")
    )
    assert fingerprint(b"a b c d") == signed(first_hash & second_hash)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_hamming_ball_search_finds_exactly_the_pairs_within_radius(
    spark, monkeypatch, radius
):
    # Use each text as its own fingerprint so that pairs cover every Hamming distance and parity under test.
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: int(text))
    rng, fingerprints = random.Random(radius), []
    for distance in [0, 1, 2, 3, 4, 5] * 12:
        fingerprints.append(rng.getrandbits(64))
        for _ in range(2):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), distance))
            )
    ids = rng.sample(range(1000), len(fingerprints))
    docs = make_df(
        spark,
        [(doc_id, str(signed(value))) for doc_id, value in zip(ids, fingerprints)],
    )
    groups = group_near_duplicates(docs, radius=radius, passes=2).drop("fingerprint")
    assert_same_rows(
        groups, list(zip(ids, reference_groups(ids, fingerprints, radius)))
    )


def test_deduplication_keeps_one_row_per_group(spark, no_broadcasts):
    hot_key_rows = [(100 + i, "the same in a third of the rows") for i in range(8)]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS + hot_key_rows)),
        passes=1,
    ).collect()
    assert_conflicting_columns_preserved(deduplicated)
    expected_edge_cases = [EDGE_CASE_ROWS[i] for i in (1, 4, 6, 7, 8, 9, 11, 12)]
    assert_same_rows(
        [row[:2] for row in deduplicated], [*expected_edge_cases, hot_key_rows[0]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, []), passes=1).collect() == []


def test_near_duplicate_texts_job_matches_brute_force(spark, small_dir):
    docs = read_rows(small_dir, "documents")
    ids = [row["doc_id"] for row in docs]
    fingerprints = [reference_fingerprint(row["text"]) for row in docs]
    expected = list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            reference_groups(ids, fingerprints),
        )
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(jobs.find_near_duplicate_texts(spark, small_dir), expected)
