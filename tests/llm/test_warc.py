import gzip
import hashlib
import io
import re
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowmill.llm import jobs
from rowmill.llm.page_archives import read_pages, write_pages
from rowmill.llm.warc_records import format_record, gzip_member, read_records
from rowmill.llm.warc_source import read_warc, register_warc
from tests.llm.support import make_df, generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.tables import read_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic test data. The second block mimics a record boundary.
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc",
    generate_text(0, 400_000).encode(),
    b"\n\x00\xff",
]
RECORDS = [
    format_record({"WARC-Type": "resource", "No": i}, block)
    for i, block in enumerate(BLOCKS)
]
ARCHIVES = {
    "plain": b"".join(RECORDS),
    "members with sizes": b"".join(gzip_member(record, 1) for record in RECORDS),
    "members": b"".join(gzip.compress(record, 1) for record in RECORDS),
    "one member": gzip.compress(b"".join(RECORDS), 1),
}


def read_blocks(archive, indices):
    return [
        block
        for _, block in read_records(
            io.BytesIO(archive), lambda header: int(header["no"]) in indices, True
        )
    ]


def reference_listing(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        min_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        original_id = min_id if len(payload) >= 100 and min_id != page_id else None
        digest = hashlib.sha256(payload).hexdigest()
        yield page_id, len(payload), digest, (
            "response" if original_id is None else "revisit"
        ), original_id


@pytest.mark.parametrize("kind", ARCHIVES)
@pytest.mark.parametrize("wanted", [[0, 1, 2, 3], [1, 3], [2], []])
def test_reads_only_records_matching_filter(kind, wanted):
    assert read_blocks(ARCHIVES[kind], wanted) == [BLOCKS[i] for i in wanted]


def read_blocks_by_range(archive, split_offsets):
    ranges = pairwise(sorted({0, *split_offsets, len(archive)}))
    return [
        block
        for bounds in ranges
        for _, block in read_records(io.BytesIO(archive), bool, True, *bounds)
    ]


@pytest.mark.parametrize("kind", ARCHIVES)
def test_range_reads_return_each_record_once_for_any_split(kind):
    archive = ARCHIVES[kind]
    edge_offsets = [*range(400), *range(len(archive) - 200, len(archive))]
    assert read_blocks_by_range(archive, edge_offsets) == BLOCKS
    for offset in (*edge_offsets[::40], len(archive) // 2):
        assert read_blocks_by_range(archive, [offset]) == BLOCKS


@pytest.mark.parametrize(
    "encode",
    [bytes, partial(gzip_member, level=0), partial(gzip.compress, compresslevel=0)],
)
def test_splitting_nested_archive_raises(encode):
    inner = encode(RECORDS[0]) + encode(RECORDS[3])
    archive = encode(format_record({"WARC-Type": "resource"}, inner))
    assert read_blocks_by_range(archive, []) == [inner]
    with pytest.raises(ValueError, match="ends inside"):
        read_blocks_by_range(archive, [10])


@pytest.mark.parametrize("level", [0, 1])
def test_large_file_is_split_across_partitions(spark, tmp_path, level):
    rows = [("resource", generate_text(n, n).encode()) for n in range(200)]
    register_warc(spark)
    records_df = make_df(spark, rows, "record_type STRING, block BINARY", partitions=1)
    records_df.write.format("warc").option("level", level).mode("append").save(
        str(tmp_path)
    )
    (file,) = tmp_path.iterdir()
    actual = read_warc(
        spark, str(file), splitBytes=1000, partitionBytes=file.stat().st_size // 5 + 1
    )
    actual = actual.select("record_type", "payload", F.spark_partition_id()).collect()
    assert_same_rows([row[:2] for row in actual], rows)
    assert len({row[2] for row in actual}) == 5


def test_members_with_sizes_are_valid_gzip():
    assert gzip.decompress(ARCHIVES["members with sizes"]) == ARCHIVES["plain"]


def test_skipped_payload_is_not_decompressed():
    # Simulate corruption by overwriting the middle of the long record.
    corrupted = bytearray(ARCHIVES["members with sizes"])
    corrupted[50_000:60_000] = bytes(10_000)
    assert read_blocks(bytes(corrupted), [3]) == [BLOCKS[3]]
    with pytest.raises(ValueError):
        read_blocks(bytes(corrupted), [2])


@pytest.mark.parametrize("kind", ARCHIVES)
@pytest.mark.parametrize("wanted", [[2], []])
def test_truncated_archive_raises(kind, wanted):
    with pytest.raises(ValueError, match="ends inside"):
        read_blocks(ARCHIVES[kind][:30_000], wanted)


def test_data_source_plans_partitions_and_pushes_down_filters(spark, tmp_path):
    rows = [
        (
            ["response", "request"][n % 2],
            [None, f"http://{n}.example/"][n % 3 > 0],
            b"x" * n,
        )
        for n in range(40)
    ]
    records_df = make_df(
        spark, rows, "record_type STRING, target_uri STRING, block BINARY", partitions=1
    )
    register_warc(spark)
    records_df.write.format("warc").options(fileBytes=1000, level=0).mode(
        "append"
    ).save(str(tmp_path))
    (tmp_path / "of-a-lost-attempt.warc.open").write_bytes(RECORDS[0])
    n_bytes = sum(file.stat().st_size for file in tmp_path.glob("*.warc"))

    loaded_df = (
        spark.read.format("warc")
        .option("partitionBytes", n_bytes // 3 + 1)
        .load(str(tmp_path))
    )
    assert len(list(tmp_path.glob("*.warc"))) > 3 == loaded_df.rdd.getNumPartitions()
    assert (loaded_df.filter("record_type = 'request'").count(), loaded_df.count()) == (
        20,
        40,
    )

    reference_df = records_df.withColumns(
        {"content_length": F.length("block"), "payload": F.col("block")}
    )
    pushed_filter = "record_type = 'response' AND target_uri NOT LIKE 'http://1%' AND content_length NOT IN (2, 4)"
    for condition in (
        "target_uri IS NULL AND content_length >= 9 AND length(payload) < 30",
        pushed_filter,
    ):
        actual_df = read_warc(spark, str(tmp_path), condition)
        expected_df = reference_df.filter(condition)
        assert_same_rows(
            actual_df.select("target_uri", "payload"),
            expected_df.select("target_uri", "payload"),
        )
    assert re.findall(r" Filter (.*)", get_physical_plan(actual_df)) == [
        "(SPARK_PARTITION_ID() >= 0)"
    ]
    assert (
        actual_df.filter("content_length < 20")
        .union(actual_df.filter("content_length >= 20"))
        .count()
        == expected_df.count()
    )


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts):
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/\r\nWARC-Type: x", "é" * 50),
        (0, "u", "é" * 50),
    ]
    pages += [
        (4, "u", "x" * 99),
        (5, "u", "x" * 99),
        (6, "u", generate_text(0, 300_000)),
        (None, "u", "é" * 50),
    ]
    pages += [
        (7, "u", "\r\n\r\n" * 40),
        (7, "u", "\r\n\r\n" * 40),
        (None, "u", "n" * 200),
        (None, "v", "n" * 200),
    ]
    path = str(tmp_path / "a folder")
    write_pages(with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA)), path)
    actual = read_pages(spark, path).collect()
    assert_same_rows([row[:5] for row in actual], list(reference_listing(pages)))
    assert {row.html for row in actual} == {html for _, _, html in pages}

    archive = b"".join(file.read_bytes() for file in Path(path).iterdir())
    headers = [header for header, _ in read_records(io.BytesIO(archive), bool, False)]
    (original_id,) = (
        header["warc-record-id"] for header in headers if header.get("page-id") == "0"
    )
    assert [
        header["warc-refers-to"]
        for header in headers
        if header["warc-type"] == "revisit"
    ] == [original_id] * 2
    with pytest.raises(FileExistsError):
        write_pages(make_df(spark, pages, PAGE_SCHEMA), path)


def test_empty_input_round_trips(spark, tmp_path):
    write_pages(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
    assert read_pages(spark, str(tmp_path / "none")).collect() == []


def test_archive_job_lists_every_page(spark, data_dir):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_rows(data_dir, "pages")
    ]
    assert_same_rows(
        jobs.archive_pages(spark, data_dir), list(reference_listing(pages))
    )
