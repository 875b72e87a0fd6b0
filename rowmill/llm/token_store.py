"""Token ids in raw binary shards, with a minimal perfect hash index for constant-time document lookup.

A store is a directory with the following layout:

``shards/*.bin``
    Raw little-endian token ids. Read in manifest order, the shards contain all documents by ascending ``doc_id``.
``index/*.hash``, ``index/*.entries``
    For each hash partition of the keys, a perfect hash function and fixed-size entries in slot order. An entry holds
    the key's fingerprint, used to detect missing keys, and the document's shard, offset and length.
``keys``
    A Parquet table listing the documents, since a perfect hash cannot enumerate its keys.
``manifest.json``
    The token id dtype and the committed files. It is written last, so a directory without it is incomplete.

The key is ``(doc_id, copy)``, where ``copy`` numbers the rows sharing an id from 0. Each task attempt writes to a
unique file name, and only attempts accepted by Spark are recorded in the manifest, so writes tolerate executor loss.
"""

import json
import math
import struct
import uuid
from collections.abc import Callable, Iterator
from itertools import accumulate, chain
from typing import Self, Tuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowmill.functions.literals import create_local_df
from rowmill.llm.frames import runs, utf8
from rowmill.llm.perfect_hash import PerfectHash, hash_keys
from rowmill.llm.tokenizer import Encoder, read_tokenizer, make_encoder_getter
from rowmill.operators.lookup import lookup_join
from rowmill.sources import paths
from rowmill.sources.scratch import Workspace
from rowmill.sources.tables import read_table, write_table
from rowmill.sources.task_files import resolve_file_system

KEYS_PER_PART = 500_000

_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_FINGERPRINT_SEED = -1
_KEY_SCHEMA = "doc_id BIGINT, copy BIGINT"
_LOCATION_SCHEMA = "offset BIGINT, n_tokens BIGINT"
_SHARD_ROW_BYTES = 128

# Coalesce reads of documents at most _MAX_GAP tokens apart, up to roughly _MAX_READ tokens per read.
_MAX_GAP = 32 * 1024
_MAX_READ = 2 * 1024 * 1024


class TokenStore:
    """Reader for a completed store. Works without Spark, so a training process can fetch individual documents."""

    def __init__(self, path: str, manifest: dict) -> None:
        self.path, self.manifest = path, manifest
        self._functions: dict[int, PerfectHash] = {}

    @classmethod
    def open(cls, path: str) -> Self:
        """Open the store at ``path``."""
        with _open_input_file(path, "manifest.json") as file:
            return cls(path, json.loads(file.read()))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes two reads once its index partition is loaded."""
        keys = pa.record_batch(
            {"doc_id": pa.array([doc_id], pa.int64()), "copy": [copy]}
        )
        _, entries = self.find(
            _index_partition_for_key(doc_id, copy, len(self.manifest["index"])), keys
        )
        if not len(entries):
            return None
        return next(
            self.read(entries["shard"][0], entries["offset"], entries["n_tokens"])
        )[0]

    def find(
        self, partition: int, keys: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in one index partition and return the matching row indices and their index entries."""
        name = self.manifest["index"][partition]
        key_matrix = _key_matrix(keys)
        slots = (
            self._function(partition).slots(key_matrix)
            if name
            else np.full(len(keys), -1)
        )
        row_indices = np.flatnonzero(slots >= 0)
        if not len(row_indices):
            return row_indices, np.empty(0, _INDEX_ENTRY_DTYPE)
        min_slot = slots[row_indices].min()
        max_slot = slots[row_indices].max()
        with _open_input_file(self.path, f"index/{name}.entries") as file:
            entries = _read_array_slice(
                file, _INDEX_ENTRY_DTYPE, min_slot, max_slot + 1
            )[slots[row_indices] - min_slot]
        is_match = entries["fingerprint"] == hash_keys(
            key_matrix[row_indices], _FINGERPRINT_SEED
        )
        return row_indices[is_match], entries[is_match]

    def read(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield the token ids at ascending ``offsets`` in a shard, as one list of documents per coalesced read."""
        ends = offsets + lengths
        read_groups = (
            np.cumsum(np.append(0, offsets[1:] - ends[:-1]) > _MAX_GAP)
            + offsets // _MAX_READ
        )
        with _open_input_file(
            self.path, f"shards/{self.manifest['shards'][shard]}.bin"
        ) as file:
            for begin, end in runs(read_groups):
                base = offsets[begin]
                ids = _read_array_slice(
                    file, np.dtype(self.manifest["dtype"]), base, ends[end - 1]
                )
                yield [
                    ids[start - base : stop - base]
                    for start, stop in zip(offsets[begin:end], ends[begin:end])
                ]

    def _function(self, partition: int) -> PerfectHash:
        if partition not in self._functions:
            with _open_input_file(
                self.path, f"index/{self.manifest['index'][partition]}.hash"
            ) as file:
                self._functions[partition] = PerfectHash.from_bytes(file.read())
        return self._functions[partition]


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and write the shards and index to a new shared directory.

    Token ids use two bytes if the vocabulary fits, otherwise four. Null texts are treated as empty. Rows with the same
    ``doc_id`` are all stored, numbered in text checksum order, and may span multiple shards. Null ids sort first.
    Empty input produces an empty store, and extra columns are ignored.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    spark = docs.sparkSession
    path = paths.qualify_path(spark, paths.require_new(spark, path))
    tokenizer_json = read_tokenizer(spark, tokenizer)
    dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else "<u4"
    )

    texts = docs.select(F.col("doc_id").cast("bigint"), utf8("text").alias("text"))
    tiebreakers = {
        "checksum": F.crc32("text"),
        "serial": F.monotonically_increasing_id(),
    }
    ordered = (
        texts.withColumns(tiebreakers)
        .orderBy("doc_id", *tiebreakers)
        .drop(*tiebreakers)
    )
    write_shard = _make_shard_writer(
        path, make_encoder_getter(spark, tokenizer_json), dtype, end_id
    )
    with Workspace(spark, "shards") as workspace:
        locations = workspace.store(
            ordered.mapInArrow(
                write_shard, f"{_KEY_SCHEMA}, name STRING, {_LOCATION_SCHEMA}"
            )
        )
        shards = _list_shards(locations)
        keys_df = write_table(
            _assign_shard_and_copy_numbers(locations, shards), paths.join(path, "keys")
        )

    n_docs = sum(shard["n_docs"] for shard in shards)
    manifest = {
        "dtype": dtype,
        "end_id": end_id,
        "n_docs": n_docs,
        "shards": [shard["name"] for shard in shards],
        "starts": list(accumulate((shard["n_tokens"] for shard in shards), initial=0)),
        "index": _write_index(keys_df, path, n_docs),
    }
    staging_path = paths.join(path, "_manifest.json")
    paths.write_small_file(spark, staging_path, json.dumps(manifest))
    paths.publish(spark, staging_path, paths.join(path, "manifest.json"))
    return TokenStore(path, manifest)


def read_token_store(
    spark: SparkSession, path: str, keys: DataFrame | None = None, packed: bool = False
) -> DataFrame:
    """Look up documents in the index and return ``doc_id``, ``copy``, ``start``, ``n_tokens`` and ``ids``.

    ``keys`` has a ``doc_id`` column and an optional ``copy`` column, which defaults to 0. If ``keys`` is omitted, all
    documents are read. Keys are deduplicated, and missing keys produce no row. ``start`` is the document's global token
    offset. ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is set.
    """
    path = paths.qualify_path(spark, path)
    manifest_path = paths.require_existing(spark, paths.join(path, "manifest.json"))
    manifest = json.loads(paths.read_small_file(spark, manifest_path))
    manifest_bc = spark.sparkContext.broadcast(manifest)
    keys = (
        read_table(spark, paths.join(path, "keys"), _KEY_SCHEMA)
        if keys is None
        else keys
    )
    copy = F.coalesce("copy", F.lit(0)) if "copy" in keys.columns else F.lit(0)
    keys = keys.select(
        F.col("doc_id").cast("bigint"), copy.cast("bigint").alias("copy")
    ).distinct()

    def find_entries(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        store = TokenStore(path, manifest_bc.value)
        for batch in _rebatch(batches):
            row_indices, entries = store.find(key[0].as_py(), batch)
            found = {name: batch[name].take(row_indices) for name in ("doc_id", "copy")}
            yield pa.record_batch(
                found
                | {
                    name: entries[name].astype(np.int64)
                    for name in _INDEX_ENTRY_DTYPE.names[1:]
                }
            )

    def fetch_documents(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        store = TokenStore(path, manifest_bc.value)
        shard = key[0].as_py()
        for batch in _rebatch(batches):
            pending = batch.sort_by("offset")
            for ids in store.read(
                shard, pending["offset"].to_numpy(), pending["n_tokens"].to_numpy()
            ):
                rows = pending[: len(ids)]
                pending = pending[len(ids) :]
                start = rows["offset"].to_numpy() + store.manifest["starts"][shard]
                ids = pa.array(
                    [
                        doc.astype("<u4").tobytes() if packed else doc.astype(np.int32)
                        for doc in ids
                    ]
                )
                column_names = ["doc_id", "copy", "start", "n_tokens", "ids"]
                yield pa.record_batch(
                    [rows["doc_id"], rows["copy"], start, rows["n_tokens"], ids],
                    column_names,
                )

    by_partition = keys.withColumn(
        "part", _index_partition(len(manifest["index"]))
    ).groupBy("part")
    entries = by_partition.applyInArrow(
        find_entries, f"{_KEY_SCHEMA}, offset BIGINT, shard BIGINT, n_tokens BIGINT"
    )
    schema = f"{_KEY_SCHEMA}, start BIGINT, n_tokens BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return entries.groupBy("shard").applyInArrow(fetch_documents, schema)


def _make_shard_writer(
    path: str, get_encoder: Callable[[], Encoder], dtype: str, end_id: int
) -> Callable:
    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = _attempt_name(TaskContext.get().partitionId())
        n_written = 0
        last_copy = {}
        with _open_output_stream(path, f"shards/{name}.bin") as file:
            for batch in chain([first_batch], batches):
                lengths = []
                for ids in get_encoder().encode(batch["text"]):
                    file.write(
                        np.insert(
                            ids.values.to_numpy().astype(dtype),
                            ids.offsets.to_numpy()[1:],
                            end_id,
                        )
                    )
                    lengths.append(ids.value_lengths().to_numpy().astype(np.int64) + 1)
                n_tokens = np.concatenate(lengths)
                ends = n_written + np.cumsum(n_tokens)
                n_written = ends[-1]
                copy_numbers = []
                for doc_id in batch["doc_id"].to_pylist():
                    copy_numbers.append(last_copy.get(doc_id, -1) + 1)
                    last_copy = {doc_id: copy_numbers[-1]}
                locations = {
                    "name": pa.repeat(name, len(batch)),
                    "offset": ends - n_tokens,
                    "n_tokens": n_tokens,
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "copy": copy_numbers} | locations
                )

    return write_shard


def _list_shards(locations: DataFrame) -> list[Row]:
    """Return one row per shard, in partition order, with its document and token counts and its first and last keys."""
    key = F.struct("doc_id", "copy")
    key_bounds = F.min_by(key, "offset").alias("first"), F.max_by(key, "offset").alias(
        "last"
    )
    sizes = F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    return sorted(locations.groupBy("name").agg(*sizes, *key_bounds).collect())


def _assign_shard_and_copy_numbers(
    locations: DataFrame, shards: list[Row]
) -> DataFrame:
    """Add each document's shard number and offset ``copy`` so that numbering for an id continues across shards."""
    rows, n_copies = [], {}
    for shard, (name, _, _, first, last) in enumerate(shards):
        rows.append(
            {
                "name": name,
                "shard": shard,
                "first_id": first[0],
                "before": n_copies.get(first[0], 0),
            }
        )
        n_copies = {last[0]: n_copies.get(last[0], 0) + last[1] + 1}
    shards_df = create_local_df(
        locations.sparkSession,
        rows,
        "name STRING, shard INT, first_id BIGINT, before BIGINT",
    )
    docs = lookup_join(
        locations,
        shards_df,
        ["name"],
        spread_by=["offset"],
        n_bytes=len(rows) * _SHARD_ROW_BYTES,
    )
    copy_offset = F.when(
        F.col("doc_id").eqNullSafe(F.col("first_id")), F.col("before")
    ).otherwise(0)
    return docs.select(
        "doc_id",
        (F.col("copy") + copy_offset).alias("copy"),
        "shard",
        "offset",
        "n_tokens",
    )


def _write_index(keys_df: DataFrame, path: str, n_docs: int) -> list[str | None]:
    """Build the index partitions in parallel and return their names, with None for empty partitions."""
    n_partitions = max(
        keys_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_docs / KEYS_PER_PART),
    )

    def write_partition(key: Tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        keys = _key_matrix(docs)
        name = _attempt_name(key[0].as_py())
        perfect_hash = PerfectHash.build(keys)
        entries = np.empty(len(keys), _INDEX_ENTRY_DTYPE)
        slots = perfect_hash.slots(keys)
        entries["fingerprint"][slots] = hash_keys(keys, _FINGERPRINT_SEED)
        for field in _INDEX_ENTRY_DTYPE.names[1:]:
            entries[field][slots] = docs[field].to_numpy()
        for suffix, content in (
            ("hash", perfect_hash.to_bytes()),
            ("entries", entries.tobytes()),
        ):
            with _open_output_stream(path, f"index/{name}.{suffix}") as file:
                file.write(content)
        return pa.table({"part": [key[0].as_py()], "name": [name]})

    by_partition = keys_df.withColumn("part", _index_partition(n_partitions)).groupBy(
        "part"
    )
    names = dict(
        by_partition.applyInArrow(write_partition, "part BIGINT, name STRING").collect()
    )
    return [names.get(partition) for partition in range(n_partitions)]


def _index_partition(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "copy"), F.lit(n_partitions))


def _index_partition_for_key(doc_id: int | None, copy: int, n_partitions: int) -> int:
    """Compute :func:`_index_partition` without Spark. Spark's ``xxhash64`` uses seed 42, skips nulls and is signed."""
    seed = (
        42 if doc_id is None else xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
    )
    return (
        int.from_bytes(xxhash.xxh64_digest(struct.pack("<q", copy), seed), signed=True)
        % n_partitions
    )


def _key_matrix(keys: pa.RecordBatch | pa.Table) -> np.ndarray:
    columns = (
        keys["doc_id"].fill_null(0),
        keys["doc_id"].is_null().cast(pa.int64()),
        keys["copy"],
    )
    return np.column_stack([column.to_numpy() for column in columns])


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine Spark's small batches to roughly the size of an index partition, to avoid rereading a file for each."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= KEYS_PER_PART:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _attempt_name(partition: int) -> str:
    return f"{partition:09}-{uuid.uuid4().hex[:12]}"


def _read_array_slice(
    file: pa.NativeFile, dtype: np.dtype, begin: int, end: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at((end - begin) * dtype.itemsize, begin * dtype.itemsize),
        dtype,
        end - begin,
    )


def _open_input_file(store_path: str, name: str) -> pa.NativeFile:
    file_system, file_path = resolve_file_system(f"{store_path}/{name}")
    return file_system.open_input_file(file_path)


def _open_output_stream(store_path: str, name: str) -> pa.NativeFile:
    file_system, file_path = resolve_file_system(f"{store_path}/{name}")
    file_system.create_dir(file_path.rpartition("/")[0])
    return file_system.open_output_stream(file_path, compression=None)
