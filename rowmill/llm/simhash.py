"""Near-duplicate detection with SimHash (Charikar, 2002) and meet-in-the-middle Hamming ball hashing.

Any two fingerprints within the radius share a variant that is within half the radius of both. Each distinct
fingerprint therefore emits its whole half-radius Hamming ball, the variants are shuffled, and fingerprints that collide
on a variant are verified and linked. Half of an odd radius is rounded up for fingerprints with even parity and
down for the others, because only fingerprints of opposite parity can be an odd distance apart.

There are no hot keys: fingerprints are deduplicated first, so the ball size bounds the collisions on any variant.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.llm.components import EDGE_SCHEMA, label_components, contract_to_stars
from rowmill.llm.exchange import PACKET_DDL, Exchange
from rowmill.llm.frames import (
    join_lookup,
    document_keys,
    union_all,
    unpack,
    utf8,
    with_computed_columns,
)
from rowmill.llm.hashing import mix64
from rowmill.operators.lookup import lookup_join, materialize_with_size
from rowmill.sources.scratch import Workspace, materialize

SHINGLE_SEED = 42

# ``flips`` is the index of the Hamming ball mask that was XORed with a fingerprint to produce ``variant``.
_VARIANT_DTYPE = np.dtype([("variant", "<i8"), ("flips", "<u2")])
_MAX_RADIUS = 6
_VOTE_BATCH_SIZE = 2**15
_VARIANTS_PER_CHUNK = 2_000_000
_VARIANTS_PER_TASK = 32_000_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lower-cased. Each shingle of ``shingle_words`` words, or all words if
    there are fewer, is joined by spaces and hashed with XXH64. A bit is 1 if it is set in more than half of the hashes.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int32)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(votes > len(hashes) // 2).view("<i8")[0])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, passes: int = 3
) -> DataFrame:
    """Return one row per document with its ``doc_id``, :func:`fingerprint` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the smallest
    id in the connected component. Null and blank texts have fingerprint 0 and are linked as usual. Duplicate rows are
    preserved. Rows with a null id are linked too, but ``component_id`` is null only if all ids in the component are.
    Other columns are ignored.

    The variants, about 10 KB per fingerprint at radius 3, are shuffled in ``passes`` sequential passes.
    """
    groups = _assign_groups(docs, shingle_words, radius, passes)
    return groups.select(
        "doc_id", "fingerprint", F.col("smallest.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, passes: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`group_near_duplicates` group, with all its columns.

    Ties on id are broken by a hash of the text, and only one of any duplicate rows is kept.
    """
    keys = document_keys()
    groups = _assign_groups(docs, shingle_words, radius, passes).withColumn(
        "stays", _dedup_rank() == F.col("smallest")
    )
    keep_flags = (
        groups.groupBy(*keys, "stays")
        .count()
        .where(~F.col("stays") | (F.col("count") > 1))
    )
    keep_flags, n_bytes = materialize_with_size(keep_flags.drop("count"), "duplicates")
    flagged = join_lookup(docs, keys, keep_flags, n_bytes)
    deduplicated = flagged.where(F.col("stays").isNull())
    if not keep_flags.where("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where("stays").dropDuplicates(list(keys))
        )
    return unpack(deduplicated)


def _dedup_rank() -> Column:
    """Return the sort key for documents in a group: id with nulls last, then text hash."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, passes: int
) -> DataFrame:
    """Return each document's keys and fingerprint, and the ``smallest`` rank in its group."""
    if shingle_words < 1 or passes < 1 or not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(
            f"shingle_words and passes must be positive, and radius from 0 to {_MAX_RADIUS}"
        )
    keyed = docs.select("doc_id", "text").withColumns(document_keys())
    fingerprints = with_computed_columns(
        keyed,
        lambda text: (fingerprint(text, shingle_words),),
        "fingerprint BIGINT",
        utf8("text"),
    )
    fingerprints = materialize(fingerprints.drop("text"), "fingerprints")
    with Workspace(docs.sparkSession, "simhash") as workspace:
        by_fingerprint = fingerprints.groupBy(F.col("fingerprint").alias("node"))
        nodes = by_fingerprint.agg(
            F.min(_dedup_rank()).alias("first"), F.count("*").alias("n_rows")
        )
        nodes, n_nodes = workspace.store_with(nodes, F.count("*"))
        edges = [
            workspace.store(_hamming_ball_edges(nodes, n_nodes, radius, part, passes))
            for part in range(passes)
        ]
        labels = label_components(nodes, union_all(edges), workspace)
        labels, n_bytes = materialize_with_size(
            labels.selectExpr("node AS fingerprint", "smallest.*"), "groups"
        )
    labels = labels.select(
        "fingerprint", F.struct("unnamed", "doc_id", "text_key").alias("smallest")
    )
    groups = lookup_join(
        fingerprints,
        labels,
        ["fingerprint"],
        "left",
        spread_by=["doc_id"],
        n_bytes=n_bytes,
    )
    return groups.withColumn("smallest", F.coalesce("smallest", _dedup_rank()))


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` bits set, ordered by Hamming weight so smaller balls form a prefix."""
    masks = [
        sum(1 << bit for bit in bits)
        for weight in range(radius + 1)
        for bits in combinations(range(64), weight)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_ball_edges(
    nodes: DataFrame, n_nodes: int, radius: int, part: int, n_parts: int
) -> DataFrame:
    """Return edges connecting the fingerprints that collide within one hash partition of the variants."""
    masks = _hamming_ball_masks((radius + 1) // 2)
    n_inner = len(_hamming_ball_masks(radius // 2))
    n_variants = n_nodes * (len(masks) + n_inner) / 2
    spark = nodes.sparkSession
    exchange = Exchange.sized(
        spark,
        _VARIANT_DTYPE,
        lambda records: mix64(records["variant"]),
        n_variants / n_parts,
    )

    def build_variants(fingerprints: np.ndarray, n_masks: int) -> np.ndarray:
        variants = (fingerprints[:, None] ^ masks[:n_masks]).ravel()
        selected = np.flatnonzero((mix64(variants) >> 32) * n_parts >> 32 == part)
        records = np.empty(len(selected), _VARIANT_DTYPE)
        records["variant"], records["flips"] = variants[selected], selected % n_masks
        return records

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 2 * _VARIANTS_PER_CHUNK // (len(masks) + n_inner)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                fingerprints = batch["node"].to_numpy()[start : start + chunk_size]
                odd = np.bitwise_count(fingerprints.view(np.uint64)) % 2 == 1
                balls = [
                    build_variants(fingerprints[odd], n_inner),
                    build_variants(fingerprints[~odd], len(masks)),
                ]
                yield exchange.pack(np.concatenate(balls))

    def build_edges(records: np.ndarray) -> pa.RecordBatch:
        # A fingerprint within ``radius // 2`` of a variant is within the radius of all others sharing that variant.
        # Linking them to one such hub gives the same connected components as linking all pairs.
        variants = records["variant"]
        fingerprints = variants ^ masks[records["flips"]]
        is_inner = records["flips"] < n_inner
        hub_variants, hubs = np.unique(variants[is_inner], return_index=True)
        hub_index = pd.Index(hub_variants).get_indexer(variants)
        left = fingerprints[hub_index >= 0]
        right = fingerprints[is_inner][hubs][hub_index[hub_index >= 0]]
        verified = (left != right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= radius
        )
        return pa.record_batch(
            list(contract_to_stars(left[verified], right[verified])), ["node", "parent"]
        )

    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil((n_variants + 1) / (n_cores * _VARIANTS_PER_TASK))
    packets = (
        nodes.select("node")
        .repartition(n_tasks, "node")
        .mapInArrow(emit_variants, PACKET_DDL)
    )
    return exchange.reduce(packets, build_edges, EDGE_SCHEMA)
