"""Exact nearest-neighbor word search by cosine similarity. Tasks score matrix blocks and emit only the top matches."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmill.functions.literals import array_literal
from rowmill.functions.vectors import as_matrix, min_squared_distance
from rowmill.models.kmeans import train_kmeans
from rowmill.models.words import WordVectorModel
from rowmill.operators.lookup import lookup_join
from rowmill.operators.sampling import sample
from rowmill.session import get_broadcast_limit
from rowmill.sources.scratch import materialize

_MATCH_SCHEMA = "word STRING, synonym STRING, similarity DOUBLE"
_EMPTY_MATCHES = pa.schema(
    {"word": pa.string(), "synonym": pa.string(), "similarity": pa.float64()}
).empty_table()

# Per-task limits: the number of words on each side of a comparison, and similarity scores in memory at a time.
SHARD_WORDS = 20_000
_SCORES_PER_BLOCK = 2**21

# The maximum number of cells, whose centroids are sent to every task, and the k-means sample size per cell.
MAX_CELLS = 4096
_SAMPLED_WORDS_PER_CELL = 100

# Prevents rounding error (single precision at worst) from pruning a valid word or cell.
_DISTANCE_TOLERANCE = 1e-4


def find_nearest_words(
    model: WordVectorModel,
    n: int,
    words_df: DataFrame | None = None,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return each word's ``n`` nearest neighbors, excluding itself, as ``(word, place, synonym, similarity)`` rows.

    The ``word`` column of ``words_df``, if given, restricts the query words. ``place`` is the 1-based rank by
    descending cosine similarity, then synonym in code point order. A vocabulary within the broadcast limit is searched
    without a shuffle. A larger one is partitioned into cells, and queries probe only those that may hold a closer word.
    """
    vectors_df = _normalize_vectors(model.vectors)
    n_words, text_bytes = vectors_df.agg(
        F.count("*"), F.sum(F.octet_length("word"))
    ).first()
    if n_words < 2 or text_bytes + n_words * (
        8 * model.size + 16
    ) <= get_broadcast_limit(vectors_df.sparkSession):
        matches_df = _search_brute_force(
            _filter_to_words(vectors_df, words_df), vectors_df, n, n_words
        )
    else:
        matches_df = _search_by_cell(vectors_df, words_df, n, n_words, shard_words)
    return _rank_matches(matches_df, n)


def _normalize_vectors(vectors_df: DataFrame) -> DataFrame:
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    nonzero_df = vectors_df.select(
        "word", "vector", F.explode(F.array(norm)).alias("length")
    ).filter("length > 0")
    return nonzero_df.select(
        "word", F.transform("vector", lambda x: x / F.col("length")).alias("features")
    )


def _filter_to_words(df: DataFrame, words_df: DataFrame | None) -> DataFrame:
    return (
        df
        if words_df is None
        else df.join(words_df.select("word").distinct(), "word", "left_semi")
    )


def _rank_matches(matches_df: DataFrame, n: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("word").orderBy(F.desc("similarity"), "synonym")
    )
    return matches_df.select(
        "word", rank.alias("place"), "synonym", "similarity"
    ).filter(F.col("place") <= n)


def _search_brute_force(
    queries_df: DataFrame, vectors_df: DataFrame, n: int, n_words: int
) -> DataFrame:
    sc = vectors_df.sparkSession.sparkContext
    broadcast_vectors = sc.broadcast(vectors_df.toArrow())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_matches(
                pa.Table.from_batches([batch]), broadcast_vectors.value, n
            ).to_batches()

    n_partitions = max(1, min(sc.defaultParallelism, n_words // 500))
    return queries_df.repartition(n_partitions, "word").mapInArrow(
        search, _MATCH_SCHEMA
    )


def _search_by_cell(
    df: DataFrame, words_df: DataFrame | None, n: int, n_words: int, shard_words: int
) -> DataFrame:
    """Search each word's own shard, then probe other shards, pruning by the distance to its ``n``-th local match.

    Cells are k-means clusters. A cell with more than ``shard_words`` words is hash-partitioned into shards.
    """
    n_cells = min(MAX_CELLS, math.ceil(4 * n_words / shard_words))
    sample_df = sample(
        df, min(1.0, n_cells * _SAMPLED_WORDS_PER_CELL / n_words), row_id="word"
    )
    kmeans = train_kmeans(sample_df.select("features"), n_cells, max_iterations=5)
    columns = {
        "cell": kmeans.prediction(),
        "offset": F.sqrt(min_squared_distance("features", kmeans.centres)),
    }
    clustered_df = materialize(df.withColumns(columns), "cells")

    sizes = np.zeros(len(kmeans.centres), int)
    radii = np.zeros(len(kmeans.centres))
    for cell, size, radius in (
        clustered_df.groupBy("cell").agg(F.count("*"), F.max("offset")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    n_shards = F.get(array_literal((-(-sizes // shard_words)).tolist(), "int"), "cell")
    sharded_df = clustered_df.select(
        "word", "features", "cell", F.pmod(F.hash("word"), n_shards).alias("shard")
    )

    queries_df = _filter_to_words(sharded_df, words_df)
    local_matches_df = materialize(
        _search_shards(queries_df, sharded_df, n, shard_words), "matches"
    )
    # Unit vectors are at most 2 apart, so a word with too few local matches uses that radius to probe every shard.
    search_radius = F.when(
        F.count("*") == n, F.sqrt(F.greatest(2 - 2 * F.min("similarity"), F.lit(0.0)))
    )
    search_radii_df = local_matches_df.groupBy("word").agg(search_radius.alias("reach"))
    find_candidate_cells = _make_candidate_cell_finder(
        np.array(kmeans.centres), radii, sizes > 0
    )
    probes_df = (
        queries_df.join(search_radii_df, "word", "left")
        .withColumn("home", F.struct("cell", "shard"))
        .withColumn(
            "cell",
            F.explode(
                find_candidate_cells("features", F.coalesce("reach", F.lit(2.0)))
            ),
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), n_shards - 1)))
        .filter(F.struct("cell", "shard") != F.col("home"))
        .select(sharded_df.columns)
    )
    return local_matches_df.unionByName(
        _search_shards(probes_df, sharded_df, n, shard_words)
    )


def _search_shards(
    probes_df: DataFrame, sharded_df: DataFrame, n: int, shard_words: int
) -> DataFrame:
    """Find each probe's top matches in its shard. To handle skew, hot shards are replicated and their probes salted."""
    keys = ["cell", "shard"]
    replicas_df = probes_df.groupBy(keys).agg(
        F.ceil(F.count("*") / shard_words).alias("n_copies")
    )
    replicas_df = materialize(replicas_df, "shard-copies")
    probes_df = lookup_join(probes_df, replicas_df, keys, spread_by=["word"])
    probes_df = probes_df.withColumn(
        "copy", F.pmod(F.xxhash64("word"), F.col("n_copies"))
    )
    candidates_df = sharded_df.join(replicas_df, keys).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
    )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_top_matches(queries, candidates, n)

    # Both sides derive from the same table, so toDF is needed to disambiguate their columns.
    groups = [
        df.toDF(*df.columns).groupBy(*keys, "copy") for df in (probes_df, candidates_df)
    ]
    return groups[0].cogroup(groups[1]).applyInArrow(search, _MATCH_SCHEMA)


def _make_candidate_cell_finder(
    centroids: np.ndarray, radii: np.ndarray, is_nonempty: np.ndarray
):
    """Build a UDF that lists the cells that may contain a word within a given distance of a vector."""

    @F.arrow_udf("array<int>")
    def find_candidate_cells(features: pa.Array, search_radii: pa.Array) -> pa.Array:
        cell_ids = []
        for vector, search_radius in zip(as_matrix(features), search_radii.to_numpy()):
            distances = np.linalg.norm(centroids - vector, axis=1)
            # A cell's words lie within its radius and are at least as close to its centroid as to any other.
            lower_bounds = np.maximum(
                distances - radii, (distances - distances.min()) / 2
            )
            cell_ids.append(
                np.flatnonzero(
                    is_nonempty & (lower_bounds <= search_radius + _DISTANCE_TOLERANCE)
                )
            )
        return pa.array(cell_ids, pa.list_(pa.int32()))

    return find_candidate_cells


def _find_top_matches(queries: pa.Table, candidates: pa.Table, n: int) -> pa.Table:
    """Return the top ``n`` candidates per query by dot product, excluding self-matches and breaking ties by word."""
    if not len(queries) or not len(candidates):
        return _EMPTY_MATCHES
    candidates = _limit_duplicate_vectors(candidates.sort_by("word"), n + 1)
    left = as_matrix(queries["features"])
    right = as_matrix(candidates["features"])
    left_f32 = left.astype(np.float32)
    right_f32 = np.ascontiguousarray(right.T, np.float32)
    self_idx = (
        pc.index_in(queries["word"], candidates["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )

    matches = []
    block_size = max(1, _SCORES_PER_BLOCK // len(right))
    for start in range(0, len(left), block_size):
        query_idx, candidate_idx = _select_top_candidates(
            left_f32[start : start + block_size] @ right_f32, n + 1
        )
        query_idx += start
        is_not_self = candidate_idx != self_idx[query_idx]
        query_idx = query_idx[is_not_self]
        candidate_idx = candidate_idx[is_not_self]
        # Recompute element-wise so that similarities are symmetric and identical across blocks.
        similarity = np.clip(
            (left[query_idx] * right[candidate_idx]).sum(axis=1), -1.0, 1.0
        )
        order = np.lexsort((candidate_idx, -similarity, query_idx))
        top_idx = order[_rank_within_group(query_idx[order]) < n]
        matches.append(
            (query_idx[top_idx], candidate_idx[top_idx], similarity[top_idx])
        )

    query_idx, candidate_idx, similarity = map(np.concatenate, zip(*matches))
    columns = [
        queries["word"].take(query_idx),
        candidates["word"].take(candidate_idx),
        similarity,
    ]
    return pa.table(columns, schema=_EMPTY_MATCHES.schema)


def _select_top_candidates(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a small superset of each row's top ``n`` scores.

    Columns are split into chunks. The ``n``-th largest chunk maximum is a lower bound on the top ``n`` scores.
    """
    chunk_starts = np.unique(
        np.linspace(0, scores.shape[1], 4 * n, endpoint=False).astype(int)
    )
    chunk_maxima = np.sort(np.maximum.reduceat(scores, chunk_starts, axis=1), axis=1)
    threshold = chunk_maxima[:, -min(n, len(chunk_starts)), np.newaxis] - np.float32(
        _DISTANCE_TOLERANCE
    )
    return np.divmod(np.flatnonzero(scores >= threshold), scores.shape[1])


def _limit_duplicate_vectors(words: pa.Table, n: int) -> pa.Table:
    """Keep only the first ``n`` words per distinct vector, since later duplicates always lose the tie-break."""
    _, vector_ids = np.unique(as_matrix(words["features"]), axis=0, return_inverse=True)
    order = np.argsort(vector_ids, kind="stable")
    return words.take(np.sort(order[_rank_within_group(vector_ids[order]) < n]))


def _rank_within_group(sorted_ids: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_ids)) - np.searchsorted(sorted_ids, sorted_ids)
