"""Tests for the packed shuffle, connected components and perfect hashing."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rowmill.llm import components, exchange
from rowmill.llm.components import label_components, contract_to_stars
from rowmill.llm.exchange import PACKET_DDL, Exchange
from rowmill.llm.hashing import mix64
from rowmill.llm.perfect_hash import PerfectHash
from rowmill.sources.scratch import Workspace
from tests.llm.support import make_df, find_connected_components


@pytest.mark.parametrize(("max_fan_out", "n_hops"), [(4096, 1), (4, 3)])
def test_exchange_routes_each_key_to_one_bucket(
    spark, monkeypatch, max_fan_out, n_hops
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", max_fan_out)
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 1600)
    record_dtype = np.dtype([("key", "<i8"), ("value", "<i8")])
    shuffle = Exchange.sized(
        spark, record_dtype, lambda records: mix64(records["key"]), 6000
    )
    assert shuffle.n_hops >= n_hops

    def pack_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield shuffle.pack(
                np.rec.fromarrays([values % 500, values], record_dtype).view(np.ndarray)
            )

    def sum_by_key(records):
        keys, key_indices = np.unique(records["key"], return_inverse=True)
        return pa.record_batch(
            {"key": keys, "total": np.bincount(key_indices, records["value"])}
        )

    packets = spark.range(0, 6000, 1, 4).mapInArrow(pack_batches, PACKET_DDL)
    totals = shuffle.reduce(packets, sum_by_key, "key BIGINT, total DOUBLE").collect()
    assert sorted(map(tuple, totals)) == [
        (key, sum(range(key, 6000, 500))) for key in range(500)
    ]


def test_star_contraction_maps_nodes_to_component_minimum():
    rng = np.random.default_rng(0)
    left, right = rng.integers(-60, 60, (2, 80))
    edges = {*zip(left, right), *zip(right, left)}
    ids = list(range(-60, 60))
    expected = zip(
        ids, find_connected_components(ids, lambda i, j: (ids[i], ids[j]) in edges)
    )
    assert dict(zip(*contract_to_stars(left, right))) == {
        node: root for node, root in expected if node != root
    }


def test_labels_long_chain_and_large_star_across_tasks(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
    ]
    nodes = make_df(
        spark,
        [(n, -n, 1 + (n == 800)) for n in range(1000)],
        "node BIGINT, first INT, n_rows INT",
    )
    with Workspace(spark, "test") as workspace:
        labels = label_components(
            nodes, make_df(spark, edges, components.EDGE_SCHEMA), workspace
        )
        actual = dict(labels.select("node", "smallest").collect())
    assert actual == dict.fromkeys(chain, -299) | dict.fromkeys(
        [*range(400, 600), 999], -999
    ) | {800: -800}


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_after_serialization_round_trip(n_keys):
    keys = np.column_stack([np.arange(n_keys) // 3 * 2**40 - 7, np.arange(n_keys) % 3])
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(n_keys))
    assert len(serialized) <= n_keys + 200


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros((2, 1), np.int64))
