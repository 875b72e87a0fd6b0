"""Shuffle large numbers of small records as packed arrays.

Using one Spark row per word of a corpus takes several times the record's size, and a microsecond per row to shuffle.
Instead, each task hash-partitions its NumPy records into buckets and emits one row, called a packet, per bucket. Spark
shuffles and groups the packets, and each bucket is unpacked into a single array of bounded size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowmill.llm.frames import runs

PACKET_DDL = "bucket BIGINT, n_records BIGINT, data BINARY"
BUCKET_BYTES = 16 * 1024 * 1024

# Above this many buckets, packets would shrink to single records, so the shuffle is split into multiple hops instead.
MAX_FAN_OUT = 4096

_PACKET_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "n_records": pa.int64(), "data": pa.binary()}
)


@dataclass(frozen=True)
class Exchange:
    """A shuffle that co-locates records of type ``dtype`` for which ``route`` returns the same 64-bit hash."""

    dtype: np.dtype
    route: Callable[[np.ndarray], np.ndarray]
    fan_out: int
    n_hops: int

    @classmethod
    def sized(
        cls, spark: SparkSession, dtype: np.dtype, route: Callable, n_records: float
    ) -> Self:
        """Create an exchange with enough buckets to hold about ``n_records`` records and use all cores."""
        n_buckets = max(
            2 * spark.sparkContext.defaultParallelism,
            n_records * dtype.itemsize / BUCKET_BYTES,
        )
        n_hops = math.ceil(math.log(n_buckets, MAX_FAN_OUT))
        return cls(dtype, route, math.ceil(n_buckets ** (1 / n_hops)), n_hops)

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Serialize ``records`` into packets for the first hop, as rows with the schema :data:`PACKET_DDL`."""
        return self._pack(
            records,
            self.n_hops - 1,
            lane=int(self.route(records[:: 1 + len(records) // 16]).sum()),
        )

    def reduce(
        self,
        packets: DataFrame,
        reduce_fn: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packets and apply ``reduce_fn`` to each bucket's records."""
        for remaining_hops in reversed(range(self.n_hops - 1)):
            packets = self._relay(packets, remaining_hops)
        return packets.groupBy("bucket").applyInArrow(
            lambda group: pa.table(reduce_fn(self._unpack(group))), schema
        )

    def _relay(self, packets: DataFrame, remaining_hops: int) -> DataFrame:
        def repartition_bucket(key: tuple, group: pa.Table) -> pa.Table:
            return pa.table(
                self._pack(self._unpack(group), remaining_hops, lane=key[0].as_py())
            )

        return packets.groupBy("bucket").applyInArrow(repartition_bucket, PACKET_DDL)

    def _pack(
        self, records: np.ndarray, remaining_hops: int, lane: int
    ) -> pa.RecordBatch:
        """Pack records for one hop, fixing one more leading digit of the bucket id and salting the rest with ``lane``."""
        n_lanes = self.fan_out**remaining_hops
        bucket_prefixes = self.route(records) % self.fan_out**self.n_hops // n_lanes
        order = np.argsort(
            (bucket_prefixes % self.fan_out).astype(np.uint16), kind="stable"
        )
        records = records.take(order)
        bucket_prefixes = bucket_prefixes.take(order)
        codec, packets = pa.Codec("zstd"), []
        for begin, end in runs(bucket_prefixes):
            # Transpose into byte planes so that small and constant fields compress to almost nothing.
            byte_planes = (
                records[begin:end].view(np.uint8).reshape(end - begin, -1).T.tobytes()
            )
            bucket = int(bucket_prefixes[begin]) * n_lanes + lane % n_lanes
            packets.append(
                {
                    "bucket": bucket,
                    "n_records": end - begin,
                    "data": codec.compress(byte_planes, asbytes=True),
                }
            )
        return pa.RecordBatch.from_pylist(packets, _PACKET_ARROW_SCHEMA)

    def _unpack(self, packets: pa.Table) -> np.ndarray:
        record_counts = packets["n_records"].to_pylist()
        record_bytes = self.dtype.itemsize
        codec = pa.Codec("zstd")
        buffer = np.empty((sum(record_counts), record_bytes), np.uint8)
        offset = 0
        for n_records, data in zip(record_counts, packets["data"]):
            byte_planes = np.frombuffer(
                codec.decompress(data.as_buffer(), n_records * record_bytes), np.uint8
            )
            buffer[offset : offset + n_records] = byte_planes.reshape(
                record_bytes, n_records
            ).T
            offset += n_records
        return buffer.reshape(-1).view(self.dtype)
