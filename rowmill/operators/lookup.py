"""Joins between a large DataFrame and a lookup table that is usually small but grows with the data, like a vocabulary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from rowmill.functions.literals import array_literal
from rowmill.session import get_broadcast_limit, get_shuffle_partitions
from rowmill.sources.scratch import materialize

# Target number of salted splits per task. Using several lets hash partitioning balance the load on average.
SPLITS_PER_TASK = 8

# Per-row overhead in a broadcast hash table, excluding the values themselves.
ROW_OVERHEAD_BYTES = 48


def measure_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of numbers, strings and arrays of either by scanning its rows."""
    return df.agg(_total_bytes(df)).first()[0] or 0


def materialize_with_size(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute its :func:`measure_bytes` in one pass. The size is 0 only if it is empty."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, _total_bytes(df).alias("bytes")), label
    )
    return materialized_df, observation.get["bytes"] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    n_bytes: int | None = None,
) -> DataFrame:
    """Perform an inner or left join that avoids skew from hot keys in ``df``.

    ``lookup_df`` is broadcast if its size (``n_bytes``, measured if omitted) is within the session's limit.
    Otherwise a salted sort-merge join is used. Join keys are hashed into buckets, and rows in oversized buckets
    are salted with a hash of their ``spread_by`` columns. Lookup rows in those buckets are replicated once per
    salt value, which grows the lookup table to at most about twice its size.
    """
    if (
        measure_bytes(lookup_df) if n_bytes is None else n_bytes
    ) <= get_broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)

    n_salts = _salt_count_per_bucket(df, join_keys)
    salted_df = df.withColumn("_piece", F.pmod(F.hash(*spread_by), n_salts))
    replicated_df = lookup_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, "_piece"], how
    ).drop("_piece")


def _salt_count_per_bucket(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the number of salts for a key's bucket. The bucket count scales with shuffle partitions, not data size."""
    n_buckets = SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(n_buckets)).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values()) or 1
    salt_counts = [
        max(1, bucket_sizes.get(index, 0) * n_buckets // n_rows)
        for index in range(n_buckets)
    ]
    return F.get(array_literal(salt_counts, "int"), bucket)


def _total_bytes(df: DataFrame) -> Column:
    value_sizes = (
        _value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return F.sum(sum(value_sizes, F.lit(ROW_OVERHEAD_BYTES)))


def _value_bytes(value: Column, value_type: DataType) -> Column:
    if isinstance(value_type, StringType):
        payload_bytes = F.octet_length(value)
    elif isinstance(value_type, ArrayType) and isinstance(
        value_type.elementType, StringType
    ):
        payload_bytes = F.octet_length(F.array_join(value, "")) + 16 * F.array_size(
            value
        )
    elif isinstance(value_type, ArrayType):
        payload_bytes = 8 * F.array_size(value)
    else:
        return F.lit(8)
    return F.coalesce(payload_bytes, F.lit(0)) + 16
