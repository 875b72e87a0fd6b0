"""Partitioning helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_NUMBER_BITS = 33


def repartition_to_cores(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition to one partition per core if ``df`` would use at most half of the cores.

    Use this before work that costs far more than a shuffle. A DataFrame with more partitions is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, row_id)
        if df.rdd.getNumPartitions() <= n_cores // 2
        else df
    )


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS


def cogroup_with_partitions(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_partitions: int
) -> PandasCogroupedOps:
    """Cogroup with a fixed partition count, so Spark does not coalesce small but compute-heavy partitions."""
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (
        df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left.cogroup(right)
