"""Global sorting. Strings sort by code point, NaN sorts above infinity, and missing fields sort lowest."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmill.functions.literals import array_literal
from rowmill.operators.columns import column_at
from rowmill.operators.partitions import row_index_in_partition
from rowmill.session import get_shuffle_partitions
from rowmill.sources.scratch import cached, materialize

# Spark pads part file numbers to five digits, so at most this many files sort correctly by name.
MAX_ORDERED_FILES = 100_000


def sort_rows(
    df: DataFrame, column: int | str, ascending: bool = True, ties: Sequence[str] = ()
) -> DataFrame:
    """Sort by one column, breaking ties by the ``ties`` columns in ascending order.

    Include a unique column in ``ties`` if the sort column may be skewed: range partitioning uses the full sort key,
    so rows with a frequent value are then spread across many partitions.
    """
    sort_key = column_at(df, column)
    return df.orderBy(sort_key.asc() if ascending else sort_key.desc(), *ties)


def sort_for_writing(
    df: DataFrame, columns: Sequence[str], ascending: bool = True
) -> DataFrame:
    """Sort rows so that the output is globally ordered when its files are read in name order."""
    sort_exprs = list(map(F.asc if ascending else F.desc, columns))
    if get_shuffle_partitions(df.sparkSession) <= MAX_ORDERED_FILES:
        return df.orderBy(sort_exprs)
    return df.repartitionByRange(MAX_ORDERED_FILES, *sort_exprs).sortWithinPartitions(
        sort_exprs
    )


def number_rows(sorted_df: DataFrame) -> DataFrame:
    """Add ``row_no``, a consecutive row number starting at 1, to a sorted DataFrame.

    A global window would move every row to one partition. Instead, each range partition numbers its own rows and
    adds the row counts of the preceding partitions. The partitions are materialized first because their boundaries
    are sampled and could change if the sort were recomputed.
    """
    partitioned_df = _materialize_ranges(sorted_df)
    row_no = _range_offset(partitioned_df, F.count("*")) + F.col("_serial") + 1
    return partitioned_df.withColumn("row_no", row_no).drop("_range", "_serial")


def with_exclusive_prefix_sum(
    sorted_df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Add the sum of an integer column over all preceding rows, using the same approach as :func:`number_rows`."""
    df = _materialize_ranges(sorted_df)
    local_sum = F.sum(column).over(
        Window.partitionBy("_range").orderBy("_serial")
    ) - F.col(column)
    return df.withColumn(output_col, _range_offset(df, F.sum(column)) + local_sum).drop(
        "_range", "_serial"
    )


def rank_rows(
    df: DataFrame, column: int | str, ascending: bool = True, ties: Sequence[str] = ()
) -> DataFrame:
    """Sort and number rows. The input is cached because the sort reads it twice, first to sample range boundaries."""
    with cached(df):
        return number_rows(sort_rows(df, column, ascending, ties))


def top_rows(
    df: DataFrame,
    n: int,
    column: int | str,
    ascending: bool = True,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows in sort order with their ``row_no``. Each task keeps only its local top ``n``."""
    return (
        sort_rows(df, column, ascending, ties)
        .limit(n)
        .withColumn("row_no", row_index_in_partition().cast("int") + 1)
    )


def _materialize_ranges(sorted_df: DataFrame) -> DataFrame:
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": row_index_in_partition(),
    }
    return materialize(sorted_df.withColumns(position_cols), "sorted")


def _range_offset(partitioned_df: DataFrame, agg_expr: Column) -> Column:
    """Return the sum of ``agg_expr`` over all range partitions that precede a row's partition."""
    totals = dict(partitioned_df.groupBy("_range").agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return F.get(array_literal(list(offsets), "bigint"), "_range")
