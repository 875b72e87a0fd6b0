"""Row-wise operators. All are narrow transformations (no shuffle) and support streaming DataFrames."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from rowmill.functions.fields import FIELDS, field_range, split_fields
from rowmill.operators.columns import (
    all_columns,
    is_ragged,
    to_ragged,
    with_column_evaluated_once,
)

Expression = Column | str
RowFunction = Callable[[list], object]


def split_lines(df: DataFrame, separator: str) -> DataFrame:
    """Add a ``fields`` column by splitting ``line`` on a literal, non-empty separator."""
    return with_column_evaluated_once(df, FIELDS, split_fields("line", separator))


def filter_by_width(df: DataFrame, width: int) -> DataFrame:
    """Keep ragged rows that have exactly ``width`` fields."""
    return df.where(F.size(FIELDS) == width)


def map_rows(
    df: DataFrame, expressions: Mapping[str, Expression], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and the named expressions, given as Columns or SQL strings."""
    return df.select(
        *keep, *(_to_column(expr).alias(name) for name, expr in expressions.items())
    )


def filter_rows(df: DataFrame, condition: Expression) -> DataFrame:
    """Keep rows that match a Column or SQL string condition. Rows where it evaluates to null are dropped."""
    return df.where(_to_column(condition))


def map_with(
    df: DataFrame,
    func: RowFunction,
    return_type: DataType | str,
    output_col: str = FIELDS,
) -> DataFrame:
    """Apply ``func`` to each row's list of fields and store the result in ``output_col``."""
    return with_column_evaluated_once(
        df, output_col, call_per_row(func, _whole_row(df), return_type)
    )


def filter_with(df: DataFrame, predicate: RowFunction) -> DataFrame:
    """Keep rows for which ``predicate`` returns a truthy value."""
    return df.where(
        call_per_row(lambda row: bool(predicate(row)), _whole_row(df), "boolean")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Apply a vectorised function to each batch of rows, passed as a pandas DataFrame."""
    column_names = df.columns

    def apply_to_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (func(batch.set_axis(column_names, axis="columns")) for batch in batches)

    # mapInPandas does not support column names containing dots, so temporarily use positional names.
    return df.toDF(*map(str, range(len(column_names)))).mapInPandas(
        apply_to_batches, schema
    )


def slice_columns(df: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Select fields from ``start`` (inclusive) to ``end`` (exclusive), using Python slice semantics."""
    if is_ragged(df):
        return df.withColumn(FIELDS, field_range(start, end))
    return df.select(all_columns(df)[start:end])


def distinct_within_rows(df: DataFrame) -> DataFrame:
    """Deduplicate the values within each row. Unlike ``distinct``, this preserves duplicate rows."""
    return to_ragged(df).withColumn(FIELDS, F.array_distinct(FIELDS))


def call_per_row(
    func: RowFunction, column: Column, return_type: DataType | str
) -> Column:
    """Apply a Python function to each value of a column using an Arrow UDF.

    Arrays and structs are both passed to ``func`` as Python lists.
    """
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def call(batch: pa.Array) -> pa.Array:
        return pa.array(list(map(func, _arrow_to_list(batch))), arrow_type)

    # Mark the UDF nondeterministic so Catalyst cannot move it before a filter that drops rows it would raise on.
    return call.asNondeterministic()(column)


def _arrow_to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Converting fields in bulk is several times faster than ``to_pylist``."""
    if pa.types.is_struct(column.type):
        return list(map(list, zip(*map(_arrow_to_list, column.flatten()))))
    if column.null_count:
        return column.to_pylist()
    if pa.types.is_list(column.type):
        fields = _arrow_to_list(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            fields[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    use_numpy = column.type in (pa.string(), pa.int64(), pa.float64())
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if use_numpy
        else column.to_pylist()
    )


def _whole_row(df: DataFrame) -> Column:
    return F.col(FIELDS) if is_ragged(df) else F.struct("*")


def _to_column(expr: Expression) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr
