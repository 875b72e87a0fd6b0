"""Selecting fields by position or name, and converting between ragged and typed DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.fields import FIELDS, get_field
from rowmill.functions.numbers import float_number, whole_number
from rowmill.messages import INVALID_COLUMNS

_CONVERSIONS = {"text": lambda text: text, "int": whole_number, "float": float_number}


def is_ragged(df: DataFrame) -> bool:
    """Return whether the DataFrame stores its rows in a ``fields`` array column."""
    return FIELDS in df.columns


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns in order, quoting their names to handle special characters."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def parse_position(position: object) -> int:
    """Parse a zero-based position from an integer or a string of ASCII digits."""
    if isinstance(position, str) and position.isascii() and position.isdigit():
        return int(position)
    if isinstance(position, int) and not isinstance(position, bool) and position >= 0:
        return int(position)
    raise ValueError(f"{INVALID_COLUMNS} {position!r} is no position from 0")


def column_at(df: DataFrame, column: int | str) -> Column:
    """Resolve a column by name or position. A position past the end of a ragged row yields null."""
    if column in df.columns:
        return all_columns(df)[df.columns.index(column)]
    position = parse_position(column)
    if is_ragged(df):
        return get_field(position)
    if position >= len(df.columns):
        raise ValueError(f"{INVALID_COLUMNS} There are only {len(df.columns)}")
    return all_columns(df)[position]


def text_fields(df: DataFrame) -> Column:
    """Return the fields of a ragged or typed row as an array of strings."""
    if is_ragged(df):
        return F.col(FIELDS).cast("array<string>")
    return F.array(*(column.cast("string") for column in all_columns(df)))


def to_ragged(df: DataFrame) -> DataFrame:
    """Convert a typed DataFrame to a ragged DataFrame of strings. Ragged input is returned unchanged."""
    return df if is_ragged(df) else df.select(text_fields(df).alias(FIELDS))


def to_typed(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Convert the leading fields of ragged string rows to named columns of type ``text``, ``int`` or ``float``.

    No rows are dropped. Fields that are missing or fail to parse become null.
    """
    if unknown_types := set(schema.values()) - set(_CONVERSIONS):
        raise ValueError(f"unknown column types: {sorted(unknown_types)}")
    typed_columns = {
        name: _CONVERSIONS[dtype](get_field(i))
        for i, (name, dtype) in enumerate(schema.items())
    }
    return df.withColumns(typed_columns).drop(FIELDS)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression exactly once per row.

    Catalyst pushes filters below a projection by inlining its expressions, so a row would be split or parsed
    again for every predicate on the column. Generator expressions are never inlined, and predicates on other
    columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
