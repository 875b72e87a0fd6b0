"""Casting string rows to numeric rows, dropping those with non-numeric fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.fields import FIELDS, get_field, field_range
from rowmill.functions.numbers import (
    all_parsed,
    all_finite,
    float_numbers,
    whole_numbers,
)
from rowmill.messages import INVALID_METHOD
from rowmill.operators.columns import (
    all_columns,
    column_at,
    is_ragged,
    parse_position,
    text_fields,
    to_ragged,
    with_column_evaluated_once,
)

CAST_METHODS = ("no", "int", "float")

_CONVERSIONS = {"int": whole_numbers, "float": float_numbers}


def require_method(method: object) -> str:
    """Validate that ``method`` is one of :data:`CAST_METHODS` and return it."""
    if method not in CAST_METHODS:
        raise ValueError(
            f"{INVALID_METHOD} {method!r} is not one of {', '.join(CAST_METHODS)}"
        )
    return method


def cast_rows(df: DataFrame, method: str) -> DataFrame:
    """Cast all fields to integers (``int``) or floats (``float``), dropping rows where any field fails to parse.

    Method ``no`` is a no-op. Values are never scaled, and the cast is idempotent.
    """
    if require_method(method) == "no":
        return df
    df = to_ragged(df)
    return with_column_evaluated_once(
        df, FIELDS, _CONVERSIONS[method](text_fields(df))
    ).filter(all_parsed(F.col(FIELDS)))


def require_floats(df: DataFrame) -> DataFrame:
    """Cast all fields of a ragged DataFrame to floats, failing the job on an invalid row instead of dropping it."""
    parsed_df = with_column_evaluated_once(df, FIELDS, float_numbers(text_fields(df)))
    values = F.col(FIELDS)
    parse_error = F.raise_error("a row holds a field that is no number")
    return parsed_df.withColumn(
        FIELDS, F.when(all_parsed(values), values).otherwise(parse_error)
    )


def filter_finite_rows(df: DataFrame) -> DataFrame:
    """Cast fields to floats and keep only rows whose values are all finite, as required for model training."""
    return cast_rows(df, "float").filter(all_finite(F.col(FIELDS)))


def build_cast_report(
    df: DataFrame, by: Sequence[str], row_id: str, methods: Sequence[str] = CAST_METHODS
) -> DataFrame:
    """Report ``n_kept``, ``n_dropped`` and the lowest dropped row ID (``first_dropped``) per group and cast method.

    All methods are counted in one pass with partial aggregation before the shuffle, so skewed groups add no cost.
    """
    is_valid_by_method = {
        method: (
            F.lit(True)
            if method == "no"
            else all_parsed(_CONVERSIONS[method](text_fields(df)))
        )
        for method in map(require_method, methods)
    }
    flagged_df = df.select(
        *by,
        row_id,
        *(is_valid.alias(method) for method, is_valid in is_valid_by_method.items()),
    )
    reports = [
        F.struct(
            F.lit(method).alias("method"),
            F.count_if(method).alias("n_kept"),
            F.count_if(~F.col(method)).alias("n_dropped"),
            F.min(F.when(~F.col(method), F.col(row_id))).alias("first_dropped"),
        )
        for method in is_valid_by_method
    ]
    return (
        flagged_df.groupBy(*by)
        .agg(F.array(*reports).alias("reports"))
        .select(*by, F.inline("reports"))
    )


def split_label(df: DataFrame, label_column: int | str) -> DataFrame:
    """Split numeric rows into a ``label`` column and a ``features`` array of the remaining fields.

    The label is selected by zero-based position or, in a typed DataFrame, by name. Its type is preserved so that
    integer labels do not lose precision.
    """
    if is_ragged(df):
        position = parse_position(label_column)
        features = F.concat(field_range(0, position), field_range(position + 1, None))
        return df.withColumns(
            {"label": get_field(position), "features": features.cast("array<double>")}
        ).drop(FIELDS)
    position = (
        df.columns.index(label_column)
        if label_column in df.columns
        else parse_position(label_column)
    )
    features = (
        column.cast("double")
        for i, column in enumerate(all_columns(df))
        if i != position
    )
    return df.select(
        column_at(df, position).alias("label"), F.array(*features).alias("features")
    )
