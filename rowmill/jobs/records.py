"""Jobs that transform, filter, deduplicate, sort and sample delimited text rows."""

import re
import string
from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.fields import FIELDS, get_field, field_range
from rowmill.functions.numbers import (
    FLOAT_PATTERN,
    parse_finite_double,
    float_number,
    whole_number,
)
from rowmill.functions.text import ascii_lower
from rowmill.jobs import inputs
from rowmill.jobs.inputs import RecordField
from rowmill.operators.columns import (
    parse_position,
    to_typed,
    with_column_evaluated_once,
)
from rowmill.operators.distinct import distinct_values, estimate_distinct
from rowmill.operators.rows import (
    Expression,
    RowFunction,
    distinct_within_rows,
    filter_rows,
    filter_with,
    map_batches,
    map_rows,
    map_with,
    split_lines,
)
from rowmill.operators.sampling import DEFAULT_SEED, sample, sample_keys
from rowmill.operators.sorting import rank_rows, top_rows
from rowmill.sources.scratch import resolve_output_path
from rowmill.sources.tables import SEPARATORS, write_table

RECORD_COLUMNS = MappingProxyType(
    {
        "record_no": "int",
        "time_text": "text",
        "device": "text",
        "site": "text",
        "action": "text",
        "state": "text",
        "units": "int",
        "millis": "int",
        "amount": "float",
        "remark": "text",
    }
)
SLOW_THRESHOLD_MILLIS = 1000

_FLOAT_RE = re.compile(FLOAT_PATTERN, re.ASCII)
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_delimited_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    separator: str = SEPARATORS["record_lines"],
) -> DataFrame:
    """Split each record line into fields, regardless of field count. An empty separator is rejected."""
    rows_df = split_lines(
        inputs.lines(spark, data_dir, "record_lines", source), separator
    )
    return rows_df.select("line_id", F.size(FIELDS).alias("n_fields"), FIELDS)


def write_typed_table(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the records with named, typed columns, so that downstream queries benefit from column pruning."""
    output = resolve_output_path(spark, output, "typed-records")
    records_df = inputs.load_records(spark, data_dir, source).select("line_id", FIELDS)
    return write_table(to_typed(records_df, RECORD_COLUMNS), output)


def map_by_expression(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    expressions: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Derive columns from each record's ``fields``. Defaults to the event day, normalized device name and total."""
    if expressions is None:
        expressions = {
            "event_day": F.substring(get_field(RecordField.TIME), 1, len("YYYY-MM-DD")),
            "device": ascii_lower(F.trim(get_field(RecordField.DEVICE))),
            "total": whole_number(get_field(RecordField.UNITS))
            * parse_finite_double(get_field(RecordField.AMOUNT)),
        }
    return map_rows(
        inputs.load_records(spark, data_dir, source), expressions, keep=["line_id"]
    )


def tidy_words(fields: list[str]) -> list[str]:
    """Lowercase ASCII letters, strip leading and trailing ASCII punctuation, and drop empty words."""
    stripped = (word.strip(string.punctuation) for word in fields)
    return [
        word.lower() if word.isascii() else word.translate(_TO_LOWER)
        for word in stripped
        if word
    ]


def map_by_function(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    function: RowFunction = tidy_words,
    result_type: str = "ARRAY<STRING>",
) -> DataFrame:
    """Apply a Python function to the fields of each sentence. The default normalizes the words."""
    sentences_df = inputs.load_rows(spark, data_dir, "sentence_lines", source).select(
        "line_id", FIELDS
    )
    return map_with(sentences_df, function, result_type).withColumnRenamed(
        FIELDS, "words"
    )


def unit_rates(records: pd.DataFrame) -> pd.DataFrame:
    """Compute each record's units per second. The rate is null if either value is missing or the duration is zero."""
    seconds = records["millis"].astype(float) / 1000
    return records[["line_id"]].assign(
        rate=records["units"] / seconds.where(seconds > 0)
    )


def map_by_batch_function(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    function: Callable[[pd.DataFrame], pd.DataFrame] = unit_rates,
    columns: Sequence[str] = ("units", "millis"),
    schema: str = "line_id BIGINT, rate DOUBLE",
) -> DataFrame:
    """Apply a pandas function to batches of typed records. The default computes units per second.

    The function receives ``line_id`` and the given ``columns``; no other columns are parsed or sent to Python.
    """
    typed_df = to_typed(inputs.load_records(spark, data_dir, source), RECORD_COLUMNS)
    return map_batches(typed_df.select("line_id", *columns), function, schema)


def filter_by_expression(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    condition: Expression | None = None,
) -> DataFrame:
    """Filter record lines by a condition on ``fields``. The default keeps slow records that failed or were retried."""
    if condition is None:
        is_slow = whole_number(get_field(RecordField.MILLIS)) >= SLOW_THRESHOLD_MILLIS
        condition = get_field(RecordField.STATE).isin("fail", "retry") & is_slow
    return filter_rows(inputs.load_records(spark, data_dir, source), condition).select(
        "line_id", "line"
    )


def amount_of(fields: list[str]) -> float | None:
    """Parse a record's amount, returning ``None`` if it is missing or invalid."""
    if len(fields) > RecordField.AMOUNT and _FLOAT_RE.fullmatch(
        raw_amount := fields[RecordField.AMOUNT]
    ):
        return float(raw_amount)
    return None


def filter_by_function(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    function: RowFunction = amount_of,
) -> DataFrame:
    """Keep record lines where ``function(fields)`` is truthy. The default keeps records with a non-zero amount."""
    records_df = inputs.load_records(spark, data_dir, source).select(
        "line_id", "line", FIELDS
    )
    return filter_with(records_df, function).drop(FIELDS)


def slice_fields(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Return four slices of each record's fields, using both positive and negative indices."""
    return inputs.load_records(spark, data_dir, source).select(
        "line_id",
        field_range(1, 5).alias("middle"),
        field_range(-3, 99).alias("last_three"),
        field_range(0, -1).alias("but_last"),
        field_range(9, -1).alias("surplus"),
    )


def distinct_within_row(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Deduplicate each basket line's fields, sort them by code point, and count the duplicates removed."""
    baskets_df = inputs.load_rows(spark, data_dir, "basket_lines", source).withColumn(
        "n_fields", F.size(FIELDS)
    )
    return distinct_within_rows(baskets_df).select(
        "line_id",
        F.sort_array(FIELDS).alias("members"),
        (F.col("n_fields") - F.size(FIELDS)).alias("n_removed"),
    )


def distinct_column_values(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Return the distinct device names, without normalizing them."""
    return distinct_values(
        inputs.load_records(spark, data_dir, source), RecordField.DEVICE, "device"
    )


def distinct_numeric_values(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Return the distinct durations that parse as non-negative integers; ``007`` and ``7`` are the same value."""
    records_df = with_column_evaluated_once(
        inputs.load_records(spark, data_dir, source),
        "millis",
        whole_number(get_field(RecordField.MILLIS)),
    )
    return distinct_values(records_df, "millis", "millis")


def estimate_distinct_values(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Return the record count and approximate distinct count for each field position."""
    return estimate_distinct(inputs.load_records(spark, data_dir, source))


def sort_as_text(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    position: int | str = RecordField.DEVICE,
) -> DataFrame:
    """Assign row numbers in lexicographic order of one field. Records missing the field sort first."""
    sort_col = get_field(parse_position(position)).alias("sort_value")
    values_df = inputs.load_records(spark, data_dir, source).select("line_id", sort_col)
    return rank_rows(values_df, "sort_value", ties=["line_id"]).select(
        "line_id", "row_no", "sort_value"
    )


def sort_as_number(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Assign row numbers in descending order of amount, dropping records without a valid amount."""
    records_df = with_column_evaluated_once(
        inputs.load_records(spark, data_dir, source),
        "amount",
        float_number(get_field(RecordField.AMOUNT)),
    )
    amounts_df = records_df.select("line_id", "amount").where(
        F.col("amount").isNotNull()
    )
    return rank_rows(amounts_df, "amount", ascending=False, ties=["line_id"]).select(
        "line_id", "row_no", "amount"
    )


def top_rows_preview(
    spark: SparkSession, data_dir: str, *, source: str | None = None, n: int = 100
) -> DataFrame:
    """Return the top ``n`` records by units."""
    records_df = with_column_evaluated_once(
        inputs.load_records(spark, data_dir, source),
        "units",
        whole_number(get_field(RecordField.UNITS)),
    )
    units_df = records_df.select("line_id", "units", "line").where(
        F.col("units").isNotNull()
    )
    return top_rows(units_df, n, "units", ascending=False, ties=["line_id"]).select(
        "row_no", *units_df.columns
    )


def sample_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a reproducible random sample of the record lines."""
    output = resolve_output_path(spark, output, "sampled-records")
    lines_df = inputs.lines(spark, data_dir, "record_lines", source).select(
        "line_id", "owner_id", "line"
    )
    return write_table(sample(lines_df, fraction, seed, row_id="line_id"), output)


def sample_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all rows for a reproducible sample of devices."""
    devices_df = inputs.load_records(spark, data_dir, source).select(
        "line_id", get_field(RecordField.DEVICE).alias("device")
    )
    return sample_keys(
        devices_df.where(F.col("device").isNotNull()), ["device"], fraction, seed
    )
