"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def as_tuples(rows):
    if isinstance(rows, DataFrame):
        return [tuple(row) for row in rows.collect()]
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert same(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual_df, data_dir, sql):
    expected = run_duckdb_query(data_dir, sql)
    assert actual_df.columns == expected.column_names
    assert expected.num_rows
    assert_same_rows(actual_df, expected.to_pylist())


def same(ours, theirs):
    """Compare values recursively with a floating-point tolerance, treating NaNs as equal."""
    if isinstance(ours, (list, tuple)) and isinstance(theirs, (list, tuple)):
        return len(ours) == len(theirs) and all(map(same, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return type(ours) is type(theirs) and ours == theirs


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return f"[{','.join(map(_sort_key, value))}]"
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
