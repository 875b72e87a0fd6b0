"""DuckDB reference queries for the jobs in :mod:`rowmill.jobs.cleaning`."""

from rowmill.jobs.inputs_sql import (
    COUNT_ROWS,
    FINITE_LABELLED_ROWS,
    FLOAT_POINT_ROWS,
    INT_COUNT_ROWS,
    parse_float_sql,
    parse_int_sql,
)

CLEAN_POINTS_SQL = f"""
SELECT line_id, (generate_subscripts(numbers, 1) - 1)::INT AS pos, unnest(numbers) AS number FROM {FLOAT_POINT_ROWS}
"""

CLEAN_COUNTS_SQL = f"SELECT line_id, numbers FROM {INT_COUNT_ROWS}"

DROPPED_ROWS_SQL = f"""
WITH verdicts AS (
    SELECT owner_id, path, line_id, unnest(['no', 'int', 'float']) AS method, unnest([
        true,
        list_count(list_transform(fields, lambda field: {parse_int_sql("field")})) = len(fields),
        list_count(list_transform(fields, lambda field: {parse_float_sql("field")})) = len(fields)
    ]) AS kept
    FROM {COUNT_ROWS}
)
SELECT owner_id, path, method, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_dropped,
       min(line_id) FILTER (NOT kept) AS first_dropped
FROM verdicts GROUP BY ALL
"""

LABEL_AND_FEATURES_SQL = f"""
SELECT line_id, numbers[4] AS label, numbers[1:3] || numbers[5:9] AS features FROM {FINITE_LABELLED_ROWS}
"""
