"""DuckDB reference queries for the jobs in :mod:`rowmill.jobs.records`."""

import string

from rowmill.jobs.inputs_sql import (
    BASKET_ROWS,
    RECORDS,
    SENTENCE_ROWS,
    parse_float_sql,
    parse_int_sql,
)

_ASCII_LOWER_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_UNITS = parse_int_sql("fields[7]")
_MILLIS = parse_int_sql("fields[8]")
_AMOUNT = parse_float_sql("fields[9]")

SPLIT_RECORDS_SQL = (
    f"SELECT line_id, len(fields)::INT AS n_fields, fields FROM {RECORDS}"
)

TYPED_RECORDS_SQL = f"""
SELECT line_id, {parse_int_sql("fields[1]")} AS record_no, fields[2] AS time_text, fields[3] AS device,
       fields[4] AS site, fields[5] AS action, fields[6] AS state, {_UNITS} AS units, {_MILLIS} AS millis,
       {_AMOUNT} AS amount, fields[10] AS remark
FROM {RECORDS}
"""

RECORD_TOTALS_SQL = f"""
SELECT line_id, left(fields[2], 10) AS event_day, translate(trim(fields[3], ' '), {_ASCII_LOWER_ARGS}) AS device,
       CASE WHEN isfinite({_AMOUNT}) THEN {_UNITS} * {_AMOUNT} END AS total
FROM {RECORDS}
"""

TIDY_WORDS_SQL = f"""
SELECT line_id, list_filter(
    list_transform(
        fields, lambda field: translate(regexp_replace(field, '^[[:punct:]]+|[[:punct:]]+$', '', 'g'), {_ASCII_LOWER_ARGS})
    ),
    lambda word: word <> ''
) AS words
FROM {SENTENCE_ROWS}
"""

UNIT_RATES_SQL = f"""
SELECT line_id, units::DOUBLE / nullif(millis::DOUBLE / 1000, 0) AS rate FROM ({TYPED_RECORDS_SQL})
"""

SLOW_FAILURES_SQL = f"SELECT line_id, line FROM {RECORDS} WHERE fields[6] IN ('fail', 'retry') AND {_MILLIS} >= 1000"

NON_ZERO_AMOUNTS_SQL = f"SELECT line_id, line FROM {RECORDS} WHERE {_AMOUNT} <> 0"

FIELD_RANGES_SQL = f"""
SELECT line_id,
       list_filter(fields, lambda field, i: i BETWEEN 2 AND 5) AS middle,
       list_filter(fields, lambda field, i: i BETWEEN len(fields) - 2 AND 99) AS last_three,
       list_filter(fields, lambda field, i: i < len(fields)) AS but_last,
       list_filter(fields, lambda field, i: i >= 10 AND i < len(fields)) AS surplus
FROM {RECORDS}
"""

BASKET_MEMBERS_SQL = f"""
SELECT line_id, list_sort(list_distinct(fields)) AS members, (len(fields) - len(members))::INT AS n_removed
FROM {BASKET_ROWS}
"""

DISTINCT_DEVICES_SQL = (
    f"SELECT DISTINCT fields[3] AS device FROM {RECORDS} WHERE len(fields) >= 3"
)

DISTINCT_MILLIS_SQL = (
    f"SELECT DISTINCT {_MILLIS} AS millis FROM {RECORDS} WHERE millis IS NOT NULL"
)

DEVICE_ORDER_SQL = f"""
SELECT line_id, row_number() OVER (ORDER BY fields[3] NULLS FIRST, line_id) AS row_no, fields[3] AS sort_value
FROM {RECORDS}
"""

AMOUNT_ORDER_SQL = f"""
SELECT line_id, row_number() OVER (ORDER BY amount DESC, line_id) AS row_no, amount
FROM (SELECT line_id, {_AMOUNT} AS amount FROM {RECORDS})
WHERE amount IS NOT NULL
"""

MOST_UNITS_SQL = f"""
SELECT (row_number() OVER (ORDER BY units DESC, line_id))::INT AS row_no, line_id, units, line
FROM (SELECT line_id, line, {_UNITS} AS units FROM {RECORDS})
WHERE units IS NOT NULL
QUALIFY row_no <= 100
"""

SAMPLED_DEVICES_SQL = f"""
SELECT line_id, fields[3] AS device FROM {RECORDS}
WHERE ('0x' || left(md5(fields[3] || '|666'), 8))::BIGINT < 0.1 * 4294967296
"""
