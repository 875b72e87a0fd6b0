"""DuckDB reference queries for the jobs in :mod:`rowmill.jobs.text_files`."""

from rowmill.jobs.inputs_sql import RECORDS, parse_int_sql

RECORD_BRANCHES_SQL = f"""
WITH complete AS (SELECT * FROM {RECORDS} WHERE len(fields) = 10),
loads AS (SELECT {parse_int_sql("fields[7]")} || '|' || {parse_int_sql("fields[8]")} AS line FROM complete)
SELECT 'failures' AS branch, line FROM complete WHERE fields[6] = 'fail'
UNION ALL SELECT DISTINCT 'sites', fields[4] FROM complete
UNION ALL SELECT 'loads', line FROM loads WHERE line IS NOT NULL
"""

TAB_SEPARATED_RECORDS_SQL = "SELECT string_split(replace(line, '|', chr(9)), chr(9)) AS fields FROM record_lines"
