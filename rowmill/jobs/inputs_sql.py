"""DuckDB subqueries for the job inputs. DuckDB list indices are 1-based."""

_WHITESPACE_PATTERN = r"[ \t\n\r\f\v]*"
_FLOAT_PATTERN = rf"(?i){_WHITESPACE_PATTERN}[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan){_WHITESPACE_PATTERN}"


def parse_int_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a non-negative integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def parse_float_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a double, yielding null if it is invalid."""
    stripped_expr = f"regexp_replace({expr}, '{_WHITESPACE_PATTERN}', '', 'g')"
    return f"CASE WHEN regexp_full_match({expr}, '{_FLOAT_PATTERN}') THEN try_cast({stripped_expr} AS DOUBLE) END"


def _split_rows_sql(table: str, separator: str) -> str:
    return f"(SELECT *, string_split(line, '{separator}') AS fields FROM {table})"


def _numeric_rows_sql(subquery: str, parse_expr: str) -> str:
    return f"""(
    SELECT line_id, list_transform(fields, lambda field: {parse_expr}) AS numbers FROM {subquery}
    WHERE list_count(numbers) = len(numbers)
)"""


def _finite_rows_sql(subquery: str, width: int) -> str:
    return f"""(
    SELECT * FROM {_numeric_rows_sql(subquery, parse_float_sql("field"))}
    WHERE len(numbers) = {width} AND list_bool_and(list_transform(numbers, lambda x: isfinite(x)))
)"""


RECORDS = _split_rows_sql("record_lines", "|")
COUNT_ROWS = _split_rows_sql("count_lines", ";")
BASKET_ROWS = _split_rows_sql("basket_lines", ",")
SENTENCE_ROWS = _split_rows_sql("sentence_lines", " ")

FLOAT_POINT_ROWS = _numeric_rows_sql(
    _split_rows_sql("point_lines", ","), parse_float_sql("field")
)
INT_COUNT_ROWS = _numeric_rows_sql(COUNT_ROWS, parse_int_sql("field"))
FINITE_LABELLED_ROWS = _finite_rows_sql(_split_rows_sql("labelled_lines", ","), 9)

POINTS = f"(SELECT line_id, numbers AS features FROM {_finite_rows_sql(_split_rows_sql('point_lines', ','), 8)})"
LABELLED_COUNTS = f"(SELECT line_id, numbers[21] AS label, numbers[1:20] AS features FROM {INT_COUNT_ROWS} WHERE len(numbers) = 21)"
BASKET_ITEMS = f"(SELECT DISTINCT * FROM (SELECT line_id, unnest(fields) AS item FROM {BASKET_ROWS}) WHERE item <> '')"
WORD_OCCURRENCES = f"(SELECT * FROM (SELECT line_id, unnest(fields) AS word FROM {SENTENCE_ROWS}) WHERE word <> '')"
