"""Column expressions for variable-length rows stored as an array of fields. Indices are 0-based."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = "fields"

# No Spark array is this long, so larger indices can safely be clamped to this value to fit in an INT.
_MAX_FIELD_INDEX = 2**31 - 2


def validate_separator(separator: object) -> str:
    """Return ``separator`` if it is a non-empty string. An empty one would make Spark split into characters."""
    if not isinstance(separator, str) or not separator:
        raise ValueError(f"the separator must be non-empty text, not {separator!r}")
    return separator


def split_fields(text: Column | str, separator: str) -> Column:
    """Split ``text`` on a literal separator, preserving empty fields and whitespace."""
    # Escaping with backslashes instead of \Q..\E keeps single-character separators on the JVM's non-regex fast path.
    pattern = "".join(
        f"\\{c}" if c.isascii() and not c.isalnum() else c
        for c in validate_separator(separator)
    )
    return F.split(text, pattern, -1)


def split_fields_by_column(text: Column | str, separator: Column | str) -> Column:
    """Split like :func:`split_fields`, reading each row's non-empty separator from a column."""
    return F.split(text, F.regexp_replace(separator, r"\p{Punct}", r"\\$0"), -1)


def join_fields(fields: Column, separator: str) -> Column:
    """Join the fields into a delimited line without quoting. Null fields become empty strings."""
    return F.array_join(fields.cast("array<string>"), validate_separator(separator), "")


def get_field(index: int, fields: Column | str = FIELDS) -> Column:
    """Return the field at ``index``, or null if it is out of bounds. Negative indices count from the end."""
    index = _clamp_index(index)
    return F.get(fields, index if index >= 0 else F.size(fields) + index)


def slice_bounds(
    size: Column, start: int | None, end: int | None
) -> tuple[Column, Column]:
    """Convert Python slice bounds to a 1-based start and a length, for a sequence of ``size`` elements."""

    def resolve_bound(bound: int) -> Column:
        bound = _clamp_index(bound)
        return (
            F.least(size, F.lit(bound))
            if bound >= 0
            else F.greatest(size + bound, F.lit(0))
        )

    start_index = resolve_bound(start or 0)
    end_index = size if end is None else resolve_bound(end)
    return start_index + 1, F.greatest(end_index - start_index, F.lit(0))


def field_range(
    start: int | None, end: int | None, fields: Column | str = FIELDS
) -> Column:
    """Return ``fields[start:end]`` as in Python: negative bounds count from the end and all bounds are clamped."""
    return F.slice(fields, *slice_bounds(F.size(fields), start, end))


def non_empty_fields(fields: Column | str = FIELDS) -> Column:
    """Return the non-empty fields as sentence tokens, preserving order and duplicates."""
    return F.array_remove(fields, "")


def distinct_items(fields: Column | str = FIELDS) -> Column:
    """Return the distinct non-empty fields as basket items."""
    return F.array_distinct(non_empty_fields(fields))


def _clamp_index(index: int) -> int:
    return max(-_MAX_FIELD_INDEX, min(int(index), _MAX_FIELD_INDEX))
