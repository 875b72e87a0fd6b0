"""Strict parsing of numeric strings.

Spark's casts alone are too lenient for dirty data: they accept ``1.5d`` and ``0x1p3`` as doubles, and
``+5`` or a padded `` 7`` as integers. Every cast here is therefore guarded by the grammar below.

* A *whole number* consists of one or more ASCII digits only, and is less than 2^63.
* A *float* is an ASCII decimal with optional sign and exponent, or a case-insensitive ``inf``, ``infinity``
  or ``nan`` with optional sign. Leading and trailing ASCII whitespace is allowed.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and prevent JVM stack overflows on very wide rows.
_DECIMAL_PATTERN = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"
FLOAT_PATTERN = rf"(?:{_DECIMAL_PATTERN}|\s*+[+-]?+(?i:infinity|inf|nan)\s*+)"


def whole_number(text: Column) -> Column:
    """Parse ``text`` as a BIGINT, returning null if it is not a whole number."""
    return F.when(text.rlike(r"\A\d++\z"), text.try_cast("bigint"))


def float_number(text: Column) -> Column:
    """Parse ``text`` to the nearest DOUBLE, returning null if it is not a float."""
    decimal_case = F.when(
        text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), text.try_cast("double")
    )
    return decimal_case.when(
        text.rlike(rf"\A{FLOAT_PATTERN}\z"), _strip_nan_sign(text).try_cast("double")
    )


def parse_finite_double(text: Column) -> Column:
    """Parse ``text`` to the nearest DOUBLE, returning null if it is invalid, NaN or infinite."""
    parsed = F.when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), text.try_cast("double"))
    return F.when(F.abs(parsed) < math.inf, parsed)


def whole_numbers(fields: Column) -> Column:
    """Parse the fields as BIGINTs. The result passes :func:`all_parsed` if and only if all are whole numbers."""
    return F.when(
        _all_match_char_class(fields, "0-9"), fields.try_cast("array<bigint>")
    )


def float_numbers(fields: Column) -> Column:
    """Parse the fields as DOUBLEs. The result passes :func:`all_parsed` if and only if all are floats.

    For fields with only plain decimal characters the cast is as strict as the grammar, so only the few rows with
    other characters need the full regex. It runs on the joined row because, unlike a per-field match with
    ``forall``, that stays inside whole-stage code generation.
    """
    line = F.array_join(fields, ",", "?")
    all_floats = line.rlike(
        rf"\A{FLOAT_PATTERN}(?:,{FLOAT_PATTERN})*+\z"
    ) & ~F.concat_ws("", fields).contains(",")
    fast_path = F.when(
        _all_match_char_class(fields, "0-9.eE +-"), fields.try_cast("array<double>")
    )
    return fast_path.when(
        all_floats, F.split(_strip_nan_sign(line), ",").try_cast("array<double>")
    )


def all_parsed(numbers: Column) -> Column:
    """Check that a result of :func:`whole_numbers` or :func:`float_numbers` is non-null and contains no nulls."""
    # With no match, array_contains returns null if the array has a null and false otherwise. No result has both NaN and null.
    return F.array_contains(numbers, math.nan).isNotNull()


def all_finite(numbers: Column) -> Column:
    """Check that a non-empty array contains no null, NaN or infinite values."""
    return (
        ~F.array_contains(numbers, math.nan)
        & (F.array_max(numbers) < math.inf)
        & (F.array_min(numbers) > -math.inf)
    )


def _all_match_char_class(fields: Column, char_class: str) -> Column:
    """Check that all fields are non-empty and match ``char_class``, to avoid the exception overhead of failed casts."""
    return F.concat_ws("", fields).rlike(rf"\A[{char_class}]*+\z") & ~F.array_contains(
        fields, ""
    )


def _strip_nan_sign(text: Column) -> Column:
    """Strip the sign from NaN values, since Spark can cast ``nan`` but not ``-nan`` or ``+nan``."""
    return F.regexp_replace(text, r"[+-](?=[nN])", "")
