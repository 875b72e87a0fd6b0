"""Column expressions for text processing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Unlike ``lower``, this leaves non-ASCII characters unchanged."""
    # Checking for an uppercase letter is much cheaper than calling translate.
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowercased).otherwise(text)


def text_lines(text: Column) -> Column:
    """Split ``text`` into lines on CRLF, LF or CR. A trailing line ending does not add an empty line."""
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    lines = F.split(F.regexp_replace(normalized, r"\n\z", ""), "\n", -1)
    return F.when(text != "", lines).otherwise(F.array())


def remove_line_feeds(text: Column) -> Column:
    """Remove the line feeds from a multiline record."""
    return F.replace(text, F.lit("\n"), F.lit(""))
