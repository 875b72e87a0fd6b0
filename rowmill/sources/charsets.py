"""Charset decoding in the JVM. Malformed input is replaced with U+FFFD."""

import codecs
import re
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.session import session_settings

# Without these settings, decode() supports only seven charsets (not gbk) and fails the job on malformed input.
_LENIENT_DECODING = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def canonical_charset(spark: SparkSession, name: str) -> str:
    """Resolve a Java or Python charset name to its canonical JVM name."""
    candidates = [name]
    with suppress(LookupError, ValueError):
        candidates.append(codecs.lookup(name).name)
    charset_class = getattr(spark._jvm, "java.nio.charset.Charset")
    for candidate in candidates:
        if re.fullmatch(
            r"[A-Za-z0-9][A-Za-z0-9_.:+-]*", candidate
        ) and charset_class.isSupported(candidate):
            return charset_class.forName(candidate).name()
    raise ValueError(f"unknown charset: {name!r}")


def has_multibyte_newlines(charset: str) -> bool:
    """Return whether a canonical charset has multibyte line endings, which Spark's text reader cannot detect."""
    return "UTF-16" in charset or "UTF-32" in charset


def with_decoded_column(
    df: DataFrame, output_col: str, content: Column, charset: Column
) -> DataFrame:
    """Decode ``content`` into ``output_col`` using ``charset``, which may vary by row."""
    # Spark strings are already UTF-8, so UTF-8 input only needs validation.
    utf8_text = F.when(
        charset.isin("utf-8", "UTF-8"), F.make_valid_utf8(content.cast("string"))
    )
    with session_settings(df.sparkSession, _LENIENT_DECODING):
        return df.withColumn(
            output_col,
            utf8_text.otherwise(
                F.call_function("decode", content.cast("binary"), charset)
            ),
        )
