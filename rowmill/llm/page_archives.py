"""Read and write web pages as WARC archives with deduplicated payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.llm.frames import utf8
from rowmill.llm.warc_source import read_warc, register_warc
from rowmill.operators.lookup import lookup_join, materialize_with_size
from rowmill.sources import paths

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_pages(pages: DataFrame, path: str, min_dedup_bytes: int = 100) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory on shared storage.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least ``min_dedup_bytes`` are
    deduplicated: the page with the smallest ID is a response, and the rest are revisits that reference it and have
    no payload.

    Rows tied for the smallest ID are all responses. Null IDs sort last. A null URL is written as ``about:blank``.
    An empty table produces an empty directory, and extra columns are ignored.
    """
    spark = pages.sparkSession
    path = paths.qualify_path(spark, paths.require_new(spark, path))
    page_id = F.col("page_id")
    size = F.octet_length("payload")
    df = pages.select(
        page_id.cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        utf8("html").alias("payload"),
    )
    df = df.withColumn("digest", F.sha2("payload", 256))

    sort_key = F.struct(
        page_id.isNull().alias("unnamed"), page_id, F.xxhash64("url").alias("url_key")
    )
    groups = (
        df.filter(size >= min_dedup_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*"))
    )
    originals = groups.filter(F.col("count(1)") > 1).select(
        "digest", "first.page_id", "first.url_key"
    )
    originals, n_bytes = materialize_with_size(
        originals.toDF("digest", "original", "original_url_key"), "originals"
    )
    df = lookup_join(
        df, originals, ["digest"], "left", spread_by=["page_id"], n_bytes=n_bytes
    )

    is_revisit = F.col("original").isNotNull() & ~page_id.eqNullSafe(F.col("original"))
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, size).cast("binary")
    headers = {
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Page-ID": page_id,
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
        "Payload-Length": size,
    }
    header_values = F.array(*(value.cast("string") for value in headers.values()))
    records = df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id, F.xxhash64("url")).alias("record_id"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(
            is_revisit, _record_id(F.col("original"), F.col("original_url_key"))
        ).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), header_values).alias("headers"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    register_warc(spark)
    records.write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archives written by :func:`write_pages`, returning one row per record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-256), ``record_type``,
    ``refers_to`` (a page ID), ``url`` and ``html``. A response's size and digest are computed from its payload.
    A revisit has null ``html`` and is read from its headers only.
    """

    def read_records(
        record_type: str, size: Column, digest: Column, html: Column
    ) -> DataFrame:
        options = {
            "headers": "Page-ID,Refers-To-Page-ID,Payload-Length",
            "payload": record_type == "response",
        }
        records = read_warc(spark, path, F.col("record_type") == record_type, **options)
        return records.select(
            F.col("page_id").cast("bigint"),
            size.cast("bigint").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            F.col("refers_to_page_id").cast("bigint").alias("refers_to"),
            F.col("target_uri").alias("url"),
            html.cast("string").alias("html"),
        )

    responses = read_records(
        "response", F.octet_length("payload"), F.sha2("payload", 256), F.col("payload")
    )
    revisits = read_records(
        "revisit",
        F.col("payload_length"),
        F.substring_index("payload_digest", ":", -1),
        F.lit(None),
    )
    return responses.union(revisits)


def _record_id(page_id: Column, url_key: Column) -> Column:
    """Derive a deterministic ID from the page, so revisits can reference their response and retries get the same ID."""
    return F.format_string("<urn:page:%s:%016x:%.16s>", page_id, url_key, "digest")
