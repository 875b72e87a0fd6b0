"""Spark data source (``warc``) for reading and writing WARC archives.

:func:`read_warc` reads a single file, or all ``.warc`` and ``.warc.gz`` files under a directory. Files are bin-packed
into partitions of about ``partitionBytes``. Filters on header columns are pushed down to the reader, which evaluates
them on each record's headers and skips the payloads of non-matching records. With ``payload=false``, or a schema
without that column, all payloads are skipped. The ``headers`` option takes a comma-separated list of extra headers to
expose as columns, such as ``warc_ip_address`` for ``WARC-IP-Address``.

Files larger than ``splitBytes`` (default 2 GiB, twice the typical size) are split into partition-sized byte ranges.
If a split falls inside a payload that is itself an archive, the read fails instead of returning the nested records.

``spark.read.format("warc")`` works the same way after :func:`register_warc`, but only pushes filters down when
``pushFilters`` is enabled. Spark 4.1 caches the filters pushed to a Python data source on the loaded DataFrame, so a
second query on that DataFrame would silently reuse the first query's filters.

``df.write.format("warc").mode("append").save(path)`` takes ``record_type`` and ``block``, and optionally the other
header columns and the ``headers`` map. It rolls over to a new file after ``fileBytes``. ``level`` is the gzip
compression level, or 0 for uncompressed files.
"""

import heapq
import io
import math
import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, pairwise, starmap
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowmill.llm.warc_records import (
    format_record,
    gzip_member,
    extract_payload,
    read_records,
)
from rowmill.sources import paths
from rowmill.sources.task_files import resolve_file_system

# Default header columns, mapped to their header names in the WARC standard.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

_DEFAULT_SIZE_BYTES = 128 * 1024 * 1024
_SPLIT_BYTES = 2 * 1024**3
_BATCH_BYTES = 8 * 1024 * 1024
_BUFFER_BYTES = 256 * 1024

_COMPARISON_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
_NULL_AWARE_FILTERS = (
    datasource.IsNull,
    datasource.IsNotNull,
    datasource.EqualNullSafe,
)

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if spark not in _registered_sessions:
        spark.dataSource.register(WarcSource)
        _registered_sessions.add(spark)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read the records at ``path``, pushing down the ``where`` filter. The result is safe to reuse across queries."""
    register_warc(spark)
    options = {
        "minPartitions": spark.sparkContext.defaultParallelism,
        **options,
        "pushFilters": True,
    }
    records_df = spark.read.load(
        paths.qualify_path(spark, paths.require_existing(spark, path)),
        "warc",
        **options,
    )
    # Pushdown barrier: Spark cannot prove the second filter is always true and won't push later filters past it.
    return records_df.where(where).where(F.spark_partition_id() >= 0)


class WarcSource(datasource.DataSource):
    """Data source for WARC archives, with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        names = _resolve_header_columns(self.options)
        columns = [
            f"`{name}` {'BIGINT' if name == 'content_length' else 'STRING'}"
            for name in names
        ]
        payload = (
            ["payload BINARY"]
            if self.options.get("payload", "true").lower() == "true"
            else []
        )
        return ", ".join(
            [*columns, "headers MAP<STRING, STRING>", "file STRING", *payload]
        )

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        return WarcReader(schema, self.options)

    def writer(
        self, schema: StructType, overwrite: bool
    ) -> datasource.DataSourceWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; use the mode append")
        return WarcWriter(self.options)


@dataclass
class WarcPartition(datasource.InputPartition):
    """The ``(path, start, end)`` byte ranges read by one task."""

    ranges: list[tuple[str, int, int]]


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """Paths of the files written by one task."""

    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Plans size-balanced partitions and reads the records whose headers match the pushed-down filters."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self._schema, self._options = schema, options
        self._headers = {
            column: header.lower()
            for column, header in _resolve_header_columns(options).items()
        }
        self._filters: list[datasource.Filter] = []
        if unknown_cols := set(schema.names) - {
            *self._headers,
            "headers",
            "file",
            "payload",
        }:
            raise ValueError(
                f"a WARC record has no column {', '.join(sorted(unknown_cols))}"
            )

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        if self._options.get("pushFilters", "false").lower() != "true":
            return filters
        self._filters = [
            condition for condition in filters if self._can_test(condition)
        ]
        return [condition for condition in filters if not self._can_test(condition)]

    def partitions(self) -> list[WarcPartition]:
        partition_bytes = int(self._options.get("partitionBytes", _DEFAULT_SIZE_BYTES))
        split_threshold = int(self._options.get("splitBytes", _SPLIT_BYTES))
        files = _list_archives(self._options["path"])
        ranges = []
        for file in files:
            split_offsets = (
                range(partition_bytes, file.size, partition_bytes)
                if file.size > split_threshold
                else ()
            )
            ranges += [
                (file.path, start, end)
                for start, end in pairwise([0, *split_offsets, file.size])
            ]
        n_partitions_by_size = math.ceil(
            sum(file.size for file in files) / partition_bytes
        )
        n_partitions = min(
            len(ranges),
            max(n_partitions_by_size, int(self._options.get("minPartitions", 1))),
        )
        partition_heap = [(0, index, []) for index in range(max(1, n_partitions))]
        for path, start, end in sorted(
            ranges, key=lambda split: (split[1] - split[2], split)
        ):
            size, index, assigned_ranges = partition_heap[0]
            assigned_ranges.append((path, start, end))
            heapq.heapreplace(
                partition_heap, (size + end - start, index, assigned_ranges)
            )
        return [
            WarcPartition(assigned_ranges)
            for _, _, assigned_ranges in sorted(partition_heap, reverse=True)
        ]

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        n_bytes = 0
        for row in chain.from_iterable(starmap(self._rows, partition.ranges)):
            rows.append(row)
            n_bytes += 2048 + len(row["payload"] or b"")
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict]:
        file_system, _ = resolve_file_system(self._options["path"])
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for headers, block in read_records(
                    file, self._passes, "payload" in self._schema.names, start, end
                ):
                    row = {
                        column: self._value(column, headers) for column in self._headers
                    }
                    yield row | {
                        "headers": headers,
                        "file": path,
                        "payload": block and extract_payload(headers, block),
                    }
            except ValueError as error:
                raise ValueError(f"{path}, bytes {start} to {end}: {error}") from error

    def _value(self, column: str, headers: Mapping[str, str]) -> str | int | None:
        value = headers.get(self._headers[column])
        return int(value) if column == "content_length" else value

    def _can_test(self, condition: datasource.Filter) -> bool:
        if isinstance(condition, datasource.Not):
            return self._can_test(condition.child)
        return (
            isinstance(condition, (*_COMPARISON_OPERATORS, *_NULL_AWARE_FILTERS))
            and condition.attribute[0] in self._headers
        )

    def _passes(self, headers: Mapping[str, str]) -> bool:
        return all(self._test(condition, headers) for condition in self._filters)

    def _test(
        self, condition: datasource.Filter, headers: Mapping[str, str]
    ) -> bool | None:
        """Evaluate a filter using SQL three-valued logic: a comparison with a missing header yields null."""
        if isinstance(condition, datasource.Not):
            return (
                None
                if (child_result := self._test(condition.child, headers)) is None
                else not child_result
            )
        value = self._value(condition.attribute[0], headers)
        if isinstance(condition, _NULL_AWARE_FILTERS):
            return (value == getattr(condition, "value", None)) != isinstance(
                condition, datasource.IsNotNull
            )
        if value is None or condition.value is None:
            return None
        return _COMPARISON_OPERATORS[type(condition)](value, condition.value)


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes temporary ``.open`` files, which readers ignore, and renames those of successful attempts on commit."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._level = int(options.get("level", 3))
        self._file_bytes = int(options.get("fileBytes", _DEFAULT_SIZE_BYTES))
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, output_dir = resolve_file_system(self._path)
        file_system.create_dir(output_dir)
        prefix = f"{output_dir}/{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}"
        output_paths = []
        records = (
            self._record(row.as_py())
            for batch in iterator
            for row in batch.to_struct_array()
        )
        for first_record in records:
            output_paths.append(
                f"{prefix}-{len(output_paths):04}.warc{'.gz' if self._level else ''}"
            )
            with file_system.open_output_stream(
                f"{output_paths[-1]}.open", buffer_size=_BUFFER_BYTES
            ) as file:
                n_bytes = file.write(first_record)
                while n_bytes < self._file_bytes and (record := next(records, None)):
                    n_bytes += file.write(record)
        return WarcCommitMessage(output_paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, output_dir = resolve_file_system(self._path)
        file_system.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            file_system.move(f"{path}.open", path)

    def _record(self, row: dict) -> bytes:
        headers = {
            header: row.get(column)
            for column, header in HEADER_COLUMNS.items()
            if column != "content_length"
        }
        headers["WARC-Record-ID"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
        headers["WARC-Date"] = row.get("date") or self._now
        reserved_names = {
            name.lower() for name, value in headers.items() if value is not None
        } | {"content-length"}
        headers |= {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        }
        record = format_record(headers, row["block"] or b"")
        return gzip_member(record, self._level) if self._level else record


def _resolve_header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_headers = filter(None, map(str.strip, options.get("headers", "").split(",")))
    return HEADER_COLUMNS | {
        header.lower().replace("-", "_"): header for header in extra_headers
    }


def _list_archives(path: str) -> list[fs.FileInfo]:
    file_system, location = resolve_file_system(path)
    if (file_info := file_system.get_file_info(location)).is_file:
        return [file_info]
    entries = file_system.get_file_info(fs.FileSelector(location, recursive=True))
    return [
        file
        for file in entries
        if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
    ]
