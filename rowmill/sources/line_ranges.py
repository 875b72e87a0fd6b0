"""Executor-side listing and byte-range reading of text files.

Used where Spark's text reader does not work: for charsets with multibyte line endings, and for files whose paths
come from a DataFrame.
"""

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmill.sources.task_files import resolve_file_system

# Must be a multiple of every charset's code unit size.
RANGE_BYTES = 16 * 1024 * 1024

_LOOK_AHEAD_BYTES = 64 * 1024
_LINE_FEED, _CARRIAGE_RETURN = 10, 13


def list_files(folders_df: DataFrame) -> DataFrame:
    """Expand each row into one row per data file in its ``folder``, adding ``file`` and ``length`` columns."""

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, folder in enumerate(batch["folder"].to_pylist()):
                file_system, fs_path = resolve_file_system(folder)
                entries = file_system.get_file_info(fs.FileSelector(fs_path))
                if files := [
                    entry
                    for entry in entries
                    if entry.is_file and entry.base_name[0] not in "_."
                ]:
                    paths = [f"{folder}/{file.base_name}" for file in files]
                    lengths = [file.size for file in files]
                    yield batch.take([index] * len(files)).append_column(
                        "file", paths
                    ).append_column("length", lengths)

    schema = (
        StructType(list(folders_df.schema)).add("file", "string").add("length", "long")
    )
    return folders_df.mapInArrow(list_batches, schema)


def read_line_ranges(files_df: DataFrame, charset: str) -> DataFrame:
    """Split each ``file`` of ``length`` bytes into rows of line-aligned ``content``, with ``block`` as the sort key.

    ``charset`` must be canonical. If it relies on a byte order mark, the file's BOM is prepended to every ``content``.
    """
    size = RANGE_BYTES

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (path, start) in enumerate(
                zip(batch["file"].to_pylist(), batch["block"].to_pylist())
            ):
                yield batch.slice(index, 1).append_column(
                    "content", [_read_range(path, start, start + size, charset)]
                )

    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(size))
    ranges_df = (
        files_df.filter(F.col("length") > 0)
        .withColumn("block", F.explode(start_offsets))
        .drop("length")
    )
    ranges_df = ranges_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file", "block"
    )
    return ranges_df.mapInArrow(
        read_batches, StructType(list(ranges_df.schema)).add("content", "binary")
    )


def _read_range(path: str, start: int, end: int, charset: str) -> bytes:
    """Read the lines that begin in the byte range ``[start, end)``."""
    file_system, fs_path = resolve_file_system(path)
    with file_system.open_input_file(fs_path) as file:
        bom, unit_dtype = _detect_byte_order(file.read_at(4, 0), charset)
        aligned_start, aligned_end = (
            _find_line_start(file, offset, unit_dtype) for offset in (start, end)
        )
        return (bom if aligned_start else b"") + file.read_at(
            aligned_end - aligned_start, aligned_start
        )


def _detect_byte_order(header: bytes, charset: str) -> tuple[bytes, np.dtype]:
    """Return the BOM needed to decode a file starting with ``header``, if any, and the dtype of its code units."""
    unit_size = 4 if "UTF-32" in charset else 2 if "UTF-16" in charset else 1
    boms = {
        2: (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE),
        4: (codecs.BOM_UTF32_LE, codecs.BOM_UTF32_BE),
    }
    for bom, byte_order in zip(boms.get(unit_size, ()), "<>"):
        if header.startswith(bom) and not charset.endswith(("LE", "BE")):
            return bom, np.dtype(f"{byte_order}u{unit_size}")
    return b"", np.dtype(f"{'<' if 'LE' in charset else '>'}u{unit_size}")


def _find_line_start(file: pa.NativeFile, offset: int, unit_dtype: np.dtype) -> int:
    """Return the byte offset of the first line starting at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        buffer = file.read_at(
            _LOOK_AHEAD_BYTES + unit_dtype.itemsize, offset - unit_dtype.itemsize
        )
        units = np.frombuffer(buffer, unit_dtype, len(buffer) // unit_dtype.itemsize)
        is_line_end = (units[:-1] == _LINE_FEED) | (units[:-1] == _CARRIAGE_RETURN) & (
            units[1:] != _LINE_FEED
        )
        if is_line_end.any():
            return offset + int(is_line_end.argmax()) * unit_dtype.itemsize
        offset += _LOOK_AHEAD_BYTES
    return min(offset, file.size())
