"""Serialization and header-first streaming reads of WARC (ISO 28500) records.

A compressed archive contains one gzip member per record. Members written here store their size in the standard's
``sl`` extra field, so a reader can skip a filtered-out record without decompressing it.
"""

import io
import math
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

_VERSION = re.compile(r"WARC/[\d.]+\s*")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_HEAD_STEP, _BLOCK_STEP = 1024, 1024 * 1024

# A gzip header with one extra subfield: magic, method, flags, mtime, compression flags, OS, total extra length, then
# the subfield's id, length and data (the member's compressed and uncompressed sizes).
_GZIP_HEADER_FORMAT = "<2sBBIBBH2sHII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_GZIP_MAGIC = b"\x1f\x8b"
_DEFLATE = 8
_HAS_EXTRA = 4
_ANY_SYSTEM = 255


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers whose value is None and percent-encoding control characters in the rest."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = [
        _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", field)
        for field in fields
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its size in the ``sl`` extra field."""
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _GZIP_HEADER_BYTES + len(compressed) + len(trailer)
    header_fields = (
        _GZIP_MAGIC,
        _DEFLATE,
        _HAS_EXTRA,
        0,
        0,
        _ANY_SYSTEM,
        12,
        b"sl",
        8,
        size,
        len(record),
    )
    return struct.pack(_GZIP_HEADER_FORMAT, *header_fields) + compressed + trailer


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the undecoded HTTP body if the block contains an HTTP message, otherwise the whole block."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return block
    return block[match.end() :] if (match := _HEADER_END.search(block)) else b""


def read_records(
    file: BinaryIO,
    predicate: Callable[[dict[str, str]], bool],
    with_block: bool,
    begin: int = 0,
    end: float = math.inf,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(headers, block)`` for each record matching ``predicate`` in an uncompressed or gzipped archive.

    Header names are lowercased, and the block is None unless ``with_block`` is set. ``begin`` and ``end`` are each
    advanced to the next readable record boundary, so adjacent ranges yield every record exactly once.

    Raises ``ValueError`` if the archive is corrupt or truncated, or if the range ends inside a payload that is itself
    an archive, since the next range would start there.
    """
    file.seek(0)
    stream_cls = _GzipStream if file.read(2) == _GZIP_MAGIC else _Stream
    file_size = file.seek(0, io.SEEK_END)
    end = min(end, file_size)
    if (
        begin
        and (begin := _find_record_start(file, stream_cls, begin, end, file_size))
        >= end
    ):
        return
    stream = stream_cls(
        file, begin, _find_record_start(file, stream_cls, end, file_size, file_size)
    )
    while raw_header := stream.read_head():
        headers = _parse_headers(raw_header)
        size = int(headers["content-length"])
        is_match = predicate(headers)
        block = stream.read(size) if is_match and with_block else stream.skip(size)
        if is_match:
            yield headers, block


def _find_record_start(
    file: BinaryIO, stream_cls: type["_Stream"], begin: int, end: int, file_size: int
) -> int:
    """Return the first offset in the range where a record header can be read, or ``end`` if there is none."""
    for base in range(begin, end, _BLOCK_STEP):
        file.seek(base)
        chunk = file.read(min(_BLOCK_STEP, end - base) + len(stream_cls.opening) - 1)
        for start in (
            base + match.start()
            for match in re.finditer(re.escape(stream_cls.opening), chunk)
        ):
            with suppress(ValueError):
                if "warc-type" in _parse_headers(
                    stream_cls(file, start, file_size).read_head()
                ):
                    return start
    return end


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    version, *lines = _FOLDED_LINE.sub(" ", raw_header.decode(errors="replace")).split(
        "\n"
    )
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip(" \t\r") for name, _, value in fields}
    if (
        not _VERSION.fullmatch(version)
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not the head of a WARC record: {raw_header[:60]!r}")
    return headers


class _Stream:
    """Reader for a byte range of an uncompressed archive that reads ahead only as needed for a record header."""

    opening = b"WARC/"

    def __init__(self, file: BinaryIO, begin: int, end: int) -> None:
        self._file = file
        self._end = end
        self._ready = b""
        file.seek(begin)

    def read_head(self) -> bytes:
        """Read the next record header up to its blank line, or return empty bytes at the end of the archive."""
        while not (
            match := _HEADER_END.search(buffered := self._ready.lstrip(b"\r\n"))
        ):
            chunk = self._more(max(_HEAD_STEP, len(buffered)))
            if buffered and not chunk or len(buffered) > _MAX_HEADER_BYTES:
                raise ValueError("a record's head has no end")
            if not chunk:
                return b""
            self._ready = buffered + chunk
        self._ready = buffered[match.end() :]
        return buffered[: match.start()]

    def read(self, size: int) -> bytes:
        """Read the next ``size`` bytes."""
        buffered, self._ready = self._ready[:size], self._ready[size:]
        return b"".join([buffered, *self._pieces(size - len(buffered))])

    def skip(self, size: int) -> None:
        """Skip the next ``size`` bytes."""
        remaining, self._ready = size - len(self._ready), self._ready[size:]
        if remaining > 0:
            self._pass(remaining)

    def _pieces(self, size: int) -> Iterator[bytes]:
        while size:
            if not (chunk := self._more(min(size, _BLOCK_STEP))):
                raise ValueError("the archive ends inside a record")
            size -= len(chunk)
            yield chunk

    def _seek(self, position: int) -> None:
        if position > self._end:
            raise ValueError("the archive ends inside a record")
        self._file.seek(position)

    def _raw(self, limit: int) -> bytes:
        return self._file.read(min(limit, self._end - self._file.tell()))

    def _more(self, limit: int) -> bytes:
        return self._raw(limit)

    def _pass(self, size: int) -> None:
        self._seek(self._file.tell() + size)


class _GzipStream(_Stream):
    """Reader for concatenated gzip members that decompresses on demand."""

    opening = _GZIP_MAGIC + bytes([_DEFLATE])
    _inflater = None

    def _more(self, limit: int) -> bytes:
        while self._inflater and not self._inflater.eof or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._raw(
                max(limit, _HEAD_STEP)
            )
            try:
                content = self._inflater.decompress(compressed, limit)
            except zlib.error as error:
                raise ValueError(f"a gzip member is damaged: {error}") from error
            if content:
                self._content_left -= len(content)
                return content
            if not compressed and not self._inflater.eof:
                raise ValueError("the archive ends inside a gzip member")
        return b""

    def _open_member(self) -> bool:
        start = self._file.seek(
            -len(self._inflater.unused_data) if self._inflater else 0, io.SEEK_CUR
        )
        header = self._raw(_GZIP_HEADER_BYTES)
        self._file.seek(start)
        _, _, flags, *_, field, _, size, content_size = struct.unpack(
            _GZIP_HEADER_FORMAT, header.ljust(_GZIP_HEADER_BYTES)
        )
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS + 16) if header else None
        self._member_end = (
            start + size if flags & _HAS_EXTRA and field == b"sl" else None
        )
        self._content_left = content_size
        return bool(header)

    def _pass(self, size: int) -> None:
        """Seek to the member's end if only this block and its trailing CRLFs remain, else decompress and discard."""
        if self._member_end and self._content_left == size + len(b"\r\n\r\n"):
            self._seek(self._member_end)
            self._inflater = None
        else:
            for _ in self._pieces(size):
                pass
