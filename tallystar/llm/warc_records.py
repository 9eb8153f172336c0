"""Parse and serialize WARC 1.1 records (ISO 28500), either uncompressed or as one gzip member per record."""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31
_GZIP_LEVEL = 4
_INITIAL_READ_BYTES = 2**13
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.\d\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")


class WarcRecord(NamedTuple):
    """A parsed record with lowercase field names. ``successor`` is the offset where the next record must start."""

    fields: dict[str, str]
    block: bytes
    successor: int


class ArchiveChunk:
    """A byte range of an open archive, buffered in one request. Reads past the buffer fall back to the file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._data = file.read_at(
            min(end + _INITIAL_READ_BYTES, self._size) - start, start
        )

    def magic_offsets(self) -> Iterator[int]:
        """Yield the file offsets of WARC or gzip magic bytes in this chunk, in no particular order."""
        for magic in (PLAIN_MAGIC, GZIP_MAGIC):
            pos = -1
            while (
                0 <= (pos := self._data.find(magic, pos + 1)) < self._end - self._start
            ):
                yield self._start + pos

    def record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at ``offset``, or return None if the bytes are not one complete, well-formed record."""
        if self._read(offset, len(GZIP_MAGIC)) != GZIP_MAGIC:
            return self._plain_record_at(offset)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = _INITIAL_READ_BYTES
        try:
            while not decompressor.eof and (chunk := self._read(offset, length)):
                parts.append(decompressor.decompress(chunk))
                offset, length = offset + len(chunk), 2 * length
        except zlib.error:
            return None
        member = b"".join(parts)
        record = ArchiveChunk(pa.BufferReader(member), 0, len(member))._plain_record_at(
            0
        )
        is_complete = decompressor.eof and record and record.successor == len(member)
        return (
            record._replace(successor=offset - len(decompressor.unused_data))
            if is_complete
            else None
        )

    def _plain_record_at(self, offset: int) -> WarcRecord | None:
        if not _VERSION_LINE_PATTERN.match(
            header := self._read(offset, _INITIAL_READ_BYTES)
        ):
            return None
        while BLANK_LINE not in header and offset + len(header) < self._size:
            header = self._read(offset, 2 * len(header))
        header, separator, _ = header.partition(BLANK_LINE)
        fields = parse_fields(header) if separator else {}
        if (size := content_length(fields)) is None:
            return None
        start = offset + len(header) + len(BLANK_LINE)
        if self._read(start + size, len(BLANK_LINE)) != BLANK_LINE:
            return None
        return WarcRecord(
            fields, self._read(start, size), start + size + len(BLANK_LINE)
        )

    def _read(self, offset: int, length: int) -> bytes:
        pos = offset - self._start
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        return (
            self._data[pos : pos + length]
            if pos + length <= len(self._data)
            else self._file.read_at(length, offset)
        )


def format_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a complete record. Values in ``fields`` must not contain line breaks."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS) if compress else record


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def content_length(fields: Mapping[str, str]) -> int | None:
    """Return the ``Content-Length`` value, or None if it is missing or invalid."""
    raw_length = fields.get("content-length", "")
    return int(raw_length) if _CONTENT_LENGTH_PATTERN.fullmatch(raw_length) else None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest in WARC notation, ``sha1:<base32>``."""
    return "sha1:" + b32encode(sha1).decode()
