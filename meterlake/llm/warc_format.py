"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member each."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_TRAILER = b"\r\n\r\n"
_PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_HEADER_LINES = re.compile(
    _PLAIN_MAGIC.pattern + rb"(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*"
)
_CONTENT_LENGTH = re.compile(
    rb"\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r", re.IGNORECASE
)
_FOLD = re.compile(r"\r\n[ \t]+")
_GZIP_WBITS = 31
_STEP_BYTES = 4096


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes


def header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


def parse_header_fields(header_bytes: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    lines = _FOLD.sub(" ", header_bytes.decode(errors="replace")).split("\r\n")[1:]
    parts = (line.partition(":") for line in lines if line)
    return {name.lower(): value.strip(" \t") for name, _, value in parts}


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    record = (
        header("WARC/1.1", {**fields, "Content-Length": len(block)}) + block + _TRAILER
    )
    if not compress:
        return record
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


class ArchiveSplit:
    """A byte range of an archive, buffered in memory. Records may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._held = file.read_at(min(end + _STEP_BYTES, self._size) - start, start)
        self._compressed = bool(_GZIP_MAGIC.match(self._read(0, 3)))

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, next_offset) for each well-formed record that starts in this split.

        This includes records nested in another record's payload, since they are also well-formed.
        """
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        find_end = self._member_end if self._compressed else self._record_end
        for match in magic.finditer(self._held):
            offset = self._start + match.start()
            if offset < self._end and (next_offset := find_end(offset)):
                yield offset, next_offset

    def records(self, offset: int, next_offset: int) -> Iterator[Record]:
        """Yield the record between two offsets, or every record of a multi-record gzip member."""
        data = self._read(offset, next_offset - offset)
        if self._compressed:
            data = zlib.decompress(data, _GZIP_WBITS)
        pos = 0
        while pos < len(data):
            header_match = _HEADER_LINES.match(data, pos)
            length_match = header_match and _CONTENT_LENGTH.search(header_match[0])
            if not length_match:
                raise ValueError(
                    f"the gzip member at offset {offset} holds no WARC record"
                )
            start = header_match.end() + 2
            pos = start + int(length_match[1]) + len(_TRAILER)
            if data[pos - len(_TRAILER) : pos] != _TRAILER:
                raise ValueError(
                    f"the gzip member at offset {offset} ends inside a record"
                )
            yield Record(
                parse_header_fields(header_match[0]), data[start : pos - len(_TRAILER)]
            )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if self._start <= offset and offset + length <= self._start + len(self._held):
            return self._held[offset - self._start : offset - self._start + length]
        return self._file.read_at(length, offset)

    def _record_end(self, offset: int) -> int | None:
        read_size = _STEP_BYTES
        while True:
            data = self._read(offset, read_size)
            header_match = _HEADER_LINES.match(data)
            if len(data) < read_size or data.find(b"\n", header_match.end()) >= 0:
                break
            read_size *= 2
        length_match = _CONTENT_LENGTH.search(header_match[0])
        if not (length_match and data.startswith(b"\r\n", header_match.end())):
            return None
        block_end = offset + header_match.end() + 2 + int(length_match[1])
        has_trailer = self._read(block_end, len(_TRAILER)) == _TRAILER
        return block_end + len(_TRAILER) if has_trailer else None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            data = self._read(offset, _STEP_BYTES)
            if not data:
                return None
            try:
                decompressor.decompress(data)
            except zlib.error:
                return None
            offset += len(data)
        return offset - len(decompressor.unused_data)
