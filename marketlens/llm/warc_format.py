"""Read and write plain or gzipped WARC records (ISO 28500). Headers are parsed eagerly and blocks are read lazily."""

from __future__ import annotations

import io
import math
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

VERSION = b"WARC/1.1"

_RECORD_START = b"WARC/"
_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_LEVEL = 3

# Maximum size of a stored (uncompressed) deflate block (RFC 1951).
_STORED_BLOCK = 65_535

# Gzip header with only the conventional "sl" extra field: the member's compressed and uncompressed lengths.
_MEMBER_HEAD = struct.Struct("<4s6x6sII")
_WITH_EXTRA_FIELD = _GZIP_MAGIC + b"\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"

_HEADER_BUFFER = 1 << 10
_INPUT_CHUNK = 1 << 13
_SKIP_CHUNK = 1 << 20
_CONTROLS = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\n]*\n")


class WarcError(ValueError):
    """Raised when a file is not valid WARC or is truncated."""


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null headers and percent-encoding control characters in the rest."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped_lines = (
        _CONTROLS.sub(lambda match: quote(match[0]), line).encode() for line in lines
    )
    return _LINE_END.join([VERSION, *escaped_lines, b"", block, b"", b""])


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member that declares its length, so readers can skip it without decompressing."""
    compressed = zlib.compress(record, _GZIP_LEVEL, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    length = _MEMBER_HEAD.size + len(compressed) + len(trailer)
    return (
        _MEMBER_HEAD.pack(_WITH_EXTRA_FIELD, _SKIP_LENGTHS, length, len(record))
        + compressed
        + trailer
    )


class _Inflater(io.RawIOBase):
    """Stream that lazily decompresses the gzip members in the next ``size`` bytes of ``source``.

    ``verified`` is the total compressed size of the members that were fully read and passed their checksum.
    """

    def __init__(self, source: io.BufferedReader, size: float = math.inf):
        self._source = source
        self._size = size
        self._taken = 0
        self._pending, self._member = b"", None
        self.verified = 0

    def readable(self) -> bool:
        return True

    def _next_input(self) -> bytes:
        data = self._source.read(min(_INPUT_CHUNK, self._size - self._taken))
        self._taken += len(data)
        return data

    def readinto(self, buffer: memoryview) -> int:
        while (compressed := self._pending or self._next_input()) or self._member:
            member = self._member or zlib.decompressobj(16 + zlib.MAX_WBITS)
            data = member.decompress(compressed, len(buffer))
            self._pending, self._member = (
                (member.unused_data, None)
                if member.eof
                else (member.unconsumed_tail, member)
            )
            if member.eof:
                self.verified = self._taken - len(self._pending)
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not member.eof:
                raise WarcError("the file ends inside a gzip member")
        return 0


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    """Parse headers, keyed by lowercase name. Folded lines are joined with a space, repeated headers with a comma."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class Record:
    """A WARC record with parsed ``headers``. Its block is readable only until the next record is requested."""

    def __init__(self, stream: io.BufferedReader):
        lines = []
        while (line := stream.readline()).rstrip(_LINE_END):
            lines.append(line)
        self.headers = _parse_headers(lines)
        if not line or not self.headers.get("content-length", "").isdecimal():
            raise WarcError("a record's header is cut short or has no length")
        self._stream, self._unread = stream, int(self.headers["content-length"])

    @property
    def is_unread(self) -> bool:
        return self._unread > 0

    def _read(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise WarcError("the file ends inside a record")
        self._unread -= size
        return data

    def block(self) -> bytes:
        return self._read(self._unread)

    def skip(self) -> None:
        """Skip the rest of the block. The last byte is always read to detect truncation."""
        if self._unread and self._stream.seekable():
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread:
            self._read(min(self._unread, _SKIP_CHUNK))


def _iter_records(
    stream: io.BufferedReader, is_member: bool = False
) -> Iterator[Record]:
    while line := stream.readline(_HEADER_BUFFER):
        if line.startswith(_RECORD_START):
            yield (record := Record(stream))
            if is_member and record.is_unread:
                return
            record.skip()
        elif line.strip():
            raise WarcError(f"{line[:40]!r} stands where a record should begin")


def _read_declared_length(file: io.BufferedReader) -> int | None:
    header = file.read(_MEMBER_HEAD.size)
    file.seek(-len(header), io.SEEK_CUR)
    if len(header) < _MEMBER_HEAD.size:
        return None
    prefix, extra, length, _ = _MEMBER_HEAD.unpack(header)
    return length if (prefix, extra) == (_WITH_EXTRA_FIELD, _SKIP_LENGTHS) else None


def _is_split_point(file: io.BufferedReader, offset: int) -> bool:
    """Return whether a record and its gzip member start at ``offset``.

    A payload that is itself a gzipped archive can appear verbatim and cause a false match. Such a match spans at most
    one stored block, so consecutive valid members must extend beyond that length or reach the end of the file.
    """
    file.seek(offset)
    inflater = _Inflater(file)
    try:
        if inflater.read(len(_RECORD_START)) != _RECORD_START:
            return False
        while inflater.verified <= _STORED_BLOCK and inflater.read(_STORED_BLOCK):
            pass
    except (WarcError, zlib.error):
        return False
    return True


def _find_next_split_point(file: io.BufferedReader, start: int, end: int) -> int:
    """Return the offset of the first split point in ``[start, end)``, or ``end`` if there is none."""
    for offset in range(start, end, _SKIP_CHUNK):
        file.seek(offset)
        chunk = file.read(min(_SKIP_CHUNK, end - offset) + len(_GZIP_MAGIC) - 1)
        for match in re.finditer(_GZIP_MAGIC, chunk):
            if _is_split_point(file, offset + match.start()):
                return offset + match.start()
    return end


def _iter_gzipped_records(
    file: io.BufferedReader, start: int, end: int
) -> Iterator[Record]:
    file.seek(start)
    while start < end and (length := _read_declared_length(file)):
        if start + length > end:
            raise WarcError("the file ends inside a gzip member")
        yield from _iter_records(
            io.BufferedReader(_Inflater(file, length), _HEADER_BUFFER), is_member=True
        )
        start = file.seek(start + length)
    yield from _iter_records(io.BufferedReader(_Inflater(file, end - start)))


def read_records(
    file: io.BufferedReader, start: int = 0, end: int | None = None
) -> Iterator[Record]:
    """Yield the records of a seekable file, optionally limited to a byte range.

    A range is read from its first split point to the first split point after it, so ranges that cover a file yield
    each record exactly once. Plain files and files gzipped as a whole are not splittable and are read by their first
    range. A false split point would end the previous range inside a member or record, which fails the read.

    Unread blocks are skipped by seeking if the file is plain or their gzip members declare their lengths.
    Otherwise they must be decompressed, but are discarded without parsing.
    """
    if not file.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        if not start:
            yield from _iter_records(file)
        return
    size = file.seek(0, io.SEEK_END)
    end = size if end is None else min(end, size)
    split_start = _find_next_split_point(file, start, end) if start else 0
    if split_start < end:
        yield from _iter_gzipped_records(
            file, split_start, _find_next_split_point(file, end, size)
        )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, or return it as is if that fails: some crawlers decode it but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        if offset > len(body):
            break
        chunks.append(body[size_match.end() : offset])
    return body


def parse_http_message(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP message into status (None for a request), headers and payload. Content-Encoding is not decoded."""
    head, *body = _BLANK_LINE.split(block, maxsplit=1)
    status = _STATUS.match(head)
    headers = _parse_headers(head.splitlines()[1:])
    payload = b"".join(body)
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked(payload)
    return status and int(status[1]), headers, payload
