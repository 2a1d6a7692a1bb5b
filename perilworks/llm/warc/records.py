"""Parse and serialize WARC records. Headers are parsed eagerly and content blocks are read lazily."""

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose extra field "sl" holds the member's compressed and uncompressed sizes.
_SIZED_MEMBER_HEADER = struct.Struct("<4s6x6sII")
_SIZED_MAGIC = b"\x1f\x8b\x08\x04"
_SIZED_FIELD = b"\x0c\x00sl\x08\x00"
_MAX_LINE_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 14


class WarcRecord:
    """A WARC record with lowercase header names. Its block is readable only until the next record."""

    def __init__(self, stream: BinaryIO, offset: int):
        self.offset, self._stream = offset, stream
        self.headers = read_header_fields(stream)
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError(f"the record at byte {offset} has no valid Content-Length")
        self._left = int(self.headers["content-length"])

    def readline(self, limit: int = _MAX_LINE_BYTES) -> bytes:
        line = self._stream.readline(min(limit, self._left))
        self._left -= len(line)
        return line

    def read(self, limit: int | None = None) -> bytes:
        """Read the rest of the content block, or at most ``limit`` bytes of it."""
        size = self._left if limit is None else min(limit, self._left)
        data = self._stream.read(size)
        if len(data) < size:
            raise ValueError(f"the record at byte {self.offset} is cut short")
        self._left -= size
        return data

    def skip(self) -> None:
        if self._stream.seekable() and self._left:
            self._stream.seek(self._left - 1, io.SEEK_CUR)
            self._left = 1
        while self._left:
            self.read(_CHUNK_BYTES)


def scan_records(file: BinaryIO, start: int, end: int) -> Iterator[WarcRecord]:
    """Yield records of a plain or gzipped archive, from the record boundary ``start`` up to ``end``.

    Unread blocks are skipped by seeking, except in gzip members that do not declare their size.
    """
    file.seek(start)
    while (offset := file.tell()) < end and (
        header := file.read(_SIZED_MEMBER_HEADER.size)
    ):
        file.seek(offset)
        if not header.startswith(_GZIP_MAGIC):
            if _is_version_line(file.readline(_MAX_LINE_BYTES), offset):
                yield (record := WarcRecord(file, offset))
                record.skip()
            continue
        member = io.BufferedReader(_GzipMemberReader(file), 1024)
        member_size = _parse_member_length(header)
        while line := member.readline(_MAX_LINE_BYTES):
            if _is_version_line(line, offset):
                yield (record := WarcRecord(member, offset))
                if member_size:
                    file.seek(offset + member_size - 1)
                    if not file.read(1):
                        raise ValueError(f"the record at byte {offset} is cut short")
                    break
                record.skip()


def read_header_fields(stream: BinaryIO | WarcRecord) -> dict[str, str]:
    """Parse headers up to the first empty line, unfolding continuations and joining repeated fields."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, percent-encoding line breaks in headers to prevent header injection."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    escaped_lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header = "\r\n".join(["WARC/1.1", *escaped_lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standard gzip member that declares its size so readers can skip it."""
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    member_size = _SIZED_MEMBER_HEADER.size + len(body) + len(trailer)
    return (
        _SIZED_MEMBER_HEADER.pack(_SIZED_MAGIC, _SIZED_FIELD, member_size, len(record))
        + body
        + trailer
    )


def _is_version_line(line: bytes, offset: int) -> bool:
    """Return whether the line starts a record. Raise ``ValueError`` for any other non-blank line."""
    if line.strip() and not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts at byte {offset}")
    return line.startswith(b"WARC/")


def _parse_member_length(header: bytes) -> int | None:
    magic, extra_field, member_size, _ = _SIZED_MEMBER_HEADER.unpack(
        header.ljust(_SIZED_MEMBER_HEADER.size)
    )
    return member_size if (magic, extra_field) == (_SIZED_MAGIC, _SIZED_FIELD) else None


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress one gzip member. Once it is exhausted, the file is positioned just after it."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, data = self._inflater, b""
        while not data and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            data = inflater.decompress(compressed, len(buffer))
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("the last gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)
