"""Format and parse WARC 1.1 records, and locate gzip members from any offset in an archive."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_SIGNATURE = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "content-length"}
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
# Deflate copies at most this many bytes verbatim before it must write a block header.
_MAX_STORED_BLOCK_BYTES = 65_535
_FETCH_BYTES, _STEP_BYTES = 1 << 20, 1 << 14


class Record(NamedTuple):
    """A WARC record: its headers, with lowercased names, and its content block."""

    headers: dict[str, str]
    block: bytes


class Member(NamedTuple):
    """A byte range of an archive. ``records`` is ``None`` if the range cannot be decoded."""

    offset: int
    end: int
    records: list[Record] | None


def format_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one uncompressed WARC record."""
    headers_with_length = {**headers, "Content-Length": len(block)}
    return format_message("WARC/1.1", headers_with_length, block) + _BLANK_LINE


def gzip_member(content: bytes, level: int = 4) -> bytes:
    """Compress ``content`` into a deterministic gzip member with no filename or timestamp."""
    return zlib.compress(content, level, _GZIP_FORMAT)


def parse_message(content: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Parse the message at ``start`` and return its headers and body offset."""
    end = content.find(_BLANK_LINE, start)
    end = len(content) if end < 0 else end
    lines = _FOLDED_LINE.sub(" ", content[start:end].decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines[1:])
    headers = {
        name.lower(): value.strip(" \t") for name, colon, value in fields if colon
    }
    return headers, end + len(_BLANK_LINE)


def parse_records(content: bytes) -> list[Record] | None:
    """Parse a decompressed member, returning ``None`` if any record is malformed or truncated."""
    records, start = [], 0
    while start < len(content):
        headers, body_offset = parse_message(content, start)
        if (
            not content.startswith(_SIGNATURE, start)
            or not _REQUIRED_HEADERS <= headers.keys()
        ):
            return None
        if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
            return None
        end = body_offset + int(headers["content-length"])
        if not content.startswith(_BLANK_LINE, end):
            return None
        records.append(Record(headers, content[body_offset:end]))
        start = end + len(_BLANK_LINE)
    return records


class Archive:
    """Random-access reader for a file of gzip members containing WARC records."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._fetched, self._fetched_at = b"", 0

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield each member that starts in ``[start, end)``, reading past ``end`` if needed.

        Corruption at the start of a split is indistinguishable from the tail of an earlier member.
        Reading therefore starts at the first confirmed member and stops only where the next split's
        reader starts. In a valid archive, that is the first member at or after ``end``.
        """
        offset = self._first_confirmed(start, end) if start else 0
        if offset is None:
            return
        while offset < self._size and not (
            offset >= end and self._is_confirmed(offset)
        ):
            member = self._member_at(offset) or self._damage_at(offset)
            yield member
            offset = member.end

    def _first_confirmed(self, start: int, end: int) -> int | None:
        return next(filter(self._is_confirmed, self._candidates(start, end)), None)

    def _is_confirmed(self, offset: int) -> bool:
        """Return whether a top-level member of this archive starts at ``offset``.

        Decoding one member is not enough, because a payload may itself be a compressed archive that
        deflate stores verbatim. Such nested members are interrupted at the end of the stored block,
        whereas top-level members are contiguous beyond that distance or up to the end of the file.
        """
        lookahead_end = min(self._size, offset + _MAX_STORED_BLOCK_BYTES + 1)
        while offset < lookahead_end:
            member = self._member_at(offset)
            if member is None:
                return False
            offset = member.end
        return True

    def _damage_at(self, offset: int) -> Member:
        valid_offsets = filter(
            self._member_at, self._candidates(offset + 1, self._size)
        )
        return Member(offset, next(valid_offsets, self._size), None)

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, min(end, self._size), _STEP_BYTES):
            window = self._read(
                offset, min(_STEP_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(GZIP_MAGIC, window)
            )

    def _member_at(self, offset: int) -> Member | None:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            compressed = self._read(position, _STEP_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _SIGNATURE.startswith(content[: len(_SIGNATURE)]):
                return None
        records = parse_records(bytes(content))
        end = position - len(decompressor.unused_data)
        return None if records is None else Member(offset, end, records)

    def _read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self._size)
        if offset < self._fetched_at or end > self._fetched_at + len(self._fetched):
            self._fetched, self._fetched_at = (
                self._file.read_at(_FETCH_BYTES, offset),
                offset,
            )
        return self._fetched[offset - self._fetched_at : end - self._fetched_at]
