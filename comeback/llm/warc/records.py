"""Serialization and parsing of WARC records, either plain or as one gzip member per record."""

import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_HEADER_LINES = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)*")
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_PROBE_BYTES = 4096


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header stripped."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def serialize(
    fields: Mapping[str, str | None], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting fields set to None. Values must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join((_VERSION, header, _BLANK_LINE, block, _BLANK_LINE))
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


class ArchiveSplit:
    """A byte range of an archive. Records that start in the range may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._size = file.size()
        self._begin = start
        self._end = end
        self._is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._bytes = file.read_at(end - start + _PROBE_BYTES, start)

    def magic_offsets(self) -> list[int]:
        """Return candidate record offsets. Magic bytes inside payloads cause false positives."""
        magic = _GZIP_MAGIC if self._is_gzip else _PLAIN_MAGIC
        matches = re.finditer(re.escape(magic), self._bytes)
        return [
            offset
            for match in matches
            if (offset := self._begin + match.start()) < self._end
        ]

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record at `offset`, or None if there is no valid record."""
        if self._is_gzip:
            return self._inflate(offset, keep=False)[1]
        header = self._plain_header(offset)
        if not (length_match := _CONTENT_LENGTH.search(header)):
            return None
        block_end = offset + len(header) + int(length_match[1])
        is_terminated = self._read(block_end, len(_BLANK_LINE)) == _BLANK_LINE
        return block_end + len(_BLANK_LINE) if is_terminated else None

    def record(self, offset: int) -> tuple[Record, int] | None:
        """Return the record at `offset` and its end offset, or None if there is no valid record."""
        if self._is_gzip:
            content, end = self._inflate(offset, keep=True)
        elif (end := self.successor(offset)) is not None:
            content = self._read(offset, end - offset)
        record = None if end is None else _parse_record(content)
        return record and (record, end)

    def _read(self, offset: int, size: int) -> bytes:
        buffer_offset = offset - self._begin
        if buffer_offset + size <= len(self._bytes):
            return self._bytes[buffer_offset : buffer_offset + size]
        return self._file.read_at(size, offset) if offset < self._size else b""

    def _plain_header(self, offset: int) -> bytes:
        """Return the header including its terminating blank line, or empty bytes if not found."""
        probe_size = _PROBE_BYTES
        while header_match := _HEADER_LINES.match(
            probe := self._read(offset, probe_size)
        ):
            if probe.startswith(b"\r\n", header_match.end()):
                return probe[: header_match.end() + 2]
            if len(probe) < probe_size or b"\n" in probe[header_match.end() :]:
                break
            probe_size *= 16
        return b""

    def _inflate(self, offset: int, keep: bool) -> tuple[bytes, int | None]:
        """Decompress a gzip member and return its content and end offset.

        If `keep` is False, only the leading magic bytes are retained in memory.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, _PROBE_BYTES)
            offset += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return b"", None
            if not chunk or not _PLAIN_MAGIC.startswith(content[: len(_PLAIN_MAGIC)]):
                return b"", None
            if not keep:
                del content[len(_PLAIN_MAGIC) :]
        return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(content: bytes) -> Record | None:
    """Parse `content` as exactly one record, or return None if it is malformed."""
    header, _, body = content.partition(_BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(header + b"\r")
    if not length_match or body[int(length_match[1]) :] != _BLANK_LINE:
        return None
    unfolded_header = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    field_parts = (line.partition(":") for line in unfolded_header.split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    return Record(fields, body[: int(length_match[1])])
