"""Serialize and parse individual WARC 1.1 records and the HTTP messages they contain."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_MAX_LINE_BYTES = 1 << 16
_READ_BUFFER_BYTES = 1 << 24
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's header fields, keyed by lowercase name, and its block.

    The block is ``None`` for a corrupt record. Parsing resumes at the next record unless the
    compressed stream itself is corrupt.
    """
    fields = {}
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                fields = _parse_fields(stream)
                content_length = fields.get("content-length", "")
                yield fields, (
                    _read_exactly(stream, int(content_length))
                    if content_length.isdecimal()
                    else None
                )
                fields = {}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield fields, None


def encode_chunked(payload: bytes, size: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[offset : offset + size] for offset in range(0, len(payload), size)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the dechunked body of an HTTP message, or ``None`` if the message is malformed."""
    if not (header_end := _HEADER_END_PATTERN.search(message)):
        return None
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_line := _CHUNK_SIZE_PATTERN.match(message, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        offset = size_line.end() + size + 2
        if message[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(message[size_line.end() : offset - 2])
    return None


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _read_exactly(stream: BinaryIO, size: int) -> bytes | None:
    """Read exactly ``size`` bytes, or return ``None`` if the stream ends first.

    Reads in chunks so that a corrupt length cannot allocate more memory than the file's size.
    """
    chunks = []
    while size and (chunk := stream.read(min(size, _READ_BUFFER_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return None if size else b"".join(chunks)
