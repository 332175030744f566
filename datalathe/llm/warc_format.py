"""Serialise and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

LINE_END = b"\r\n"
HEADER_END = b"\r\n\r\n"

_READ_BYTES = 2**20
_NUMBER_PATTERN = re.compile(r"[0-9]{1,18}")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class CorruptRecordError(ValueError):
    """Raised when a record cannot be parsed; the message is the error code."""


class Record(NamedTuple):
    """A WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + HEADER_END


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    split_lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")
    )
    return {name.lower(): value.strip() for name, colon, value in split_lines if colon}


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse an integer field; return None if it is missing or does not consist of 1 to 18 digits."""
    match = _NUMBER_PATTERN.fullmatch(fields.get(name, ""))
    return int(match[0]) if match else None


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record without its two trailing CRLFs."""
    return format_header("WARC/1.1", {**fields, "Content-Length": len(block)}) + block


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so that a corrupt length cannot allocate more than the archive contains."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _READ_BYTES))):
            raise CorruptRecordError("truncated_archive")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records lazily. Raises ``CorruptRecordError`` once the remainder cannot be parsed."""
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            header_lines = [line]
            while (line := stream.readline()).strip():
                header_lines.append(line)
            fields = parse_fields(b"".join(header_lines))
            length = parse_int_field(fields, "content-length")
            if not header_lines[0].startswith(b"WARC/") or length is None:
                raise CorruptRecordError("malformed_archive")
            yield Record(fields, _read_block(stream, length))
    except (EOFError, OSError, zlib.error) as error:
        raise CorruptRecordError("truncated_archive") from error


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunks(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding, skipping chunk extensions and trailers."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if body[chunk_end : chunk_end + len(LINE_END)] != LINE_END:
            break
        chunks.append(body[size_match.end() : chunk_end])
        position = chunk_end + len(LINE_END)
    raise CorruptRecordError("bad_chunking")


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    header, _, body = message.partition(HEADER_END)
    return (
        decode_chunks(body)
        if "chunked" in parse_fields(header).get("transfer-encoding", "").lower()
        else body
    )
