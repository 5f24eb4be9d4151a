"""Streaming conversion between web archive bytes (WARC 1.1, ISO 28500) and chunk table rows."""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO

# A record spans one or more rows. `payload_bytes` and `payload_digest` are cumulative, including the current row's
# `data`. Only the last row has the record's `fields` and, for an HTTP message, the `http_head` preceding the payload.
CHUNK_SCHEMA = (
    "record_id string, chunk_no long, data binary, payload_bytes long, payload_digest string, "
    "fields map<string, string>, http_head binary"
)

# Larger headers are treated as file corruption instead of being read into memory.
MAX_HEAD_BYTES = 64 << 20

_LINE_END = b"\r\n"
_ABBREVIATIONS = {"WARC", "ID", "IP", "URI"}
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class MalformedRecordError(ValueError):
    """Raised when bytes or chunk rows do not form a complete, valid record."""


def base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def chunk_rows(
    fields: dict[str, str], http_head: bytes, payload: BinaryIO, size: int, limit: int
) -> Iterator[dict]:
    """Yield a record's chunk rows from the next `size` bytes of `payload`. An empty payload yields one empty chunk."""
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no in count():
        data = payload.read(min(limit, size - bytes_read))
        if not data and bytes_read < size:
            raise MalformedRecordError(
                f"{fields['WARC-Record-ID']} ends after {bytes_read} of {size} payload bytes"
            )
        digest.update(data)
        bytes_read += len(data)
        row = {
            "record_id": fields["WARC-Record-ID"],
            "chunk_no": chunk_no,
            "data": data,
            "payload_bytes": bytes_read,
        }
        row["payload_digest"] = base32(digest.digest())
        if bytes_read == size:
            yield row | {"fields": list(fields.items()), "http_head": http_head}
            return
        yield row


def read_chunks(archive: BinaryIO, limit: int) -> Iterator[dict]:
    """Yield the chunk rows of every record in an uncompressed stream."""
    while line := archive.readline(MAX_HEAD_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError(f"A record cannot begin with {line[:40]!r}")
        fields = _parse_fields(_read_head(archive, MAX_HEAD_BYTES + 1))
        if (
            "WARC-Record-ID" not in fields
            or not fields.get("Content-Length", "").isdecimal()
        ):
            raise MalformedRecordError("A record lacks its id or its length")
        size = int(fields["Content-Length"])
        is_http = fields.get("Content-Type", "").startswith("application/http")
        http_head = _read_head(archive, size) if is_http else b""
        yield from chunk_rows(fields, http_head, archive, size - len(http_head), limit)


def compress_record(
    last_chunk: dict, preceding_chunks: Iterable[dict]
) -> Iterator[bytes]:
    """Stream one record as a separate gzip member, building the header from its last chunk.

    Each chunk is validated against its digest, so records with missing, duplicate or modified chunks are rejected.
    """
    fields, http_head = dict(last_chunk["fields"]), last_chunk["http_head"] or b""
    fields.setdefault("WARC-Payload-Digest", f"sha1:{last_chunk['payload_digest']}")
    fields |= {
        "WARC-Record-ID": last_chunk["record_id"],
        "Content-Length": str(len(http_head) + last_chunk["payload_bytes"]),
    }
    lines = (
        f"{name}: {value}".encode()
        for name, values in fields.items()
        for value in values.split("\n")
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    digest = hashlib.sha1()
    yield compressor.compress(_LINE_END.join([b"WARC/1.1", *lines, b"", http_head]))
    for chunk_no, row in enumerate(chain(preceding_chunks, [last_chunk])):
        digest.update(row["data"])
        if (row["chunk_no"], row["payload_digest"]) != (
            chunk_no,
            base32(digest.digest()),
        ):
            raise MalformedRecordError(
                f"Chunk {chunk_no} of {last_chunk['record_id']} is missing, repeated or changed"
            )
        yield compressor.compress(row["data"])
    yield compressor.compress(2 * _LINE_END) + compressor.flush()


def _read_head(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, consuming at most `max_bytes`."""
    header = bytearray()
    while line := archive.readline(min(max_bytes, MAX_HEAD_BYTES + 1) - len(header)):
        header += line
        if len(header) > MAX_HEAD_BYTES:
            raise MalformedRecordError(
                f"A header is longer than {MAX_HEAD_BYTES:,} bytes"
            )
        if line in (_LINE_END, b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, joining folded lines with a space and the values of repeated fields with a newline."""
    fields: dict[str, str] = {}
    name = None
    for line in header.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            name = _canonicalize_field_name(raw_name)
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}\n{value}" if name in fields else value
    return fields


def _canonicalize_field_name(name: str) -> str:
    """Normalize capitalization, since field names are case-insensitive but map keys are case-sensitive."""
    return "-".join(
        [
            part if part in _ABBREVIATIONS else part.capitalize()
            for part in name.strip().upper().split("-")
        ]
    )
