"""Streaming reader and writer for WARC 1.1 records. Payloads are processed one chunk at a time."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"

# Unlike payloads, headers are read fully into memory, so their size is capped.
MAX_HEADER_BYTES = 16 * 1024 * 1024

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINES = (b"\r\n", b"\n")


class Chunk(NamedTuple):
    """A slice of a record's payload, with the record's WARC headers and optional HTTP header."""

    record_id: str
    chunk_no: int
    headers: dict[str, str]
    http_header: bytes
    data: bytes


class PayloadProgress(NamedTuple):
    """The cumulative size and base32 SHA-1 digest of a payload through the current chunk."""

    payload_bytes: int
    payload_digest: str
    is_last: bool


def write_records(
    chunks: Iterable[Chunk], file: BinaryIO, compression_level: int
) -> int:
    """Write each record as a separate gzip member and return the number of records written.

    A record's chunks must be contiguous, in order, and add up to its ``Content-Length``.
    """
    record_count = 0
    remaining_bytes = 0
    expected_chunk = None
    for chunk in chunks:
        if (chunk.record_id, chunk.chunk_no) != (
            expected_chunk or (chunk.record_id, 0)
        ):
            raise ValueError(
                f"Chunk {chunk.chunk_no} of {chunk.record_id} is out of order"
            )
        if expected_chunk is None:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            file.write(
                compressor.compress(
                    _serialize_headers(chunk.headers) + chunk.http_header
                )
            )
            remaining_bytes = int(chunk.headers["Content-Length"]) - len(
                chunk.http_header
            )
        file.write(compressor.compress(chunk.data))
        remaining_bytes -= len(chunk.data)
        expected_chunk = (
            (chunk.record_id, chunk.chunk_no + 1) if remaining_bytes else None
        )
        if expected_chunk is None:
            file.write(compressor.compress(RECORD_END) + compressor.flush())
            record_count += 1
    if expected_chunk:
        raise ValueError(
            f"The chunks of {expected_chunk[0]} do not add up to its Content-Length"
        )
    return record_count


def read_records(
    file: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Chunk, PayloadProgress]]:
    """Yield record chunks from an uncompressed stream. An empty payload yields one empty chunk."""
    while line := file.readline(MAX_HEADER_BYTES):
        if line in _BLANK_LINES:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {line[:40]!r}"
            )
        headers = _parse_headers(_read_header_block(file, MAX_HEADER_BYTES))
        fields = {name.lower(): value for name, value in headers.items()}
        record_id = fields["warc-record-id"]
        size = int(fields["content-length"])
        is_http = fields.get("content-type", "").startswith("application/http")
        http_header = (
            _read_header_block(file, min(size, MAX_HEADER_BYTES)) if is_http else b""
        )
        size -= len(http_header)

        digest = hashlib.sha1(usedforsecurity=False)
        bytes_read = 0
        for chunk_no in count():
            read_size = min(chunk_bytes, size - bytes_read)
            data = file.read(read_size)
            if len(data) < read_size:
                raise ValueError(f"The archive ends inside the record {record_id}")
            digest.update(data)
            bytes_read += read_size
            progress = PayloadProgress(
                bytes_read,
                base64.b32encode(digest.digest()).decode(),
                bytes_read == size,
            )
            yield Chunk(record_id, chunk_no, headers, http_header, data), progress
            if progress.is_last:
                break


def _serialize_headers(headers: dict[str, str]) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    if lines.count("\n") != len(headers):
        raise ValueError(f"A WARC header holds a line break: {headers}")
    return VERSION_LINE + lines.encode() + b"\r\n"


def _read_header_block(file: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    block = bytearray()
    while line := file.readline(max_bytes - len(block)):
        block += line
        if line in _BLANK_LINES:
            break
    return bytes(block)


def _parse_headers(block: bytes) -> dict[str, str]:
    """Parse headers into a dict, unfolding continuation lines and comma-joining repeated fields."""
    unfolded = (
        block.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    headers: dict[str, str] = {}
    for line in unfolded.split("\n"):
        name, colon, value = map(str.strip, line.partition(":"))
        if colon:
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
