"""Split WARC files into records losslessly and verify their declared payload digests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa

from rolesift.llm.kernels.batches import SLICE_SIZE

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# Digest size in bytes for each algorithm that crawlers use in WARC-Payload-Digest.
DIGEST_BYTES = {"md5": 16, "sha1": 20, "sha256": 32, "sha512": 64}
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["header", "http_header", "body"], pa.binary())
    | {"declared": pa.string(), "holds_payload": pa.bool_()}
)

_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_PAYLOAD_DIGEST_PATTERN = re.compile(
    rb"(?im)^warc-payload-digest:[ \t]*([\w-]+):([0-9a-z]+)"
)
_REVISIT_PATTERN = re.compile(rb"(?im)^warc-type:[ \t]*revisit\b")
_PARTIAL_RECORD_PATTERN = re.compile(rb"(?im)^warc-(?:truncated|segment-number):")
_CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*chunked")
_CHUNK_SIZE_PATTERN = re.compile(rb"[0-9a-fA-F]{1,15}")


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse file chunks (``path``, ``content``), in file order, into one ``RECORD_SCHEMA`` row per WARC record."""
    chunks = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["content"])
    )
    records, buffered_bytes = [], 0
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        stream = io.BufferedReader(
            _BufferStream(content.as_buffer() for _, content in file_chunks)
        )
        for record in split_records(
            gzip.open(stream) if stream.peek().startswith(GZIP_MAGIC) else stream, path
        ):
            records.append(record)
            buffered_bytes += sum(map(len, record[:3]))
            if buffered_bytes >= SLICE_SIZE:
                yield pa.record_batch(list(zip(*records)), schema=RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema=RECORD_SCHEMA)


def split_records(stream: BinaryIO, file_name: str) -> Iterator[tuple]:
    """Yield ``RECORD_SCHEMA`` tuples. Headers keep their trailing blank line. Errors report the record number."""
    for record_number, version_line in enumerate(iter(stream.readline, b""), 1):
        try:
            record = _read_record(version_line, stream)
            yield *record, *_check_payload(*record)
        except ValueError as error:
            raise ValueError(
                f"Record {record_number} of {file_name} {error}."
            ) from None


def parse_payload_digest(header: bytes) -> str | None:
    """Parse a hex or base32 payload digest into ``algorithm:hex``. Return None if it is missing or invalid."""
    if not (match := _PAYLOAD_DIGEST_PATTERN.search(header)):
        return None
    algorithm = match[1].decode().lower().replace("-", "")
    value = match[2].upper()
    size = DIGEST_BYTES.get(algorithm, 0)
    try:
        raw = (
            base64.b16decode(value)
            if len(value) == 2 * size
            else base64.b32decode(value + b"=" * (-len(value) % 8))
        )
    except ValueError:
        return None
    return f"{algorithm}:{raw.hex()}" if len(raw) == size else None


def _read_record(version_line: bytes, stream: BinaryIO) -> tuple[bytes, bytes, bytes]:
    """Read the record starting with ``version_line`` and return its WARC header, HTTP header (if any) and body."""
    if not version_line.startswith(b"WARC/"):
        raise ValueError("has a malformed header")
    lines = [version_line]
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    header = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
        raise ValueError("has a malformed header")
    block = stream.read(int(length_match[1]))
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise ValueError("is truncated")
    body_start = 0
    if _HTTP_CONTENT_TYPE_PATTERN.search(header) and BLANK_LINE in block:
        body_start = block.index(BLANK_LINE) + len(BLANK_LINE)
    return header, block[:body_start], block[body_start:]


def _check_payload(
    header: bytes, http_header: bytes, body: bytes
) -> tuple[str | None, bool]:
    """Verify the digest and return ``(declared, holds_payload)``. An empty revisit only references its payload.

    The digest of a partial or chunked body may cover different bytes from those stored, in which case it is omitted.
    """
    if not (digest := parse_payload_digest(header)):
        return None, True
    if _REVISIT_PATTERN.search(header) and not body:
        return digest, False
    if _matches_digest(body, digest):
        return digest, True
    if _PARTIAL_RECORD_PATTERN.search(header) or (
        _CHUNKED_ENCODING_PATTERN.search(http_header)
        and _matches_digest(_decode_chunked_body(body), digest)
    ):
        return None, True
    raise ValueError(f"does not match its digest {digest}")


def _matches_digest(payload: bytes, digest: str) -> bool:
    algorithm, expected = digest.split(":")
    return (
        hashlib.new(algorithm, payload, usedforsecurity=False).hexdigest() == expected
    )


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while (size_match := _CHUNK_SIZE_PATTERN.match(stream.readline())) and (
        chunk_size := int(size_match[0], 16)
    ):
        chunks.append(stream.read(chunk_size))
        stream.readline()
    return b"".join(chunks)


class _BufferStream(io.RawIOBase):
    """Readable stream over an iterator of buffers that keeps only the current buffer in memory."""

    def __init__(self, buffers: Iterator[pa.Buffer]):
        self._pieces = buffers
        self._current = pa.BufferReader(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        while (
            not (bytes_read := self._current.readinto(target))
            and (buffer := next(self._pieces, None)) is not None
        ):
            self._current = pa.BufferReader(buffer)
        return bytes_read
