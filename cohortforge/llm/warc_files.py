"""Streaming reader and writer for WARC 1.1 files (ISO 28500). At most one chunk of a record is held in memory."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from cohortforge.sources.files import resolve_arrow_path

END_OF_RECORD = b"\r\n\r\n"
# Size limit, applied separately to a record's WARC header and its HTTP header.
MAX_HEADER_BYTES = 2**24

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is not in WARC format, or fails digest verification."""


class Chunk(NamedTuple):
    """A payload chunk with the cumulative payload length and SHA-1. Only the last chunk has the headers."""

    record_id: str | None
    chunk_no: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    is_last: bool
    headers: dict[str, str] | None
    http_header: bytes | None


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


class ArchiveWriter:
    """Writer for a new ``.warc.gz`` file, with each record compressed as a separate gzip member."""

    def __init__(self, location: str, level: int):
        filesystem, path = resolve_arrow_path(location)
        filesystem.create_dir(path.rpartition("/")[0])
        self.location = location
        self.n_records = 0
        self.n_bytes = 0
        self._file = filesystem.open_output_stream(
            path, compression=None, buffer_size=2**20
        )
        self._level = level

    def begin(self, headers: Mapping[str, object]) -> None:
        """Start a record and write its headers, skipping those set to None."""
        self._packer = zlib.compressobj(self._level, wbits=_GZIP_WBITS)
        lines = (
            f"{name}: {value}\r\n"
            for name, value in headers.items()
            if value is not None
        )
        self.write(f"WARC/1.1\r\n{''.join(lines)}\r\n".encode())

    def write(self, data: bytes) -> None:
        """Append bytes to the content block of the current record."""
        self.n_bytes += self._file.write(self._packer.compress(data))

    def end(self) -> None:
        """Finish the current record."""
        self.n_bytes += self._file.write(
            self._packer.compress(END_OF_RECORD) + self._packer.flush()
        )
        self.n_records += 1

    def close(self) -> None:
        """Close the file."""
        self._file.close()


def read_chunks(location: str, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of a plain or gzipped archive in order. A record with no payload yields one empty chunk."""
    filesystem, path = resolve_arrow_path(location)
    with filesystem.open_input_stream(path, compression=None) as raw_stream:
        compression = "gzip" if raw_stream.read(2) == _GZIP_MAGIC else None
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=compression), 2**16
    ) as stream:
        while line := stream.readline(MAX_HEADER_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record_chunks(stream, chunk_bytes)
            elif line.strip():
                raise CorruptArchiveError(f"A record should start at {line[:40]!r}.")


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    headers = _parse_headers(_read_header_block(stream, MAX_HEADER_BYTES))
    record_id = headers.get("warc-record-id")
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise CorruptArchiveError(f"Record {record_id} has no valid length.")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_header = (
        _read_header_block(stream, min(int(length), MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    n_bytes = int(length) - len(http_header)
    hasher = hashlib.sha1()

    for chunk_no, start in enumerate(range(0, max(n_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, n_bytes)
        if len(data := stream.read(end - start)) < end - start:
            raise CorruptArchiveError(f"Record {record_id} is cut short.")
        hasher.update(data)
        running_digest = base32(hasher.digest())
        if end < n_bytes:
            yield Chunk(
                record_id, chunk_no, data, end, running_digest, False, None, None
            )
        else:
            _verify_payload_digest(headers, running_digest, hasher.hexdigest())
            yield Chunk(
                record_id,
                chunk_no,
                data,
                end,
                running_digest,
                True,
                headers,
                http_header,
            )


def _verify_payload_digest(headers: Mapping[str, str], *encoded_digests: str) -> None:
    """Verify the declared SHA-1 of a complete response or resource. Other records do not hold the full payload."""
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    has_full_payload = (
        headers.get("warc-type") in ("response", "resource") and not is_partial
    )
    if (
        has_full_payload
        and algorithm == "sha1"
        and declared_digest not in map(str.lower, encoded_digests)
    ):
        raise CorruptArchiveError(
            f"The payload of record {headers.get('warc-record-id')} does not match its digest."
        )


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line."""
    block = bytearray()
    while line := stream.readline(max_bytes - len(block)):
        block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(block)


def _parse_headers(block: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", block.decode(errors="replace")).split("\n")
    fields = (line.partition(":") for line in lines)
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }
