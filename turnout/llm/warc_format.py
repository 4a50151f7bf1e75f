"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24


@dataclass
class Record:
    """A parsed WARC record. ``fault`` describes the error, or is None if the record is valid."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    fault: str | None = None


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC format: ``sha1:`` followed by uppercase base32."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member.

    Adds the content length and block digest, and omits headers whose value is None.
    """
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, BLANK_LINE, block, BLANK_LINE]), wbits=_GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive in order, holding only one in memory at a time.

    A record with invalid framing or a digest mismatch is yielded with ``fault`` set, and reading
    continues. A contiguous range of corrupt gzip data is reported as a single fault, and reading
    resumes at the next valid member.
    """
    reader = _GzipMemberReader(stream)
    is_resyncing = False
    while reader.has_more():
        start = reader.offset
        try:
            record, is_resyncing = _parse_record(start, reader.inflate_next()), False
        except (EOFError, zlib.error) as error:
            reader.seek_header(start + 1)
            if not is_resyncing:
                is_truncated = isinstance(error, EOFError) and not reader.has_more()
                yield Record(
                    start,
                    fault=(
                        "truncated archive" if is_truncated else "damaged gzip member"
                    ),
                )
            is_resyncing = True
        else:
            yield record


class _GzipMemberReader:
    """Reader for concatenated gzip members. ``offset`` points to the first unconsumed byte."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream = stream
        self._pending = b""

    def has_more(self) -> bool:
        self._pending = self._pending or self._stream.read(_READ_CHUNK_BYTES)
        return bool(self._pending)

    def inflate_next(self) -> Iterator[bytes]:
        """Decompress the next member, yielding chunks of bounded size."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self.has_more():
                raise EOFError
            chunk = decompressor.decompress(self._pending, _READ_CHUNK_BYTES)
            remaining = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self.offset += len(self._pending) - len(remaining)
            self._pending = remaining
            yield chunk

    def seek_header(self, offset: int) -> None:
        """Seek to the first gzip magic bytes at or after ``offset``, or to EOF if none remain."""
        self._stream.seek(offset)
        window = b""
        while _GZIP_MAGIC not in window and (
            chunk := self._stream.read(_READ_CHUNK_BYTES)
        ):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
            offset += len(chunk)
        _, magic, remaining = window.partition(_GZIP_MAGIC)
        self._pending = magic + remaining
        self.offset = offset - len(self._pending)


def _read_headers_and_block(
    chunks: Iterator[bytes],
) -> tuple[dict[str, str] | None, bytes | None]:
    """Return a member's WARC headers and content block, each None if malformed.

    Data beyond the declared length is decompressed but discarded. A whole archive compressed as one
    member, or a record far larger than it declares, therefore uses no more memory than its first
    block.
    """
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if BLANK_LINE in buffer or len(buffer) > _MAX_HEADER_BYTES:
            break
    header_bytes, _, body_prefix = buffer.partition(BLANK_LINE)
    headers = _fields(header_bytes) if header_bytes.startswith(b"WARC/") else None
    length = parse_int64((headers or {}).get("content-length"))

    parts = [body_prefix]
    remaining_bytes = (length or 0) + len(BLANK_LINE) - len(body_prefix)
    for chunk in chunks:
        if remaining_bytes >= 0:
            parts.append(chunk)
        remaining_bytes -= len(chunk)
    body = b"".join(parts)
    has_valid_framing = (
        length is not None and length >= 0 and body[length:] == BLANK_LINE
    )
    return headers, body[:length] if has_valid_framing else None


def _parse_record(offset: int, chunks: Iterator[bytes]) -> Record:
    headers, block = _read_headers_and_block(chunks)
    if headers is None:
        return Record(offset, fault="not a WARC record")
    if block is None:
        return Record(offset, headers, fault="wrong content length")

    record = Record(offset, headers, payload=block)
    if record.headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, record.payload = block.partition(BLANK_LINE)
        record.http_headers = _fields(http_header_bytes)
    # A revisit record's payload digest refers to a payload stored in another record.
    has_payload = record.headers.get("warc-type") != "revisit"
    if not _digest_matches(record.headers.get("warc-block-digest"), block):
        record.fault = "wrong block digest"
    elif has_payload and not _digest_matches(
        record.headers.get("warc-payload-digest"), record.payload
    ):
        record.fault = "wrong payload digest"
    return record


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning None if it is missing or invalid."""
    if (
        value
        and re.fullmatch("-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    return None


def _fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, lowercasing names and joining folded lines."""
    lines = re.sub("\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    """Check the content against a base32 or hex digest. Returns True if no digest is given."""
    if expected_digest is None:
        return True
    label, _, value = expected_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return value.upper().rstrip("=") in encoded_digests
