"""Encode and parse WARC 1.1 files in which each record is a separate gzip member."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 2**16
_MAX_HEADER_BYTES = 2**24


class WarcError(ValueError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


class WarcRecord(NamedTuple):
    """A parsed record with lowercase header names, or the error that prevented reading it."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None = None


def format_sha1_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value (``sha1:<base32>``)."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding block length and digest and omitting null headers."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records in order, keeping only one in memory at a time.

    Reading continues after an invalid record, but stops if the gzip stream itself is corrupt.
    """
    offset, pending = 0, stream.read(_READ_BYTES)
    while pending:
        member = _GzipMember(stream, pending)
        try:
            yield _read_member(io.BufferedReader(member), offset)
        except (zlib.error, EOFError) as error:
            yield WarcRecord(offset, {}, None, f"broken gzip member: {error}")
            return
        offset += member.compressed_bytes
        pending = member.surplus or stream.read(_READ_BYTES)


class _GzipMember(io.RawIOBase):
    """A readable stream that lazily decompresses the next gzip member."""

    def __init__(self, stream: BinaryIO, pending: bytes) -> None:
        self._stream = stream
        self._pending = pending
        self._taken = len(pending)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def surplus(self) -> bytes:
        """Bytes read from the underlying stream past the end of this member."""
        return self._inflater.unused_data

    @property
    def compressed_bytes(self) -> int:
        """The member's compressed size. Valid only after it has been fully read."""
        return self._taken - len(self.surplus)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            if not self._pending:
                self._pending = self._stream.read(_READ_BYTES)
                self._taken += len(self._pending)
                if not self._pending:
                    raise EOFError("the file ends inside it")
            decompressed = self._inflater.decompress(self._pending, len(buffer))
            self._pending = self._inflater.unconsumed_tail
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
        return 0


def _read_member(member: BinaryIO, offset: int) -> WarcRecord:
    headers = {}
    try:
        headers = _read_headers(member)
        return WarcRecord(
            offset,
            headers,
            _extract_verified_payload(headers, _read_block(member, headers)),
        )
    except WarcError as error:
        while member.read(_READ_BYTES):
            pass
        return WarcRecord(offset, headers, None, str(error))


def _read_headers(member: BinaryIO) -> dict[str, str]:
    if not member.readline(_READ_BYTES).startswith(b"WARC/"):
        raise WarcError("no WARC version line")
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (raw_line := member.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(raw_line)
        line = raw_line.decode(errors="replace")
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            headers[name] = value.strip()
        else:
            raise WarcError("malformed header")
    return headers


def _read_block(member: BinaryIO, headers: Mapping[str, str]) -> bytes:
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal():
        raise WarcError("no Content-Length")
    # Read in chunks so that an incorrect Content-Length cannot trigger an oversized allocation.
    block = io.BytesIO()
    remaining_bytes = int(content_length)
    while chunk := member.read(min(remaining_bytes, _READ_BYTES)):
        remaining_bytes -= block.write(chunk)
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise WarcError("the member does not end where Content-Length says")
    return block.getvalue()


def _extract_verified_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") != "revisit":
        _verify_digest(headers, "warc-payload-digest", payload)
    return payload


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    if header_name not in headers:
        return
    algorithm, _, expected = headers[header_name].lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"{header_name} uses an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    base32 = base64.b32encode(digest).decode().lower()
    if expected not in (base32, base32.rstrip("="), digest.hex()):
        raise WarcError(f"{header_name} does not match")
