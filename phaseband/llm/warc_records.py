"""Encode and parse WARC 1.1 records (ISO 28500), stored as one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 1 << 14
MAX_RECORD_BYTES = 1 << 30

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A verified record with lower-case field names, or the ``error`` found at this offset."""

    offset: int
    fields: dict[str, str] | None = None
    http_fields: dict[str, str] | None = None
    payload: bytes | None = None
    payload_digest: str | None = None
    error: str | None = None


def compute_labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in the usual WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Build a WARC or HTTP header terminated by a blank line, omitting fields that are None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record into a gzip member, adding the block's length and digest to its header."""
    block_fields = {
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        header("WARC/1.1", fields | block_fields) + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records in order, holding only one in memory at a time.

    Corrupt data yields a record with an ``error``, and reading resumes at the next valid gzip
    member.
    """
    offset, buffer, is_resyncing = 0, b"", False
    while buffer := buffer or stream.read(CHUNK_BYTES):
        try:
            content, buffer = _inflate_member(stream, buffer)
        except zlib.error as exc:
            if not is_resyncing:
                yield WarcRecord(offset, error=str(exc))
            offset, buffer, is_resyncing = _seek_member(stream, offset + 1), b"", True
            continue
        try:
            yield _parse_record(offset, content)
        except ValueError as exc:
            yield WarcRecord(offset, error=str(exc))
        offset = stream.tell() - len(buffer)
        is_resyncing = False


def _inflate_member(stream: BinaryIO, chunk: bytes) -> tuple[bytes, bytes]:
    """Decompress the gzip member starting at ``chunk``; return its content and any unused bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while chunk:
        content += decompressor.decompress(chunk)
        if len(content) > MAX_RECORD_BYTES:
            raise zlib.error("the record is too large for a row")
        if decompressor.eof:
            return bytes(content), decompressor.unused_data
        chunk = stream.read(CHUNK_BYTES)
    raise zlib.error("the archive ends inside a record")


def _seek_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the next candidate gzip member, or to EOF, and return the new offset."""
    while True:
        stream.seek(offset)
        chunk = stream.read(CHUNK_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < CHUNK_BYTES:
            return stream.seek(
                offset + (magic_index if magic_index >= 0 else len(chunk))
            )
        offset += CHUNK_BYTES - len(_GZIP_MAGIC) + 1


def _parse_record(offset: int, content: bytes) -> WarcRecord:
    if not content.startswith(b"WARC/1."):
        raise ValueError("the member does not begin with a WARC header")
    fields, body = _split_header(content)
    length = fields.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        raise ValueError("the block does not end where Content-Length says")
    block = body[: int(length)]
    _verify_digest(fields.get("warc-block-digest"), block, "block")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = _split_header(block) if is_http else ({}, block)
    if fields.get("warc-type") == "revisit":
        payload = None
    full_payload = None if "warc-truncated" in fields else payload
    digest = _verify_digest(fields.get("warc-payload-digest"), full_payload, "payload")
    return WarcRecord(offset, fields, http_fields, payload, digest)


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    raw_header, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}, body


def _verify_digest(
    labelled_digest: str | None, content: bytes | None, content_name: str
) -> str | None:
    """Verify a base32 or hex digest against ``content``, if available, and return it as hex."""
    if labelled_digest is None:
        return None
    algorithm, _, expected = labelled_digest.partition(":")
    actual = hashlib.new(algorithm.replace("-", ""), content or b"").hexdigest()
    expected = expected.rstrip("=").lower()
    if len(expected) != len(actual):
        expected = base64.b32decode(
            expected + "=" * (-len(expected) % 8), casefold=True
        ).hex()
    if content is not None and expected != actual:
        raise ValueError(f"the {content_name} does not match its digest")
    return expected
