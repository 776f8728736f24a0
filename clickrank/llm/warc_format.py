"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_COMPRESSION_LEVEL = 4
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 2**13
_MAX_HEADER_BYTES = 2**24


class Record(NamedTuple):
    """A parsed WARC record. If parsing fails, only ``offset``, ``length`` and ``status`` are set.

    ``status`` is ``ok``, ``bad_digest``, ``bad_framing``, ``bad_gzip`` or ``truncated``.
    """

    offset: int
    length: int
    status: str
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    url: str | None = None
    date: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


def format_digest(content: bytes) -> str:
    """Return the SHA-1 of ``content`` formatted as a WARC digest field value."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_gzip_member(fields: dict[str, str], block: bytes) -> bytes:
    """Build one gzipped record, adding the block digest and content length to its header."""
    fields = fields | {
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(archive: BinaryIO, size: int) -> Iterator[Record]:
    """Yield an archive's records in order, keeping one in memory at a time.

    A corrupt gzip member is reported, and reading resumes at the next member that starts a record.
    """
    offset = 0
    while offset < size:
        try:
            record = _parse_record(_GzipMemberReader(archive, offset))
        except _CorruptRecordError as error:
            record = Record(
                offset,
                _find_next_record(archive, offset + 1, size) - offset,
                str(error),
            )
        yield record
        offset += record.length


class _CorruptRecordError(Exception):
    """Raised when a record cannot be parsed. The message is the record's status."""


class _GzipMemberReader:
    """Reader that lazily decompresses a single gzip member."""

    def __init__(self, archive: BinaryIO, offset: int) -> None:
        archive.seek(offset)
        self.offset, self._archive = offset, archive
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def read(self, num_bytes: int) -> bytes:
        """Read ``num_bytes`` decompressed bytes, returning fewer only at the end of the member."""
        chunks = []
        while num_bytes > 0 and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                _READ_BYTES
            )
            try:
                chunks.append(self._inflater.decompress(compressed, num_bytes))
            except zlib.error as error:
                raise _CorruptRecordError("bad_gzip") from error
            if not (compressed or chunks[-1] or self._inflater.eof):
                raise _CorruptRecordError("truncated")
            num_bytes -= len(chunks[-1])
        return b"".join(chunks)

    def packed_length(self) -> int:
        """Return the member's compressed size. Only valid once it has been fully read."""
        return self._archive.tell() - len(self._inflater.unused_data) - self.offset


def _parse_record(reader: _GzipMemberReader) -> Record:
    fields, block = _read_header_and_block(reader)
    payload, http_fields = block, {}
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(_HEADER_TERMINATOR)
        http_fields = _fields(http_header)
    record_type = fields.get("warc-type")
    digest = fields.get("warc-payload-digest")
    is_valid = _is_digest_valid(fields.get("warc-block-digest"), block)
    if record_type == "revisit":
        # A revisit's payload digest and HTTP header describe the referenced record's payload.
        payload = None
        payload_bytes = _parse_int(http_fields.get("content-length", ""))
    else:
        is_valid = is_valid and _is_digest_valid(digest, payload)
        payload_bytes = len(payload)
    return Record(
        reader.offset,
        reader.packed_length(),
        "ok" if is_valid else "bad_digest",
        record_type,
        fields.get("warc-record-id"),
        fields.get("warc-refers-to"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        payload_bytes,
        digest,
        payload,
    )


def _read_header_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Read the header fields and content block, validating the declared Content-Length."""
    buffer = reader.read(1024)
    if not buffer.startswith(b"WARC/"):
        raise _CorruptRecordError("bad_framing")
    while _HEADER_TERMINATOR not in buffer:
        if len(buffer) >= _MAX_HEADER_BYTES or not (chunk := reader.read(len(buffer))):
            raise _CorruptRecordError("bad_framing")
        buffer += chunk
    header, _, body = buffer.partition(_HEADER_TERMINATOR)
    fields = _fields(header)
    if (length := _parse_int(fields.get("content-length", ""))) is None:
        raise _CorruptRecordError("bad_framing")
    # Request one extra byte to either trigger gzip checksum validation or detect a wrong length.
    body += reader.read(length + len(_HEADER_TERMINATOR) + 1 - len(body))
    if body[length:] != _HEADER_TERMINATOR:
        raise _CorruptRecordError("bad_framing")
    return fields, body[:length]


def _fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lowercase name."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parse_int(value: str) -> int | None:
    return int(value) if value.isdecimal() and len(value) <= 18 else None


def _is_digest_valid(expected: str | None, content: bytes) -> bool:
    """Return whether the expected digest (base32 or hex) is absent or matches ``content``."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual_base32.rstrip("="), actual.hex())


def _find_next_record(archive: BinaryIO, offset: int, size: int) -> int:
    while offset < size:
        archive.seek(offset)
        magic_pos = archive.read(_READ_BYTES + len(_GZIP_MAGIC)).find(_GZIP_MAGIC)
        if magic_pos >= 0 and _is_record_start(archive, offset + magic_pos):
            return offset + magic_pos
        offset += magic_pos + 1 if magic_pos >= 0 else _READ_BYTES
    return size


def _is_record_start(archive: BinaryIO, offset: int) -> bool:
    try:
        return _GzipMemberReader(archive, offset).read(5) == b"WARC/"
    except _CorruptRecordError:
        return False
