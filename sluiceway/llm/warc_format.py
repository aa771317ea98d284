"""WARC (ISO 28500) record serialization, and a reader that recovers records from corrupt files."""

from __future__ import annotations

import base64
import copy
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Generator, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20
# Larger gzip members are not buffered. They are decompressed twice: once to verify, once to read.
HELD_MEMBER_BYTES = 8 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RESYNC_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE_PATTERN.pattern)
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 1 << 14
_PIECE_BYTES = 1 << 20
_NO_VERSION_LINE_ERROR = "no version line"


class WarcRecord(NamedTuple):
    """A valid record, with its byte range in the file and header fields keyed by lowercase name.

    If the payload is too large to buffer, it is ``None`` and its size and SHA-256 are set instead.
    """

    start: int
    end: int
    fields: dict[str, str]
    streamed_bytes: int | None
    streamed_digest: str | None
    payload: bytes | None


class CorruptRange(NamedTuple):
    """A quarantined byte range and the first validation error found in it."""

    start: int
    end: int
    damage: str


class _CorruptDataError(Exception):
    """Raised when the data at the current offset fails validation."""


class _RandomAccessFile:
    """A wrapper that reads a seekable file by byte offset."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.size = file.seek(0, io.SEEK_END)

    def read(self, offset: int, num_bytes: int) -> bytes:
        self.file.seek(min(offset, self.size))
        return self.file.read(num_bytes)

    def advance(self, offset: int) -> None:
        """Do nothing, since this reader has no buffer to release."""

    def fork(self) -> _RandomAccessFile:
        return self


class _GzipMemberReader:
    """A reader that lazily decompresses one gzip member, stopping early on corrupt data.

    ``end`` is the file offset up to which compressed input has been consumed.
    """

    def __init__(self, file: _RandomAccessFile, start: int):
        self.file = file
        self.end = start
        self.damage = None
        self.inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self.held = bytearray()
        self.passed = 0
        self.step = HELD_MEMBER_BYTES

    def read(self, offset: int, num_bytes: int) -> bytes:
        buffer_offset = offset - self.passed
        while (
            missing_bytes := buffer_offset + num_bytes - len(self.held)
        ) > 0 and self._goes_on():
            self._inflate(missing_bytes)
        return bytes(memoryview(self.held)[buffer_offset : buffer_offset + num_bytes])

    def advance(self, offset: int) -> None:
        """Discard the content before ``offset``. It cannot be read afterwards."""
        while self.passed + len(self.held) < offset and self._goes_on():
            self.passed, self.held = self.passed + len(self.held), bytearray()
            self._inflate(offset - self.passed)
        del self.held[: offset - self.passed]
        self.passed = offset

    def fork(self) -> _GzipMemberReader:
        """Return a copy of this reader that can advance independently from the same offset."""
        clone = copy.copy(self)
        clone.inflater, clone.held = self.inflater.copy(), self.held.copy()
        return clone

    def _goes_on(self) -> bool:
        return not (self.inflater.eof or self.damage)

    def _inflate(self, max_bytes: int) -> None:
        inflater = self.inflater
        compressed = self.file.read(self.end, _READ_BYTES)
        snapshot = inflater.copy()
        max_bytes = min(max_bytes, self.step)
        try:
            content = inflater.decompress(compressed, max_bytes)
        except zlib.error:
            # A failed call returns no output, so halve the step to read up to the corruption.
            self.inflater, self.step = snapshot, max_bytes // 2
            self.damage = None if self.step else "corrupt gzip member"
            return
        self.held += content
        self.end += len(compressed) - len(
            inflater.unused_data or inflater.unconsumed_tail
        )
        if not (compressed or content or inflater.eof):
            self.damage = "truncated gzip member"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting null fields and adding the block's length and digest."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    all_fields = {**fields, **integrity_fields}
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def salvage(
    file: BinaryIO, max_record_bytes: int, start: int = 0, stop: int = sys.maxsize
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the plain or gzipped records that begin in ``[start, stop)``, and any corrupt ranges.

    After a validation error, the reader resynchronizes at the next valid gzip member or record and
    reports the skipped bytes as one ``CorruptRange``. A gzip member may be of any size, and the
    entries inside it are given the member's byte range. A record larger than ``max_record_bytes``
    is validated in chunks, and its payload's size and digest are returned instead of the payload.

    A corrupt member is reported as corrupt in full. Any of its records that matches its own digest
    and is followed by another record is still recovered, with an empty range at the member's start.
    """
    return _iter_entries(_RandomAccessFile(file), max_record_bytes, start, stop)


def find_record_bounds(
    file: BinaryIO, max_record_bytes: int, start: int, stop: int
) -> tuple[int | None, int]:
    """Return the offset of the first record ``salvage`` finds, if any, and the scan's end offset.

    The scan ends at ``stop``, or at the end of the record or member that spans it.
    """
    entries = _iter_entries(_RandomAccessFile(file), max_record_bytes, start, stop)
    first_offset = None
    try:
        while True:
            if isinstance(entry := next(entries), WarcRecord) and first_offset is None:
                first_offset = entry.start
    except StopIteration as exc:
        return first_offset, exc.value


def _iter_entries(
    source: _RandomAccessFile | _GzipMemberReader,
    limit: int,
    offset: int = 0,
    stop: int = sys.maxsize,
) -> Generator[WarcRecord | CorruptRange, None, int]:
    corrupt_range = None
    while offset < stop and (prefix := source.read(offset, len(_GZIP_MAGIC))):
        source.advance(offset)
        is_gzip_member = prefix == _GZIP_MAGIC and isinstance(source, _RandomAccessFile)
        try:
            if is_gzip_member:
                reader, end = _open_verified_member(source, offset)
                entries = (
                    e._replace(start=offset, end=end)
                    for e in _iter_entries(reader, limit)
                )
            else:
                entries = [_parse_record(source, offset, limit)]
                end = entries[0].end
        except _CorruptDataError as exc:
            corrupt_range = corrupt_range or CorruptRange(offset, offset, str(exc))
            if is_gzip_member:
                offset = yield from _recover_records(source, offset, limit)
            offset = _find_resync_point(source, offset + 1, max(stop, offset + 1))
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=offset)
        yield from entries
        offset, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range._replace(end=offset)
    return offset


def _find_resync_point(
    source: _RandomAccessFile | _GzipMemberReader, offset: int, stop: int
) -> int:
    """Return the offset of the next gzip member or version line, capped at ``stop`` or EOF."""
    while offset < stop and (
        chunk := source.read(offset, _READ_BYTES + len("WARC/1.1\r\n"))
    ):
        if match := _RESYNC_PATTERN.search(chunk):
            return min(offset + match.start(), stop)
        offset += min(len(chunk), _READ_BYTES)
        source.advance(offset)
    return min(offset, stop)


def _open_verified_member(
    file: _RandomAccessFile, start: int
) -> tuple[_GzipMemberReader, int]:
    """Verify the checksum of the gzip member at ``start``, and return its reader and end offset."""
    verifier = reader = _GzipMemberReader(file, start)
    if verifier.read(HELD_MEMBER_BYTES, 1):
        verifier.advance(sys.maxsize)
        reader = _GzipMemberReader(file, start)
    if verifier.damage:
        raise _CorruptDataError(verifier.damage)
    return reader, verifier.end


def _recover_records(
    file: _RandomAccessFile, start: int, limit: int
) -> Generator[WarcRecord, None, int]:
    """Yield the valid records of a corrupt member, and return the last file offset they occupy.

    Resynchronization resumes from there, so records stored uncompressed are not read twice.
    """
    offset_tracker = _GzipMemberReader(file, start)
    for entry, next_entry in pairwise(
        _iter_entries(_GzipMemberReader(file, start), limit)
    ):
        is_last = (
            isinstance(next_entry, CorruptRange)
            and next_entry.damage == _NO_VERSION_LINE_ERROR
        )
        if (
            isinstance(entry, WarcRecord)
            and _get_declared_digest(entry.fields)
            and not is_last
        ):
            offset_tracker.advance(entry.end)
            yield entry._replace(start=start, end=start)
    return max(start, offset_tracker.end - 1)


def _parse_record(
    source: _RandomAccessFile | _GzipMemberReader, offset: int, limit: int
) -> WarcRecord:
    fields, block_start = _parse_header(source, offset)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("impossible content length")
    if (length := int(fields["content-length"])) > limit:
        size_and_digest = _verify_and_hash_block(
            source, fields, block_start, block_start + length
        )
        return WarcRecord(
            offset,
            block_start + length + len(BLANK_LINE),
            fields,
            *size_and_digest,
            None,
        )
    if source.read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptDataError("wrong content length")
    payload = block = source.read(block_start, length)
    if _is_http(fields):
        payload = block.partition(BLANK_LINE)[2]
    if digest := _get_declared_digest(fields):
        _verify_digest([block if "warc-block-digest" in fields else payload], *digest)
    return WarcRecord(
        offset, block_start + length + len(BLANK_LINE), fields, None, None, payload
    )


def _verify_and_hash_block(
    source: _RandomAccessFile | _GzipMemberReader,
    fields: Mapping[str, str],
    start: int,
    end: int,
) -> tuple[int, str]:
    """Validate a block in chunks, and return the size and SHA-256 of its payload.

    ``source`` advances only if the block is valid, so a corrupt block can still be scanned.
    """

    def iter_block_chunks() -> Iterator[bytes]:
        reader = source.fork()
        for offset in range(start, end, _PIECE_BYTES):
            reader.advance(offset)
            yield reader.read(offset, min(_PIECE_BYTES, end - offset))

    def iter_payload_chunks() -> Iterator[bytes]:
        return (
            _skip_http_headers(iter_block_chunks())
            if _is_http(fields)
            else iter_block_chunks()
        )

    lookahead = source.fork()
    lookahead.advance(end)
    if lookahead.read(end, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptDataError("wrong content length")
    if digest := _get_declared_digest(fields):
        _verify_digest(
            (
                iter_block_chunks()
                if "warc-block-digest" in fields
                else iter_payload_chunks()
            ),
            *digest,
        )
    size, hasher = 0, hashlib.sha256()
    for chunk in iter_payload_chunks():
        size += len(chunk)
        hasher.update(chunk)
    source.advance(end)
    return size, hasher.hexdigest()


def _skip_http_headers(chunks: Iterator[bytes]) -> Iterator[bytes]:
    header = b""
    for chunk in chunks:
        header, separator, body = (header[-len(BLANK_LINE) :] + chunk).partition(
            BLANK_LINE
        )
        if separator:
            yield body
            yield from chunks


def _is_http(fields: Mapping[str, str]) -> bool:
    return fields.get("content-type", "").startswith("application/http")


def _parse_header(
    source: _RandomAccessFile | _GzipMemberReader, offset: int
) -> tuple[dict[str, str], int]:
    """Return the header fields of the record at ``offset`` and the start offset of its block."""
    header = source.read(offset, _READ_BYTES)
    if not _VERSION_LINE_PATTERN.match(header):
        raise _CorruptDataError(_NO_VERSION_LINE_ERROR)
    if BLANK_LINE not in header:
        header = source.read(offset, MAX_HEADER_BYTES)
    header, separator, _ = header.partition(BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    matches = [
        _HEADER_FIELD_PATTERN.fullmatch(line) for line in unfolded.split("\r\n")[1:]
    ]
    if not separator or not all(matches):
        raise _CorruptDataError("malformed header")
    names = [match[1].lower() for match in matches]
    if any(names.count(name) != 1 for name in _REQUIRED_FIELDS):
        raise _CorruptDataError("missing or repeated field")
    fields = {name: match[2].strip() for name, match in zip(names, matches)}
    return fields, offset + len(header) + len(BLANK_LINE)


def _get_declared_digest(fields: Mapping[str, str]) -> tuple[str, str] | None:
    """Return the algorithm and value of the record's block or payload digest, if supported."""
    has_payload = fields["warc-type"] != "revisit" and "warc-truncated" not in fields
    payload_digest = fields.get("warc-payload-digest", "") if has_payload else ""
    algorithm, _, value = (
        fields.get("warc-block-digest", payload_digest).lower().partition(":")
    )
    return (algorithm, value) if algorithm in _DIGEST_ALGORITHMS else None


def _verify_digest(chunks: Iterable[bytes], algorithm: str, expected: str) -> None:
    """Raise unless the chunks hash to ``expected``, which may be hex or Base32 encoded."""
    hasher = hashlib.new(algorithm)
    for chunk in chunks:
        hasher.update(chunk)
    digest = hasher.digest()
    if expected != digest.hex():
        if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
            "="
        ):
            raise _CorruptDataError("wrong digest")
