"""Encode and parse WARC records (ISO 28500), and recover valid records from corrupt files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, takewhile
from typing import BinaryIO, NamedTuple

from claimstrata.llm.gzip_members import GzipMember

# Maximum record size. Prevents a corrupt length or a decompression bomb from exhausting memory.
MAX_RECORD_BYTES = 512 * 2**20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_POSSIBLE_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_CHECKED_DIGESTS = {"md5", "sha1", "sha256", "sha512"}
_MAX_HEADER_BYTES = 16 * 2**20
_CHUNK_BYTES = 16 * 2**10


class Entry(NamedTuple):
    """A byte range of a file: a record with its header fields and block, or a gap with its first error in `damage`.

    In a compressed file, `offset` and `length` refer to the gzip member.
    """

    offset: int
    length: int
    fields: dict[str, str] | None = None
    block: bytes | None = None
    damage: str | None = None


class _ReadResult(NamedTuple):
    """The number of bytes consumed, the parsed entries, and any known error (`damage`) in the bytes that follow."""

    length: int
    entries: Iterable[Entry]
    damage: str | None = None


class _CorruptDataError(Exception):
    """Raised when the data at the current offset fails validation."""


def sha1_label(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    fields: Mapping[str, str | None], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record, omitting null fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, compresslevel=6, mtime=0) if compress else record


def split_http(
    fields: Mapping[str, str], block: bytes
) -> tuple[dict[str, str] | None, bytes]:
    """Split a block into HTTP headers and payload. A non-HTTP block is returned entirely as payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return None, block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return _parse_fields(http_header.partition(b"\r\n")[2]), payload


def salvage(
    stream: BinaryIO,
    max_bytes: int = MAX_RECORD_BYTES,
    depth: int = 2,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[Entry]:
    """Yield the valid records of a plain or gzipped file and the corrupt gaps between them, covering every byte.

    After a validation failure, scanning for a gzip member or version line resumes at the next byte. A corrupt
    record's declared length is never trusted, so records within that range are recovered too. A member may contain
    any number of records. If it is truncated or corrupt, whatever can be decompressed is scanned in the same way,
    and every record with a matching digest is recovered. However, if a corrupt member contains only one record,
    that record is treated as corrupt too.

    Args:
        depth: Maximum nesting depth of gzip members. A truncated member can appear to contain the ones after it.
        start, stop: Read only entries that start between these offsets. The last record may extend past `stop`.
    """
    size, offset, gap = stream.seek(0, io.SEEK_END), start, None
    stop = size if stop is None else min(stop, size)
    while offset < stop:
        is_member = depth > 0 and _is_gzip_member(stream, offset)
        stream.seek(offset)
        try:
            result = (
                _read_member(stream, max_bytes, depth)
                if is_member
                else _read_record(stream, size, max_bytes)
            )
        except _CorruptDataError as error:
            gap = gap or Entry(offset, 0, damage=str(error))
            offset = _next_start(stream, offset + 1, stop)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from (
            entry._replace(offset=offset, length=result.length)
            for entry in result.entries
        )
        offset += result.length
        gap = Entry(offset, 0, damage=result.damage) if result.damage else None
    if gap:
        yield gap._replace(length=stop - gap.offset)


def find_split_bounds(
    stream: BinaryIO, start: int, stop: int, max_bytes: int = MAX_RECORD_BYTES
) -> tuple[int, int] | None:
    """Return the offsets of the first record in a byte range and, scanning forward from it, the first past the range.

    The start and end of the file also count as boundaries. Return None if no record starts in the range.
    """

    def iter_record_offsets(
        scan_start: int, scan_stop: int | None = None
    ) -> Iterator[int]:
        return (
            entry.offset
            for entry in salvage(stream, max_bytes, start=scan_start, stop=scan_stop)
            if not entry.damage
        )

    size = stream.seek(0, io.SEEK_END)
    split_start = next(iter_record_offsets(start, stop), None) if start else 0
    if split_start is None:
        return None
    return split_start, next(
        (offset for offset in iter_record_offsets(split_start) if offset >= stop), size
    )


def _is_gzip_member(stream: BinaryIO, offset: int) -> bool:
    stream.seek(offset)
    return stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC


def _read_member(stream: BinaryIO, max_bytes: int, depth: int) -> _ReadResult:
    member = GzipMember(stream, max_bytes)
    content = member.content()
    if member.damage:
        # Leave members that follow this member's last record to the outer scan, which knows their file offsets.
        records = (
            entry
            for entry in _verified_entries(content, max_bytes, depth)
            if not entry.damage
        )
        end_offsets = (
            record.offset + record.length
            for record in records
            if not _is_gzip_member(content, record.offset)
        )
        if not (valid_end := max(end_offsets, default=0)):
            raise _CorruptDataError(member.damage)
        entries = takewhile(
            lambda entry: entry.offset < valid_end,
            _verified_entries(content, max_bytes, depth),
        )
        return _ReadResult(member.length_of(valid_end), entries, member.damage)
    entries = salvage(content, max_bytes, depth=0)
    first_entry = next(entries, Entry(0, 0, damage="gzip member is empty"))
    if first_entry.damage and first_entry.length == member.size:
        raise _CorruptDataError(first_entry.damage)
    return _ReadResult(member.length, chain([first_entry], entries))


def _verified_entries(content: BinaryIO, max_bytes: int, depth: int) -> Iterator[Entry]:
    """Yield the entries of a corrupt member, treating records not verified by a digest or checksum as gaps.

    Digests do not cover headers. If no second record starts in the member, the corruption is attributed to its only
    record and nothing is yielded.
    """
    size = content.seek(0, io.SEEK_END)
    if _next_start(content, 1, size) >= size:
        return
    for entry in salvage(content, max_bytes, depth - 1):
        algorithm = (
            (entry.fields or {}).get("warc-block-digest", "").lower().partition(":")[0]
        )
        if (
            entry.damage
            or algorithm in _CHECKED_DIGESTS
            or _is_gzip_member(content, entry.offset)
        ):
            yield entry
        else:
            yield Entry(
                entry.offset,
                entry.length,
                damage="record of a damaged gzip member has no digest",
            )


def _read_record(stream: BinaryIO, stream_size: int, max_bytes: int) -> _ReadResult:
    offset = stream.tell()
    fields = _read_header(stream)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("length is not a number")
    length = int(fields["content-length"])
    if stream.tell() + length > stream_size:
        raise _CorruptDataError("block is cut off")
    if length > max_bytes:
        raise _CorruptDataError("record is too large")
    block = stream.read(length)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptDataError("block does not end at its length")
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptDataError("block digest differs")
    record = Entry(offset, stream.tell() - offset, fields, block)
    return _ReadResult(record.length, [record])


def _read_header(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(stream.read(_VERSION_BYTES)):
        raise _CorruptDataError("no version line")
    header = bytearray()
    while (line := stream.readline(_MAX_HEADER_BYTES - len(header))) != b"\r\n":
        if not line.endswith(b"\r\n") or _VERSION_LINE.fullmatch(
            line[-_VERSION_BYTES:]
        ):
            raise _CorruptDataError("header is cut off")
        header += line
    fields = _parse_fields(header)
    if not _MANDATORY_FIELDS <= fields.keys():
        raise _CorruptDataError("header lacks a mandatory field")
    return fields


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. Folded lines are joined; duplicate names keep the last value."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")
    return {
        name.lower(): value.strip(" \t")
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def _matches_digest(block: bytes, label: str) -> bool:
    """Check the block against a base32 or hex digest. A missing label or unknown algorithm passes unverified."""
    algorithm, _, expected = label.lower().partition(":")
    if algorithm not in _CHECKED_DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _next_start(stream: BinaryIO, offset: int, stop: int) -> int:
    """Return the offset of the next possible gzip member or version line, or `stop` if the scan finds none."""
    for start in range(offset, stop, _CHUNK_BYTES):
        stream.seek(start)
        if match := _POSSIBLE_START.search(stream.read(_CHUNK_BYTES + _VERSION_BYTES)):
            return start + match.start()
    return stop
