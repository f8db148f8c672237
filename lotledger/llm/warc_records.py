"""Serialize WARC records (ISO 28500) and recover valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
MAX_HEADER_BYTES = 2**24
# A record must fit in a single column value.
MAX_RECORD_BYTES = 2**30
# A gzipped archive may have been gzipped again in transit.
MAX_GZIP_DEPTH = 2

_START_MARKER_PATTERN = re.compile(
    re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE_PATTERN.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
# Matches a blank line, or a control character that indicates a truncated header.
_HEADER_END_PATTERN = re.compile(BLANK_LINE + rb"|[\x00-\x08\x0b\x0c\x0e-\x1f]")
_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~\w-]+):[ \t]*([^\r\n]*)", re.ASCII)
_HTTP_CONTENT_TYPE = "application/http"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FIRST_READ, _LONGEST_READ = 2**13, 2**20
# A failed decompress call loses its output, so corrupt members are read in small chunks.
_RECOVERY_CHUNK_BYTES = 64


class Record(NamedTuple):
    """A validated record. If gzipped, its offset and length are those of its gzip member.

    A corrupt member's bytes are reported as a gap, so a record recovered from it has length 0.
    """

    offset: int
    length: int
    # Header fields, keyed by lowercase name.
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the reason validation failed at its start."""

    offset: int
    length: int
    reason: str


class CorruptRecordError(Exception):
    """Validation failed. ``rescued`` holds the valid records recovered from the corrupt bytes."""

    def __init__(self, reason: str, recovered: Sequence[Record] = ()):
        super().__init__(reason)
        self.rescued = recovered


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its length and block digest. Fields set to None are omitted."""
    derived = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**fields, **derived}.items()
        if value is not None
    )
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def compress_record(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, _GZIP_WBITS)


def recover_records(
    file: pa.NativeFile, max_depth: int = MAX_GZIP_DEPTH
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped file and the gaps between them, in file order.

    After a validation failure, reading resumes at the next valid gzip member or record, without
    relying on the corrupt record's declared length. Only one record or member is in memory at a
    time. Records recovered from a corrupt member are yielded before the gap that covers it.
    """
    reader = _RandomAccessReader(file)
    offset = 0
    gap_start = None
    reason = ""
    recovered_ids = set()
    while offset < reader.size:
        try:
            is_member = (
                max_depth > 0 and reader.read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC
            )
            entries = (
                _read_member(reader, offset, max_depth)
                if is_member
                else [_read_record(reader, offset)]
            )
            # The scan finds a recovered record again if its member stored it uncompressed.
            if not is_member and entries[0].fields["warc-record-id"] in recovered_ids:
                raise CorruptRecordError("repeat of a rescued record")
        except CorruptRecordError as error:
            yield from error.rescued
            recovered_ids.update(
                record.fields["warc-record-id"] for record in error.rescued
            )
            if gap_start is None:
                gap_start, reason = offset, str(error)
            offset = reader.search(_START_MARKER_PATTERN, offset + 1, reader.size)
            continue
        if gap_start is not None:
            yield Gap(gap_start, offset - gap_start, reason)
        yield from entries
        offset = offset + entries[0].length
        gap_start = None
    if gap_start is not None:
        yield Gap(gap_start, reader.size - gap_start, reason)


class _RandomAccessReader:
    """Buffered random-access file reader."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.start, self.held = 0, b""

    def read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        if length <= 0:
            return b""
        if offset < self.start or offset + length > self.start + len(self.held):
            read_size = min(max(length, _LONGEST_READ), self.size - offset)
            self.start, self.held = offset, self.file.read_at(read_size, offset)
        return self.held[offset - self.start : offset - self.start + length]

    def pieces(
        self, offset: int, stop: int, overlap: int = 0
    ) -> Iterator[tuple[int, bytes]]:
        """Yield ``(offset, chunk)`` pairs of increasing size, so nearby matches are cheap to find."""
        chunk_size = _FIRST_READ
        while offset < stop:
            yield offset, self.read(offset, min(chunk_size + overlap, stop - offset))
            offset = offset + chunk_size
            chunk_size = min(2 * chunk_size, _LONGEST_READ)

    def search(self, pattern: re.Pattern, offset: int, stop: int) -> int:
        """Return the offset of the next match of a short pattern, or ``stop`` if there is none."""
        for start, chunk in self.pieces(offset, stop, _MAX_START_MARKER_BYTES):
            if match := pattern.search(chunk):
                return start + match.start()
        return stop


def _read_member(
    reader: _RandomAccessReader, offset: int, max_depth: int
) -> list[Record | Gap]:
    """Read a gzip member. Corruption next to a valid record is reported for the whole member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    for start, chunk in reader.pieces(offset, reader.size):
        try:
            content += decompressor.decompress(
                chunk, MAX_RECORD_BYTES + 1 - len(content)
            )
        except zlib.error as error:
            raise CorruptRecordError(
                "corrupt gzip member",
                _recover_corrupt_member(reader, offset, max_depth),
            ) from error
        if len(content) > MAX_RECORD_BYTES:
            raise CorruptRecordError("oversized gzip member")
        if decompressor.eof:
            length = start + len(chunk) - len(decompressor.unused_data) - offset
            entries = list(recover_records(pa.BufferReader(content), max_depth - 1))
            if not any(isinstance(entry, Record) for entry in entries):
                raise CorruptRecordError(
                    entries[0].reason if entries else "empty gzip member"
                )
            return [entry._replace(offset=offset, length=length) for entry in entries]
    raise CorruptRecordError(
        "truncated gzip member", _recover_corrupt_member(reader, offset, max_depth)
    )


def _recover_corrupt_member(
    reader: _RandomAccessReader, offset: int, max_depth: int
) -> list[Record]:
    """Recover the readable records from a corrupt gzip member, which may span a whole file.

    The member's checksum can no longer verify them, so each must have its own block digest and be
    followed by a version line.
    """
    decompressor, content = zlib.decompressobj(_GZIP_WBITS), bytearray()
    with suppress(zlib.error):
        for start in range(offset, reader.size, _RECOVERY_CHUNK_BYTES):
            content += decompressor.decompress(
                reader.read(start, _RECOVERY_CHUNK_BYTES)
            )
            if decompressor.eof or len(content) > MAX_RECORD_BYTES:
                break
    return [
        entry._replace(offset=offset, length=0)
        for entry in recover_records(pa.BufferReader(content), max_depth - 1)
        if isinstance(entry, Record)
        and "warc-block-digest" in entry.fields
        and VERSION_LINE_PATTERN.match(content, entry.offset + entry.length)
    ]


def _read_record(reader: _RandomAccessReader, offset: int) -> Record:
    if not VERSION_LINE_PATTERN.match(reader.read(offset, _MAX_START_MARKER_BYTES)):
        raise CorruptRecordError("no version line")
    limit = min(offset + MAX_HEADER_BYTES, reader.size)
    header_end = reader.search(_HEADER_END_PATTERN, offset, limit)
    if reader.read(header_end, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("malformed header")
    fields = _parse_fields(
        reader.read(
            offset + _MAX_START_MARKER_BYTES,
            header_end - offset - _MAX_START_MARKER_BYTES,
        )
    )
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("wrong content length")
    start = header_end + len(BLANK_LINE)
    size = int(fields["content-length"])
    end = start + size + len(BLANK_LINE)
    if end > reader.size:
        raise CorruptRecordError("truncated record")
    if size > MAX_RECORD_BYTES:
        raise CorruptRecordError("oversized record")
    if reader.read(start + size, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong content length")
    block = reader.read(start, size)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise CorruptRecordError("wrong block digest")
    record = Record(offset, end - offset, fields, block)
    is_complete = not {"warc-truncated", "warc-segment-number"} & fields.keys()
    if fields["warc-type"] != "revisit" and is_complete:
        if not _matches_digest(
            split_block(record)[1], fields.get("warc-payload-digest", "")
        ):
            raise CorruptRecordError("wrong payload digest")
    return record


def split_block(record: Record) -> tuple[bytes, bytes]:
    """Split a record's block into its HTTP headers, if any, and the raw payload."""
    default_type = _HTTP_CONTENT_TYPE if record.block.startswith(b"HTTP/") else ""
    if (
        not record.fields.get("content-type", default_type)
        .lower()
        .startswith(_HTTP_CONTENT_TYPE)
    ):
        return b"", record.block
    headers, _, payload = record.block.partition(BLANK_LINE)
    return headers, payload


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise CorruptRecordError("malformed header")
        name, value = match[1].lower(), match[2].rstrip(" \t")
        # A truncated header runs into the next record's header, producing duplicate fields.
        if name in fields and name in REQUIRED_FIELDS:
            raise CorruptRecordError("malformed header")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not all(name in fields for name in REQUIRED_FIELDS):
        raise CorruptRecordError("missing header field")
    return fields


def _matches_digest(data: bytes, expected_digest: str) -> bool:
    """Verify a base32 or base16 digest such as ``sha1:...``. Unknown algorithms are accepted."""
    algorithm, _, value = expected_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    encoded_digests = base64.b32encode(digest).rstrip(b"="), base64.b16encode(digest)
    return value.upper().rstrip("=").encode() in encoded_digests
