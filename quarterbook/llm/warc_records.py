"""Byte-level serialization, validation and corruption recovery for WARC records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

# Larger records do not fit in a single Spark value and are logged as gaps. This also guards against decompression bombs.
MAX_RECORD_BYTES = 2**31 - 2**20

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_LONGEST_START = 11
_MAX_HEADER_BYTES = 2**20
_INFLATE_BYTES = 2**14
_WINDOW_BYTES = 2**23


class WarcRecord(NamedTuple):
    """A record's headers, keyed by lower-case name, and its content block."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Segment(NamedTuple):
    """The byte range ``[start, end)``: either valid ``records``, or a gap of corrupt bytes and its first ``problem``.

    A partially valid gzip member produces several segments. Each has the member's ``start`` and ``end``, plus
    its own offsets in the decompressed data.
    """

    start: int
    end: int | None
    records: list[WarcRecord]
    problem: str | None = None
    inflated_start: int | None = None
    inflated_end: int | None = None


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset fail validation. The message identifies the failed check."""


class WindowedFileReader:
    """A file wrapper that supports ``bytes``-style slicing while buffering only one window in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._window = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < stop and not self._start <= start < stop <= self._start + len(
            self._window
        ):
            read_size = min(max(stop - start, _WINDOW_BYTES), self._size - start)
            self._start, self._window = start, self._file.read_at(read_size, start)
        return self._window[start - self._start : stop - self._start]


_RecordReader = Callable[[WindowedFileReader | bytes, int], list[Segment]]


def serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest and omitting headers whose value is ``None``."""
    integrity_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (headers | integrity_headers).items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def recover_records(
    data: WindowedFileReader | bytes, start: int, stop: int
) -> Iterator[Segment]:
    """Yield the valid records that begin in a byte range, and any gaps that follow them or start the file.

    A range that begins mid-file skips to its first valid record without reporting a gap, because the
    previous range reads up to that record.
    """
    offset = (
        _find_next_valid_offset(data, start, stop, _read_record_or_member)
        if start
        else 0
    )
    if offset < stop:
        yield from _scan_segments(data, offset, stop, _read_record_or_member)


def _scan_segments(
    data: WindowedFileReader | bytes, offset: int, stop: int, reader: _RecordReader
) -> Iterator[Segment]:
    """Yield parsed segments and gaps from ``offset`` until ``reader`` first succeeds at or after ``stop``."""
    while offset < len(data):
        try:
            segments = reader(data, offset)
            if offset >= stop:
                return
        except CorruptRecordError as error:
            segments = [
                Segment(
                    offset,
                    _find_next_valid_offset(data, offset + 1, len(data), reader),
                    [],
                    str(error),
                )
            ]
        offset = segments[0].end or _find_corrupt_member_end(data, offset)
        yield from (segment._replace(end=offset) for segment in segments)


def _find_next_valid_offset(
    data: WindowedFileReader | bytes, start: int, stop: int, reader: _RecordReader
) -> int:
    """Return the offset of the first gzip member or version line in the range that ``reader`` accepts, or ``stop``."""
    for window_start in range(start, stop, _INFLATE_BYTES):
        for match in _RECORD_START_PATTERN.finditer(
            data[window_start : window_start + _INFLATE_BYTES + _LONGEST_START]
        ):
            if (offset := window_start + match.start()) >= min(
                stop, window_start + _INFLATE_BYTES
            ):
                break
            with suppress(CorruptRecordError):
                return reader(data, offset)[0].start
    return stop


def _find_corrupt_member_end(data: WindowedFileReader | bytes, start: int) -> int:
    """Return the next valid offset after a corrupt gzip member.

    The member's own records are skipped, since they appear verbatim wherever its data is stored uncompressed.
    """
    content, _, _ = _decompress_member(data, start)
    inner_segments = _scan_segments(content, 0, len(content), _read_uncompressed_record)
    member_headers = {
        tuple(record.headers.items())
        for segment in inner_segments
        for record in segment.records
    }

    def read_outside_member(
        data: WindowedFileReader | bytes, offset: int
    ) -> list[Segment]:
        segments = _read_record_or_member(data, offset)
        if (
            not _is_gzip_member(data, offset)
            and tuple(segments[0].records[0].headers.items()) in member_headers
        ):
            raise CorruptRecordError("bad_gzip_member")
        return segments

    return _find_next_valid_offset(data, start + 1, len(data), read_outside_member)


def _is_gzip_member(data: WindowedFileReader | bytes, offset: int) -> bool:
    return data[offset : offset + len(_GZIP_MAGIC)] == _GZIP_MAGIC


def _read_uncompressed_record(
    data: WindowedFileReader | bytes, start: int
) -> list[Segment]:
    record, end = _parse_record(data, start)
    return [Segment(start, end, [record])]


def _read_digest_verified_record(
    data: WindowedFileReader | bytes, start: int
) -> list[Segment]:
    """Read a record from a member that zlib rejected. Any byte may be corrupt, so a block digest is required."""
    segments = _read_uncompressed_record(data, start)
    if (
        segments[0]
        .records[0]
        .headers.get("warc-block-digest", "")
        .lower()
        .partition(":")[0]
        not in _DIGEST_ALGORITHMS
    ):
        raise CorruptRecordError("bad_gzip_member")
    return segments


def _read_record_or_member(
    data: WindowedFileReader | bytes, start: int
) -> list[Segment]:
    """Read the uncompressed record at ``start``, or the records and gaps of the gzip member at that offset.

    ``end`` is ``None`` for a member that is truncated or that zlib rejects.
    """
    if not _is_gzip_member(data, start):
        return _read_uncompressed_record(data, start)
    content, end, problem = _decompress_member(data, start)
    is_corrupt = problem == "bad_gzip_member"
    inner_segments = list(
        _scan_segments(
            content,
            0,
            len(content),
            _read_digest_verified_record if is_corrupt else _read_uncompressed_record,
        )
    )
    records = [record for segment in inner_segments for record in segment.records]
    first_problem = problem or next(
        (segment.problem for segment in inner_segments if segment.problem), None
    )
    if not first_problem:
        return [Segment(start, end, records)]
    # In a single-record member, a CRC failure invalidates the record itself.
    if not records or is_corrupt and len(inner_segments) == 1:
        raise CorruptRecordError(first_problem)
    if problem and not inner_segments[-1].problem:
        inner_segments.append(Segment(len(content), len(content), [], problem))
    return [
        Segment(
            start, end, segment.records, segment.problem, segment.start, segment.end
        )
        for segment in inner_segments
    ]


def _decompress_member(
    data: WindowedFileReader | bytes, offset: int
) -> tuple[bytes, int | None, str | None]:
    """Decompress as much of a gzip member as possible, returning the content and either its end offset or a problem.

    zlib validates the member's CRC and length.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := data[offset : offset + _INFLATE_BYTES]):
            return bytes(content), None, "truncated"
        snapshot = decompressor.copy()
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            # A failed call discards its output, so replay the chunk byte by byte to recover the data before the error.
            with suppress(zlib.error):
                for byte in chunk:
                    content += snapshot.decompress(bytes([byte]))
            return bytes(content), None, "bad_gzip_member"
        if len(content) > MAX_RECORD_BYTES:
            raise CorruptRecordError("oversized")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data), None


def _parse_record(
    data: WindowedFileReader | bytes, offset: int
) -> tuple[WarcRecord, int]:
    """Return the record at ``offset`` and its end offset. The block is read only after its length is validated."""
    if not _VERSION_LINE.match(data[offset : offset + _LONGEST_START]):
        raise CorruptRecordError("no_version_line")
    raw_headers, separator, _ = data[offset : offset + _INFLATE_BYTES].partition(
        _BLANK_LINE
    )
    if not separator:
        raw_headers, separator, _ = data[offset : offset + _MAX_HEADER_BYTES].partition(
            _BLANK_LINE
        )
    if not separator:
        raise CorruptRecordError(
            "truncated" if offset + len(raw_headers) == len(data) else "bad_headers"
        )
    headers = _parse_headers(raw_headers)
    start = offset + len(raw_headers) + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    if end + len(_BLANK_LINE) > len(data):
        raise CorruptRecordError("truncated")
    if data[end : end + len(_BLANK_LINE)] != _BLANK_LINE:
        raise CorruptRecordError("bad_length")
    if end - start > MAX_RECORD_BYTES:
        raise CorruptRecordError("oversized")
    block = data[start:end]
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise CorruptRecordError("bad_digest")
    return WarcRecord(headers, block), end + len(_BLANK_LINE)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    headers = {name.lower(): value.strip() for name, _, value in fields}
    # A required header appears twice when a record is truncated mid-header and runs into the next record.
    required_names = sorted(
        name.lower() for name, _, _ in fields if name.lower() in _REQUIRED_HEADERS
    )
    if required_names != sorted(_REQUIRED_HEADERS) or not all(
        colon for _, colon, _ in fields
    ):
        raise CorruptRecordError("bad_headers")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("bad_length")
    return headers


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Check the block against a digest like ``sha1:<value>``, encoded in base 16, 32 or 64.

    A missing digest or an unknown algorithm counts as a match.
    """
    algorithm, _, expected_digest = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    encoded_digests = (
        encode(digest).decode().lower()
        for encode in (base64.b16encode, base64.b32encode, base64.b64encode)
    )
    return any(
        encoded.rstrip("=") == expected_digest.rstrip("=")
        for encoded in encoded_digests
    )
