"""Decoders for formats Spark cannot read (ZIP archives and ``.xlsx`` workbooks), and chunking of large text files.

This module runs on the executors. It imports only constants from the rest of the package and is pickled by value
with each task, so the package does not need to be installed there.
"""

import csv
import hashlib
import io
import lzma
import math
import posixpath
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

from quarterbook.sources.grammar import (
    BLANK_LINES,
    FALLBACK_ENCODING,
    FIRST_RECORD,
    MAX_REPEATS_PLACEHOLDER,
    NEXT_FIELD,
    QUOTED_FIELD,
    RECORD,
    RECORD_END,
    SEPARATOR_PLACEHOLDER,
    SEPARATORS,
)

DELIMITED = ("csv", "txt")
WORKBOOK = "xlsx"

MEMBER_COLUMNS = {
    "member_no": pa.int32(),
    "member_path": pa.string(),
    "archive_problem": pa.string(),
}
CHUNK_COLUMNS = {
    "n_bytes": pa.int64(),
    "sha256": pa.string(),
    "chunk_no": pa.int32(),
    "member_bytes": pa.binary(),
}
PIECE_COLUMNS = {
    "text": pa.string(),
    "records_before": pa.int64(),
    "file_problem": pa.string(),
}

# Text longer than LONG_TEXT characters is split into chunks of PIECE_RECORDS records.
LONG_TEXT = 2**20
PIECE_RECORDS = 5000
CHUNK_BYTES = 8 * 2**20

# Returns a new stream at the start of a file, so it can be read several times without being held in memory.
Opener = Callable[[], IO]

# Exceptions the standard library raises for truncated, encrypted, mislabelled or otherwise corrupt content.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BATCH_BYTES = 16 * 2**20
_LAST_COLUMN = 16_384


def expand_batches(
    batches: Iterator[pa.RecordBatch],
    expand: Callable[..., Iterable[dict]],
    inputs: Sequence[str],
    added: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Flat-map ``expand`` over each row's ``inputs``, dropping ``file_bytes`` and yielding batches of about 16 MB."""

    def build_batch(passthrough: pa.RecordBatch, rows: list[dict]) -> pa.RecordBatch:
        columns = passthrough.columns + pa.RecordBatch.from_pylist(rows, added).columns
        return pa.RecordBatch.from_arrays(
            columns, passthrough.column_names + added.names
        )

    for batch in batches:
        passthrough = batch.drop_columns(["file_bytes"])
        source_indices, rows, buffered_bytes = [], [], 0
        for source_index in range(len(batch)):
            for row in expand(*(batch[name][source_index].as_py() for name in inputs)):
                row_bytes = sum(map(sys.getsizeof, row.values()))
                if rows and buffered_bytes + row_bytes > _BATCH_BYTES:
                    yield build_batch(passthrough.take(source_indices), rows)
                    source_indices, rows, buffered_bytes = [], [], 0
                source_indices.append(source_index)
                rows.append(row)
                buffered_bytes += row_bytes
        if rows:
            yield build_batch(passthrough.take(source_indices), rows)


def member_chunks(content: bytes | None) -> Iterator[dict]:
    """Yield each archive member in chunks of ``member_bytes``, along with its size and checksum."""

    def iter_byte_chunks(_: str, open_file: Opener) -> Iterator[dict]:
        with open_file() as stream:
            metadata = {
                "sha256": hashlib.file_digest(stream, "sha256").hexdigest(),
                "n_bytes": stream.tell(),
            }
        with open_file() as stream:
            for chunk_no in range(max(1, math.ceil(metadata["n_bytes"] / CHUNK_BYTES))):
                yield metadata | {
                    "chunk_no": chunk_no,
                    "member_bytes": stream.read(CHUNK_BYTES),
                }

    return _expand_members(content, iter_byte_chunks)


def member_pieces(content: bytes | None) -> Iterator[dict]:
    """Decode each archive member into text chunks, as :func:`file_pieces` does for a single file."""
    return _expand_members(content, _read_chunks)


def file_pieces(path: str, content: bytes) -> Iterable[dict]:
    """Decode a filing into chunks of delimited ``text``.

    A workbook's first sheet is converted to CSV. Unsupported file types produce a single row without text.
    """
    return _read_chunks(path, partial(io.BytesIO, content))


def text_pieces(content: bytes, separator: str | None = None) -> Iterable[dict]:
    """Decode a delimited file into ``text`` chunks, as UTF-8 (BOM stripped) if fully valid, otherwise ISO-8859-1."""
    return _split_into_chunks(
        _make_text_opener(partial(io.BytesIO, content)), separator
    )


def _expand_members(
    content: bytes | None, expand: Callable[[str, Opener], Iterable[dict]]
) -> Iterator[dict]:
    """Yield the rows ``expand`` produces for each archive member, or one row if the archive is empty or corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [member for member in archive.infolist() if not member.is_dir()]
        # Yielded rows cannot be retracted, so validate every member before emitting any.
        for member in members:
            _drain_stream(archive.open(member))
    except _DAMAGE:
        yield {"archive_problem": "damaged_archive"}
        return
    if not members:
        yield {}
    for member_no, member in enumerate(members, 1):
        for row in expand(member.filename, partial(archive.open, member)):
            yield {"member_no": member_no, "member_path": member.filename} | row


def _drain_stream(stream: IO) -> None:
    with stream:
        while stream.read(2**20):
            pass


def _read_chunks(path: str, open_file: Opener) -> Iterable[dict]:
    extension = path.lower().rpartition(".")[2] if "." in path else None
    if extension in DELIMITED:
        return _split_into_chunks(_make_text_opener(open_file), None)
    if extension != WORKBOOK:
        return [{}]
    try:
        return _split_into_chunks(
            partial(io.StringIO, _sheet_to_csv(open_file().read()), newline=""), ","
        )
    except _DAMAGE:
        return [{"file_problem": "broken_workbook"}]


def _make_text_opener(open_file: Opener) -> Opener:
    def open_with_encoding(encoding: str) -> IO:
        return io.TextIOWrapper(open_file(), encoding, newline="")

    try:
        _drain_stream(open_with_encoding("utf-8"))
    except UnicodeDecodeError:
        return partial(open_with_encoding, FALLBACK_ENCODING)
    return partial(open_with_encoding, "utf-8-sig")


def _split_into_chunks(open_text: Opener, separator: str | None) -> Iterator[dict]:
    """Split long text on record boundaries, repeating the header in each chunk.

    Malformed long text yields only a ``file_problem``, since file-level errors cannot be detected from one chunk.
    """
    with open_text() as stream:
        prefix = stream.read(LONG_TEXT + 1)
        if len(prefix) <= LONG_TEXT:
            yield {"text": prefix}
            return
        lengths, error = _measure_chunks(prefix, stream, separator)
    if error:
        yield {"file_problem": error}
        return
    with open_text() as stream:
        header = stream.read(lengths[0])
        for chunk_no, length in enumerate(lengths[1:] or [0]):
            yield {
                "text": header + stream.read(length),
                "records_before": chunk_no * PIECE_RECORDS,
            }


def _measure_chunks(
    text: str, stream: IO, separator: str | None
) -> tuple[list[int], str | None]:
    """Return the header and chunk lengths, and any error code. Buffers about one chunk of a well-formed file."""

    def match_buffered(pattern: re.Pattern) -> re.Match | None:
        """Match ``pattern`` at the start of the buffer, reading ahead until more input cannot change the result."""
        nonlocal text
        while not ((match := pattern.match(text)) and match.end() + 1 < len(text)):
            if not (next_block := stream.read(len(text) + LONG_TEXT + 1)):
                break
            text += next_block
        return match

    def compile_pattern(template: str, max_separators: int | str = "") -> re.Pattern:
        return re.compile(
            template.replace(SEPARATOR_PLACEHOLDER, separator).replace(
                MAX_REPEATS_PLACEHOLDER, str(max_separators)
            )
        )

    if not (first_record := match_buffered(re.compile(FIRST_RECORD))[1]):
        return [], "no_header"
    unquoted_text = re.sub(QUOTED_FIELD, "", first_record)
    separator = separator or next(
        (candidate for candidate in SEPARATORS if candidate in unquoted_text), None
    )
    if not separator:
        return [], "no_separator"
    record_pattern = compile_pattern(f"{BLANK_LINES}({RECORD}){RECORD_END}")
    if not (match := match_buffered(record_pattern)):
        return [], "unclosed_quote"
    max_separators = len(compile_pattern(NEXT_FIELD).findall(separator + match[1])) - 1
    full_chunk_pattern = compile_pattern(
        f"(?:{RECORD}{RECORD_END}){{{PIECE_RECORDS}}}+", max_separators
    )
    last_chunk_pattern = compile_pattern(f"(?:{RECORD}{RECORD_END})++", max_separators)
    lengths = []
    while match:
        lengths.append(match.end())
        text = text[match.end() :]
        match = match_buffered(full_chunk_pattern) or last_chunk_pattern.match(text)
    return lengths, (
        None
        if not text
        else "long_record" if record_pattern.match(text) else "unclosed_quote"
    )


def _sheet_to_csv(content: bytes) -> str:
    """Convert the first sheet's non-empty rows to CSV, padded or truncated to the width of the first such row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    width = 0
    for cells in filter(
        None, _iter_first_sheet_rows(zipfile.ZipFile(io.BytesIO(content)))
    ):
        width = width or max(cells)
        writer.writerow([cells.get(column, "") for column in range(1, width + 1)])
    return buffer.getvalue()


def _iter_first_sheet_rows(workbook: zipfile.ZipFile) -> Iterator[dict[int, str]]:
    """Yield each row of the first sheet in tab order, as a mapping of column number to non-empty value."""
    workbook_path = _read_relationships(workbook, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    part_paths = _read_relationships(workbook, workbook_path)
    first_sheet = ElementTree.fromstring(workbook.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    sheet_path = part_paths[
        {name.rpartition("}")[2]: value for name, value in first_sheet.attrib.items()}[
            "id"
        ]
    ]
    string_items = (
        _iter_elements(workbook, part_paths["sharedStrings"], "si")
        if "sharedStrings" in part_paths
        else ()
    )
    shared_strings = dict(enumerate(map(_join_text_runs, string_items)))
    for row in _iter_elements(workbook, sheet_path, "row"):
        # An explicit namespace is many times faster than a wildcard, which matters for per-cell lookups.
        namespace = row.tag.removesuffix("row")
        cells, column = {}, 0
        for cell in row.findall(f"{namespace}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            value = _join_text_runs(cell.find(f"{namespace}is")) or cell.findtext(
                f"{namespace}v"
            )
            cells[column] = (
                shared_strings[int(value)] if value and cell.get("t") == "s" else value
            )
        yield {column: value for column, value in cells.items() if value}


def _read_relationships(workbook: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and the last segment of the type URI."""
    directory, filename = posixpath.split(part_path)
    rels_path = posixpath.join(directory, "_rels", f"{filename}.rels")
    targets = {}
    for rel in (
        _iter_elements(workbook, rels_path, "Relationship")
        if rels_path in workbook.namelist()
        else ()
    ):
        path = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.get("Type", ""))] = (
            path
        )
    return targets


def _iter_elements(
    workbook: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's ``tag`` elements in any namespace, clearing each after use to free memory."""
    with workbook.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _join_text_runs(item: ElementTree.Element | None) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic runs."""
    if item is None:
        return ""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    return "".join(
        [
            element.findtext(f"{namespace}t", "")
            for element in (item, *item.findall(f"{namespace}r"))
        ]
    )


def _parse_column_number(cell_ref: str) -> int:
    """Return a cell reference's column number: 1 for ``A7``, 27 for ``AA7``, or 0 if the reference is empty."""
    column_number = 0
    for letter in filter(str.isalpha, cell_ref.upper()):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if column_number > _LAST_COLUMN:
        raise ValueError(f"no sheet has a cell {cell_ref}")
    return column_number


cloudpickle.register_pickle_by_value(sys.modules[__name__])
