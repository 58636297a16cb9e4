"""A WARC writer for web pages, and a fault-tolerant reader that recovers valid records from corrupt files.

Executors stream the files through PyArrow, so any file system accessible to both Spark and PyArrow is
supported, and each task holds only a few megabytes plus one record in memory.
"""

import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.llm.tables import save
from quarterbook.llm.warc_records import (
    WindowedFileReader,
    serialize_record,
    recover_records,
)
from quarterbook.operators.keys import lookup_join

_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_LEVEL = 4
_PAGES_AT_ONCE = 256
_BATCH_BYTES = 2**23
_TASK_BYTES = 2**27
_FILES = pa.schema(
    {"path": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_ENTRIES = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "problem": pa.string(),
        "inflated_start": pa.int64(),
        "inflated_end": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    file_bytes: int = 10**9,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page ``(page_id, url, html)`` to a new folder and return the file manifest.

    The manifest has ``path``, ``n_records`` and ``n_bytes``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a ``response``, and the others as ``revisit`` records
    that refer to it. The page id is stored in the ``WARC-Page-ID`` header.

    Null html becomes an empty payload and a null url becomes ``about:blank``. A page with a null id is always a
    response. Duplicate rows are all written, extra columns are ignored, and empty input produces no archive files.

    Tasks write to hidden temporary files. Only files from task attempts that Spark committed are renamed to their
    final paths, so executor loss or speculative execution never duplicates a record.
    """
    spark, folder = pages.sparkSession, folder.rstrip("/")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    pages_with_targets = lookup_join(
        pages,
        _find_revisit_targets(pages, min_revisit_bytes),
        ["digest"],
        salt_by=["page_id"],
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _PAGES_AT_ONCE)
            for batch in batches
            for offset in range(0, len(batch), _PAGES_AT_ONCE)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        members = (_build_page_record(row, date) for row in rows)
        if compress:
            members = (
                zlib.compress(member, _GZIP_LEVEL, zlib.MAX_WBITS | 16)
                for member in members
            )
        for first_member in members:
            path = f"{folder}/{uuid.uuid4().hex}.warc{'.gz' if compress else ''}"
            yield pa.RecordBatch.from_pylist(
                [_fill_file(path, chain([first_member], members), file_bytes)], _FILES
            )

    schema = from_arrow_schema(_FILES)
    pages_with_targets.mapInArrow(write_partition, schema).write.mode(
        "errorifexists"
    ).parquet(f"{folder}/manifest")
    manifest = spark.read.schema(schema).parquet(f"{folder}/manifest")
    manifest.mapInArrow(_commit_pending_files, schema).write.format("noop").mode(
        "append"
    ).save()
    return manifest


def scan_archives(
    spark: SparkSession, folder: str, range_bytes: int = 2**31
) -> DataFrame:
    """Recursively scan a folder's ``.warc`` and ``.warc.gz`` files for valid records and gaps (corrupt byte ranges).

    Validation covers the gzip member's CRC, the version line, the required headers, the content length and the block
    digest. After a failure, reading resumes at the next member or version line that passes every check, and the
    skipped bytes are reported as a gap. Every byte therefore belongs to one record, member or gap. Empty files
    produce no rows. Split the result with :func:`records` and :func:`build_quarantine_log`; write it out first if
    you need both.

    The decompressible part of a multi-record gzip member is scanned in the same way. If zlib rejects the member, only
    records with a block digest are kept, and a gap is logged even if all of them are valid.

    Files larger than ``range_bytes`` are split across tasks, each of which finds its first record in the same way.
    That search cannot distinguish an archive embedded in a payload from the enclosing archive.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(folder).select("path", "length").where("length > 0")
    n_tasks = math.ceil((files.agg(F.sum("length")).first()[0] or 0) / _TASK_BYTES)
    splits = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_range(
                    split["path"], split["start"], split["start"] + range_bytes
                )

    partitioned_splits = splits.repartition(
        max(n_tasks, spark.sparkContext.defaultParallelism)
    )
    return partitioned_splits.mapInArrow(read_partition, from_arrow_schema(_ENTRIES))


def records(entries: DataFrame) -> DataFrame:
    """Return the valid records from a scan, with the main WARC headers extracted into columns."""
    headers = col("headers")
    return entries.where("problem IS NULL").select(
        "path",
        "start",
        "end",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to_record"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-page-id"].try_cast("bigint").alias("page_id"),
        "headers",
        "payload",
    )


def build_quarantine_log(entries: DataFrame, inflated: bool = False) -> DataFrame:
    """Return each byte range that a scan skipped, with the validation check that failed at its start.

    A gap inside a gzip member has the member's ``start`` and ``end``. Set ``inflated`` to add its offsets in the
    decompressed data as ``inflated_start`` and ``inflated_end``, which are null for other gaps.
    """
    inflated_columns = ["inflated_start", "inflated_end"] if inflated else []
    return entries.where("problem IS NOT NULL").select(
        "path", "start", "end", "problem", *inflated_columns
    )


def resolve_revisits(warc_records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it refers to, and add that ``page_id`` as ``refers_to``.

    These values are null if the response was lost to corruption.
    """
    is_revisit = col("record_type") == "revisit"
    non_revisits = warc_records.where(~is_revisit)
    originals = non_revisits.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min(struct("page_id", *columns)).alias("original")
    )
    revisits = lookup_join(
        warc_records.where(is_revisit),
        originals,
        ["refers_to_record"],
        salt_by=["record_id"],
    )
    resolved_columns = {name: col("original")[name] for name in columns} | {
        "refers_to": col("original.page_id")
    }
    return non_revisits.unionByName(
        revisits.withColumns(resolved_columns).drop("original"),
        allowMissingColumns=True,
    )


def _find_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the smallest page id (``first_id``) and its URL (``first_url``) for each digest shared by several pages."""
    eligible_pages = pages.where(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    by_digest = eligible_pages.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("first"),
        F.max("page_id").alias("last_id"),
    )
    duplicate_digests = by_digest.where("first.page_id < last_id")
    return save(
        duplicate_digests.selectExpr(
            "digest", "first.page_id AS first_id", "first.url AS first_url"
        ),
        "payloads",
    )


def _build_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{page["digest"]}').urn}>"

    def encode_url(url: str | None) -> str:
        return quote(url or "about:blank", _URL_PUNCTUATION)

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADERS % len(page["payload"])
    if page["page_id"] is None or page["first_id"] in (None, page["page_id"]):
        return serialize_record(headers, http_headers + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["first_id"]),
        "WARC-Refers-To-Target-URI": encode_url(page["first_url"]),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(headers | revisit_headers, http_headers)


def _fill_file(path: str, members: Iterable[bytes], file_bytes: int) -> dict:
    """Write members to the pending file for ``path`` until they are exhausted or the file reaches ``file_bytes``."""
    fs, fs_path = _resolve_path(path)
    n_records = n_bytes = 0
    with fs.open_output_stream(
        _pending_path(fs_path), compression=None, buffer_size=2**20
    ) as stream:
        for member in members:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
            if n_bytes >= file_bytes:
                break
    return {"path": path, "n_records": n_records, "n_bytes": n_bytes}


def _commit_pending_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fs, fs_path in map(_resolve_path, batch["path"].to_pylist()):
            if fs.get_file_info(fs_path).type == FileType.NotFound:
                fs.move(_pending_path(fs_path), fs_path)
        yield batch


def _read_range(path: str, start: int, stop: int) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _resolve_path(path)
    rows, buffered_bytes = [], 0
    with fs.open_input_file(fs_path) as file:
        for segment in recover_records(
            WindowedFileReader(file), start, min(stop, file.size())
        ):
            location = {"path": path, "start": segment.start, "end": segment.end}
            if segment.problem:
                inflated_offsets = {
                    "inflated_start": segment.inflated_start,
                    "inflated_end": segment.inflated_end,
                }
                rows.append(location | inflated_offsets | {"problem": segment.problem})
            rows += [
                location | {"headers": record.headers, "payload": record.payload}
                for record in segment.records
            ]
            is_top_level = segment.inflated_end is None
            buffered_bytes += (
                segment.end - segment.start
                if is_top_level
                else segment.inflated_end - segment.inflated_start
            )
            buffered_bytes += sum(len(record.block) for record in segment.records)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENTRIES)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ENTRIES)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow file system and a path within it."""
    is_uri = re.match(r"[a-z][a-z0-9]+:/", path)
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path), "/:@") if is_uri else path
    )


def _pending_path(name: str) -> str:
    folder, _, basename = name.rpartition("/")
    return f"{folder}/_{basename}.pending"
