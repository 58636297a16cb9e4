"""Tests for WARC round trips and record recovery from deliberately corrupted files."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from quarterbook.llm import queries, warc
from quarterbook.llm.tables import SCHEMAS
from quarterbook.llm.warc_records import serialize_record, recover_records
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm import corpus


def make_record(page_id: int) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{page_id}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return serialize_record(
        headers | {"WARC-Page-ID": page_id}, random.Random(page_id).randbytes(300)
    )


def members(compress: bool) -> list[bytes]:
    return [
        (
            gzip.compress(make_record(page_id), mtime=0)
            if compress
            else make_record(page_id)
        )
        for page_id in range(6)
    ]


def summarize_records(data: bytes) -> list:
    """Return the page ID of each recovered record and the error code of each corrupt segment, in file order."""
    segments = list(recover_records(data, 0, len(data)))
    assert [0, *(segment.end for segment in segments)] == [
        *(segment.start for segment in segments),
        len(data),
    ]
    return [
        segment.problem or int(segment.records[0].headers["warc-page-id"])
        for segment in segments
    ]


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset:][1:]


def test_archive_pages_matches_sql(spark, corpus_dir, as_on_a_cluster, scalable_plans):
    assert_matches_sql(
        queries.archive_pages(spark, corpus_dir), queries.ARCHIVE_PAGES_SQL, corpus_dir
    )


@pytest.mark.parametrize(
    ("compress", "damage", "problem"),
    [
        (True, lambda member: flip_bit(member, -6), "bad_gzip_member"),
        (True, lambda member: member[:40], "bad_gzip_member"),
        (True, lambda member: member[1:], "no_version_line"),
        (
            True,
            lambda member: gzip.compress(flip_bit(make_record(2), -10)),
            "bad_digest",
        ),
        (False, lambda member: flip_bit(member, -10), "bad_digest"),
        (False, lambda member: member[:-50], "bad_length"),
        (False, lambda member: member[:70], "bad_headers"),
        (
            False,
            lambda member: member.replace(b"Length: 300", b"Length: -1"),
            "bad_length",
        ),
        (
            False,
            lambda member: member.replace(b"Length: 300", b"Length: 999999999999"),
            "truncated",
        ),
        (
            False,
            lambda member: member.replace(b"WARC-Date", b"WARC-Data"),
            "bad_headers",
        ),
        (
            False,
            lambda member: b"\0" * 40_000 + b"\x1f\x8b\x08 WARC/1.0\r\n",
            "no_version_line",
        ),
    ],
)
def test_corrupt_record_is_reported_once_and_later_records_are_recovered(
    compress, damage, problem
):
    parts = members(compress)
    parts[2] = damage(parts[2])
    assert summarize_records(b"".join(parts)) == [0, 1, problem, 3, 4, 5]


@pytest.mark.parametrize("compress", [True, False])
def test_recovers_records_from_file_truncated_at_both_ends(compress):
    assert summarize_records(b"".join(members(compress))[5:-20]) == [
        "no_version_line",
        1,
        2,
        3,
        4,
        "truncated",
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 3500),
    st.integers(0, 900),
    st.binary(max_size=30),
    st.integers(1, 2000),
)
def test_intact_records_are_recovered_and_range_reads_match_full_read(
    compress, start, length, noise, range_bytes
):
    parts = members(compress)
    data = b"".join(parts)[:start] + noise + b"".join(parts)[start + length :]
    segments = list(recover_records(data, 0, len(data)))
    assert {part for part in parts if part in data} <= {
        data[segment.start : segment.end] for segment in segments if segment.records
    }
    offsets = range(0, len(data), range_bytes)
    assert [
        segment
        for offset in offsets
        for segment in recover_records(
            data, offset, min(offset + range_bytes, len(data))
        )
    ] == segments


@pytest.mark.parametrize("level", [0, 9])
def test_whole_file_gzip_loses_only_corrupt_records(level):
    def make_gzip_member(*parts: bytes) -> bytes:
        return gzip.compress(b"".join(parts), level, mtime=0)

    def summarize(data: bytes) -> list:
        return [
            segment.problem or int(segment.records[0].headers["warc-page-id"])
            for segment in recover_records(data, 0, len(data))
        ]

    # The corruption in this test is synthetic.
    parts = members(False)
    next_member = make_gzip_member(make_record(6))
    archive = make_gzip_member(*parts)
    assert summarize(
        make_gzip_member(*parts[:2], flip_bit(parts[2], -10), *parts[3:]) + next_member
    ) == [0, 1, "bad_digest", 3, 4, 5, 6]
    assert summarize(b"junk" + archive[:-100]) == [
        "no_version_line",
        0,
        1,
        2,
        3,
        4,
        "truncated",
    ]
    assert [
        item
        for item in summarize(archive[:-100] + next_member)
        if isinstance(item, int)
    ] == [0, 1, 2, 3, 4, 6]
    assert summarize(flip_bit(archive, -6) + next_member) == [
        0,
        1,
        2,
        3,
        4,
        5,
        "bad_gzip_member",
        6,
    ]
    record_without_digest = parts[1].replace(b"WARC-Block-Digest", b"X-Note")
    assert summarize(
        flip_bit(make_gzip_member(parts[0], record_without_digest), -6)
    ) == [0, "bad_gzip_member"]


def test_quarantine_log_reports_decompressed_offsets_within_gzip_member(
    spark, tmp_path
):
    # The corruption in this test is synthetic.
    data = gzip.compress(
        make_record(0) + flip_bit(make_record(1), -10) + make_record(2)
    )
    record_size = len(make_record(0))
    (tmp_path / "whole.warc.gz").write_bytes(data)
    entries_df = warc.scan_archives(spark, str(tmp_path), range_bytes=700)
    assert collect_sorted_rows(warc.records(entries_df), "page_id") == [(0,), (2,)]
    (log_entry,) = collect_sorted_rows(
        warc.build_quarantine_log(entries_df, inflated=True).drop("path")
    )
    assert log_entry == (0, len(data), "bad_digest", record_size, 2 * record_size)


def test_parses_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:a>\r\nWARC-Date: 2020\r\n"
    header += b"X-Note: two\r\n\tlines\r\n"
    data = gzip.compress(
        (
            header
            + b"WARC-Block-Digest: sha1:"
            + digest
            + b"\r\nContent-Length:3\r\n\r\nabc\r\n\r\n"
        )
        * 2
    )
    (segment,) = recover_records(data, 0, len(data))
    assert [
        (record.headers["x-note"], record.payload) for record in segment.records
    ] == [("two lines", b"abc")] * 2


def test_scan_returns_valid_records_and_quarantines_corrupt_ranges(spark, tmp_path):
    parts = members(True)
    archive_dir = tmp_path / "crawl 100%" / "deeper"
    archive_dir.mkdir(parents=True)
    (archive_dir / "a.warc.gz").write_bytes(
        parts[0] + flip_bit(parts[1], -6) + b"".join(parts[2:4])
    )
    (archive_dir / "b.warc").write_bytes(make_record(4) + make_record(5)[:200])
    (archive_dir / "empty.warc").touch()
    (archive_dir / "notes.txt").write_text("not an archive")
    entries_df = warc.scan_archives(spark, str(tmp_path), range_bytes=700)
    assert collect_sorted_rows(warc.records(entries_df), "page_id") == [
        (0,),
        (2,),
        (3,),
        (4,),
    ]
    assert [
        (Path(path).name, *rest)
        for path, *rest in collect_sorted_rows(warc.build_quarantine_log(entries_df))
    ] == [
        ("a.warc.gz", len(parts[0]), len(parts[0] + parts[1]), "bad_gzip_member"),
        ("b.warc", len(make_record(4)), len(make_record(4)) + 200, "truncated"),
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_rows_round_trip_through_many_small_files(spark, tmp_path, compress):
    html = "<p>ç</p>" * 20
    archive_dir = str(tmp_path / "archives")
    rows = [(1, "http://a.example/", html)] * 2 + [
        (2, None, html),
        (None, "http://b.example/", html),
        (3, None, None),
    ]
    pages_df = corpus.with_colliding_columns(
        spark.createDataFrame(rows, SCHEMAS["pages"])
    ).coalesce(1)
    manifest_df = warc.write_archives(
        pages_df, archive_dir, compress=compress, file_bytes=1
    )
    assert sorted(
        (str(path), 1, path.stat().st_size)
        for path in Path(archive_dir).glob("*.warc*")
    ) == collect_sorted_rows(manifest_df)
    result_df = warc.resolve_revisits(
        warc.records(warc.scan_archives(spark, archive_dir)), "payload"
    )
    assert collect_sorted_rows(
        result_df, "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (None, "http://b.example/", "response", None, html.encode()),
        *[(1, "http://a.example/", "response", None, html.encode())] * 2,
        (2, "about:blank", "revisit", 1, html.encode()),
        (3, "about:blank", "response", None, b""),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages_df, archive_dir)
