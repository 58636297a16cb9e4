"""Tests for reading delimited text, workbooks and archives. All files, including the corrupt ones, are synthetic."""

import random
import subprocess
import sys
import tracemalloc
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from quarterbook.jobs import ingest
from quarterbook.jobs.skipped import SKIPPED_SOURCES
from quarterbook.plans import filings as filing_queries
from quarterbook.sources import archives, decoders, filings, landed
from tests import brute_force
from tests.builders import (
    make_archive,
    make_df,
    with_row_numbers,
    make_workbook_from_xml,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def scan_records(spark, files):
    records_df = filings.explode_text_records(
        filings.parse_filings(make_df(spark, "filing_files", with_row_numbers(files)))
    )
    return records_df.filter("row_no IS NOT NULL")


@pytest.fixture
def tiny_pieces(monkeypatch):
    """Force every file to be split. These settings are serialized with the decoders and sent to the executors."""
    monkeypatch.setattr(decoders, "LONG_TEXT", 0)
    monkeypatch.setattr(decoders, "PIECE_RECORDS", 2)


@pytest.mark.parametrize("in_pieces", [False, True])
def test_parsing_random_text_matches_reference_parser(spark, request, in_pieces):
    if in_pieces:
        request.getfixturevalue("tiny_pieces")
    rng = random.Random(1)
    fragments = [
        "a",
        "é",
        " ",
        ";",
        ";",
        ",",
        "|",
        "\t",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\x00",
        "\x85",
    ]
    texts = [
        header + "".join(rng.choices(fragments, k=rng.randrange(20)))
        for header in ["", "a;b;c;d\n"] * 3000
    ]
    files = [
        ("x.csv", text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"])))
        for text in texts
    ]
    expected = []
    for file_id, path, content in with_row_numbers(files):
        header, *records = brute_force.parse_table(path, content) or [[]]
        expected += [
            (file_id, row_no, header, record)
            for row_no, record in enumerate(records, 1)
        ]
    assert len(expected) > 3000
    assert_same_rows(
        scan_records(spark, files).select("file_id", "row_no", "header", "fields"),
        expected,
    )


def test_large_files_and_fields_are_not_truncated(spark):
    field = 'x""\n' * 200_000
    content = f'a;b\n1;"{field}"\n' + "2;y\n" * 200_000 + "\n" * 100_000 + "3;last"
    records_df = scan_records(spark, [("big.csv", content.encode())]).selectExpr(
        "row_no", "length(fields[1]) AS size"
    )
    assert collect_sorted_rows(records_df.filter("size > 1")) == [
        (1, 600_000),
        (200_002, 4),
    ]


def test_parses_all_workbook_cell_types(spark):
    shared_strings = "<si><t> key </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>sound</t></rPh></si><si><t/></si>"
    sheet_xml = """
        <row><c r="A1" t="s"><v>2</v></c></row>
        <row><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA2" t="str"><f>A1</f><v>far</v></c></row>
        <row><c r="A3" s="4"><v>1.50E+2</v></c><c r="C3" t="b"><v>1</v></c><c r="AA3" t="e"><v>#N/A</v></c></row>
        <row><c r="AB4"><v>7</v></c></row>"""
    empty_cells = (None,) * 23
    header = (None, " key ", "rich", *empty_cells, "far")
    assert collect_sorted_rows(
        scan_records(
            spark, [("a.xlsx", make_workbook_from_xml(sheet_xml, shared_strings))]
        ),
        "row_no",
        "header",
        "fields",
    ) == [
        (1, header, ("1.50E+2", None, "1", *empty_cells, "#N/A")),
        (2, header, (None,) * 27),
    ]


def test_partially_corrupt_workbook_yields_no_rows(spark):
    valid_rows = '<row><c r="A1"><v>1</v></c></row><row><c r="A2"><v>2</v></c></row>'
    corrupt_rows = [
        "<row><c>",
        '<row><c t="s"><v>-1</v></c></row>',
        '<row><c r="ZZZZZZZZ3"><v>1</v></c></row>',
    ]
    files = [
        (
            "a.xlsx",
            make_workbook_from_xml(valid_rows + corrupt_row, "<si><t>x</t></si>"),
        )
        for corrupt_row in corrupt_rows
    ]
    parsed_df = filings.parse_filings(
        make_df(spark, "filing_files", with_row_numbers(files))
    )
    assert (
        collect_sorted_rows(parsed_df, "problem", "records")
        == [("broken_workbook", None)] * 3
    )


@pytest.mark.parametrize("in_pieces", [False, True])
def test_reports_skip_reason_for_each_invalid_file(
    spark, odd_dir, store, request, in_pieces
):
    if in_pieces:
        request.getfixturevalue("tiny_pieces")
    filing_queries.extract_claim_lines(spark, odd_dir, store.root.path)
    assert dict(collect_sorted_rows(store.read(SKIPPED_SOURCES))) == {
        "long_record.csv": "long_record",
        "unclosed.csv": "unclosed_quote",
        "unclosed_header.csv": "unclosed_quote",
        "one_column.csv": "no_separator",
        "no_key.csv": "no_key",
        "no_amount.csv": "no_amount",
        "empty.csv": "no_header",
        "blank.csv": "no_header",
        "empty.xlsx": "no_header",
        "broken.xlsx": "broken_workbook",
        "no_workbook.xlsx": "broken_workbook",
        "3T2025.xls": "legacy_workbook",
        "3T2025.csv/notes.pdf": "not_a_data_file",
        "csv": "not_a_data_file",
    }
    assert store.current().counts["skipped_no_header"] == 3


def test_corrupt_member_invalidates_entire_archive(spark):
    corrupt_archive = make_archive(
        {"good.csv": "a;b", "bad.csv": "content"}, zipfile.ZIP_STORED
    ).replace(b"content", b"CONTENT")
    members_df = archives.unpack(
        make_df(
            spark,
            "id int, file_bytes binary",
            [(1, corrupt_archive), (2, make_archive({})), (3, None)],
        )
    )
    assert collect_sorted_rows(members_df, "id", "member_no", "archive_problem") == [
        (1, None, "damaged_archive"),
        (2, None, None),
        (3, None, "damaged_archive"),
    ]


def test_large_member_is_split_into_small_values_and_bounded_batches():
    batch = pa.record_batch(
        {
            "id": [7],
            "file_bytes": [
                make_archive({"large.csv": "a;b\n" + f"1;{'x' * 97}\n" * 400_000})
            ],
        }
    )
    added_schema = pa.schema(decoders.MEMBER_COLUMNS | decoders.PIECE_COLUMNS)
    batches = list(
        decoders.expand_batches(
            iter([batch]), decoders.member_pieces, ["file_bytes"], added_schema
        )
    )
    pieces = pa.Table.from_batches(batches).to_pydict()
    assert max(batch.nbytes for batch in batches) <= 16 * 2**20
    assert max(map(len, pieces["text"])) < 2**20
    assert pieces["records_before"] == list(range(0, 400_000, decoders.PIECE_RECORDS))
    assert set(pieces["id"]) == {7}


def test_large_member_is_streamed_with_bounded_memory():
    content = make_archive({"large.csv": "a;b\n" + f"1;{'x' * 97}\n" * 600_000})
    tracemalloc.start()
    n_pieces = sum(1 for _ in decoders.member_pieces(content))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (n_pieces, peak_bytes < 12 * 2**20) == (120, True)


def test_members_are_stored_in_chunks(spark, store, monkeypatch):
    monkeypatch.setattr(decoders, "CHUNK_BYTES", 4)
    landed_archive = (
        1,
        "site",
        "1T2025.zip",
        None,
        make_archive({"ten": "0123456789", "none": ""}),
    )
    manifest_df = ingest.unpack_archives(
        make_df(spark, "filing_archives", [landed_archive]), store
    )
    assert collect_sorted_rows(manifest_df, "member_no", "n_bytes") == [(1, 10), (2, 0)]
    chunks = collect_sorted_rows(
        store.read(ingest.ARCHIVE_MEMBERS), "member_no", "chunk_no", "member_bytes"
    )
    assert chunks == [(1, 0, b"0123"), (1, 1, b"4567"), (1, 2, b"89"), (2, 0, b"")]


def test_member_row_groups_are_flushed_by_size_regardless_of_row_count(
    spark, store, configure
):
    configure({"parquet.block.size": str(2**18), "parquet.page.size": str(2**16)})
    members = {
        f"{number}.bin": random.Random(number).randbytes(2**17) for number in range(20)
    }
    landed_archive = (1, "site", "1T2025.zip", None, make_archive(members))
    ingest.unpack_archives(make_df(spark, "filing_archives", [landed_archive]), store)
    footers = [
        pq.read_metadata(path)
        for path in Path(*store.current().locations(ingest.ARCHIVE_MEMBERS)).glob(
            "*.parquet"
        )
    ]
    assert (
        max(
            footer.row_group(i).num_rows
            for footer in footers
            for i in range(footer.num_row_groups)
        )
        <= 2
    )


def test_pickled_decoders_run_without_package_installed(tmp_path, tiny_pieces):
    script = "import pickle, sys; print(len(list(pickle.load(sys.stdin.buffer)('a.csv', b'a;b' + b'\\n1' * 3))))"
    pickled = cloudpickle.dumps(decoders.file_pieces)
    assert (
        subprocess.check_output(
            [sys.executable, "-I", "-c", script], input=pickled, cwd=tmp_path
        )
        == b"2\n"
    )


@pytest.mark.parametrize(
    "query",
    [
        filing_queries.scan_workbooks,
        filing_queries.scan_registry,
        filing_queries.resolve_columns,
        filing_queries.extract_claim_lines,
        filing_queries.ingest_report,
        filing_queries.resume_archive_ingest,
    ],
)
def test_splitting_files_does_not_change_results(spark, odd_dir, request, query):
    unsplit_rows = collect_sorted_rows(query(spark, odd_dir))
    request.getfixturevalue("tiny_pieces")
    assert collect_sorted_rows(query(spark, odd_dir)) == unsplit_rows


def test_reads_landed_files_recursively(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "1T2025 cópia.csv").write_text("a;b\n1;2\n")
    records_df = filings.explode_text_records(
        filings.parse_filings(landed.read_files(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(records_df, "ano", "trimestre", "fields") == [
        (2025, "1T", ("1", "2"))
    ]
