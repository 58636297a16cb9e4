"""Tests for table publishing, CSV exports and the checkpoint directory."""

import csv
import gzip
import random
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from quarterbook import scratch
from quarterbook.errors import ConstraintError, MissingInputError, QuarterbookError
from quarterbook.plans import etl
from quarterbook.sources import exports
from quarterbook.sources.store import Table
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows

NOTES = Table("notes", {"year": "int", "note": "string"}, partition_by=("year",))
OTHER_TABLE = Table("other", NOTES.columns)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES.schema, rows)


def list_part_files(release, table) -> list[Path]:
    return sorted(
        path
        for directory in release.locations(table)
        for path in Path(directory).glob("part-*")
    )


def test_unwritten_table_reads_as_empty_and_has_no_location(store):
    assert store.read(NOTES).dtypes == [("year", "int"), ("note", "string")]
    assert store.read(NOTES).isEmpty()
    with pytest.raises(MissingInputError):
        store.current().locations(NOTES)


def test_publish_is_atomic_across_tables(store, notes):
    with store.publish() as draft:
        draft.replace_all({NOTES: notes((1, "old")), OTHER_TABLE: notes((1, "old"))})
    with pytest.raises(InterruptedError), store.publish() as draft:
        draft.replace(NOTES, notes((1, "new")))
        assert collect_sorted_rows(draft.read(NOTES)) == [(1, "new")]
        raise InterruptedError
    assert (
        collect_sorted_rows(store.read(NOTES))
        == collect_sorted_rows(store.read(OTHER_TABLE))
        == [(1, "old")]
    )
    assert [Path(directory).parent.name for directory in store.superseded()] == [
        "notes"
    ]


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(store, notes):
    with store.publish() as draft:
        draft.replace(OTHER_TABLE, notes((1, "a")))
    snapshot_df = store.read(OTHER_TABLE)
    with store.publish() as draft:
        draft.replace(OTHER_TABLE, snapshot_df.selectExpr("year + 1 AS year", "note"))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(store.read(OTHER_TABLE)),
    ) == ([(1, "a")], [(2, "a")])


def test_replace_partitions_overwrites_only_supplied_partitions(store, notes):
    with store.publish() as first:
        first.replace(NOTES, notes((1, "a"), (2, "b"), (None, "c")))
    with store.publish() as second:
        second.replace_partitions(NOTES, notes((2, "d"), (None, "e")))
    assert collect_sorted_rows(store.read(NOTES)) == [(None, "e"), (1, "a"), (2, "d")]
    assert [
        Path(directory).name
        for directory in set(first.locations(NOTES)) & set(second.locations(NOTES))
    ] == ["year=1"]


def test_read_partitions_of_prunes_other_partitions(store, notes):
    with store.publish() as draft:
        draft.replace(NOTES, notes((1, "a"), (2, "b"), (None, "c")))
    for path in list_part_files(draft, NOTES):
        if path.parent.name == "year=1":
            path.write_bytes(b"made unreadable for the test")
    assert collect_sorted_rows(
        draft.read_partitions_of(NOTES, notes((2, "x"), (None, "y")))
    ) == [(None, "c"), (2, "b")]


def test_compaction_preserves_appended_rows_and_batch_markers(store, notes):
    for batch_id, note in enumerate("aab"):
        with store.publish() as draft:
            draft.append(OTHER_TABLE, notes((1, note)))
            draft.marks["stream"] = batch_id
    store.compact(OTHER_TABLE)
    assert collect_sorted_rows(store.read(OTHER_TABLE)) == [
        (1, "a"),
        (1, "a"),
        (1, "b"),
    ]
    assert (
        len(list_part_files(store.current(), OTHER_TABLE)),
        store.current().marks,
    ) == (1, {"stream": 2})


def test_auto_compaction_caps_directory_count_keeps_latest_rows_and_skips_large_directory(
    spark, store, monkeypatch
):
    monkeypatch.setattr("quarterbook.sources.store.MAX_FOLDERS", 3)
    table = Table("versions", {"id": "bigint", "version": "int"}, latest_by=("id",))
    first_dirs = set()
    for version, n_rows in enumerate([50_000, 5, 4, 3, 2, 1]):
        with store.publish() as draft:
            draft.append(
                table,
                spark.range(n_rows).selectExpr(
                    "nullif(id, 0) AS id", f"{version} AS version"
                ),
            )
        first_dir, *other_dirs = draft.locations(table)
        first_dirs.add(first_dir)
        assert len(other_dirs) < 3
    assert len(first_dirs) == 1 and store.read(table).count() == 50_000
    assert collect_sorted_rows(store.read(table).filter("version > 0")) == [
        (None, 5),
        (1, 4),
        (2, 3),
        (3, 2),
        (4, 1),
    ]


def test_table_is_readable_after_old_release_file_is_deleted(store, notes):
    for note in "abc":
        with store.publish() as draft:
            draft.replace(OTHER_TABLE, notes((1, note)))
    min(Path(store.root.path, "_releases").glob("*.json")).unlink()
    assert collect_sorted_rows(store.read(OTHER_TABLE)) == [(1, "c")]


def test_concurrent_publish_rejects_second_commit(store, notes):
    with pytest.raises(
        QuarterbookError, match="another job"
    ), store.publish() as slow_draft:
        slow_draft.replace(OTHER_TABLE, notes((1, "slow")))
        with store.publish() as fast_draft:
            fast_draft.replace(OTHER_TABLE, notes((1, "quick")))
    assert collect_sorted_rows(store.read(OTHER_TABLE)) == [(1, "quick")]


def test_export_round_trips_arbitrary_text_as_standard_csv(spark, store):
    rng = random.Random(2)
    fragments = [
        *'a,"\\ \t\n\r#',
        "\r\n",
        "N/A",
        "é",
        "\x00",
        "\N{HOSPITAL}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]

    def make_random_value():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randrange(5)))
        )

    rows = [tuple(make_random_value() for _ in range(5)) for _ in range(5000)] + [
        (None,) * 5
    ]
    with store.publish() as draft:
        draft.replace(exports.REGISTRY, make_df(spark, exports.REGISTRY.schema, rows))
    assert_same_rows(store.read(exports.REGISTRY), rows)

    records = []
    for path in list_part_files(draft, exports.REGISTRY):
        with path.open(encoding="utf-8", newline="") as part_file:
            header, *part_records = csv.reader(part_file)
        assert ",".join(header) == "cnpj,registro_ans,razao_social,modalidade,uf"
        records += part_records
    assert sorted(records) == sorted([field or "" for field in row] for row in rows)


@pytest.mark.parametrize("query", [etl.consolidate_expenses])
def test_empty_export_includes_header(spark, empty_dir, store, query):
    query(spark, empty_dir, store.root.path)
    (csv_path,) = list_part_files(store.current(), exports.CONSOLIDATED)
    (gzip_path,) = list_part_files(store.current(), exports.CONSOLIDATED_GZIP)
    assert csv_path.read_bytes() == b"CNPJ,RazaoSocial,Trimestre,Ano,ValorDespesas\n"
    assert gzip.decompress(gzip_path.read_bytes()) == csv_path.read_bytes()


@pytest.fixture
def csv_file(tmp_path):
    def write(*records: str) -> str:
        path = tmp_path / "expenses.csv"
        path.write_bytes("\r\n".join(['"a",b,c,d,e', *records, ""]).encode("utf-8-sig"))
        return str(path)

    return write


def test_typed_read_maps_columns_by_position_and_accepts_bom_and_multiline_values(
    spark, csv_file
):
    typed_df = exports.read_typed_expenses(
        spark, csv_file('007,"A\n""B""",1T, 25 ,-1.005', ',"",,,'), strict=True
    )
    assert collect_sorted_rows(typed_df) == [
        (None,) * 6,
        ("007", 'A\n"B"', "1T", 25, Decimal("-1.01"), None),
    ]


def test_typed_read_reports_first_invalid_column_or_raises_in_strict_mode(
    spark, csv_file
):
    path = csv_file("1,A,1T,2025.0,n/d")
    assert collect_sorted_rows(exports.read_typed_expenses(spark, path)) == [
        ("1", "A", "1T", None, None, "ano")
    ]
    with pytest.raises(ConstraintError, match="'2025.0' is not a valid ano"):
        exports.read_typed_expenses(spark, path, strict=True)


@pytest.mark.parametrize("record", ["1,A,1T,2025", "1,A,1T,2025,1,50"])
def test_typed_read_fails_on_wrong_column_count(spark, csv_file, record):
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        exports.read_typed_expenses(spark, csv_file(record), strict=True)


def test_materialize_writes_to_checkpoint_dir(spark, notes):
    (path,) = scratch.materialize(notes((1, "a")), "test").inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in path


@pytest.mark.parametrize(
    ("limit", "join"), [("1m", "BroadcastHashJoin"), ("100b", "SortMergeJoin")]
)
def test_broadcast_if_small_respects_broadcast_threshold(
    notes, configure, events, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    assert (
        notes((1, "a"))
        .join(scratch.broadcast_if_small(notes((1, "b")), "test"), "year")
        .count()
        == 1
    )
    assert {step.split()[0] for step in events.steps() if "Join" in step} == {join}


def make_session_without_checkpoint_dir(master: str, recorded_dirs: list):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    recorded_dirs = []
    assert [
        scratch.get_checkpoint_dir(
            make_session_without_checkpoint_dir("local[2]", recorded_dirs)
        )
    ] == recorded_dirs
    with pytest.raises(QuarterbookError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(
            make_session_without_checkpoint_dir("yarn", recorded_dirs)
        )
