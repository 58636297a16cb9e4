"""Tests that streaming results match batch results despite out-of-order data, restarts and replayed batches."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quarterbook.filesystem import Folder
from quarterbook.jobs.skipped import CUMULATIVE_SKIPPED_SOURCES
from quarterbook.jobs.warehouse import REJECTED_EXPENSES
from quarterbook.plans import streams
from quarterbook.sources.inputs import read_input, stream_input
from quarterbook.streaming import expenses, ledger
from tests import brute_force, odd_rows
from tests.builders import read_table, write_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture
def in_instalments(spark, store, tmp_path, monkeypatch):
    """Stream a table's edge-case rows in random order as three files, restarting the query for each file.

    The second run fails right after publishing, before Spark commits the micro-batch to its checkpoint.
    The third file's modification time is set back a year to simulate a backfill.
    """
    original_create_text = Folder.create_text

    def fail_after_publish(*args):
        original_create_text(*args)
        raise InterruptedError

    def run(query, source_table: str):
        data_dir = Path(tmp_path, "data")
        for static_table in ("companies", "registry_raw"):
            write_table(data_dir, static_table, odd_rows.TABLES[static_table])
        rows = random.Random(6).sample(
            odd_rows.TABLES[source_table], len(odd_rows.TABLES[source_table])
        )

        write_table(data_dir, source_table, rows[0::3])
        query(spark, str(data_dir), store.root.path)
        write_table(data_dir, source_table, rows[1::3])
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patcher.setattr(Folder, "create_text", fail_after_publish)
            query(spark, str(data_dir), store.root.path)
        backfill_path = write_table(data_dir, source_table, rows[2::3])
        os.utime(backfill_path, (0, backfill_path.stat().st_mtime - 365 * 86_400))
        return query(spark, str(data_dir), store.root.path)

    return run


@pytest.mark.parametrize(
    ("query", "streamed", "statement"),
    [
        (
            streams.stream_consolidate_expenses,
            "ledger_lines",
            streams.STREAM_CONSOLIDATE_EXPENSES_SQL,
        ),
        (streams.stream_dedup_lines, "ledger_lines", streams.STREAM_DEDUP_LINES_SQL),
        (
            streams.stream_daily_quality,
            "ledger_lines",
            streams.STREAM_DAILY_QUALITY_SQL,
        ),
        (streams.stream_company_growth, "expenses", streams.STREAM_COMPANY_GROWTH_SQL),
        (streams.stream_state_share, "expenses", streams.STREAM_STATE_SHARE_SQL),
    ],
    ids=["consolidation", "landing", "quality", "growth", "shares"],
)
def test_streaming_result_matches_batch_result(
    in_instalments, odd_dir, scalable_plans, query, streamed, statement
):
    assert_matches_sql(in_instalments(query, streamed), statement, odd_dir)


def test_each_staged_row_is_upserted_or_quarantined_exactly_once(
    in_instalments, odd_dir, store
):
    latest_df = in_instalments(streams.stream_upsert_expenses, "staged_expenses")
    assert_matches_sql(latest_df, streams.STREAM_UPSERT_EXPENSES_SQL, odd_dir)
    n_rejected = store.read(REJECTED_EXPENSES).filter("reason IS NOT NULL").count()
    assert n_rejected + sum(row.n_versions for row in latest_df.collect()) == len(
        odd_rows.TABLES["staged_expenses"]
    )


def test_archives_are_ingested_once_and_corrupt_archives_reported_once(
    in_instalments, odd_dir, store
):
    amounts = brute_force.group_claim_amounts(read_table(odd_dir, "filing_archives"))
    totals_df = in_instalments(streams.stream_archive_ingest, "filing_archives")
    assert_same_rows(
        totals_df, [(*key, len(values), sum(values)) for key, values in amounts.items()]
    )
    assert collect_sorted_rows(
        store.read(CUMULATIVE_SKIPPED_SOURCES).filter("problem = 'damaged_archive'"),
        "source",
    ) == [
        ("https://two.example/files/1T2025.zip",),
        ("https://two.example/files/3T2024.zip",),
    ]


def test_running_stream_publishes_each_micro_batch(spark, odd_dir, store, tmp_path):
    rows = odd_rows.TABLES["expenses"]
    write_table(tmp_path, "expenses", rows[0::2])
    query = expenses.track_growth(
        stream_input(spark, str(tmp_path), "expenses"), store, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_table(tmp_path, "expenses", rows[1::2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.current().number == 2
    assert_matches_sql(
        store.read(expenses.COMPANY_GROWTH), streams.STREAM_COMPANY_GROWTH_SQL, odd_dir
    )


@pytest.mark.parametrize(
    ("start", "streamed", "static", "table", "statement"),
    [
        (
            expenses.track_state_shares,
            "expenses",
            "companies",
            expenses.STATE_SHARES,
            streams.STREAM_STATE_SHARE_SQL,
        ),
        (
            ledger.consolidate_lines,
            "ledger_lines",
            "registry_raw",
            ledger.CONSOLIDATED_EXPENSES,
            streams.STREAM_CONSOLIDATE_EXPENSES_SQL,
        ),
    ],
    ids=["shares", "consolidation"],
)
def test_small_micro_batch_writes_and_shuffles_few_rows_regardless_of_table_size(
    spark,
    sample_dir,
    store,
    tmp_path,
    events,
    start,
    streamed,
    static,
    table,
    statement,
):
    columns = read_input(spark, sample_dir, streamed).columns
    rows = [[row[name] for name in columns] for row in read_table(sample_dir, streamed)]
    write_table(tmp_path, streamed, rows[10:])
    query = start(
        stream_input(spark, str(tmp_path), streamed),
        read_input(spark, sample_dir, static),
        store,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        events.forget()
        write_table(tmp_path, streamed, rows[:10])
        query.processAllAvailable()
    finally:
        query.stop()
    assert events.rows_written() < 100 and max(map(sum, events.shuffled_rows())) < 100
    assert events.actions_reading("registry_raw") == 0
    assert_matches_sql(store.read(table), statement, sample_dir)


def test_late_duplicate_does_not_trigger_full_scan_of_stored_ids(
    spark, store, tmp_path, events
):
    def ingest_lines(ids) -> None:
        write_table(
            tmp_path,
            "ledger_lines",
            [(line_id, *odd_rows.TABLES["ledger_lines"][0][1:]) for line_id in ids],
        )
        events.forget()
        streams.stream_dedup_lines(spark, str(tmp_path), store.root.path)

    for ids in (range(10), range(10, 5000), [3, 5000]):
        ingest_lines(ids)
    assert events.rows_scanned() < 100
    assert store.read(ledger.LANDED_LINES).count() == 5001
