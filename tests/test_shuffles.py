"""Tests for shuffle behavior when no input is small enough for an automatic broadcast join."""

import pytest

from quarterbook.jobs import warehouse
from quarterbook.operators import accounts, discovery, keys
from quarterbook.plans import rankings
from quarterbook.scratch import materialize
from quarterbook.sources import filings
from quarterbook.sources.inputs import read_input, read_inputs
from tests.builders import make_df, with_row_numbers
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, events):
    df = spark.range(300_000)
    keys_df = spark.range(0, 300_000, 30)
    assert 10_000 <= keys.bloom_filter_by_keys(df, keys_df, ["id"]).count() < 10_050
    assert collect_sorted_rows(
        keys.filter_by_keys(df, keys_df, ["id"])
    ) == collect_sorted_rows(keys_df)
    assert max(map(sum, events.shuffled_rows())) < 21_000


def test_older_archives_are_filtered_at_scan_and_not_shuffled(
    spark, sample_dir, events
):
    pages, archives = read_inputs(spark, sample_dir, "listing_pages", "filing_archives")
    latest = discovery.get_catalog_periods(
        discovery.get_latest_archives(discovery.build_archive_catalog(pages))
    )
    archive_keys = materialize(latest.select(*discovery.ARCHIVE_KEY), "wanted")
    events.forget()
    n_downloaded = len(
        discovery.select_downloaded_archives(archives, archive_keys).collect()
    )
    assert any(
        "In(file_name" in step
        for step in events.steps()
        if step.startswith("FileScan") and "file_bytes" in step
    )
    assert (
        max(map(sum, events.shuffled_rows()))
        == n_downloaded + archive_keys.count()
        < archives.count()
    )


def test_only_workbooks_and_long_texts_are_repartitioned_after_python_stage(
    spark, sample_dir, events
):
    files = read_input(spark, sample_dir, "filing_files")
    formats = [row.file_format for row in filings.parse_filings(files).collect()]
    assert (
        sum(map(sum, events.shuffled_rows()))
        == formats.count("xlsx")
        < formats.count("csv")
    )


@pytest.mark.parametrize("query", [rankings.top_companies, rankings.top_growth])
def test_top_k_is_selected_before_joining_to_avoid_shuffle_joins(
    spark, sample_dir, events, query
):
    assert len(query(spark, sample_dir).collect()) == 5
    assert not [
        step
        for step in events.steps()
        if step.startswith(("SortMergeJoin", "ShuffledHashJoin"))
    ]


def test_load_reads_each_staged_table_once(spark, sample_dir, store, events):
    warehouse.load(
        *read_inputs(spark, sample_dir, "staged_companies", "staged_expenses"), store
    )
    assert (
        events.actions_reading("staged_companies"),
        events.actions_reading("staged_expenses"),
    ) == (1, 1)


def make_trial_balances(spark, filers):
    """Build synthetic balance lines: four quarters of a five-level chart of accounts for each listed filer."""
    codes = ("4", "41", "411", "41111", "4111111", "4111112")
    filing_keys = (
        (2025, f"{quarter}T", str(filer)) for filer in filers for quarter in range(1, 5)
    )
    return make_df(
        spark,
        "balance_lines",
        with_row_numbers(
            (*key, code, None, "1", "2") for key in filing_keys for code in codes
        ),
    )


def test_balance_checks_share_one_shuffle_and_pre_aggregate_skewed_filer(spark, events):
    lines = make_trial_balances(spark, [*range(200), *[0] * 200])
    n_accounts = accounts.compute_account_balances(lines).count()
    events.forget()
    accounts.find_balance_discrepancies(lines).collect()
    assert sum(map(sum, events.shuffled_rows())) < 2.5 * n_accounts
    assert max(map(max, events.shuffled_rows())) < n_accounts / 4


def test_reconciliation_task_count_scales_with_input_size(spark, events, monkeypatch):
    def count_tasks(n_filers):
        accounts.find_balance_discrepancies(
            make_trial_balances(spark, range(n_filers))
        ).collect()
        return len(events.shuffled_rows()[-1])

    monkeypatch.setattr(accounts, "_STORED_BYTES_PER_TASK", 4096)
    assert (
        count_tasks(1)
        == int(spark.conf.get("spark.sql.shuffle.partitions"))
        < count_tasks(3000)
    )
