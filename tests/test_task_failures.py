"""Tests that jobs produce the same rows when tasks fail midway and are retried, as happens on executor loss."""

import pytest
from pyspark.sql import DataFrame

from quarterbook.jobs import etl, ingest, warehouse
from quarterbook.operators import changes, registry, reports
from quarterbook.sources.inputs import read_inputs
from quarterbook.sources.store import Store
from tests.builders import failing_once
from tests.compare import collect_sorted_rows


def loaded_expenses(
    companies: DataFrame, expenses: DataFrame, store: Store
) -> DataFrame:
    warehouse.load(companies, expenses, store)
    return store.read(warehouse.EXPENSES).drop("created_at")


def ingested_ledger(archives: DataFrame, store: Store) -> DataFrame:
    ingest.ingest_archives(archives, store)
    return store.read(ingest.LEDGER)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (etl.export_consolidated, ("ledger_lines", "registry_raw")),
        (etl.split_by_tax_id, ("registry_raw",)),
        (loaded_expenses, ("staged_companies", "staged_expenses")),
        (ingested_ledger, ("filing_archives",)),
    ],
)
def test_task_retries_do_not_change_stored_rows_ids_or_counts(
    spark, odd_dir, tmp_path, job, tables
):
    inputs = read_inputs(spark, odd_dir, *tables)
    baseline_store = Store(spark, str(tmp_path / "calm"))
    retry_store = Store(spark, str(tmp_path / "troubled"))
    assert collect_sorted_rows(
        job(*map(failing_once, inputs), retry_store)
    ) == collect_sorted_rows(job(*inputs, baseline_store))
    assert retry_store.current().counts == baseline_store.current().counts


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (reports.directory, "companies"),
        (registry.identity_groups, "registry_raw"),
        (changes.final_tax_ids, "company_changes"),
    ],
)
def test_task_retries_do_not_change_multi_stage_operator_output(
    spark, odd_dir, operator, table
):
    (df,) = read_inputs(spark, odd_dir, table)
    assert collect_sorted_rows(operator(failing_once(df))) == collect_sorted_rows(
        operator(df)
    )
