"""Tests for the warehouse state after load and maintenance jobs, beyond the rows their queries return."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from quarterbook.errors import ConstraintError
from quarterbook.jobs import maintenance, warehouse
from quarterbook.jobs.warehouse import (
    AGGREGATES,
    COMPANIES,
    EXPENSES,
    REJECTED_COMPANIES,
    REJECTED_EXPENSES,
)
from quarterbook.operators import constraints
from quarterbook.plans.warehouse import cascade_rekey, refresh_aggregates
from quarterbook.sources.inputs import read_input, read_inputs
from quarterbook.sources.store import Store
from tests.builders import (
    cnpj,
    make_company_rows,
    make_expense_rows,
    make_df,
    instant,
    with_row_numbers,
    write_table,
)
from tests.compare import collect_sorted_rows

VALID_COMPANIES = [(cnpj(1), "R1", "A", None, "SP"), (cnpj(2), None, "B", None, None)]
VALID_EXPENSES = [
    (cnpj(1), "A", "1T", "2025", "10"),
    (cnpj(1), "A", "2T", "2025", "30"),
    (cnpj(2), "B", "2T", "2025", "7"),
]


@pytest.fixture
def load(spark, store):
    def run(companies=(), expenses=(), **options):
        staged_companies = make_df(
            spark, "staged_companies", with_row_numbers([*VALID_COMPANIES, *companies])
        )
        warehouse.load(
            staged_companies,
            make_staged_expenses_df(spark, *VALID_EXPENSES, *expenses),
            store,
            **options,
        )

    return run


def make_staged_expenses_df(spark, *expenses):
    return make_df(spark, "staged_expenses", with_row_numbers(expenses))


def collect_business_rows(store):
    return [
        collect_sorted_rows(store.read(table).drop("created_at"))
        for table in (COMPANIES, EXPENSES, AGGREGATES)
    ]


def test_load_assigns_ids_and_timestamps_and_is_idempotent(store, load):
    load()
    first_load_rows = collect_business_rows(store)
    for table, count in ((COMPANIES, 2), (EXPENSES, 3), (AGGREGATES, 2)):
        assert collect_sorted_rows(
            store.read(table).selectExpr("count(DISTINCT id)", "count(created_at)")
        ) == [(count, count)]
    assert collect_sorted_rows(
        store.read(AGGREGATES), "razao_social", "uf", "desvio_padrao"
    ) == [
        ("A", "SP", Decimal("14.14")),
        ("B", "N/A", None),
    ]
    load()
    assert collect_business_rows(store) == first_load_rows


def test_rejected_rows_are_quarantined_with_raw_values_and_reason(store, load):
    load(
        [(cnpj(1), None, "AGAIN", None, None), (cnpj(3), None, None, None, "S")],
        [
            (cnpj(1), "A", "1T", " 2025", "11"),
            (cnpj(3), "C", "1T", "2025", "1"),
            (cnpj(1), "A", "5T", "2025", "n/d"),
        ],
    )
    assert collect_sorted_rows(
        store.read(REJECTED_COMPANIES), "src_order", "reason"
    ) == [
        (3, "repeated key"),
        (4, "invalid razao_social, uf"),
    ]
    assert collect_sorted_rows(
        store.read(REJECTED_EXPENSES), "src_order", "ano", "valor_despesas", "reason"
    ) == [
        (4, " 2025", "11", "repeated key"),
        (5, "2025", "1", "unknown company"),
        (6, "2025", "n/d", "invalid trimestre, valor_despesas"),
    ]


def test_unknown_company_reason_takes_precedence_over_duplicate_key(store, load):
    load(expenses=[(cnpj(3), "C", "1T", "2025", "1")] * 2)
    assert collect_sorted_rows(
        store.read(REJECTED_EXPENSES), "src_order", "reason"
    ) == [
        (4, "unknown company"),
        (5, "unknown company"),
    ]


def test_hot_company_key_does_not_skew_shuffle_partitions(
    spark, as_on_a_cluster, configure, events
):
    configure({"spark.sql.adaptive.enabled": "false"})
    staged_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS src_order",
        "string(IF(id % 2 = 0, 0, id)) AS cnpj",
        *(
            "'A' AS razao_social",
            "'1T' AS trimestre",
            "'2025' AS ano",
            "'5' AS valor_despesas",
        ),
    )
    accepted_df, rejected_df = constraints.split_staged_expenses(
        staged_df, spark.range(100).selectExpr("string(id) AS cnpj")
    )
    assert accepted_df.count() == 51
    assert collect_sorted_rows(rejected_df.groupBy("reason").count()) == [
        ("repeated key", 19_999),
        ("unknown company", 19_950),
    ]
    assert max(map(max, events.shuffled_rows())) < 10_000


def test_strict_load_drops_expenses_missing_cnpj_or_name_and_raises_on_other_invalid_rows(
    store, load
):
    load(
        expenses=[(None, "A", "3T", "2025", "1"), (cnpj(1), None, "3T", "2025", "1")],
        strict=True,
    )
    assert store.read(EXPENSES).count() == len(VALID_EXPENSES)
    with pytest.raises(ConstraintError, match="row 3 of companies: invalid cnpj"):
        load(companies=[("1", None, "C", None, None)], strict=True)
    with pytest.raises(ConstraintError, match="row 4 of expenses: repeated key"):
        load(
            companies=[(cnpj(3), None, "C", None, None)],
            expenses=VALID_EXPENSES[:1],
            strict=True,
        )
    assert (store.current().number, store.read(COMPANIES).count()) == (
        1,
        len(VALID_COMPANIES),
    )


def test_load_fails_if_export_is_missing(store, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warehouse.load_exports(
            str(tmp_path / "registry.csv"), str(tmp_path / "expenses.csv"), store
        )


@pytest.mark.parametrize(
    ("job", "rows_after"),
    [(maintenance.reload_periods, 3), (maintenance.upsert_expenses, 4)],
)
def test_incremental_load_rewrites_only_affected_partitions_and_preserves_ids(
    spark, store, load, job, rows_after
):
    load()
    before = store.current()
    staged_df = make_staged_expenses_df(
        spark, (cnpj(1), "A", "2T", "2025", "31"), (cnpj(1), "A", "3T", "2025", "5")
    )
    job(staged_df, store)
    after = store.current()

    unchanged_dirs = set(before.locations(EXPENSES)) & set(after.locations(EXPENSES))
    assert [Path(directory).name for directory in unchanged_dirs] == ["trimestre=1T"]
    old_rows, new_rows = (
        collect_sorted_rows(
            release.read(EXPENSES), "id", "created_at", "cnpj", "trimestre"
        )
        for release in (before, after)
    )
    assert len(new_rows) == rows_after
    assert set(new_rows[:-1]) <= set(old_rows) and new_rows[-1][0] > old_rows[-1][0]
    assert collect_sorted_rows(
        after.read(AGGREGATES).filter("uf = 'SP'"), "total_despesas"
    ) == [(46,)]

    job(staged_df, store)
    assert collect_sorted_rows(store.read(EXPENSES)) == collect_sorted_rows(
        after.read(EXPENSES)
    )


def test_upsert_companies_preserves_ids_and_refreshes_dashboard(spark, store, load):
    load()
    assert collect_sorted_rows(
        warehouse.get_or_build_dashboard(store), "distribuicao_uf.uf"
    ) == [(("SP",),)]
    original_rows = collect_sorted_rows(
        store.read(COMPANIES), "id", "created_at", "cnpj"
    )
    staged_df = make_df(
        spark,
        "staged_companies",
        [(1, cnpj(3), None, "C", None, None), (2, cnpj(1), None, "A", None, "RJ")],
    )
    maintenance.upsert_companies(staged_df, store)

    *existing_rows, inserted_row = collect_sorted_rows(
        store.read(COMPANIES), "id", "created_at", "cnpj"
    )
    assert (existing_rows, inserted_row[0]) == (original_rows, 3)
    assert collect_sorted_rows(
        warehouse.get_or_build_dashboard(store), "distribuicao_uf.uf"
    ) == [(("RJ",),)]
    assert set(
        collect_sorted_rows(maintenance.upsert_companies(staged_df, store), "outcome")
    ) == {("unchanged",)}


@pytest.fixture
def odd_warehouse(spark, odd_dir, store):
    tables = {
        table: read_input(spark, odd_dir, table.name) for table in (COMPANIES, EXPENSES)
    }
    warehouse.bootstrap_tables(store, tables)
    return tables


def test_delete_leaves_other_rows_unchanged_and_is_idempotent(
    spark, odd_dir, store, odd_warehouse
):
    for _ in range(2):
        maintenance.delete_companies(
            read_input(spark, odd_dir, "company_changes"), store
        )
        for table, df in odd_warehouse.items():
            assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
                df.filter(df.cnpj != cnpj(3))
            )


def test_initial_rows_are_written_once_and_never_overwrite_stored_rows(
    spark, odd_dir, store
):
    initial_tables = {
        table: read_input(spark, odd_dir, table.name) for table in (COMPANIES, EXPENSES)
    }
    maintenance.delete_companies(
        make_df(spark, "company_changes", [(1, "delete", cnpj(1), None)]),
        store,
        initial_tables,
    )
    assert store.superseded() == []
    maintenance.delete_companies(
        make_df(spark, "company_changes", [(2, "delete", cnpj(2), None)]),
        store,
        initial_tables,
    )
    for table, df in initial_tables.items():
        assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
            df.filter(~df.cnpj.isin(cnpj(1), cnpj(2)))
        )


def test_rekey_changes_only_key_column_and_records_rejection_reasons(
    spark, odd_dir, store, odd_warehouse
):
    maintenance.rekey_companies(read_input(spark, odd_dir, "company_changes"), store)
    for table, df in odd_warehouse.items():
        assert collect_sorted_rows(
            store.read(table).drop("cnpj")
        ) == collect_sorted_rows(df.drop("cnpj"))
    reasons = dict(
        collect_sorted_rows(store.read(maintenance.REJECTED_REKEYS), "cnpj", "reason")
    )
    assert [reasons.get(cnpj(number)) for number in (1, 2, 4, 7, 31)] == [
        None,
        "malformed target",
        "target wanted twice",
        "target in use",
        "unknown company",
    ]


def test_rekey_rerun_skips_chained_changes_but_applies_new_requests(
    spark, store, tmp_path
):
    write_table(tmp_path, "companies", make_company_rows((1, "A", None)))
    write_table(tmp_path, "expenses", make_expense_rows((1, "A", "1T2025", "1")))
    write_table(
        tmp_path,
        "company_changes",
        [(1, "rekey", cnpj(1), cnpj(2)), (2, "rekey", cnpj(2), cnpj(3))],
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(
                cascade_rekey(spark, str(tmp_path), store.root.path), "old_cnpj", "cnpj"
            )
            == [(cnpj(1), cnpj(2))] * 2
        )
    assert store.current().number == 1

    write_table(tmp_path, "company_changes", [(3, "rekey", cnpj(2), cnpj(4))])
    assert (
        collect_sorted_rows(
            cascade_rekey(spark, str(tmp_path), store.root.path), "old_cnpj", "cnpj"
        )
        == [(cnpj(2), cnpj(4))] * 2
    )
    assert collect_sorted_rows(
        store.read(maintenance.REJECTED_REKEYS), "change_id", "reason"
    ) == [(2, "unknown company")]


def test_key_violations_are_detected_and_block_changes(spark, store):
    companies = make_df(
        spark,
        "companies",
        make_company_rows(
            (1, "A", None), (2, "B", None), (2, "B", None), (4, "D", None)
        ),
    )
    expense_keys = [
        (1, "1T2020"),
        (1, "1T2020"),
        (3, "1T2020"),
        (4, "1T2020"),
        (4, "4T2030"),
    ]
    expenses = make_df(
        spark,
        "expenses",
        make_expense_rows(
            *((number, "X", quarter, "1") for number, quarter in expense_keys)
        ),
    )
    assert collect_sorted_rows(
        constraints.find_key_violations(companies, expenses)
    ) == [
        (cnpj(1), "repeated quarter"),
        (cnpj(2), "repeated company"),
        (cnpj(3), "expenses without a company"),
    ]
    warehouse.bootstrap_tables(store, {COMPANIES: companies, EXPENSES: expenses})
    with pytest.raises(ConstraintError):
        maintenance.delete_companies(
            make_df(spark, "company_changes", [(1, "delete", cnpj(4), None)]), store
        )
    assert store.current().number == 1


def test_incremental_aggregates_match_full_rebuild_and_ignore_replayed_batches(
    spark, odd_dir, store, tmp_path
):
    expenses, companies = read_inputs(spark, odd_dir, "expenses", "companies")
    for year_filter in ("ano < 2022", "ano >= 2022", "ano >= 2022", "ano < 2022"):
        last_result = warehouse.merge_into_aggregates(
            expenses.filter(year_filter), companies, store, batch=year_filter
        )
    rebuilt_store = Store(spark, str(tmp_path / "rebuilt"))
    warehouse.publish_aggregates(expenses, companies, rebuilt_store)
    assert collect_business_rows(store) == collect_business_rows(rebuilt_store)
    assert set(collect_sorted_rows(last_result, "outcome")) == {("unchanged",)}


def test_refresh_aggregates_is_idempotent_for_any_cutoff(spark, odd_dir, store):
    cutoffs = map(instant, ["2025-01-01", "2025-01-01", "2022-01-01"])
    results = [
        refresh_aggregates(spark, odd_dir, store.root.path, cutoff)
        for cutoff in cutoffs
    ]
    assert collect_sorted_rows(results[0]) == collect_sorted_rows(results[1])
    assert collect_sorted_rows(results[0].drop("outcome")) == collect_sorted_rows(
        results[2].drop("outcome")
    )


def test_non_positive_aggregate_is_not_published(spark, store):
    expenses = make_df(spark, "expenses", make_expense_rows((1, "A", "1T2025", "-1")))
    with pytest.raises(ConstraintError, match="total_despesas"):
        warehouse.publish_aggregates(expenses, make_df(spark, "companies", []), store)
    assert not store.current().has(AGGREGATES)
