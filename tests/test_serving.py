"""Tests for point lookups, SQL scripts, the database connector and the CLI."""

import json
from decimal import Decimal

import pytest

from quarterbook import cli
from quarterbook.errors import InvalidPageError, ScriptError
from quarterbook.frames import is_broadcastable
from quarterbook.jobs import sql_scripts
from quarterbook.operators import dashboard, paging
from quarterbook.operators.registry import PORTUGUESE
from quarterbook.plans import service
from quarterbook.sources.inputs import read_input, read_inputs
from tests import odd_rows
from tests.builders import (
    make_archive,
    cnpj,
    make_company_rows,
    make_df,
    make_listing_html,
    with_row_numbers,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def tables(spark, odd_dir):
    return read_inputs(spark, odd_dir, "companies", "expenses")


def test_single_search_matches_batch_results(spark, tables):
    searches = [
        (None, None, 2, 5),
        ("SAÚDE", "sp", 1, 10),
        ("a%A", None, 1, 2),
        ("_\\", "", 1, 1),
    ]
    searches += [("none", None, 9, 10), ("", None, 2**31 - 1, 100)]
    requests_df = make_df(
        spark,
        "api_requests",
        with_row_numbers(("list", None, *search) for search in searches),
    )
    batch_rows = collect_sorted_rows(
        paging.answer_list_requests(requests_df, tables[0])
    )
    assert [
        collect_sorted_rows(paging.get_registry_page(tables[0], *search))
        for search in searches
    ] == [[row[2:]] for row in batch_rows]


def test_search_matches_sql_when_registry_is_too_large_to_broadcast(
    spark, sample_dir, configure, scalable_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    assert not is_broadcastable(read_input(spark, sample_dir, "companies"))
    assert_matches_sql(
        service.company_list_pages(spark, sample_dir),
        service.COMPANY_LIST_PAGES_SQL,
        sample_dir,
    )


def test_matches_beyond_last_requested_page_are_counted_but_not_shuffled(
    spark, configure, events, monkeypatch
):
    # Simulate a large registry, which is neither broadcast nor repartitioned up front.
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    monkeypatch.setattr("quarterbook.operators.search.spread", lambda df: df)
    companies_df = spark.range(26_000).selectExpr(
        "id",
        "lpad(id, 14, '0') AS cnpj",
        "char(ascii('A') + id % 26) AS razao_social",
        *(f"'SP' AS {name}" for name in ("registro_ans", "modalidade", "uf")),
    )
    # The first requested page contains the last A and the first two Bs; the second is past the end of the results.
    requests = with_row_numbers(
        ("list", None, None, None, *page) for page in [(334, 3), (9_000, 3)]
    )
    responses_df = paging.answer_list_requests(
        make_df(spark, "api_requests", requests), companies_df
    )
    assert collect_sorted_rows(responses_df, "request_id", "total", "data.id") == [
        (1, 26_000, (25_974, 1, 27)),
        (2, 26_000, ()),
    ]
    assert max(map(sum, events.shuffled_rows())) < 3_000


def test_history_pagination_returns_each_row_once_and_keeps_totals_past_last_page(
    tables,
):
    pages = [
        paging.get_expense_history(*tables, cnpj(3), page_no).first()
        for page_no in range(1, 5)
    ]
    quarters = [(row.ano, row.trimestre) for page in pages for row in page.data]
    assert [len(page.data) for page in pages] == [10, 10, 2, 0]
    assert {(page.total, page.pages) for page in pages} == {(22, 3)}
    assert quarters == sorted(set(quarters), reverse=True)


def test_point_lookup_pushes_filter_down_to_scan(tables, events):
    detail_df = paging.get_company_detail(*tables, f"00.000.003/0001-{cnpj(3)[12:]}")
    assert collect_sorted_rows(detail_df, "total_despesas", "num_trimestres") == [
        (1100, 22)
    ]
    scans = [step for step in events.steps() if step.startswith("FileScan")]
    assert scans and all(f"EqualTo(cnpj,{cnpj(3)})" in scan for scan in scans)


def test_unknown_company_returns_no_rows(tables):
    assert paging.get_company_detail(*tables, cnpj(99)).isEmpty()
    assert paging.get_expense_history(*tables, f" {cnpj(1)}").isEmpty()


@pytest.mark.parametrize(("page_no", "page_size"), [(0, 10), (1, 0), (1, 101)])
def test_rejects_out_of_range_page_parameters(tables, page_no, page_size):
    with pytest.raises(InvalidPageError):
        paging.get_registry_page(tables[0], page_no=page_no, page_size=page_size)


def test_splits_script_on_semicolons_outside_quotes_and_comments():
    script = "\\echo 'it's on'\n-- a; b\nSELECT /*+ COALESCE(1) */ ';--''' AS `a;` /* ; */;;\nSELECT '::numeric'"
    assert sql_scripts.split_statements(script) == [
        "SELECT /*+ COALESCE(1) */ ';--''' AS `a;`",
        "SELECT '::numeric'",
    ]


def test_postgresql_numeric_cast_preserves_decimal_places(spark, odd_dir):
    script = """
        CREATE OR REPLACE TEMP VIEW small AS SELECT * FROM despesas_agregadas WHERE total_despesas < 1;
        SELECT ROUND(a.total_despesas::numeric, 2), d.valor_despesas::numeric(5,1), o.uf
        FROM small a JOIN despesas_consolidadas d USING (razao_social) JOIN operadoras_cadastro o USING (cnpj);"""
    assert collect_sorted_rows(service.run_sql_script(spark, odd_dir, script)) == [
        (Decimal("0.01"), 0, "SP")
    ]


def test_double_quotes_delimit_identifiers_and_single_quotes_delimit_literals(
    spark, odd_dir, tables
):
    state_counts_df = service.run_sql_script(
        spark, odd_dir, 'SELECT "uf", count(*) FROM operadoras_cadastro GROUP BY "uf"'
    )
    assert collect_sorted_rows(state_counts_df) == collect_sorted_rows(
        tables[0].groupBy("uf").count()
    )
    (quoted_df,) = sql_scripts.run_script(
        spark, r"""SELECT 'a\' AS "it's; ""x"" `y`", 'it''s; "b"' AS b, E'\t\'' AS c"""
    )
    assert quoted_df.first().asDict() == {
        'it\'s; "x" `y`': "a\\",
        "b": 'it\'s; "b"',
        "c": "\t'",
    }


def test_script_report_preserves_order_and_counts_empty_result_sets(
    spark, odd_dir, as_on_a_cluster
):
    script = """
        CREATE OR REPLACE TEMP VIEW numbers AS SELECT id FROM range(100);
        SELECT id, NULL AS id FROM numbers ORDER BY 1 DESC;
        SELECT id FROM numbers WHERE false;
        SELECT 'twice' AS "a;b" FROM range(2)"""
    descending_rows = [
        (1, 100 - number, ("id", "id"), (str(number), None))
        for number in reversed(range(100))
    ]
    duplicate_rows = [(3, row_no, ("a;b",), ("twice",)) for row_no in (1, 2)]
    assert (
        collect_sorted_rows(service.analysis_script_report(spark, odd_dir, script))
        == descending_rows + duplicate_rows
    )


@pytest.mark.parametrize(
    ("statement", "error"),
    [
        ("SELECT nope", "UNRESOLVED_COLUMN"),
        ("SELECT 1 / id FROM range(1)", "DIVIDE_BY_ZERO"),
    ],
)
def test_script_error_includes_failing_statement_and_cause(spark, statement, error):
    with pytest.raises(ScriptError, match=f"(?s)statement 2 failed: SELECT.*{error}"):
        sql_scripts.run_script(spark, f"SELECT 1; {statement}; SELECT 3")


def test_single_search_sorts_with_portuguese_collation(spark):
    companies_df = make_df(
        spark,
        "companies",
        make_company_rows(
            (1, "Zeta", None), (2, "éter", None), (3, "Eter", None), (4, "alfa", None)
        ),
    )
    assert collect_sorted_rows(paging.get_registry_page(companies_df), "data.id") == [
        ((3, 1, 4, 2),)
    ]
    assert collect_sorted_rows(
        paging.get_registry_page(companies_df, page_size=3, collation=PORTUGUESE),
        "data.id",
    ) == [((4, 2, 3),)]


@pytest.fixture
def run(spark, store, capsys):
    def run_cli(*args, status=0):
        assert cli.main([*map(str, args), "--store", store.root.path]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_cli_end_to_end_from_mirrored_site(run, tmp_path):
    site_files = {
        "filings/index.html": make_listing_html("2025/").encode(),
        "filings/2025/index.html": make_listing_html(
            "1T2025.zip", "2T2025.zip"
        ).encode(),
        "filings/2025/1T2025.zip": make_archive(
            {"1T2025.csv": f"{odd_rows.HEADER}01;Eventos;10,50"}
        ),
        "filings/2025/2T2025.zip": make_archive(
            {"2T2025.csv": f"{odd_rows.HEADER}01;Sinistros;20"}
        ),
        "registry/index.html": make_listing_html("active.csv").encode(),
        "registry/active.csv": f"REGISTRO_OPERADORA;CNPJ;Razao_Social;UF\n01;{cnpj(1)};SAÚDE;SP".encode(),
        "total.sql": b"SELECT total_despesas FROM aggregates;",
    }
    for name, content in site_files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)

    assert "holds no registry" in run("load", status=1)
    assert "PATH_NOT_FOUND" in run("ingest", tmp_path / "elsewhere", status=1)
    assert "holds no warehouse" in run("dashboard", status=1)
    run(
        "etl",
        "--filings",
        tmp_path / "filings",
        "--registry",
        tmp_path / "registry",
        "--decimal-comma",
    )
    run("load", "--strict")

    assert (
        json.loads(run("search", "saú", "--uf", "sp"))["data"][0]["modalidade"] is None
    )
    assert json.loads(run("company", cnpj(1)))["total_despesas"] == 30.5
    assert (
        json.loads(run("history", cnpj(1), "--size", 1, "--page", 2))["data"][0][
            "trimestre"
        ]
        == "1T"
    )
    assert json.loads(run("dashboard"))["distribuicao_uf"][0]["percentual"] == 100
    assert "no such company" in run("company", cnpj(2), status=1)
    assert "30.50" in run("sql", tmp_path / "total.sql")
    run("ingest", tmp_path / "filings")
    assert "count\tnew_archives\t2" in run("status")


def test_cli_runs_named_query(run, spark, odd_dir, store, tmp_path):
    run("query", "export_registry", "--data", odd_dir, "--save", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7
    assert list(store.current().folders) == ["registry"]
    assert "publishes nothing" in run(
        "query", "top_growth", "--data", odd_dir, status=1
    )


def test_dashboard_scans_expenses_once(spark, sample_dir, events):
    expenses_df, companies_df = read_inputs(spark, sample_dir, "expenses", "companies")
    dashboard.build_snapshot(expenses_df, companies_df).collect()
    assert events.rows_scanned() < 2 * expenses_df.count()
