"""Plans that compute query service responses in batch from a table of API requests."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs import sql_scripts, warehouse
from quarterbook.operators import companies, dashboard, paging, search
from quarterbook.plans import rankings, states
from quarterbook.plans import sql_terms as sql
from quarterbook.sources.inputs import read_input, read_inputs
from quarterbook.sources.store import Store

_REQUESTS_SQL = """
    SELECT *, page_no >= 1 AND page_size BETWEEN 1 AND 100 AS is_valid, (page_no - 1::BIGINT) * page_size AS skipped
    FROM (SELECT * REPLACE (coalesce(page_no, 1) AS page_no, coalesce(page_size, 10) AS page_size,
                            regexp_replace(cnpj, '[./-]', '', 'g') AS cnpj) FROM api_requests)"""
_PAGE_SQL = """
    request_id, status, page_no, page_size, IF(status = 200, len(found), NULL) AS total,
    IF(status = 200, greatest(ceil(len(found) / page_size), 1), NULL)::BIGINT AS pages,
    IF(status = 200, found[skipped + 1 : skipped + page_size], NULL) AS data"""


def company_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a paginated response for each registry search, filtered by name or tax ID and by state."""
    return paging.answer_list_requests(
        *read_inputs(spark, data_dir, "api_requests", "companies")
    )


COMPANY_LIST_PAGES_SQL = f"""
    SELECT {_PAGE_SQL}
    FROM (SELECT *, IF(is_valid, 200, 422) AS status, (
              SELECT coalesce(list(struct_pack(c.id, c.cnpj, c.razao_social, c.registro_ans, c.modalidade, c.uf)
                                   ORDER BY c.razao_social, c.cnpj), [])
              FROM companies c
              WHERE (r.search_term IS NULL OR lower(c.razao_social) LIKE '%' || lower(r.search_term) || '%'
                     OR c.cnpj LIKE '%' || r.search_term || '%')
                AND (coalesce(r.uf, '') = '' OR c.uf = upper(r.uf))) AS found
          FROM ({_REQUESTS_SQL}) r WHERE route = 'list')"""


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and matching companies per search term, to identify searches with no results."""
    return search.build_term_report(
        *read_inputs(spark, data_dir, "api_requests", "companies")
    )


SEARCH_TERM_REPORT_SQL = """
    SELECT *, (SELECT count(*) FROM companies
               WHERE lower(razao_social) LIKE '%' || term || '%' OR cnpj LIKE '%' || term || '%') AS n_companies
    FROM (SELECT lower(search_term) AS term, count(*) AS n_requests FROM api_requests
          WHERE route = 'list' AND search_term != '' GROUP BY ALL)"""


def company_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's registry fields with its expense total and number of quarters."""
    return companies.build_company_details(
        *read_inputs(spark, data_dir, "companies", "expenses")
    )


COMPANY_DETAIL_SQL = sql.COMPANY_DETAILS


def company_detail_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a response for each company detail request."""
    return paging.answer_detail_requests(
        *read_inputs(spark, data_dir, "api_requests", "companies", "expenses")
    )


COMPANY_DETAIL_LOOKUPS_SQL = f"""
    SELECT request_id, r.cnpj, IF(d.id IS NULL, 404, 200) AS status, d.* EXCLUDE (cnpj)
    FROM ({_REQUESTS_SQL}) r LEFT JOIN ({sql.COMPANY_DETAILS}) d ON r.cnpj = d.cnpj WHERE route = 'detail'"""


def expense_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a paginated response for each expense history request, latest quarter first."""
    return paging.answer_history_requests(
        *read_inputs(spark, data_dir, "api_requests", "companies", "expenses")
    )


EXPENSE_HISTORY_PAGES_SQL = f"""
    SELECT {_PAGE_SQL}
    FROM (SELECT *, CASE WHEN NOT is_valid THEN 422 WHEN cnpj IN (SELECT cnpj FROM companies) THEN 200 ELSE 404 END
                    AS status, (
              SELECT coalesce(list(struct_pack(e.id, e.cnpj, e.razao_social, e.trimestre, e.ano, e.valor_despesas)
                                   ORDER BY e.ano DESC, e.trimestre DESC), [])
              FROM expenses e WHERE e.cnpj = r.cnpj) AS found
          FROM ({_REQUESTS_SQL}) r WHERE route = 'history')"""


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the company count and the sum, mean and count of all expenses."""
    return dashboard.compute_overall_totals(
        *read_inputs(spark, data_dir, "expenses", "companies")
    )


OVERALL_TOTALS_SQL = f"""
    SELECT (SELECT count(*) FROM companies) AS total_operadoras, {sql.total()} AS total_despesas,
           coalesce({sql.mean("valor_despesas")}, 0) AS media_despesas, count(*) AS total_registros
    FROM expenses"""


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the dashboard snapshot of overall totals, top companies and distribution by state."""
    store = Store(spark, out_dir)
    warehouse.publish_dashboard(
        *read_inputs(spark, data_dir, "expenses", "companies"), store
    )
    return store.read(warehouse.DASHBOARD)


DASHBOARD_SNAPSHOT_SQL = f"""
    SELECT (SELECT totals FROM ({OVERALL_TOTALS_SQL}) totals) AS gerais,
           (SELECT coalesce(list(struct_pack(cnpj, razao_social, total_despesas, uf) ORDER BY pos), [])
            FROM ({sql.TOP_COMPANIES})) AS top_operadoras,
           (SELECT coalesce(list(shares ORDER BY total_despesas DESC, uf), []) FROM ({sql.STATE_SHARES}) shares)
           AS distribuicao_uf"""


def dashboard_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a response for each statistics request, all served from a single stored snapshot."""
    requests = read_input(spark, data_dir, "api_requests")
    return paging.answer_stats_requests(
        requests, dashboard_snapshot(spark, data_dir, out_dir)
    )


DASHBOARD_REQUESTS_SQL = f"""
    SELECT request_id, 200 AS status, document.* FROM api_requests
    JOIN ({DASHBOARD_SNAPSHOT_SQL}) document ON route = 'stats'"""

STATE_LEADERS_SCRIPT = """
    -- Each state's largest company name, and the state's expenses in the newest year.
    CREATE OR REPLACE TEMPORARY VIEW newest_year_by_state AS
    SELECT uf, sum(valor_despesas) AS total
    FROM expenses JOIN companies USING (cnpj)
    WHERE ano = (SELECT max(ano) FROM expenses)
    GROUP BY uf;

    SELECT uf, razao_social, total_despesas, CAST(total AS DECIMAL(20,2)) AS state_newest_year
    FROM (SELECT *, row_number() OVER (PARTITION BY uf ORDER BY total_despesas DESC, razao_social) AS place
          FROM aggregates)
    JOIN newest_year_by_state USING (uf)
    WHERE place = 1;"""


def run_sql_script(
    spark: SparkSession, data_dir: str, script: str = STATE_LEADERS_SCRIPT
) -> DataFrame:
    """Run a SQL script against the ``companies``, ``expenses`` and ``aggregates`` views and return its last result."""
    sql_scripts.register_views(*read_inputs(spark, data_dir, "companies", "expenses"))
    return sql_scripts.run_script(spark, script)[-1]


RUN_SQL_SCRIPT_SQL = f"""
    SELECT uf, razao_social, {sql.total()} AS total_despesas,
           sum(sum(valor_despesas) FILTER (ano = (SELECT max(ano) FROM expenses))) OVER (PARTITION BY uf)::DECIMAL(20,2)
           AS state_newest_year
    FROM ({sql.EXPENSES_WITH_STATE}) WHERE uf IS NOT NULL GROUP BY uf, razao_social
    QUALIFY row_number() OVER (PARTITION BY uf ORDER BY total_despesas DESC, razao_social) = 1
        AND state_newest_year IS NOT NULL"""


STANDING_ANALYSES_SCRIPT = """
    -- The load check; then the three standing analyses.
    SELECT "tabela", "registros"
    FROM (SELECT 1 AS "step", 'companies' AS "tabela", count(*) AS "registros" FROM companies
          UNION ALL SELECT 2, 'expenses', count(*) FROM expenses
          UNION ALL SELECT 3, 'aggregates', count(*) FROM aggregates)
    ORDER BY "step";

    -- The five companies that grew most from their own first quarter to their own last.
    SELECT *, round(("despesa_final" - "despesa_inicial") * 100 / "despesa_inicial", 2) AS "crescimento_percentual"
    FROM (SELECT max("razao_social") AS "razao_social", "cnpj",
                 min_by("valor_despesas", ("ano", "trimestre")) AS "despesa_inicial",
                 max_by("valor_despesas", ("ano", "trimestre")) AS "despesa_final"
          FROM expenses GROUP BY "cnpj" HAVING count(*) > 1)
    WHERE least("despesa_inicial", "despesa_final") > 0
    ORDER BY "crescimento_percentual" DESC, "cnpj" LIMIT 5;

    -- The five states with the highest expenses. Each company is totalled before it meets its state.
    SELECT "uf", sum("amount") AS "total_despesas", round(sum("amount") / sum("quarters"), 2) AS "media_por_operadora",
           count(*) AS "num_operadoras", sum("quarters") AS "num_registros_trimestrais"
    FROM (SELECT "cnpj", sum("valor_despesas")::numeric(18,2) AS "amount", count(*) AS "quarters"
          FROM expenses GROUP BY "cnpj")
    JOIN companies USING ("cnpj")
    WHERE "uf" IS NOT NULL GROUP BY "uf"
    ORDER BY "total_despesas" DESC, "uf" LIMIT 5;

    -- Companies above the overall mean in two quarters or more. Multiplying out keeps the comparison exact.
    WITH whole AS (SELECT sum("valor_despesas") AS "amount", count(*) AS "quarters" FROM expenses)
    SELECT count(*) AS "total_operadoras",
           (SELECT round("amount" / nullif("quarters", 0), 2) FROM whole) AS "media_geral_despesas"
    FROM (SELECT "cnpj" FROM expenses
          WHERE "valor_despesas" * (SELECT "quarters" FROM whole) > (SELECT "amount" FROM whole)
          GROUP BY "cnpj", "razao_social" HAVING count(*) > 1);"""


def analysis_script_report(
    spark: SparkSession, data_dir: str, script: str = STANDING_ANALYSES_SCRIPT
) -> DataFrame:
    """Return all result rows of a SQL script as text. Defaults to table row counts and the standard analyses."""
    sql_scripts.register_views(*read_inputs(spark, data_dir, "companies", "expenses"))
    return sql_scripts.build_report(sql_scripts.run_script(spark, script))


def _build_result_report_sql(result_no: int, query: str, header: str) -> str:
    fields = ", ".join(f"{name}::TEXT" for name in header.split())
    return f"""
    SELECT {result_no} AS result_no, pos::BIGINT AS row_no, {header.split()} AS header, [{fields}] AS fields
    FROM ({query})"""


_TABLE_COUNTS_SQL = f"""
    SELECT 1 AS pos, 'companies' AS tabela, count(*) AS registros FROM companies
    UNION ALL SELECT 2, 'expenses', count(*) FROM expenses
    UNION ALL SELECT 3, 'aggregates', count(DISTINCT (razao_social, uf)) FROM ({sql.EXPENSES_WITH_STATE})"""

ANALYSIS_SCRIPT_REPORT_SQL = " UNION ALL ".join(
    _build_result_report_sql(result_no, *query_and_header)
    for result_no, query_and_header in enumerate(
        [
            (_TABLE_COUNTS_SQL, "tabela registros"),
            (
                rankings.TOP_GROWTH_SQL,
                "razao_social cnpj despesa_inicial despesa_final crescimento_percentual",
            ),
            (
                states.STATE_DISTRIBUTION_SQL,
                "uf total_despesas media_por_operadora num_operadoras num_registros_trimestrais",
            ),
            (
                f"SELECT 1 AS pos, * FROM ({rankings.ABOVE_AVERAGE_COUNT_SQL})",
                "total_operadoras media_geral_despesas",
            ),
        ],
        start=1,
    )
)
