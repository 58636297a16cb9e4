"""Plans for report tables formatted for display."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import reports
from quarterbook.plans import sql_terms as sql
from quarterbook.sources.inputs import read_input, read_inputs


def leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by total expenses, with truncated names and abbreviated amounts."""
    return reports.build_leaderboard(
        *read_inputs(spark, data_dir, "expenses", "companies")
    )


LEADERBOARD_REPORT_SQL = f"""
    SELECT pos, cnpj, total_despesas,
           razao_social[1:30] || IF(length(razao_social) > 30, '...', '') AS table_label,
           razao_social[1:20] || IF(length(razao_social) > 20, '...', '') AS chart_label,
           IF(uf != '', uf, '-') AS uf_label,
           'R$ ' || CASE WHEN total_despesas >= 1e9 THEN {sql.ratio("total_despesas", "1000000000")} || ' bi'
                         WHEN total_despesas >= 1e6 THEN {sql.ratio("total_despesas", "1000000")} || ' mi'
                         WHEN total_despesas >= 1e3 THEN {sql.ratio("total_despesas", "1000")} || ' mil'
                         ELSE total_despesas::TEXT END AS amount_label
    FROM ({sql.TOP_COMPANIES})"""


def company_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each company's detail card, with a formatted tax ID and expense total."""
    return reports.build_report_cards(
        *read_inputs(spark, data_dir, "companies", "expenses")
    )


COMPANY_REPORT_CARDS_SQL = f"""
    SELECT cnpj, printf('%s.%s.%s/%s-%s', cnpj[1:2], cnpj[3:5], cnpj[6:8], cnpj[9:12], cnpj[13:14]) AS cnpj_text,
           IF(razao_social != '', razao_social, 'Operadora') AS title,
           IF(registro_ans != '', registro_ans, '-') AS registro_text,
           IF(modalidade != '', modalidade, '-') AS modalidade_text, IF(uf != '', uf, '-') AS uf_text,
           total_despesas, num_trimestres, {sql.format_currency("total_despesas")} AS total_text
    FROM ({sql.COMPANY_DETAILS})"""


def history_page_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subtotal of each ten-row page in every company's expense history."""
    return reports.compute_history_subtotals(
        *read_inputs(spark, data_dir, "expenses", "companies")
    )


HISTORY_PAGE_SUBTOTALS_SQL = f"""
    SELECT cnpj, page_no, count(*) AS n_rows, {sql.total()} AS subtotal, {sql.format_currency(sql.total())} AS subtotal_text
    FROM (SELECT *, ((row_number() OVER (PARTITION BY cnpj ORDER BY ano DESC, trimestre DESC) + 9) // 10)::INT
                    AS page_no
          FROM expenses SEMI JOIN companies USING (cnpj))
    GROUP BY cnpj, page_no"""


def registry_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row and page numbers to the registry in name order, overall and per state, so pagination is a filter."""
    return reports.directory(read_input(spark, data_dir, "companies"))


REGISTRY_DIRECTORY_SQL = """
    SELECT cnpj, razao_social, uf, row_number() OVER (ORDER BY razao_social, cnpj) AS pos, (pos + 9) // 10 AS page_no,
           IF(uf IS NULL, NULL, row_number() OVER (PARTITION BY uf ORDER BY razao_social, cnpj)) AS state_pos,
           (state_pos + 9) // 10 AS state_page_no
    FROM companies"""
