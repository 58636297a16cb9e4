"""Queries on the distribution of expenses by state."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import states
from quarterbook.operators.companies import compute_company_totals
from quarterbook.plans import sql_terms as sql
from quarterbook.sources.inputs import read_inputs


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by total expenses, with their mean expense and company and record counts."""
    return states.compute_state_distribution(
        *read_inputs(spark, data_dir, "expenses", "companies")
    )


STATE_DISTRIBUTION_SQL = f"""
    SELECT row_number() OVER (ORDER BY sum(valor_despesas) DESC, uf)::INT AS pos, uf, {sql.total()} AS total_despesas,
           {sql.mean("valor_despesas")} AS media_por_operadora, count(DISTINCT cnpj) AS num_operadoras,
           count(*) AS num_registros_trimestrais
    FROM ({sql.EXPENSES_WITH_STATE}) WHERE uf IS NOT NULL GROUP BY uf QUALIFY pos <= 5"""


def state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's percentage of total expenses."""
    expenses_df, companies_df = read_inputs(spark, data_dir, "expenses", "companies")
    return states.compute_state_shares(
        states.compute_state_totals(compute_company_totals(expenses_df), companies_df)
    )


STATE_SHARE_SQL = sql.STATE_SHARES


def top_states_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series for the top ten states by total expenses, in billions."""
    return states.build_chart_series(
        *read_inputs(spark, data_dir, "expenses", "companies")
    )


TOP_STATES_SERIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY sum(valor_despesas) DESC, uf)::INT AS pos, uf, {sql.total()} AS total_despesas,
           sum(valor_despesas) / 1e9 AS billions
    FROM ({sql.EXPENSES_WITH_STATE}) WHERE uf IS NOT NULL GROUP BY uf QUALIFY pos <= 10"""


def state_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market concentration (leader, top-five share and HHI) per state and quarter."""
    return states.compute_market_concentration(
        *read_inputs(spark, data_dir, "expenses", "companies")
    )


STATE_CONCENTRATION_SQL = f"""
    SELECT uf, ano, trimestre, count(*) AS num_operadoras, {sql.total()} AS total_despesas,
           arg_min(cnpj, place) AS leader_cnpj, sum(part) FILTER (place <= 5) AS top_five_share, sum(part * part) AS hhi
    FROM (SELECT *, valor_despesas / sum(valor_despesas) OVER market AS part,
                 row_number() OVER (market ORDER BY valor_despesas DESC, cnpj) AS place
          FROM ({sql.EXPENSES_WITH_STATE}) WHERE uf IS NOT NULL AND valor_despesas > 0
          WINDOW market AS (PARTITION BY uf, ano, trimestre))
    GROUP BY ALL"""


def expense_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact expense quartiles per state and quarter. Unlike the mean, they are robust to outliers."""
    return states.compute_quartiles(
        *read_inputs(spark, data_dir, "expenses", "companies")
    )


EXPENSE_MEDIANS_SQL = f"""
    SELECT coalesce(uf, 'N/A') AS uf, ano, trimestre, count(*) AS num_registros,
           quantile_cont(valor_despesas::DOUBLE, 0.25) AS p25, quantile_cont(valor_despesas::DOUBLE, 0.5) AS p50,
           quantile_cont(valor_despesas::DOUBLE, 0.75) AS p75
    FROM ({sql.EXPENSES_WITH_STATE}) GROUP BY ALL"""


def expense_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up expenses by state, company type and year, with subtotals and a grand total."""
    return states.rollup(*read_inputs(spark, data_dir, "expenses", "companies"))


EXPENSE_ROLLUP_SQL = f"""
    SELECT (3 - grouping(uf) - grouping(modalidade) - grouping(ano))::INT AS depth, uf, modalidade, ano,
           {sql.total()} AS total_despesas, {sql.mean("valor_despesas")} AS media_despesas,
           count(DISTINCT cnpj) AS num_operadoras, count(*) AS num_registros
    FROM (SELECT * REPLACE (coalesce(uf, 'N/A') AS uf, coalesce(modalidade, 'N/A') AS modalidade)
          FROM ({sql.EXPENSES_WITH_STATE}))
    GROUP BY ROLLUP (uf, modalidade, ano) HAVING count(*) > 0"""
