"""Plans for ranking companies by growth and total expenses, and comparing them with the mean."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import averages, companies, growth
from quarterbook.plans import sql_terms as sql
from quarterbook.sources.inputs import read_input, read_inputs


def top_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by expense growth between their own first and last quarters."""
    return growth.top_growth(read_input(spark, data_dir, "expenses"))


TOP_GROWTH_SQL = f"""
    SELECT row_number() OVER (ORDER BY crescimento_percentual DESC, cnpj)::INT AS pos, razao_social, cnpj,
           despesa_inicial, despesa_final, crescimento_percentual
    FROM ({sql.COMPANY_GROWTH}) WHERE crescimento_percentual IS NOT NULL QUALIFY pos <= 5"""


def first_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first amount, last amount and growth of every company with at least two quarters."""
    return growth.compute_company_growth(read_input(spark, data_dir, "expenses"))


FIRST_LAST_VALUES_SQL = sql.COMPANY_GROWTH


def growth_leaders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by expense growth in each state."""
    return growth.get_top_growth_by_state(
        *read_inputs(spark, data_dir, "expenses", "companies")
    )


GROWTH_LEADERS_BY_STATE_SQL = f"""
    SELECT uf, row_number() OVER (PARTITION BY uf ORDER BY crescimento_percentual DESC, cnpj)::INT AS pos, cnpj,
           g.razao_social, despesa_inicial, despesa_final, crescimento_percentual
    FROM ({sql.COMPANY_GROWTH}) g JOIN companies USING (cnpj)
    WHERE uf IS NOT NULL AND crescimento_percentual IS NOT NULL QUALIFY pos <= 5"""


def full_span_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by growth over the same period, from the dataset's first quarter to its last."""
    return growth.compute_full_span_growth(read_input(spark, data_dir, "expenses"))


FULL_SPAN_GROWTH_SQL = f"""
    WITH timed AS (SELECT *, {sql.QUARTER_NUMBER} AS t FROM expenses)
    SELECT row_number() OVER (ORDER BY crescimento_percentual DESC, cnpj) AS pos, *
    FROM (SELECT cnpj, a.valor_despesas AS despesa_inicial, z.valor_despesas AS despesa_final,
                 {sql.growth_percent("a.valor_despesas", "z.valor_despesas")} AS crescimento_percentual
          FROM timed a JOIN timed z USING (cnpj)
          WHERE a.t = (SELECT min(t) FROM timed) AND z.t = (SELECT max(t) FROM timed) AND a.t < z.t
            AND a.valor_despesas > 0 AND z.valor_despesas > 0)"""


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by total expenses, with their states."""
    return companies.get_top_companies(
        *read_inputs(spark, data_dir, "expenses", "companies")
    )


TOP_COMPANIES_SQL = sql.TOP_COMPANIES

_COMPARED_SQL = """
    SELECT *, valor_despesas * count(*) OVER () > sum(valor_despesas) OVER () AS above_overall,
           valor_despesas * count(*) OVER same > sum(valor_despesas) OVER same AS above_period
    FROM expenses WINDOW same AS (PARTITION BY ano, trimestre)"""


def rows_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly expenses that exceed the overall mean."""
    return averages.filter_above_mean(read_input(spark, data_dir, "expenses")).drop(
        "created_at"
    )


ROWS_ABOVE_MEAN_SQL = f"""
    SELECT id, cnpj, razao_social, trimestre, ano, valor_despesas FROM ({_COMPARED_SQL}) WHERE above_overall"""


def above_average_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies that exceeded the overall mean in at least two quarters."""
    return averages.count_above_average_companies(
        read_input(spark, data_dir, "expenses")
    )


ABOVE_AVERAGE_COUNT_SQL = f"""
    SELECT count(*) AS total_operadoras, (SELECT {sql.mean("valor_despesas")} FROM expenses) AS media_geral_despesas
    FROM (SELECT 1 FROM ({_COMPARED_SQL}) WHERE above_overall GROUP BY cnpj, razao_social
          HAVING count(DISTINCT (ano, trimestre)) >= 2)"""


def above_average_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that exceeded the overall mean, or the per-quarter mean, in at least two quarters."""
    return averages.find_above_average_companies(
        read_input(spark, data_dir, "expenses")
    )


ABOVE_AVERAGE_COMPANIES_SQL = f"""
    SELECT cnpj, razao_social, count(*) AS n_periods, count(*) FILTER (above_overall) AS n_above_overall,
           count(*) FILTER (above_period) AS n_above_period
    FROM ({_COMPARED_SQL}) GROUP BY ALL HAVING n_above_overall >= 2 OR n_above_period >= 2"""
