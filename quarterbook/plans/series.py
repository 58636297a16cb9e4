"""Plans for time series analysis of each company's expenses."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import series
from quarterbook.plans import sql_terms as sql
from quarterbook.sources.inputs import read_input


def period_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expense's period labels and its ascending and descending period ranks within its company."""
    return series.rank_periods(read_input(spark, data_dir, "expenses"))


PERIOD_RANKS_SQL = """
    SELECT id, cnpj, ano || trimestre AS periodo, trimestre || ano AS file_label,
           row_number() OVER (PARTITION BY cnpj ORDER BY ano, trimestre)::INT AS rank_inicio,
           row_number() OVER (PARTITION BY cnpj ORDER BY ano DESC, trimestre DESC)::INT AS rank_fim,
           count(*) OVER (PARTITION BY cnpj) AS total_trimestres
    FROM expenses"""


def quarter_over_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter growth, year-over-year growth and the trailing four-quarter total."""
    return series.compute_quarter_over_quarter(read_input(spark, data_dir, "expenses"))


QUARTER_OVER_QUARTER_SQL = f"""
    WITH timed AS (SELECT *, {sql.QUARTER_NUMBER} AS t FROM expenses)
    SELECT e.cnpj, e.ano, e.trimestre, e.valor_despesas,
           {sql.growth_percent("max(p.valor_despesas) FILTER (p.t = e.t - 1)", "e.valor_despesas")} AS qoq_percent,
           {sql.growth_percent("max(p.valor_despesas) FILTER (p.t = e.t - 4)", "e.valor_despesas")} AS yoy_percent,
           {sql.total("IF(p.t > e.t - 4, p.valor_despesas, 0)")} AS trailing_total,
           count(*) FILTER (p.t > e.t - 4) AS trailing_periods
    FROM timed e JOIN timed p ON p.cnpj = e.cnpj AND p.t BETWEEN e.t - 4 AND e.t GROUP BY 1, 2, 3, 4"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive quarters in which a company has no filing."""
    return series.find_reporting_gaps(read_input(spark, data_dir, "expenses"))


REPORTING_GAPS_SQL = f"""
    WITH filed AS (SELECT cnpj, {sql.QUARTER_NUMBER} AS t FROM expenses),
    missing AS (SELECT cnpj, unnest(generate_series(min(t), (SELECT max(t) FROM filed))) AS t FROM filed GROUP BY cnpj
                EXCEPT FROM filed)
    SELECT cnpj, format('{{}}T{{}}', min(t) % 4 + 1, min(t) // 4) AS first_missing,
           format('{{}}T{{}}', max(t) % 4 + 1, max(t) // 4) AS last_missing, count(*)::INT AS n_missing,
           max(t) = (SELECT max(t) FROM filed) AS still_open
    FROM (SELECT *, t - row_number() OVER (PARTITION BY cnpj ORDER BY t) AS run FROM missing) GROUP BY cnpj, run"""


def unusual_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely filing errors: outliers more than three standard deviations from their company's mean."""
    return series.find_outlier_expenses(read_input(spark, data_dir, "expenses"))


UNUSUAL_EXPENSES_SQL = """
    SELECT cnpj, ano, trimestre, valor_despesas, (n * x - s) / sqrt((n * q - s * s) * n / (n - 1)) AS z_score
    FROM (SELECT *, count(*) OVER company AS n, sum(x) OVER company AS s, sum(x * x) OVER company AS q
          FROM (SELECT *, (valor_despesas * 100)::HUGEINT AS x FROM expenses) WINDOW company AS (PARTITION BY cnpj))
    WHERE (n * x - s) * (n * x - s) * (n - 1) > 9 * n * (n * q - s * s)"""


def expense_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each company's expenses, a more stable measure than first-to-last growth."""
    return series.fit_trends(read_input(spark, data_dir, "expenses"))


EXPENSE_TRENDS_SQL = f"""
    SELECT cnpj, count(*) AS n_periods, regr_slope(y, t) AS slope,
           IF(min(y) < max(y), regr_r2(y, t), NULL) AS r_squared,
           avg(y) + regr_slope(y, t) * (max(t) + 1 - avg(t)) AS next_value
    FROM (SELECT cnpj, valor_despesas::DOUBLE AS y, {sql.QUARTER_NUMBER} - 8080 AS t FROM expenses)
    GROUP BY cnpj HAVING count(*) >= 3"""


def yearly_quarter_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot expenses to one row per company and year, with four quarter columns and a total."""
    return series.pivot_by_quarter(read_input(spark, data_dir, "expenses"))


YEARLY_QUARTER_MATRIX_SQL = f"""
    SELECT cnpj, ano, min(valor_despesas) FILTER (trimestre = '1T') AS valor_1t,
           min(valor_despesas) FILTER (trimestre = '2T') AS valor_2t,
           min(valor_despesas) FILTER (trimestre = '3T') AS valor_3t,
           min(valor_despesas) FILTER (trimestre = '4T') AS valor_4t,
           {sql.total()} AS total_despesas, count(*) AS num_trimestres
    FROM expenses GROUP BY cnpj, ano"""
