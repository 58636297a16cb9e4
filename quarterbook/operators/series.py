"""Quarterly time series of each company's expenses. Missing quarters count as elapsed time and are never imputed.

Every function shuffles once, by ``cnpj``, and a company has at most 44 quarters.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lead,
    stddev_samp,
    try_divide,
)

from quarterbook.functions import money
from quarterbook.functions.periods import (
    PERIOD_COLUMNS,
    QUARTERS,
    period_file_label,
    period_sort_key,
    format_quarter_index,
    quarter_index,
)

OUTLIER_Z_THRESHOLD = 3.0
MIN_TREND_QUARTERS = 3

_EXPENSE_COLUMNS = ("cnpj", *PERIOD_COLUMNS, "valor_despesas")


def rank_periods(expenses: DataFrame) -> DataFrame:
    """Return each expense's period labels, its rank from the start and end of its series, and the series length."""
    period_window = Window.partitionBy("cnpj").orderBy(*PERIOD_COLUMNS)
    unbounded_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(period_window)
    series_length = count("*").over(unbounded_window)
    return expenses.select(
        "id",
        "cnpj",
        period_sort_key().alias("periodo"),
        period_file_label().alias("file_label"),
        row_number.alias("rank_inicio"),
        (series_length - row_number + 1).cast("int").alias("rank_fim"),
        series_length.alias("total_trimestres"),
    )


def compute_quarter_over_quarter(expenses: DataFrame) -> DataFrame:
    """Compute each expense's quarter-over-quarter and year-over-year change, and the trailing four-quarter total."""
    quarter_window = Window.partitionBy("cnpj").orderBy("quarter")
    trailing_window = quarter_window.rangeBetween(-3, 0)

    def percent_change_over(lag_quarters: int) -> Column:
        previous_amount = F.max("valor_despesas").over(
            quarter_window.rangeBetween(-lag_quarters, -lag_quarters)
        )
        return money.percent_change(previous_amount, "valor_despesas")

    return _with_quarter_number(expenses).select(
        *_EXPENSE_COLUMNS,
        percent_change_over(1).alias("qoq_percent"),
        percent_change_over(4).alias("yoy_percent"),
        money.cast_to_total(F.sum("valor_despesas").over(trailing_window)).alias(
            "trailing_total"
        ),
        count("*").over(trailing_window).alias("trailing_periods"),
    )


def find_reporting_gaps(expenses: DataFrame) -> DataFrame:
    """Find each range of missing quarters between a company's first quarter and the latest quarter in the dataset."""
    filed_quarters = _with_quarter_number(expenses).select("cnpj", "quarter")
    end_quarter_exclusive = filed_quarters.selectExpr("max(quarter) + 1").scalar()
    intervals = filed_quarters.withColumn(
        "next_filed",
        lead("quarter").over(Window.partitionBy("cnpj").orderBy("quarter")),
    )
    gaps = intervals.withColumn(
        "n_missing", coalesce("next_filed", end_quarter_exclusive) - col("quarter") - 1
    )
    return gaps.filter("n_missing > 0").select(
        "cnpj",
        format_quarter_index(expr("quarter + 1")).alias("first_missing"),
        format_quarter_index(expr("quarter + n_missing")).alias("last_missing"),
        "n_missing",
        isnull("next_filed").alias("still_open"),
    )


def find_outlier_expenses(
    expenses: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return the expenses whose absolute ``z_score`` within their company is strictly greater than ``z_threshold``."""
    company_window = Window.partitionBy("cnpj")
    z_score = try_divide(
        col("excess") - avg("excess").over(company_window),
        stddev_samp("excess").over(company_window),
    )
    scored = _with_excess_over_min(expenses).select(
        *_EXPENSE_COLUMNS, z_score.alias("z_score")
    )
    # The tolerance stops floating-point error from flagging a score that is exactly at the threshold.
    return scored.filter(F.abs("z_score") > z_threshold * (1 + 1e-13))


def fit_trends(
    expenses: DataFrame, min_quarters: int = MIN_TREND_QUARTERS
) -> DataFrame:
    """Fit a least-squares line per company, returning ``slope`` per quarter, ``r_squared`` and the forecast ``next_value``.

    Sums are computed exactly in integer cents, so a constant series has a slope of exactly 0.
    """
    points = _with_quarter_number(expenses).selectExpr(
        "cnpj", "quarter AS t", "CAST(valor_despesas * 100 AS DECIMAL(15,0)) AS y"
    )
    regression_stats = points.groupBy("cnpj").agg(
        count("*").alias("n_periods"),
        expr("double(sum(y)) / count(*) AS mean_y"),
        expr("(count(*) * (max(t) + 1) - sum(t)) / count(*) AS ahead"),
        expr("double(count(*) * sum(t * t) - sum(t) * sum(t)) AS tt"),
        expr("double(count(*) * sum(t * y) - sum(t) * sum(y)) AS ty"),
        expr("double(count(*) * sum(y * y) - sum(y) * sum(y)) AS yy"),
    )
    return regression_stats.filter(col("n_periods") >= min_quarters).selectExpr(
        "cnpj",
        "n_periods",
        "try_divide(ty, tt) / 100 AS slope",
        "try_divide(ty * ty, tt * yy) AS r_squared",
        "(mean_y + try_divide(ty, tt) * ahead) / 100 AS next_value",
    )


def pivot_by_quarter(expenses: DataFrame) -> DataFrame:
    """Pivot to one row per company and year, with a column per quarter, the annual total and the quarter count."""
    quarter_columns = (
        expr(
            f"max(IF(trimestre = '{quarter}', valor_despesas, NULL)) AS valor_{quarter.lower()}"
        )
        for quarter in QUARTERS
    )
    return expenses.groupBy("cnpj", "ano").agg(
        *quarter_columns,
        money.total("valor_despesas").alias("total_despesas"),
        count("*").alias("num_trimestres"),
    )


def _with_quarter_number(expenses: DataFrame) -> DataFrame:
    return expenses.withColumn("quarter", quarter_index())


def _with_excess_over_min(expenses: DataFrame) -> DataFrame:
    """Add ``excess``, the amount minus the company's minimum. Subtracting before the cast to double preserves precision."""
    min_amount = F.min("valor_despesas").over(Window.partitionBy("cnpj"))
    return expenses.withColumn(
        "excess", (col("valor_despesas") - min_amount).cast("double")
    )
