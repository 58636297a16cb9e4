"""Company expense growth between two quarters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count,
    desc,
    expr,
    isnotnull,
    max_by,
    min_by,
    when,
)

from quarterbook.functions.money import percent_change
from quarterbook.functions.periods import quarter_index
from quarterbook.operators.companies import join_known_states
from quarterbook.operators.ranking import top_k, top_k_per_group, with_position

TOP_GROWTH_COMPANIES = 5
GROWTH_PCT_COLUMN = "crescimento_percentual"
GROWTH_COLUMNS = ("despesa_inicial", "despesa_final", GROWTH_PCT_COLUMN)


def get_first_and_last_amounts(expenses: DataFrame) -> DataFrame:
    """Return each company's maximum name, quarter count, and amounts for its first and last reported quarters.

    Uses an aggregation instead of two sorted windows, which reduces data before the shuffle and supports streaming.
    """
    return expenses.groupBy("cnpj").agg(
        F.max("razao_social").alias("razao_social"),
        count("*").alias("total_trimestres"),
        min_by("valor_despesas", quarter_index()).alias("despesa_inicial"),
        max_by("valor_despesas", quarter_index()).alias("despesa_final"),
    )


def with_growth(amounts: DataFrame) -> DataFrame:
    """Add the percentage growth from the initial to the final amount (null unless both are positive)."""
    both_positive = expr("despesa_inicial > 0 AND despesa_final > 0")
    return amounts.withColumn(
        GROWTH_PCT_COLUMN,
        when(both_positive, percent_change("despesa_inicial", "despesa_final")),
    )


def compute_company_growth(expenses: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Compute first-to-last growth for companies with at least ``min_quarters``. Gaps are ignored, not imputed."""
    return with_growth(
        get_first_and_last_amounts(expenses).filter(
            col("total_trimestres") >= min_quarters
        )
    )


def top_growth(expenses: DataFrame, k: int = TOP_GROWTH_COMPANIES) -> DataFrame:
    """Return the top ``k`` companies by growth, ranked in ``pos``. Negative growth is included.

    Names are looked up only for the top companies, since a per-company string max makes Spark sort all expenses.
    """
    growth = (
        compute_company_growth(expenses)
        .filter(isnotnull(GROWTH_PCT_COLUMN))
        .select("cnpj", *GROWTH_COLUMNS)
    )
    top_companies = broadcast(growth.orderBy(desc(GROWTH_PCT_COLUMN), "cnpj").limit(k))
    top_with_names = (
        expenses.join(top_companies, "cnpj")
        .groupBy(*top_companies.columns)
        .agg(F.max("razao_social").alias("razao_social"))
    )
    return top_k(top_with_names, k, GROWTH_PCT_COLUMN, ["cnpj"]).select(
        "pos", "razao_social", "cnpj", *GROWTH_COLUMNS
    )


def get_top_growth_by_state(
    expenses: DataFrame, companies: DataFrame, k: int = TOP_GROWTH_COMPANIES
) -> DataFrame:
    """Return the top ``k`` companies by growth in each state, ranked in ``pos``."""
    growth_with_state = join_known_states(
        compute_company_growth(expenses).filter(isnotnull(GROWTH_PCT_COLUMN)), companies
    )
    top_companies = top_k_per_group(
        growth_with_state, k, ["uf"], [desc(GROWTH_PCT_COLUMN), "cnpj"]
    )
    return top_companies.select("uf", "pos", "cnpj", "razao_social", *GROWTH_COLUMNS)


def compute_full_span_growth(expenses: DataFrame) -> DataFrame:
    """Rank by growth all companies that reported in both the first and last quarters of the dataset."""
    quarterly_expenses = expenses.select(
        "cnpj", "valor_despesas", quarter_index().alias("quarter")
    )
    boundary_quarters = quarterly_expenses.selectExpr(
        "array(min(quarter), max(quarter))"
    ).scalar()
    boundary_amounts = (
        quarterly_expenses.filter(
            array_contains(boundary_quarters, col("quarter"))
            & (col("valor_despesas") > 0)
        )
        .groupBy("cnpj")
        .agg(
            expr("min(quarter) < max(quarter) AS has_both"),
            min_by("valor_despesas", "quarter").alias("despesa_inicial"),
            max_by("valor_despesas", "quarter").alias("despesa_final"),
        )
    )
    growth = with_growth(boundary_amounts.filter("has_both")).select(
        "cnpj", *GROWTH_COLUMNS
    )
    return with_position(growth, [desc(GROWTH_PCT_COLUMN), "cnpj"]).select(
        "pos", *growth.columns
    )
