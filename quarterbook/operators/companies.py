"""Aggregate expenses per company and join company attributes onto expenses.

The warehouse allows one expense per company and quarter from 2020 to 2030. A company therefore has
at most 44 rows, which makes windows and collected lists per ``cnpj`` safe at any scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, expr, struct

from quarterbook.functions import money
from quarterbook.functions.periods import quarter_index
from quarterbook.operators.ranking import collect_sorted_list, top_k

UNKNOWN = "N/A"
TOP_COMPANIES = 5
COMPANY_COLUMNS = ("id", "cnpj", "razao_social", "registro_ans", "modalidade", "uf")


def join_known_states(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the company's ``uf``, dropping rows whose company is unregistered or has no state."""
    return df.join(companies.filter("uf IS NOT NULL").select("cnpj", "uf"), "cnpj")


def with_company_attributes(
    df: DataFrame, companies: DataFrame, *attributes: str
) -> DataFrame:
    """Left join the given company attributes, filling in ``N/A`` for nulls and unregistered companies."""
    return df.join(companies.select("cnpj", *attributes), "cnpj", "left").fillna(
        UNKNOWN, list(attributes)
    )


def filter_registered_expenses(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the expenses of registered companies."""
    return expenses.join(companies, "cnpj", "left_semi")


def compute_company_totals(expenses: DataFrame, *history_columns: str) -> DataFrame:
    """Compute ``total_despesas`` and ``num_trimestres`` per ``cnpj``, regardless of company name.

    If ``history_columns`` are given, also collect them into a ``despesas`` array, newest quarter first.
    """
    aggregates = _expense_aggregates()
    if history_columns:
        aggregates.append(
            collect_sorted_list(struct(*history_columns), [-quarter_index()]).alias(
                "despesas"
            )
        )
    return expenses.groupBy("cnpj").agg(*aggregates)


def build_company_details(
    companies: DataFrame, expenses: DataFrame, *history_columns: str
) -> DataFrame:
    """Join every company with :func:`compute_company_totals`, defaulting to zero totals and an empty history."""
    joined = companies.join(
        compute_company_totals(expenses, *history_columns), "cnpj", "left"
    )
    history = (
        [expr("coalesce(despesas, array()) AS despesas")] if history_columns else []
    )
    return joined.select(
        *COMPANY_COLUMNS,
        money.cast_to_total("total_despesas").alias("total_despesas"),
        expr("coalesce(num_trimestres, 0) AS num_trimestres"),
        *history,
    )


def compute_totals_by_name(expenses: DataFrame) -> DataFrame:
    """Compute ``total_despesas`` and ``num_trimestres`` per (tax ID, name), so a renamed company has several rows."""
    return expenses.groupBy("cnpj", "razao_social").agg(*_expense_aggregates())


def rank_top_totals(
    totals: DataFrame, companies: DataFrame, limit: int = TOP_COMPANIES
) -> DataFrame:
    """Return the top rows of :func:`compute_totals_by_name`, with their rank ``pos`` and the company's ``uf``.

    The limit is applied before the join, so only ``limit`` rows are broadcast and ``companies`` is never shuffled.
    """
    top_totals = top_k(totals, limit, "total_despesas", ["cnpj", "razao_social"])
    states = companies.select("cnpj", "uf").join(
        broadcast(top_totals), "cnpj", "left_semi"
    )
    return top_totals.join(broadcast(states), "cnpj", "left").select(
        *top_totals.columns, "uf"
    )


def get_top_companies(
    expenses: DataFrame, companies: DataFrame, limit: int = TOP_COMPANIES
) -> DataFrame:
    """Return the top (tax ID, name) pairs by ``total_despesas``, with their rank ``pos`` and the company's ``uf``."""
    return rank_top_totals(
        compute_totals_by_name(expenses).drop("num_trimestres"), companies, limit
    )


def _expense_aggregates() -> list[Column]:
    return [
        money.total("valor_despesas").alias("total_despesas"),
        count("*").alias("num_trimestres"),
    ]
