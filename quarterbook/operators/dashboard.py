"""Build the dashboard snapshot: overall totals, top companies and each state's share of expenses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, inline, lit, struct

from quarterbook.functions import money
from quarterbook.operators.companies import (
    TOP_COMPANIES,
    rank_top_totals,
    compute_totals_by_name,
)
from quarterbook.operators.ranking import collect_sorted_list
from quarterbook.operators.states import collect_state_shares, compute_state_totals


def compute_overall_totals(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row with the number of companies, with or without expenses, and the expense sum, mean and count."""
    return expenses.agg(
        *_overall_total_columns(companies, money.total("valor_despesas"), F.count("*"))
    )


def build_snapshot(
    expenses: DataFrame, companies: DataFrame, top_n: int = TOP_COMPANIES
) -> DataFrame:
    """Build one row with ``gerais``, ``top_operadoras`` and ``distribuicao_uf``. Arrays may be empty but never null.

    All three columns derive from the same totals, so Spark reuses the shuffle and scans the expenses only once.
    """
    totals_by_name = compute_totals_by_name(expenses)
    totals_by_company = totals_by_name.groupBy("cnpj").agg(
        money.total("total_despesas").alias("total_despesas"),
        F.sum("num_trimestres").alias("num_trimestres"),
    )
    company_struct = struct("cnpj", "razao_social", "total_despesas", "uf")
    top_companies = rank_top_totals(totals_by_name, companies, top_n).agg(
        collect_sorted_list(company_struct, ["pos"])
    )
    overall_columns = _overall_total_columns(
        companies,
        money.total("total_despesas"),
        expr("coalesce(sum(num_registros), 0)"),
    )
    return compute_state_totals(totals_by_company, companies).agg(
        struct(*overall_columns).alias("gerais"),
        top_companies.scalar().alias("top_operadoras"),
        collect_state_shares().alias("distribuicao_uf"),
    )


def extract_state_distribution(snapshot: DataFrame) -> DataFrame:
    """Explode a snapshot's state shares into rows."""
    return snapshot.select(inline("distribuicao_uf"))


def _overall_total_columns(
    companies: DataFrame, total: Column, count: Column
) -> list[Column]:
    return [
        companies.agg(F.count("*")).scalar().alias("total_operadoras"),
        total.alias("total_despesas"),
        money.mean_amount(total, greatest(count, lit(1))).alias("media_despesas"),
        count.alias("total_registros"),
    ]
