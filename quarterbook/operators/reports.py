"""Display-ready tables for a front end, computed in batch for all companies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc

from quarterbook.functions import display, money, tax_id
from quarterbook.operators.companies import (
    build_company_details,
    filter_registered_expenses,
    get_top_companies,
)
from quarterbook.operators.paging import DEFAULT_PAGE_SIZE, NAME_ORDER
from quarterbook.operators.ranking import with_group_position, with_position

TABLE_LABEL_WIDTH = 30
CHART_LABEL_WIDTH = 20
UNNAMED_COMPANY = "Operadora"


def build_leaderboard(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the companies with the highest expenses, with table and chart labels."""
    return get_top_companies(expenses, companies).select(
        "pos",
        "cnpj",
        "total_despesas",
        display.truncate_text("razao_social", TABLE_LABEL_WIDTH).alias("table_label"),
        display.truncate_text("razao_social", CHART_LABEL_WIDTH).alias("chart_label"),
        display.or_placeholder("uf").alias("uf_label"),
        display.short_amount("total_despesas").alias("amount_label"),
    )


def build_report_cards(companies: DataFrame, expenses: DataFrame) -> DataFrame:
    """Build a detail card for each company, with its tax ID and total formatted for display."""
    return build_company_details(companies, expenses).select(
        "cnpj",
        tax_id.punctuated("cnpj").alias("cnpj_text"),
        display.or_placeholder("razao_social", UNNAMED_COMPANY).alias("title"),
        display.or_placeholder("registro_ans").alias("registro_text"),
        display.or_placeholder("modalidade").alias("modalidade_text"),
        display.or_placeholder("uf").alias("uf_text"),
        "total_despesas",
        "num_trimestres",
        display.full_amount("total_despesas").alias("total_text"),
    )


def compute_history_subtotals(
    expenses: DataFrame, companies: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Compute per-page subtotals of each registered company's expense history, paginated newest quarter first."""
    row_number = F.row_number().over(
        Window.partitionBy("cnpj").orderBy(desc("ano"), desc("trimestre"))
    )
    return (
        filter_registered_expenses(expenses, companies)
        .withColumn("page_no", _page_number(row_number, page_size).cast("int"))
        .groupBy("cnpj", "page_no")
        .agg(
            count("*").alias("n_rows"), money.total("valor_despesas").alias("subtotal")
        )
        .withColumn("subtotal_text", display.full_amount("subtotal"))
    )


def directory(companies: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return each company's position and page number when sorted by name, both overall and within its state."""
    ranked = with_position(companies.select("cnpj", "razao_social", "uf"), NAME_ORDER)
    return with_group_position(ranked, ["uf"], ["pos"], "state_pos").select(
        *ranked.columns,
        _page_number(col("pos"), page_size).alias("page_no"),
        "state_pos",
        _page_number(col("state_pos"), page_size).alias("state_page_no"),
    )


def _page_number(position: Column, page_size: int) -> Column:
    return ceil(position / page_size)
