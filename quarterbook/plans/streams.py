"""Streaming jobs that process all available input, then stop and return their output table.

Rerunning a job with the same ``out_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.plans import sql_terms as sql
from quarterbook.sources.inputs import read_input, stream_input
from quarterbook.sources.store import Store
from quarterbook.streaming import expenses, ledger


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate incoming archives into claim totals per filer and quarter."""
    store = Store(spark, out_dir)
    ledger.aggregate_archive_claims(
        stream_input(spark, data_dir, "filing_archives"), store
    ).awaitTermination()
    return store.read(ledger.CLAIM_TOTALS)


def stream_consolidate_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consolidate incoming ledger lines into validated quarterly expenses."""
    store = Store(spark, out_dir)
    registry_df = read_input(spark, data_dir, "registry_raw")
    ledger.consolidate_lines(
        stream_input(spark, data_dir, "ledger_lines"), registry_df, store
    ).awaitTermination()
    return store.read(ledger.CONSOLIDATED_EXPENSES)


STREAM_CONSOLIDATE_EXPENSES_SQL = f"""
    SELECT reg_ans, ano, trimestre, cnpj, razao_social, valor_despesas FROM ({sql.IDENTIFIED_SUMS}) WHERE is_valid"""


def stream_dedup_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest ledger lines, deduplicating any that are delivered more than once."""
    store = Store(spark, out_dir)
    ledger.ingest_deduplicated_lines(
        stream_input(spark, data_dir, "ledger_lines"), store
    ).awaitTermination()
    lines_df = store.read(ledger.LANDED_LINES)
    return lines_df.select(
        "line_id", "ano", "trimestre", "reg_ans", "descricao", "vl_saldo_final"
    )


STREAM_DEDUP_LINES_SQL = "SELECT DISTINCT line_id, ano, trimestre, reg_ans, descricao, vl_saldo_final FROM ledger_lines"


def stream_daily_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track data quality metrics for incoming ledger lines by date received."""
    store = Store(spark, out_dir)
    ledger.track_daily_quality(
        stream_input(spark, data_dir, "ledger_lines"), store
    ).awaitTermination()
    return store.read(ledger.DAILY_QUALITY)


STREAM_DAILY_QUALITY_SQL = f"""
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, {sql.LINE_COUNTERS},
           {sql.total("IF(fate = 'kept', amount, 0)")} AS kept_total
    FROM ({sql.CLASSIFIED_LINES}) GROUP BY 1"""


def stream_upsert_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming staged expenses, keeping the latest valid record per company and quarter."""
    store = Store(spark, out_dir)
    companies_df = read_input(spark, data_dir, "companies")
    expenses.upsert_latest_expenses(
        stream_input(spark, data_dir, "staged_expenses"), companies_df, store
    ).awaitTermination()
    return store.read(expenses.LATEST_EXPENSES)


STREAM_UPSERT_EXPENSES_SQL = f"""
    SELECT cnpj, ano, trimestre, src_order, razao_social, valor_despesas, n_versions
    FROM ({sql.deduplicate_expenses("src_order DESC")})"""


def stream_company_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each company's expense growth from its first to its last quarter. Quarters may arrive out of order."""
    store = Store(spark, out_dir)
    expenses.track_growth(
        stream_input(spark, data_dir, "expenses"), store
    ).awaitTermination()
    return store.read(expenses.COMPANY_GROWTH)


STREAM_COMPANY_GROWTH_SQL = sql.COMPANY_GROWTH


def stream_state_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard's state shares as expenses are loaded."""
    store = Store(spark, out_dir)
    companies_df = read_input(spark, data_dir, "companies")
    expenses.track_state_shares(
        stream_input(spark, data_dir, "expenses"), companies_df, store
    ).awaitTermination()
    return store.read(expenses.STATE_SHARES)


STREAM_STATE_SHARE_SQL = sql.STATE_SHARES
