"""Plans for the full quarterly ETL pipeline and its individual stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs import end_to_end, etl
from quarterbook.operators import dashboard
from quarterbook.operators.registry import MISSING_TOKENS
from quarterbook.plans import sql_terms as sql
from quarterbook.sources import exports
from quarterbook.sources.inputs import read_input, read_inputs
from quarterbook.sources.store import Store

_LANDED = ("listing_pages", "filing_archives", "registry_files")
_STAGED = ("staged_expenses", "staged_companies")


def quarterly_etl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the four exports from the latest three quarters' archives and return the aggregated export."""
    store = Store(spark, out_dir)
    etl.run_etl(*read_inputs(spark, data_dir, *_LANDED), store)
    return store.read(exports.AGGREGATED)


def filings_to_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the ETL, load its exports, build the dashboard and return its expense distribution by state."""
    snapshot = end_to_end.run_end_to_end(
        *read_inputs(spark, data_dir, *_LANDED), Store(spark, out_dir)
    )
    return dashboard.extract_state_distribution(snapshot)


def consolidate_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the quarterly claim expenses of every filer with a valid tax ID."""
    return etl.export_consolidated(
        *read_inputs(spark, data_dir, "ledger_lines", "registry_raw"),
        Store(spark, out_dir),
    )


CONSOLIDATE_EXPENSES_SQL = f"""
    SELECT cnpj, razao_social, trimestre, ano, valor_despesas FROM ({sql.IDENTIFIED_SUMS}) WHERE is_valid"""


def export_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the registry, deduplicated by tax ID."""
    return etl.export_registry(
        read_input(spark, data_dir, "registry_raw"), Store(spark, out_dir)
    )


EXPORT_REGISTRY_SQL = f"""
    SELECT cnpj, nullif({sql.trim("registro_ans")}, '') AS registro_ans, nullif(razao_social, '') AS razao_social,
           nullif(modalidade, '') AS modalidade, nullif(uf, '') AS uf
    FROM (SELECT * REPLACE ({sql.extract_digits("cnpj")} AS cnpj) FROM registry_raw) WHERE length(cnpj) = 14
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY src_order) = 1"""


def publish_company_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Export the published registries as one spreadsheet-ready directory, treating ``missing_tokens`` as missing."""
    pages, registry_files = read_inputs(
        spark, data_dir, "listing_pages", "registry_files"
    )
    return etl.export_directory(
        pages, registry_files, Store(spark, out_dir), missing_tokens
    )


def enrich_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the consolidated expenses enriched with each company's registration number, type and state."""
    return etl.export_enriched(
        *read_inputs(spark, data_dir, *_STAGED), Store(spark, out_dir)
    )


ENRICH_EXPENSES_SQL = f"""
    SELECT e.*, registro_ans, modalidade, uf
    FROM (SELECT * REPLACE ({sql.trim("cnpj")} AS cnpj) FROM staged_expenses) e
    LEFT JOIN (SELECT * FROM (SELECT * REPLACE ({sql.trim("cnpj")} AS cnpj) FROM staged_companies)
               QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY src_order) = 1) c ON e.cnpj = c.cnpj"""


def aggregate_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the total, mean, standard deviation and count per company name and state, largest total first."""
    return etl.export_aggregated(
        *read_inputs(spark, data_dir, *_STAGED), Store(spark, out_dir)
    )


AGGREGATE_EXPENSES_SQL = f"""
    SELECT row_number() OVER (ORDER BY total_despesas DESC, razao_social, uf) AS pos, *
    FROM (SELECT razao_social, uf, {sql.total("amount")} AS total_despesas, {sql.mean("amount")} AS media_despesas,
                 coalesce(stddev_samp(amount), 0) AS desvio_padrao, count(amount) AS num_registros
          FROM (SELECT *, {sql.parse_amount("valor_despesas")} AS amount FROM ({ENRICH_EXPENSES_SQL}))
          WHERE razao_social IS NOT NULL AND uf IS NOT NULL GROUP BY razao_social, uf)"""
