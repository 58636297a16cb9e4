"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

_REGISTRY_TEXT_COLUMNS = "razao_social string, modalidade string, uf string"

SCHEMAS = {
    "listing_pages": "url string, kind string, html string",
    "filing_archives": "archive_id bigint, root_url string, file_name string, fetched_at timestamp, file_bytes binary",
    "filing_files": "file_id bigint, file_path string, file_bytes binary",
    "registry_files": "url string, file_bytes binary",
    "ledger_lines": (
        "line_id bigint, ano int, trimestre string, data_ref string, reg_ans string, cd_conta_contabil string, "
        "descricao string, vl_saldo_inicial string, vl_saldo_final string, received_at timestamp"
    ),
    "balance_lines": (
        "line_id bigint, ano int, trimestre string, reg_ans string, cd_conta_contabil string, descricao string, "
        "vl_saldo_inicial string, vl_saldo_final string"
    ),
    "registry_raw": f"src_order bigint, registro_ans string, cnpj string, {_REGISTRY_TEXT_COLUMNS}",
    "staged_companies": f"src_order bigint, cnpj string, registro_ans string, {_REGISTRY_TEXT_COLUMNS}",
    "staged_expenses": (
        "src_order bigint, cnpj string, razao_social string, trimestre string, ano string, valor_despesas string"
    ),
    "companies": f"id bigint, cnpj string, registro_ans string, {_REGISTRY_TEXT_COLUMNS}, created_at timestamp",
    "expenses": (
        "id bigint, cnpj string, razao_social string, trimestre string, ano int, valor_despesas decimal(15,2), "
        "created_at timestamp"
    ),
    "company_changes": "change_id bigint, op string, cnpj string, new_cnpj string",
    "api_requests": (
        "request_id bigint, route string, cnpj string, search_term string, uf string, page_no int, page_size int"
    ),
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the Parquet file or folder ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables with :func:`read_input`."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_batch_bytes: int = 256 * 2**30,
) -> DataFrame:
    """Stream all of a table's files, processing any backlog in micro-batches of at most ``max_batch_bytes``."""
    # A streaming source path must be a folder or a glob; the braces make it a glob that also matches a single file.
    path = f"{data_dir}/{{{table_name}.parquet}}"
    # By default Spark ignores files over a week older than the newest one, which often skips moved or restored files.
    options = {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": "365000d"}
    return spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(path)
