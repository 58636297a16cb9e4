"""Plans for ingesting archives, filings and registry files."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.jobs import ingest
from quarterbook.operators import extraction
from quarterbook.sources import delimited, filings, registry_files
from quarterbook.sources.inputs import read_input
from quarterbook.sources.store import Store

BACKFILL_UNTIL = datetime(2025, 1, 1, tzinfo=UTC)

_FOR_REPORT = ("file_path", "row_no", "problem")


def explode_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack every archive into a table of members and return each member's size and checksum."""
    members = ingest.unpack_archives(
        read_input(spark, data_dir, "filing_archives"), Store(spark, out_dir)
    )
    return members.select("archive_id", "member_no", "member_path", "n_bytes", "sha256")


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed data files with the format and period parsed from each file name."""
    data_files = filings.filter_by_format(read_input(spark, data_dir, "filing_files"))
    return data_files.select("file_id", "file_name", "file_format", "ano", "trimestre")


CLASSIFY_FILES_SQL = r"""
    SELECT file_id, file_name, lower(split_part(file_name, '.', -1)) AS file_format,
           IF(has_period, file_name[3:6], NULL)::INT AS ano, IF(has_period, file_name[1:2], NULL) AS trimestre
    FROM (SELECT file_id, split_part(file_path, '/', -1) AS file_name,
                 regexp_matches(file_name, '^\dT\d{4}') AS has_period
          FROM filing_files)
    WHERE regexp_matches(lower(file_name), '\.(csv|txt|xlsx|xls)$')"""


def detect_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding, separator and column count of every delimited filing."""
    files = filings.filter_by_format(
        read_input(spark, data_dir, "filing_files"), filings.DELIMITED
    )
    return delimited.with_dialect(files).select(
        "file_id", "encoding", "has_bom", "separator", "n_columns"
    )


def scan_delimited(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read delimited filings as text records using each file's detected dialect, and report bad files."""
    return _extract_text_records(
        read_input(spark, data_dir, "filing_files"),
        filings.DELIMITED,
        Store(spark, out_dir),
    )


def scan_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of every workbook as text records, and report bad files."""
    return _extract_text_records(
        read_input(spark, data_dir, "filing_files"),
        [filings.WORKBOOK],
        Store(spark, out_dir),
    )


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each filing's filer key and amount columns, and whether it has a description column."""
    resolved = extraction.resolved_columns(_open_filing_files(spark, data_dir))
    return resolved.select(
        "file_id", "header", "key_column", "amount_column", "has_description", "usable"
    )


def extract_claim_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract claim lines from filings of any format and layout into one ledger, and report bad files."""
    columns = ("file_id", "reg_ans", "trimestre", "ano", "valor", "descricao")
    records = extraction.extract_claim_records(_open_filing_files(spark, data_dir))
    lines = ingest.report_bad_files(
        records.select(*columns, "is_claim", *_FOR_REPORT), Store(spark, out_dir)
    )
    return lines.filter("is_claim").select(*columns)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records read, matched and kept for every landed file, with the skip reason if any."""
    return extraction.build_file_report(
        _open_filing_files(spark, data_dir), ["file_id"]
    )


def scan_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all registry records, numbered in file order, and report files that yield no records."""
    records = registry_files.parse_registry_records(
        read_input(spark, data_dir, "registry_files")
    )
    return ingest.report_bad_files(records, Store(spark, out_dir), source="url")


def resume_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_until: datetime = BACKFILL_UNTIL,
) -> DataFrame:
    """Run a backfill, an incremental ingest and a rerun that should be a no-op, then return the ingestion log."""
    archives = read_input(spark, data_dir, "filing_archives")
    store = Store(spark, out_dir)
    backfill_archives = archives.filter(col("fetched_at") < backfill_until)
    for run_no, batch in enumerate([backfill_archives, archives, archives], 1):
        ingest.ingest_archives(batch, store, run_no=run_no)
    return store.read(ingest.INGESTED_ARCHIVES)


def _open_filing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.parse_filings(read_input(spark, data_dir, "filing_files"))


def _extract_text_records(
    files: DataFrame, formats: Sequence[str], store: Store
) -> DataFrame:
    records = filings.explode_text_records(
        filings.parse_filings(filings.filter_by_format(files, formats))
    )
    projected = records.select("file_id", "header", "fields", *_FOR_REPORT)
    return ingest.report_bad_files(projected, store).select(
        "file_id", "row_no", "header", "fields"
    )
