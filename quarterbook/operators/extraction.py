"""Extract a single ledger of claim lines from parsed filings with differing headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    transform,
    upper,
    when,
)

from quarterbook.frames import with_columns_no_pushdown
from quarterbook.functions.text import contains_keyword, trimmed
from quarterbook.operators.ledger import CLAIM_KEYWORDS
from quarterbook.sources import delimited
from quarterbook.sources.filings import NOT_A_DATA_FILE, parse_archived_filings

# Regex for the upper-cased header name of each column. The leftmost match is used.
COLUMN_PATTERNS = {
    "key_at": r"(?s)\A(?=.*REG).*ANS",
    "amount_at": "SALDO_FINAL|VALOR",
    "description_at": r"\ADESCRICAO\z",
}


def normalize_headers(filings: DataFrame) -> DataFrame:
    """Trim and upper-case the column names in each file's ``header``."""
    return filings.withColumn(
        "header", transform("header", lambda name: upper(trimmed(name)))
    )


def locate_columns(filings: DataFrame) -> DataFrame:
    """Add the zero-based column indexes ``key_at``, ``amount_at`` and ``description_at`` (null if not found)."""
    return normalize_headers(filings).withColumns(
        {
            name: _first_matching_column_index(pattern)
            for name, pattern in COLUMN_PATTERNS.items()
        }
    )


def resolved_columns(filings: DataFrame) -> DataFrame:
    """Return ``key_column``, ``amount_column``, ``has_description`` and ``usable`` for each readable file."""
    return locate_columns(
        filings.filter("problem IS NULL AND records_before = 0")
    ).selectExpr(
        "*",
        "get(header, key_at) AS key_column",
        "get(header, amount_at) AS amount_column",
        "description_at IS NOT NULL AS has_description",
        "key_at IS NOT NULL AND amount_at IS NOT NULL AS usable",
    )


def extract_claim_records(
    filings: DataFrame, keywords: Sequence[str] = CLAIM_KEYWORDS
) -> DataFrame:
    """Extract claim lines and per-file reporting metadata from all files in a single pass.

    Rows flagged ``is_claim`` form the ledger and contain the file's columns, ``reg_ans``, the raw ``valor``
    and ``descricao``. Every file also has exactly one row flagged ``is_first``, which carries its
    ``problem``, if any. This step adds the problem codes ``no_key`` and ``no_amount``.
    """
    indexed_filings = locate_columns(filings).withColumn(
        "problem", coalesce("problem", _missing_column_status())
    )
    checked_filings = indexed_filings.withColumn(
        "records", expr("IF(problem IS NULL, records, NULL)")
    )
    records = _flag_claim_records(checked_filings, keywords).withColumn(
        "is_first", expr("coalesce(row_no, 1) = 1")
    )
    return (
        records.filter("is_claim OR is_first")
        .withColumns(
            {
                "reg_ans": trimmed(delimited.field_value_at("key_at")),
                "valor": delimited.field_value_at("amount_at"),
            }
        )
        .drop("header", "fields", "separator", *COLUMN_PATTERNS)
    )


def build_file_report(
    filings: DataFrame, key: Sequence[str], keywords: Sequence[str] = CLAIM_KEYWORDS
) -> DataFrame:
    """Report ``status``, ``rows_read``, ``rows_matched`` (by keyword) and ``rows_kept`` per file ``key``.

    The status is either ``ok`` or the reason no rows were kept: ``ignored``, ``unreadable``, ``no_claims``,
    ``no_key`` or ``no_amount``.
    """
    file_counts = (
        _flag_claim_records(locate_columns(filings), keywords)
        .groupBy(*key, "problem", _missing_column_status().alias("missing"))
        .agg(
            count("row_no").alias("rows_read"),
            count_if("is_claim").alias("rows_matched"),
        )
    )
    status = expr(f"""
        CASE WHEN problem = '{NOT_A_DATA_FILE}' THEN 'ignored'
             WHEN problem IS NOT NULL THEN 'unreadable'
             WHEN rows_matched = 0 THEN 'no_claims'
             ELSE coalesce(missing, 'ok') END""")
    rows_kept_expr = "IF(status = 'ok', rows_matched, 0) AS rows_kept"
    return file_counts.withColumn("status", status).selectExpr(
        *key, "status", "rows_read", "rows_matched", rows_kept_expr
    )


def label_archives(archives: DataFrame) -> DataFrame:
    """Select each archive's ID and bytes, plus the ``source`` label that identifies it in reports."""
    return archives.selectExpr(
        "archive_id", "concat_ws('/', root_url, file_name) AS source", "file_bytes"
    )


def archive_problem() -> Column:
    """Return the reason an unpacked archive produced no members, or null for member rows."""
    return expr(
        "IF(member_no IS NULL, coalesce(archive_problem, 'empty_archive'), NULL)"
    )


def extract_archive_claims(
    archives: DataFrame, keywords: Sequence[str] = CLAIM_KEYWORDS
) -> DataFrame:
    """Apply :func:`extract_claim_records` to archive members. An archive with no members counts as one file."""
    members = parse_archived_filings(label_archives(archives)).withColumns(
        {
            "source": concat_ws("!", "source", "file_path"),
            "problem": coalesce(archive_problem(), "problem"),
        }
    )
    return extract_claim_records(members, keywords)


def _flag_claim_records(
    indexed_filings: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Explode records and add ``descricao`` and ``is_claim``. Without a description column, all records are claims."""
    description = when(isnull("description_at"), "").otherwise(
        delimited.field_value_at("description_at")
    )
    records = delimited.explode_records(indexed_filings).withColumn(
        "descricao", description
    )
    passes_keyword_filter = isnull("description_at") | contains_keyword(
        "descricao", keywords
    )
    return with_columns_no_pushdown(
        records, is_claim=isnotnull("row_no") & passes_keyword_filter
    )


def _missing_column_status() -> Column:
    return expr(
        "CASE WHEN key_at IS NULL THEN 'no_key' WHEN amount_at IS NULL THEN 'no_amount' END"
    )


def _first_matching_column_index(pattern: str) -> Column:
    return array_min(
        transform("header", lambda name, index: when(name.rlike(pattern), index))
    )
