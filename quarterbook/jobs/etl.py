"""Quarterly ETL from landed listing pages and archives to CSV exports, with standalone jobs for each step."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, lit, struct

from quarterbook.errors import MissingInputError
from quarterbook.frames import run_concurrently
from quarterbook.functions import money
from quarterbook.jobs.skipped import count_skipped, report_skipped
from quarterbook.operators import consolidation, discovery, enrichment, ledger
from quarterbook.operators.keys import filter_by_keys
from quarterbook.operators.names import find_ambiguous_tax_ids
from quarterbook.operators.ranking import with_position
from quarterbook.operators.registry import (
    COMPANY_FIELDS,
    MISSING_TOKENS,
    PORTUGUESE,
    name_sort_keys,
    conform_registry,
    with_tax_id_validation,
    nullify_placeholders,
)
from quarterbook.scratch import checkpoint, materialize
from quarterbook.sources import exports
from quarterbook.sources.registry_files import parse_registry_records
from quarterbook.sources.store import Store, Table

TAX_ID_VALIDATION_RESULTS = Table(
    "tax_id_verdicts",
    {
        "src_order": "bigint",
        **dict.fromkeys(("cnpj", *COMPANY_FIELDS, "verdict"), "string"),
        "is_valid": "boolean",
    },
    partition_by=("is_valid",),
)

# Counts that must be positive for the exports to be meaningful, in stage order, with their error messages.
_REQUIRED_COUNTS = {
    "periods": "no site lists a quarterly archive",
    "members": "no archive of the newest quarters holds a file",
    "data_files": "no archive holds a data file",
    "lines_read": "no filing holds a claim line",
    "registry_rows": "no registry file holds a company",
    "sums_kept": "no expense is left after validation",
}


class _ReadResult(NamedTuple):
    """Result of reading one input type: its rows, each ``source`` with its ``problem``, and a single row of counts."""

    rows: DataFrame
    sources: DataFrame
    counts: DataFrame


def run_etl(
    pages: DataFrame,
    archives: DataFrame,
    registry_files: DataFrame,
    store: Store,
    quarters: int = discovery.RECENT_ARCHIVES,
    rules: ledger.LineRules = ledger.DEFAULT_RULES,
    missing_tokens: Sequence[str] = (),
    byte_order_mark: bool = False,
) -> None:
    """Publish the consolidated, registry, enriched and aggregated exports from each site's latest archives.

    Skipped archives and files are recorded with a reason, and data quality metrics are reported. If any stage
    is empty, ``MissingInputError`` is raised and the previous exports remain current. Registry values listed in
    ``missing_tokens`` are read as null. Set ``byte_order_mark`` to add a BOM to every part file for spreadsheets.
    """
    spark = store.spark
    filings, registry = run_concurrently(
        spark,
        lambda: _read_archives(pages, archives, quarters, rules),
        lambda: _read_registry(pages, registry_files, missing_tokens),
    )
    company_totals, companies, *input_counts = run_concurrently(
        spark,
        lambda: _join_companies(filings.rows, registry.rows),
        lambda: materialize(conform_registry(registry.rows), "registry"),
        filings.counts.first,
        registry.counts.first,
    )
    metrics = _compute_quality_metrics(company_totals)
    for counts_row in input_counts:
        metrics.update(counts_row.asDict())
    skipped = filings.sources.union(registry.sources)
    for name, error_message in _REQUIRED_COUNTS.items():
        if not metrics[name]:
            raise MissingInputError(
                f"{error_message}; skipped: {count_skipped(skipped) or 'nothing'}"
            )

    expenses = consolidation.select_valid_expenses(company_totals)
    outputs = {
        exports.CONSOLIDATED: expenses,
        exports.CONSOLIDATED_GZIP: expenses,
        exports.REGISTRY: companies,
        exports.ENRICHED: enrichment.enrich(
            expenses, companies, salt_by=["valor_despesas"]
        ),
        exports.AGGREGATED: enrichment.compute_name_statistics(
            expenses, companies
        ).orderBy(*enrichment.total_desc_order()),
    }
    if byte_order_mark:
        outputs = {
            exports.with_byte_order_mark(export): df for export, df in outputs.items()
        }
    with store.publish() as draft:
        draft.report(**metrics)
        run_concurrently(
            spark,
            lambda: draft.replace_all(outputs),
            lambda: report_skipped(draft, skipped),
        )


def export_consolidated(
    lines: DataFrame,
    registry: DataFrame,
    store: Store,
    rules: ledger.LineRules = ledger.DEFAULT_RULES,
) -> DataFrame:
    """Consolidate raw lines in a single pass, publish the plain and gzip exports, and return the exported rows."""
    company_totals = _join_companies(
        ledger.aggregate_lines(ledger.classify_lines(lines, rules)), registry
    )
    expenses = consolidation.select_valid_expenses(company_totals)
    with store.publish() as draft:
        run_concurrently(
            store.spark,
            lambda: draft.replace_all(
                {exports.CONSOLIDATED: expenses, exports.CONSOLIDATED_GZIP: expenses}
            ),
            lambda: draft.report(**_compute_quality_metrics(company_totals)),
        )
    return expenses


def export_registry(registry: DataFrame, store: Store) -> DataFrame:
    """Publish the conformed registry and return the exported rows."""
    with store.publish() as draft:
        draft.replace(exports.REGISTRY, conform_registry(registry))
    return draft.read(exports.REGISTRY)


def export_directory(
    pages: DataFrame,
    registry_files: DataFrame,
    store: Store,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Publish all sites' companies for spreadsheets, sorted by Portuguese collation, and return them with ``pos``."""
    registry = _read_registry(pages, registry_files, missing_tokens)
    companies = conform_registry(registry.rows)
    ranked = with_position(companies, name_sort_keys(PORTUGUESE)).select(
        "pos", *companies.columns
    )
    with store.publish() as draft:
        run_concurrently(
            store.spark,
            lambda: draft.replace(exports.DIRECTORY, ranked),
            lambda: report_skipped(draft, registry.sources),
        )
    return ranked


def export_enriched(
    staged_expenses: DataFrame, staged_companies: DataFrame, store: Store
) -> DataFrame:
    """Publish and return the expenses enriched with registry fields, and report the unmatched row count."""
    registry = enrichment.deduplicate_registry(staged_companies)
    enriched = checkpoint(
        enrichment.enrich(staged_expenses, registry, salt_by=["src_order"])
    )
    with store.publish() as draft:
        _, unmatched_count = run_concurrently(
            store.spark,
            lambda: draft.replace(exports.ENRICHED, enriched),
            enriched.filter("NOT registered").count,
        )
        draft.report(unmatched_expenses=unmatched_count)
    return enriched.drop("registered")


def export_aggregated(
    staged_expenses: DataFrame, staged_companies: DataFrame, store: Store
) -> DataFrame:
    """Publish statistics per company name and state, sorted by total descending, and return them with ``pos``."""
    parsed_expenses = staged_expenses.withColumn(
        "valor_despesas", money.dot_amount("valor_despesas")
    )
    registry = enrichment.deduplicate_registry(staged_companies)
    ranked = enrichment.rank_by_total(
        enrichment.compute_name_statistics(parsed_expenses, registry, money.AMOUNT_TYPE)
    )
    with store.publish() as draft:
        draft.replace(exports.AGGREGATED, ranked)
    return ranked


def split_by_tax_id(registry: DataFrame, store: Store) -> DataFrame:
    """Publish the registry partitioned by tax ID validity, and return both valid and invalid rows."""
    with store.publish() as draft:
        draft.replace(TAX_ID_VALIDATION_RESULTS, with_tax_id_validation(registry))
    return draft.read(TAX_ID_VALIDATION_RESULTS)


def _read_archives(
    pages: DataFrame, archives: DataFrame, quarters: int, rules: ledger.LineRules
) -> _ReadResult:
    """Read and aggregate the claim lines in each site's latest archives."""
    latest_archives = discovery.get_latest_archives(
        discovery.build_archive_catalog(pages), quarters
    )
    # Materialize so Spark has size statistics to decide whether the join must shuffle the archive contents.
    archive_keys = materialize(
        discovery.get_catalog_periods(latest_archives).select(*discovery.ARCHIVE_KEY),
        "wanted-archives",
    )
    line_totals = materialize(
        consolidation.aggregate_archives(
            discovery.select_downloaded_archives(archives, archive_keys), rules
        ),
        "tally",
    )
    missing = _find_missing_sources(
        archive_keys, archives, discovery.ARCHIVE_KEY, "archive_not_held"
    )
    return _ReadResult(
        rows=ledger.add_up(line_totals.filter("fate IS NOT NULL"), ["fate"]),
        sources=line_totals.select("source", "problem").union(missing),
        counts=line_totals.agg(
            archive_keys.selectExpr("count(*)").scalar().alias("periods"),
            count("member_no").alias("members"),
            count("file_format").alias("data_files"),
        ),
    )


def _read_registry(
    pages: DataFrame, registry_files: DataFrame, missing_tokens: Sequence[str]
) -> _ReadResult:
    """Read all sites' current registry files, with ``src_order`` ranking the records by URL and row number."""
    links = materialize(
        discovery.extract_registry_links(pages).selectExpr("csv_url AS url"),
        "registry-links",
    ).dropna()
    records = materialize(
        parse_registry_records(filter_by_keys(registry_files, links, ["url"])),
        "registry-records",
    )
    missing = _find_missing_sources(
        links, registry_files, ("url",), "registry_not_held"
    )
    companies = nullify_placeholders(
        records.filter("row_no IS NOT NULL"), missing_tokens
    )
    return _ReadResult(
        rows=companies.withColumn("src_order", struct("url", "row_no")),
        sources=records.selectExpr("url AS source", "problem").union(missing),
        counts=records.selectExpr("count(row_no) AS registry_rows"),
    )


def _find_missing_sources(
    expected: DataFrame, downloaded: DataFrame, join_keys: tuple[str, ...], reason: str
) -> DataFrame:
    missing = expected.join(downloaded, list(join_keys), "left_anti")
    return missing.select(
        concat_ws("/", *join_keys).alias("source"), lit(reason).alias("problem")
    )


def _join_companies(line_totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Join the aggregated lines to each filer's company, checkpointed for reuse by the exports and metrics."""
    return checkpoint(consolidation.with_filer_identity(line_totals, registry))


def _compute_quality_metrics(company_totals: DataFrame) -> dict[str, int]:
    """Return data quality counts for dropped and ambiguous records."""
    conflict_count = (
        find_ambiguous_tax_ids(consolidation.select_valid_expenses(company_totals))
        .selectExpr("count(*)")
        .scalar()
    )
    return (
        consolidation.compute_funnel_counts(company_totals)
        .withColumn("name_conflicts", conflict_count)
        .first()
        .asDict()
    )
