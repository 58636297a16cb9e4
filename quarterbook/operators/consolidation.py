"""Consolidate per-filer totals into quarterly expenses of identified companies, and report the dropped records."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, ltrim, regexp_extract

from quarterbook.functions import tax_id
from quarterbook.functions.text import null_if_empty, trimmed
from quarterbook.operators import extraction, ledger
from quarterbook.operators.keys import lookup_join
from quarterbook.operators.registry import get_filer_identities

EXPENSE_COLUMNS = ("cnpj", "razao_social", "trimestre", "ano", "valor_despesas")

# Status of a quarterly sum, based on the result of its registry lookup.
_SUM_STATUS_CONDITIONS = {
    "formed": "true",
    "unmatched": "cnpj IS NULL",
    "empty_cnpj": "cnpj = ''",
    "invalid_cnpj": "cnpj != '' AND NOT is_valid",
    "kept": "is_valid",
}


def aggregate_archives(
    archives: DataFrame, rules: ledger.LineRules = ledger.DEFAULT_RULES
) -> DataFrame:
    """Unzip the archives and compute a partial :func:`ledger.aggregate_lines` result in a single pass.

    Individual lines are never materialized. Each archive member, and each archive without members, has exactly one
    ``is_first`` row, which holds its ``source`` and ``problem``. Rows with a null ``fate`` count no claim lines.
    """
    records = extraction.extract_archive_claims(archives, rules.keywords)
    classified = ledger.classify_lines(
        records, replace(rules, keywords=(), amount_column="valor")
    )
    metadata_columns = ("archive_id", "member_no", "source", "file_format", "problem")
    first_row_metadata = {
        name: expr(f"IF(is_first, {name}, NULL)") for name in metadata_columns
    }
    masked = classified.withColumns(
        {"fate": expr("IF(is_claim, fate, NULL)"), **first_row_metadata}
    )
    return ledger.aggregate_lines(masked, ["is_first", *metadata_columns])


def with_filer_identity(sums: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the ``cnpj``, ``razao_social`` and ``is_valid`` of each filer; all null if it is not registered."""
    return lookup_join(sums, get_filer_identities(registry), ["reg_ans"])


def select_valid_expenses(identified_sums: DataFrame) -> DataFrame:
    """Select the sums whose company has a valid tax ID. Registrations that share a tax ID remain separate rows."""
    return identified_sums.filter("is_valid").select(*EXPENSE_COLUMNS)


def consolidate(
    lines: DataFrame,
    registry: DataFrame,
    rules: ledger.LineRules = ledger.DEFAULT_RULES,
) -> DataFrame:
    """Consolidate raw accounting lines into quarterly expenses, aggregating before the registry join."""
    return select_valid_expenses(
        with_filer_identity(
            ledger.compute_quarterly_totals(ledger.filter_claim_lines(lines, rules)),
            registry,
        )
    )


def find_unmatched_sums(sums: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the sums whose filer is not in the registry."""
    return sums.join(
        _select_registration_keys(registry).distinct(), "reg_ans", "left_anti"
    )


def find_invalid_sums(sums: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the sums whose filer is registered without a valid tax ID, with its ``cnpj``, name and ``verdict``."""
    invalid_sums = (
        with_filer_identity(sums, registry).filter("NOT is_valid").drop("is_valid")
    )
    return invalid_sums.withColumn("verdict", tax_id.verdict("cnpj"))


def find_recoverable_sums(sums: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows of :func:`find_unmatched_sums` whose filer numerically matches exactly one ``registro_ans``.

    Spreadsheets can strip leading zeros from a registration number or append ``.0``. Matches are only reported,
    not corrected.
    """
    unambiguous_keys = (
        _select_registration_keys(registry)
        .groupBy(_normalized_registration())
        .agg(
            F.min("reg_ans").alias("registro_ans"),
            expr("min(reg_ans) = max(reg_ans) AS is_alone"),
        )
        .filter("is_alone")
    )
    unmatched_sums = find_unmatched_sums(sums, registry).select(
        "*", _normalized_registration()
    )
    return lookup_join(
        unmatched_sums.filter("number IS NOT NULL"),
        unambiguous_keys,
        ["number"],
        "inner",
    ).drop("number", "is_alone")


def compute_funnel_counts(identified_aggregates: DataFrame) -> DataFrame:
    """Return one row with the counts of lines and quarterly sums by status.

    The input is the output of :func:`ledger.aggregate_lines` passed through :func:`with_filer_identity`.
    """
    sum_counters = (
        expr(f"count_if(fate = 'kept' AND {condition}) AS sums_{status}")
        for status, condition in _SUM_STATUS_CONDITIONS.items()
    )
    return identified_aggregates.agg(*ledger.status_counters("n_lines"), *sum_counters)


def _select_registration_keys(registry: DataFrame) -> DataFrame:
    return registry.select(trimmed("registro_ans").alias("reg_ans"))


def _normalized_registration() -> Column:
    """Return ``reg_ans`` without leading zeros or a trailing ``.0``, or null if it is not a whole number."""
    digits = null_if_empty(regexp_extract("reg_ans", r"\A([0-9]++)(?:\.0++)?\z", 1))
    return ltrim(digits, lit("0")).alias("number")
