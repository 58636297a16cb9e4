"""Validate staged rows against warehouse constraints. Parquet enforces none, so loads validate before writing.

Staged rows hold strings, plus a unique ``src_order`` that gives their position in the source file.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from quarterbook.frames import with_columns_no_pushdown
from quarterbook.functions.money import dot_amount
from quarterbook.functions.periods import PERIOD_COLUMNS, QUARTERS, quarter_index
from quarterbook.functions.text import ColumnOrName, trimmed, whole_number
from quarterbook.operators.keys import (
    deduplicate_by_key,
    bloom_filter_by_keys,
    lookup_join,
    find_duplicate_keys,
    with_membership,
)
from quarterbook.operators.registry import COMPANY_FIELDS
from quarterbook.scratch import materialize

VALID_YEAR_RANGE = (2020, 2030)
COMPANY_KEY = ("cnpj",)
EXPENSE_KEY = ("cnpj", *PERIOD_COLUMNS)
EXPENSE_FIELDS = ("razao_social", "valor_despesas")

# A column is valid if its condition is true; a null result counts as a violation.
COMPANY_RULES = {
    "cnpj": "length(cnpj) = 14 AND cnpj NOT RLIKE '[^0-9]'",
    "registro_ans": "registro_ans IS NULL OR length(registro_ans) <= 50",
    "razao_social": "length(razao_social) <= 255",
    "modalidade": "modalidade IS NULL OR length(modalidade) <= 100",
    "uf": "uf IS NULL OR length(uf) = 2",
}
AGGREGATE_RULES = {
    "razao_social": "razao_social IS NOT NULL",
    "total_despesas": "total_despesas > 0",
    "num_registros": "num_registros > 0",
}

UNKNOWN_COMPANY = "unknown company"
DUPLICATE_KEY = "repeated key"

_TYPED_EXPENSE_EXPRS = (
    "src_order",
    "cnpj",
    "year AS ano",
    "trimestre",
    "razao_social",
    "amount AS valor_despesas",
)


class ValidationResult(NamedTuple):
    """Staged rows split into accepted rows, one per key, and rejected rows with their raw values and a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def rule_violations(rules: Mapping[str, str]) -> Column:
    """Return an array of the names of the rules that the row violates, in rule order."""
    violation_exprs = (
        f"IF({condition}, array(), array('{name}'))"
        for name, condition in rules.items()
    )
    return expr(f"concat({', '.join(violation_exprs)})")


def check_companies(staged: DataFrame) -> DataFrame:
    """Add the ``violations`` of each staged company."""
    return staged.withColumn("violations", rule_violations(COMPANY_RULES))


def check_expenses(
    staged: DataFrame, year_range: tuple[int, int] = VALID_YEAR_RANGE
) -> DataFrame:
    """Add each staged expense's parsed ``year`` and ``amount``, and its ``violations``."""
    rules = {
        "cnpj": "length(cnpj) <= 14",
        "razao_social": "length(razao_social) <= 255",
        "trimestre": f"trimestre IN {QUARTERS}",
        "ano": f"year BETWEEN {year_range[0]:d} AND {year_range[1]:d}",
        "valor_despesas": "amount > 0",
    }
    parsed = with_columns_no_pushdown(
        staged, year=whole_number("ano"), amount=dot_amount("valor_despesas")
    )
    return parsed.withColumn("violations", rule_violations(rules))


def drop_unidentified_expenses(staged: DataFrame) -> DataFrame:
    """Drop the staged expenses that are missing a tax ID or a name."""
    return staged.filter("cnpj IS NOT NULL AND razao_social IS NOT NULL")


def with_expense_rejection_reason(
    staged: DataFrame,
    companies: DataFrame,
    year_range: tuple[int, int] = VALID_YEAR_RANGE,
) -> DataFrame:
    """Add a rejection ``reason`` for expenses that violate a row-level rule or the foreign key; null otherwise."""
    checked = with_membership(
        check_expenses(staged, year_range),
        companies,
        COMPANY_KEY,
        "is_known",
        ["src_order"],
    )
    return checked.withColumn(
        "reason", coalesce(_rule_violation_reason(), _foreign_key_violation_reason())
    ).drop("is_known")


def select_valid_expenses(validated: DataFrame) -> DataFrame:
    """Select the expenses with no rejection reason, using the warehouse types. Duplicate keys may remain."""
    return validated.filter("reason IS NULL").selectExpr(*_TYPED_EXPENSE_EXPRS)


def select_loadable_companies(staged: DataFrame) -> DataFrame:
    """Select the first valid staged row for each tax ID."""
    valid = check_companies(staged).filter("size(violations) = 0")
    return deduplicate_by_key(
        valid.select("src_order", *COMPANY_KEY, *COMPANY_FIELDS), COMPANY_KEY
    )


def select_loadable_expenses(staged: DataFrame, companies: DataFrame) -> DataFrame:
    """Select the first valid staged row for each known company and quarter, using the warehouse types."""
    valid = (
        check_expenses(staged)
        .filter("size(violations) = 0")
        .selectExpr(*_TYPED_EXPENSE_EXPRS)
    )
    return (
        deduplicate_by_key(valid, EXPENSE_KEY)
        .join(companies, list(COMPANY_KEY), "left_semi")
        .select(*valid.columns)
    )


def split_staged_companies(staged: DataFrame) -> ValidationResult:
    """Split the staged companies into accepted rows (see :func:`select_loadable_companies`) and rejected rows."""
    checked = check_companies(staged)
    return _split_accepted_rejected(
        checked,
        COMPANY_KEY,
        "src_order",
        lambda df: df.withColumn("is_known", lit(True)),
    )


def split_staged_expenses(
    staged: DataFrame, companies: DataFrame, order_by: ColumnOrName = "src_order"
) -> ValidationResult:
    """Accept the first valid row by ``order_by`` for each known company and quarter, and reject all others.

    The rejection reason is the first check that fails: row-level rules, then the foreign key, then the unique key.
    """
    raw_column_aliases = {"ano": "sent_year", "valor_despesas": "sent_amount"}
    renamed = check_expenses(staged).withColumnsRenamed(raw_column_aliases)
    checked = renamed.selectExpr(
        *_TYPED_EXPENSE_EXPRS, *raw_column_aliases.values(), "violations"
    )
    accepted, rejected = _split_accepted_rejected(
        checked,
        EXPENSE_KEY,
        order_by,
        lambda df: with_membership(df, companies, COMPANY_KEY, "is_known"),
    )
    rejected = rejected.withColumns(
        {name: col(alias) for name, alias in raw_column_aliases.items()}
    )
    return ValidationResult(
        accepted.drop(*raw_column_aliases.values()),
        rejected.drop(*raw_column_aliases.values()),
    )


def find_staged_duplicate_keys(
    staged_companies: DataFrame, staged_expenses: DataFrame
) -> DataFrame:
    """Return the keys in both staged tables that would violate a unique constraint, labelled by ``tabela``."""

    def find_table_duplicates(
        table_name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        return find_duplicate_keys(df, key_columns).select(
            lit(table_name).alias("tabela"), "*"
        )

    expense_duplicates = find_table_duplicates(
        "expenses", staged_expenses.withColumn("ano", trimmed("ano")), EXPENSE_KEY
    )
    return expense_duplicates.unionByName(
        find_table_duplicates("companies", staged_companies, COMPANY_KEY),
        allowMissingColumns=True,
    )


def find_orphan_expenses(
    staged_expenses: DataFrame, companies: DataFrame, staged_companies: DataFrame
) -> DataFrame:
    """Return the staged expenses whose company is not in the warehouse, with an ``in_staged_registry`` flag."""
    stored_keys = companies.selectExpr("cnpj", "true AS is_stored")
    known_keys = stored_keys.union(
        staged_companies.selectExpr("cnpj", "false")
    ).groupBy("cnpj")
    expenses = staged_expenses.select("src_order", "cnpj").filter("cnpj IS NOT NULL")
    return (
        lookup_join(
            expenses,
            known_keys.agg(bool_or("is_stored").alias("is_stored")),
            COMPANY_KEY,
            salt_by=["src_order"],
        )
        .filter("is_stored IS NOT TRUE")
        .selectExpr("src_order", "cnpj", "is_stored IS NOT NULL AS in_staged_registry")
    )


def find_key_violations(companies: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each stored ``cnpj`` that violates a unique key or the foreign key, with the violation in ``fault``.

    A single aggregation checks all three constraints. Each of the 44 allowed quarters maps to one bit of a
    bitmask, so a company has a duplicate quarter if it has more expenses than set bits.
    """
    quarter_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), quarter_index() % 64
    )
    combined = expenses.select("cnpj", quarter_bit.alias("quarter")).union(
        companies.selectExpr("cnpj", "NULL")
    )
    violation = expr(
        """
        CASE WHEN count_if(quarter IS NULL) = 0 THEN 'expenses without a company'
             WHEN count_if(quarter IS NULL) > 1 THEN 'repeated company'
             WHEN count(quarter) > bit_count(bit_or(quarter)) THEN 'repeated quarter' END AS fault"""
    )
    return combined.groupBy("cnpj").agg(violation).filter("fault IS NOT NULL")


def _split_accepted_rejected(
    checked: DataFrame,
    key_columns: Sequence[str],
    order_by: ColumnOrName,
    with_is_known: Callable[[DataFrame], DataFrame],
) -> ValidationResult:
    """Split rows into accepted and rejected, evaluating their ``violations`` column only once.

    Invalid rows are never shuffled, only one row per key is joined with the companies, and only duplicate keys
    are joined back.
    """
    validated = materialize(
        checked.withColumn("reason", _rule_violation_reason()).drop("violations"),
        "judged",
    )
    valid = validated.filter("reason IS NULL").drop("reason")
    first_per_key = valid.groupBy(*key_columns).agg(
        min_by(struct("*"), order_by).alias("row"), count("*").alias("n_rows")
    )
    deduplicated = materialize(
        with_is_known(first_per_key.select("row.*", "n_rows")), "chosen"
    )

    duplicate_keys = deduplicated.filter("n_rows > 1").selectExpr(
        *key_columns, "src_order AS chosen_order", "is_known"
    )
    duplicate_rows = lookup_join(
        bloom_filter_by_keys(valid, duplicate_keys, key_columns),
        duplicate_keys,
        key_columns,
        "inner",
        salt_by=["src_order"],
    )
    dropped_duplicates = duplicate_rows.filter("src_order != chosen_order")
    key_violations = dropped_duplicates.unionByName(
        deduplicated.filter("NOT is_known"), allowMissingColumns=True
    )
    rejected_by_key = key_violations.select(
        *valid.columns,
        coalesce(_foreign_key_violation_reason(), lit(DUPLICATE_KEY)).alias("reason"),
    )
    return ValidationResult(
        deduplicated.filter("is_known").select(*valid.columns),
        validated.filter("reason IS NOT NULL").union(rejected_by_key),
    )


def _foreign_key_violation_reason() -> Column:
    return when(~col("is_known"), UNKNOWN_COMPANY)


def _rule_violation_reason() -> Column:
    return expr(
        "IF(size(violations) > 0, concat('invalid ', array_join(violations, ', ')), NULL)"
    )
