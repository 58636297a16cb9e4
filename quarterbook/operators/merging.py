"""Upserts and diffs between stored and incoming rows. Both sides must be unique by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, struct, when

from quarterbook.functions.money import TOTAL_TYPE
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators.constraints import EXPENSE_KEY
from quarterbook.operators.registry import COMPANY_FIELDS
from quarterbook.scratch import checkpoint


def upsert_rows(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    fields: Sequence[str],
    keep_unmatched: bool = True,
) -> DataFrame:
    """Upsert by key, overwriting ``fields`` even with nulls. Existing rows keep their ``id`` and ``created_at``.

    If ``keep_unmatched`` is false, stored keys that are missing from ``incoming`` are dropped.
    """
    old = stored.select(*key, struct("id", "created_at", *fields).alias("old"))
    new = incoming.select(*key, struct("id", "created_at", *fields).alias("new"))
    return new.join(old, list(key), "full" if keep_unmatched else "left").selectExpr(
        *key,
        *(f"coalesce(old, new).{name} AS {name}" for name in ("id", "created_at")),
        *(f"coalesce(new, old).{name} AS {name}" for name in fields),
    )


def with_merge_outcome(
    after: DataFrame, before: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the key and fields of ``after`` with an ``outcome`` versus ``before``: inserted, updated or unchanged."""
    old = before.select(*key, struct(*fields).alias("old"))
    is_unchanged = struct(*fields) == col("old")
    outcome = (
        when(isnull("old"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return after.join(old, list(key), "left").select(
        *key, *fields, outcome.alias("outcome")
    )


def find_restatements(expenses: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return keys that overwriting the incoming periods would leave ``added``, ``dropped``, ``restated`` or ``renamed``."""
    incoming = checkpoint(incoming)
    # Safe to broadcast: valid rows span at most 44 quarters.
    periods = broadcast(incoming.select(*PERIOD_COLUMNS).distinct())
    old = expenses.join(periods, list(PERIOD_COLUMNS), "left_semi").selectExpr(
        *EXPENSE_KEY, "razao_social AS old_name", "valor_despesas AS old_amount"
    )
    new = incoming.selectExpr(
        *EXPENSE_KEY, "razao_social AS new_name", "valor_despesas AS new_amount"
    )
    outcome = """
        CASE WHEN old_amount IS NULL THEN 'added'
             WHEN new_amount IS NULL THEN 'dropped'
             WHEN old_amount != new_amount THEN 'restated'
             WHEN old_name != new_name THEN 'renamed' END AS outcome"""
    difference = f"CAST(coalesce(new_amount, 0) - coalesce(old_amount, 0) AS {TOTAL_TYPE}) AS difference"
    return (
        old.join(new, list(EXPENSE_KEY), "full")
        .selectExpr(*EXPENSE_KEY, outcome, "old_amount", "new_amount", difference)
        .filter("outcome IS NOT NULL")
    )


def diff_registry(companies: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each ``cnpj`` that is ``added``, ``changed`` or ``absent`` in a new registry snapshot.

    ``changed_columns`` lists the fields that differ. Null differs from any string, including the empty string.
    """
    old = companies.select("cnpj", struct(*COMPANY_FIELDS).alias("old"))
    new = incoming.select("cnpj", struct(*COMPANY_FIELDS).alias("new"))
    outcome = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'absent' ELSE 'changed' END AS outcome"
    field_diff_exprs = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in COMPANY_FIELDS
    )
    changed_columns = f"IF(old != new, array_compact(array({field_diff_exprs})), array()) AS changed_columns"
    return (
        old.join(new, "cnpj", "full")
        .filter("NOT old <=> new")
        .selectExpr("cnpj", outcome, changed_columns)
    )
