"""Maintenance jobs for a loaded warehouse. Each is idempotent and also rebuilds the derived tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, negative

from quarterbook.errors import ConstraintError
from quarterbook.frames import find_any_row, run_concurrently, union_all
from quarterbook.functions.text import ColumnOrName
from quarterbook.jobs.delivery import copy_to_database
from quarterbook.jobs.warehouse import (
    AGGREGATES,
    COMPANIES,
    DASHBOARD,
    EXPENSES,
    REJECTED_COMPANIES,
    REJECTED_EXPENSES,
    add_id_and_created_at,
    get_or_compute_aggregates,
    rebuild_derived_tables,
)
from quarterbook.operators import aggregates, changes, constraints
from quarterbook.operators.constraints import COMPANY_KEY, EXPENSE_FIELDS, EXPENSE_KEY
from quarterbook.operators.merging import upsert_rows, with_merge_outcome
from quarterbook.operators.registry import COMPANY_FIELDS
from quarterbook.scratch import materialize
from quarterbook.sources.database import Database
from quarterbook.sources.store import Draft, Store, Table, build_partition_filter

_REKEY_COLUMNS = {"change_id": "bigint", "cnpj": "string", "new_cnpj": "string"}
APPLIED_REKEYS = Table("applied_rekeys", {**_REKEY_COLUMNS, "release": "int"})
REJECTED_REKEYS = Table("refused_rekeys", {**_REKEY_COLUMNS, "reason": "string"})


def reload_periods(staged: DataFrame, store: Store) -> DataFrame:
    """Overwrite each quarter present in the staged expenses with its first valid row per company.

    Only those partitions are rewritten. Returns the stored table with a ``reloaded`` flag marking their rows.
    """
    with store.publish() as draft:
        partition_filter = _merge_expenses(
            draft, staged, "src_order", keep_unsent=False
        )
        rebuild_derived_tables(draft)
    return draft.read(EXPENSES).withColumn("reloaded", partition_filter)


def upsert_expenses(staged: DataFrame, store: Store) -> DataFrame:
    """Upsert the last valid staged row for each company and quarter, without deleting any rows.

    Only the affected partitions are rewritten. Returns the stored table with each row's ``outcome``.
    """
    with store.publish() as draft:
        before = draft.read(EXPENSES)
        partition_filter = _merge_expenses(
            draft, staged, negative("src_order"), keep_unsent=True
        )
        rebuild_derived_tables(draft)
    after = draft.read(EXPENSES)
    merged = with_merge_outcome(
        after.filter(partition_filter),
        before.filter(partition_filter),
        EXPENSE_KEY,
        EXPENSE_FIELDS,
    )
    return merged.union(
        after.filter(~partition_filter).selectExpr(
            *EXPENSE_KEY, *EXPENSE_FIELDS, "'unchanged'"
        )
    )


def upsert_companies(staged: DataFrame, store: Store) -> DataFrame:
    """Upsert the first valid staged row for each tax ID. Returns the stored table with each row's ``outcome``."""
    with store.publish() as draft:
        before = draft.read(COMPANIES)
        _merge_companies(draft, staged)
        rebuild_derived_tables(draft)
    return with_merge_outcome(
        draft.read(COMPANIES), before, COMPANY_KEY, COMPANY_FIELDS
    )


def refresh_warehouse(
    staged_companies: DataFrame,
    staged_expenses: DataFrame,
    store: Store,
    database: Database | None = None,
) -> DataFrame:
    """Upsert a quarter's companies, then its expenses, and rebuild the aggregates and dashboard in one release.

    Reports the row counts of companies, expenses and aggregates, and copies those tables to ``database`` if given.
    Returns a comparison of the aggregates before and after the refresh; see :func:`aggregates.compared`.
    """
    tables = (COMPANIES, EXPENSES, AGGREGATES)
    with store.publish() as draft:
        before = get_or_compute_aggregates(draft)
        _merge_companies(draft, staged_companies)
        _merge_expenses(draft, staged_expenses, negative("src_order"), keep_unsent=True)
        rebuild_derived_tables(draft, create=(AGGREGATES, DASHBOARD))
        draft.report(**{table.name: draft.read(table).count() for table in tables})
    if database:
        copy_to_database(*map(draft.read, tables), database)
    return aggregates.compared(draft.read(AGGREGATES), before)


def delete_companies(
    requests: DataFrame, store: Store, initial: Mapping[Table, DataFrame] | None = None
) -> None:
    """Delete the companies named in the deletion requests, cascading to their expenses.

    ``initial`` provides the rows of any table missing from the store, which avoids writing that table twice.
    """
    deleted_tax_ids = changes.get_deleted_tax_ids(requests)
    with store.publish() as draft:
        before = _read_tax_id_tables(draft, initial)
        draft.replace_all(
            {
                table: changes.exclude_companies(df, deleted_tax_ids)
                for table, df in before.items()
            }
        )
        _validate_keys(draft)
        rebuild_derived_tables(draft)


def rekey_companies(
    requests: DataFrame, store: Store, initial: Mapping[Table, DataFrame] | None = None
) -> DataFrame:
    """Atomically update tax IDs on companies and their expenses, and store rejected requests with their reason.

    Processed requests are recorded in the same release and never reprocessed; otherwise a rerun would apply
    chained changes transitively. Returns each ``new_cnpj`` with the source ``cnpj`` of its latest change, from
    this run or an earlier one. See :func:`delete_companies` for ``initial``.
    """
    with store.publish() as draft:
        before = _read_tax_id_tables(draft, initial)
        processed = union_all(
            *(
                draft.read(table).select(*_REKEY_COLUMNS)
                for table in (APPLIED_REKEYS, REJECTED_REKEYS)
            )
        )
        validated = materialize(
            changes.validate_rekeys(
                changes.get_pending_rekeys(requests, processed), before[COMPANIES]
            ),
            "rekeys",
        )
        accepted = validated.filter("reason IS NULL").withColumn(
            "release", lit(draft.number)
        )
        n_requests, n_rejected = validated.selectExpr(
            "count(*)", "count(reason)"
        ).first()
        draft.report(rekeys_applied=n_requests - n_rejected, rekeys_refused=n_rejected)
        if n_requests:
            draft.append(APPLIED_REKEYS, accepted)
            draft.append(REJECTED_REKEYS, validated.filter("reason IS NOT NULL"))
        if n_requests > n_rejected or not all(map(draft.has, before)):
            draft.replace_all(
                {
                    table: changes.apply_rekeys(df, accepted)
                    for table, df in before.items()
                }
            )
            _validate_keys(draft)
            rebuild_derived_tables(draft)
    return (
        draft.read(APPLIED_REKEYS)
        .groupBy("new_cnpj")
        .agg(max_by("cnpj", "release").alias("cnpj"))
    )


def _read_tax_id_tables(
    draft: Draft, initial: Mapping[Table, DataFrame] | None
) -> dict[Table, DataFrame]:
    """Read the two tables that contain tax IDs, falling back to ``initial`` for any that is missing."""
    fallbacks = {
        table: df for table, df in (initial or {}).items() if not draft.has(table)
    }
    return {table: draft.read(table) for table in (COMPANIES, EXPENSES)} | fallbacks


def _merge_companies(draft: Draft, staged: DataFrame) -> None:
    accepted, rejected = constraints.split_staged_companies(staged)
    existing = draft.read(COMPANIES)
    merged = upsert_rows(
        existing, add_id_and_created_at(accepted, existing), COMPANY_KEY, COMPANY_FIELDS
    )
    draft.replace_all({COMPANIES: merged, REJECTED_COMPANIES: rejected})


def _merge_expenses(
    draft: Draft, staged: DataFrame, order_by: ColumnOrName, keep_unsent: bool
) -> Column:
    """Merge the first valid staged row per key by ``order_by``, and return a filter for the affected partitions."""
    accepted, rejected = constraints.split_staged_expenses(
        staged, draft.read(COMPANIES), order_by
    )
    partition_filter = build_partition_filter(EXPENSES, accepted)
    existing = draft.read(EXPENSES)
    merged = upsert_rows(
        existing.filter(partition_filter),
        add_id_and_created_at(accepted, existing),
        EXPENSE_KEY,
        EXPENSE_FIELDS,
        keep_unsent,
    )
    run_concurrently(
        draft.root.spark,
        lambda: draft.replace_partitions(EXPENSES, merged),
        lambda: draft.replace(REJECTED_EXPENSES, rejected),
    )
    return partition_filter


def _validate_keys(draft: Draft) -> None:
    if violation := find_any_row(
        constraints.find_key_violations(draft.read(COMPANIES), draft.read(EXPENSES))
    ):
        raise ConstraintError(f"{violation.cnpj}: {violation.fault}")
