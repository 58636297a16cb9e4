"""Warehouse tables and load jobs: companies, their quarterly expenses, and the tables derived from them."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit

from quarterbook.errors import ConstraintError
from quarterbook.frames import find_any_row, run_concurrently, union_all
from quarterbook.functions import moments
from quarterbook.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.functions.text import ColumnOrName
from quarterbook.operators import aggregates, constraints, dashboard
from quarterbook.operators.ranking import with_row_number
from quarterbook.operators.registry import COMPANY_FIELDS
from quarterbook.scratch import checkpoint
from quarterbook.sources import exports
from quarterbook.sources.exports import Paths
from quarterbook.sources.store import Draft, Release, Store, Table

COMPANIES = Table(
    "companies",
    {
        "id": "bigint",
        **dict.fromkeys(("cnpj", *COMPANY_FIELDS), "string"),
        "created_at": "timestamp",
    },
    sort_by=("cnpj",),
)
EXPENSES = Table(
    "expenses",
    {
        "id": "bigint",
        "cnpj": "string",
        "razao_social": "string",
        "trimestre": "string",
        "ano": "int",
        "valor_despesas": AMOUNT_TYPE,
        "created_at": "timestamp",
    },
    partition_by=PERIOD_COLUMNS,
    sort_by=("cnpj",),
)
AGGREGATES = Table(
    "aggregates",
    {
        "id": "bigint",
        "razao_social": "string",
        "uf": "string",
        "total_despesas": TOTAL_TYPE,
        "media_despesas": AMOUNT_TYPE,
        "desvio_padrao": AMOUNT_TYPE,
        "num_registros": "bigint",
        moments.SQUARES: "decimal(38,0)",
        moments.CARRY: "decimal(38,0)",
        "created_at": "timestamp",
    },
)
DASHBOARD = Table(
    "dashboard",
    {
        "gerais": (
            f"struct<total_operadoras:bigint, total_despesas:{TOTAL_TYPE}, media_despesas:{AMOUNT_TYPE}, total_registros:bigint>"
        ),
        "top_operadoras": f"array<struct<cnpj:string, razao_social:string, total_despesas:{TOTAL_TYPE}, uf:string>>",
        "distribuicao_uf": (
            f"array<struct<uf:string, total_despesas:{TOTAL_TYPE}, num_operadoras:bigint, percentual:double>>"
        ),
    },
)
REJECTED_COMPANIES = Table(
    "rejected_companies",
    {
        "src_order": "bigint",
        **dict.fromkeys((*exports.REGISTRY.columns, "reason"), "string"),
    },
)
REJECTED_EXPENSES = Table(
    "rejected_expenses",
    {
        "src_order": "bigint",
        **dict.fromkeys((*exports.CONSOLIDATED.columns, "reason"), "string"),
    },
)

_MERGED_BATCH_PREFIX = "folded into aggregates: "


def bootstrap_tables(store: Store, tables: Mapping[Table, DataFrame]) -> None:
    """Write the tables that are missing from the store. The rows must already be valid and have ids."""
    with store.publish() as draft:
        draft.replace_all(
            {table: df for table, df in tables.items() if not draft.has(table)}
        )


def load(
    staged_companies: DataFrame,
    staged_expenses: DataFrame,
    store: Store,
    strict: bool = False,
    expense_order: ColumnOrName = "src_order",
) -> None:
    """Fully reload the warehouse from the staged rows: companies, then expenses, then aggregates.

    Rows that violate a row-level or foreign key constraint are quarantined with their reason. So are duplicates:
    only the first row per key is kept, with expenses ordered by ``expense_order``. With ``strict``, only
    expenses without a tax ID or name may be rejected; any other rejected row raises ``ConstraintError``.
    """
    with store.publish() as draft:
        accepted, rejected = constraints.split_staged_companies(staged_companies)
        if strict:
            _raise_if_rejected(rejected, COMPANIES)
        draft.replace_all(
            {COMPANIES: add_id_and_created_at(accepted), REJECTED_COMPANIES: rejected}
        )

        accepted, rejected = constraints.split_staged_expenses(
            staged_expenses, draft.read(COMPANIES), expense_order
        )
        if strict:
            _raise_if_rejected(
                constraints.drop_unidentified_expenses(rejected), EXPENSES
            )
        draft.replace_all(
            {EXPENSES: add_id_and_created_at(accepted), REJECTED_EXPENSES: rejected}
        )

        rebuild_derived_tables(draft, create=[AGGREGATES])


def load_exports(
    registry_csv: Paths, consolidated_csv: Paths, store: Store, strict: bool = False
) -> None:
    """Run :func:`load` on a registry export and a consolidated export. Fails if either is missing.

    Several registrations can share a tax ID, in which case only their largest expense per quarter is loaded.
    """

    def stage_export(export: Table, paths: Paths) -> DataFrame:
        return with_row_number(
            exports.read_text_export(store.spark, export, paths), "src_order"
        )

    companies, expenses = run_concurrently(
        store.spark,
        lambda: stage_export(exports.REGISTRY, registry_csv),
        lambda: stage_export(exports.CONSOLIDATED, consolidated_csv),
    )
    load(
        companies,
        expenses,
        store,
        strict,
        expr("struct(-valor_despesas, razao_social, src_order)"),
    )


def summarize_tables(release: Release) -> DataFrame:
    """Return the stored row count, rejected row count and total amount of each warehouse table."""

    def summarize(
        table: Table, amount_expr: str, quarantine_table: Table | None
    ) -> DataFrame:
        df = release.read(table).selectExpr(
            "true AS is_stored", f"CAST({amount_expr} AS {TOTAL_TYPE}) AS amount"
        )
        if quarantine_table:
            df = df.union(release.read(quarantine_table).selectExpr("false", "NULL"))
        return df.selectExpr(
            f"'{table.name}' AS tabela",
            "count_if(is_stored) AS registros",
            "count_if(NOT is_stored) AS rejeitados",
            f"CAST(sum(amount) AS {TOTAL_TYPE}) AS total_despesas",
        )

    return union_all(
        summarize(COMPANIES, "NULL", REJECTED_COMPANIES),
        summarize(EXPENSES, "valor_despesas", REJECTED_EXPENSES),
        summarize(AGGREGATES, "total_despesas", None),
    )


def publish_aggregates(expenses: DataFrame, companies: DataFrame, store: Store) -> None:
    """Rebuild the aggregate table from scratch, overwriting any existing one and clearing its merged-batch markers."""
    with store.publish() as draft:
        draft.marks = {
            key: value
            for key, value in draft.marks.items()
            if not key.startswith(_MERGED_BATCH_PREFIX)
        }
        _write_aggregates(draft, aggregates.group_moments(expenses, companies))


def merge_into_aggregates(
    new_expenses: DataFrame, companies: DataFrame, store: Store, batch: str
) -> DataFrame:
    """Incrementally merge new expenses into the stored aggregates without rescanning older expenses.

    Merging the same ``batch`` name again is a no-op. Returns every group with its unrounded standard
    deviation and its ``outcome``.
    """
    batch_key = _MERGED_BATCH_PREFIX + batch
    with store.publish() as draft:
        already_merged = batch_key in draft.marks
        batch_moments = aggregates.group_moments(
            new_expenses.filter(lit(not already_merged)), companies
        )
        merged_moments = checkpoint(
            aggregates.fold_in(draft.read(AGGREGATES), batch_moments)
        )
        if not already_merged:
            _write_aggregates(draft, merged_moments)
            draft.marks[batch_key] = draft.number
    return aggregates.with_statistics(merged_moments)


def publish_dashboard(expenses: DataFrame, companies: DataFrame, store: Store) -> None:
    """Publish the dashboard snapshot. Subsequent changes to the warehouse rebuild it."""
    with store.publish() as draft:
        draft.replace(DASHBOARD, dashboard.build_snapshot(expenses, companies))


def get_or_build_dashboard(store: Store) -> DataFrame:
    """Return the dashboard snapshot, building it on first use. Subsequent changes to the warehouse rebuild it."""
    with store.publish() as draft:
        if not draft.has(DASHBOARD):
            draft.replace(
                DASHBOARD,
                dashboard.build_snapshot(draft.read(EXPENSES), draft.read(COMPANIES)),
            )
    return draft.read(DASHBOARD)


def add_id_and_created_at(
    accepted: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Add ``created_at`` and a surrogate ``id`` that starts above all existing ids and increases in file order.

    The id is the row's position plus an offset, so it needs no sort and is deterministic across task retries.
    Like a database sequence, it leaves gaps for rejected rows.
    """
    max_id = (
        lit(0)
        if existing is None
        else existing.selectExpr("coalesce(max(id), 0)").scalar()
    )
    offset = col("src_order") - accepted.selectExpr("min(src_order)").scalar()
    return accepted.withColumns(
        {"id": max_id + offset + 1, "created_at": lit(datetime.now(UTC))}
    )


def compute_aggregates(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Lazily compute the rows of the aggregate table without storing them."""
    return _build_aggregate_rows(aggregates.group_moments(expenses, companies))


def get_or_compute_aggregates(release: Release) -> DataFrame:
    """Return the stored aggregates, falling back to :func:`compute_aggregates` if the table does not exist."""
    if release.has(AGGREGATES):
        return release.read(AGGREGATES)
    return compute_aggregates(release.read(EXPENSES), release.read(COMPANIES))


def drop_moments(stored_aggregates: DataFrame) -> DataFrame:
    """Drop the sum-of-squares columns, which are only needed for incremental merges."""
    return stored_aggregates.drop(moments.SQUARES, moments.CARRY)


def rebuild_derived_tables(draft: Draft, create: Sequence[Table] = ()) -> None:
    """Rebuild the derived tables that exist or are listed in ``create``. Call after companies or expenses change."""
    if AGGREGATES in create or draft.has(AGGREGATES):
        _write_aggregates(
            draft, aggregates.group_moments(draft.read(EXPENSES), draft.read(COMPANIES))
        )
    if DASHBOARD in create or draft.has(DASHBOARD):
        draft.replace(
            DASHBOARD,
            dashboard.build_snapshot(draft.read(EXPENSES), draft.read(COMPANIES)),
        )


def _build_aggregate_rows(group_moments: DataFrame) -> DataFrame:
    return AGGREGATES.conform(
        aggregates.with_statistics(group_moments).withColumn(
            "created_at", current_timestamp()
        )
    )


def _write_aggregates(draft: Draft, group_moments: DataFrame) -> None:
    """Write the aggregate table from per-group moments, and validate it before it is published."""
    draft.replace(AGGREGATES, _build_aggregate_rows(group_moments))
    validated = draft.read(AGGREGATES).withColumn(
        "failed", constraints.rule_violations(constraints.AGGREGATE_RULES)
    )
    if violation := find_any_row(
        validated.filter("size(failed) > 0").select(*aggregates.GROUP, "failed")
    ):
        raise ConstraintError(
            f"aggregate of {violation.razao_social!r} in {violation.uf}: invalid {', '.join(violation.failed)}"
        )


def _raise_if_rejected(rejected: DataFrame, table: Table) -> None:
    if violation := find_any_row(rejected.select("src_order", "reason")):
        raise ConstraintError(
            f"staged row {violation.src_order} of {table.name}: {violation.reason}"
        )
