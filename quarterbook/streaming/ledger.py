"""Streaming ingestion and aggregation of archives and raw accounting lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from quarterbook.frames import run_concurrently
from quarterbook.functions.money import TOTAL_TYPE
from quarterbook.jobs.skipped import report_skipped
from quarterbook.operators import consolidation, ledger, ledger_quality
from quarterbook.operators.keys import bloom_filter_by_keys
from quarterbook.operators.ranking import top_k_per_group
from quarterbook.operators.registry import get_filer_identities
from quarterbook.scratch import checkpoint, materialize
from quarterbook.sources.store import Draft, Store, Table
from quarterbook.streaming import sinks

_MAX_ID_RANGES = 64
_FILER_PERIOD_COLUMNS = {"reg_ans": "string", "ano": "int", "trimestre": "string"}
_COUNTER_COLUMNS = {
    f"lines_{status}": "bigint" for status in ("read", *ledger.LINE_STATUSES)
}

# Partition by year only: the quarter is unvalidated text and may not be a valid directory name.
CLAIM_TOTALS = Table(
    "claim_totals",
    {**_FILER_PERIOD_COLUMNS, "n_lines": "bigint", "valor_despesas": TOTAL_TYPE},
    partition_by=("ano",),
)
CONSOLIDATED_EXPENSES = Table(
    "consolidated_expenses",
    {
        **_FILER_PERIOD_COLUMNS,
        "cnpj": "string",
        "razao_social": "string",
        "valor_despesas": TOTAL_TYPE,
    },
    latest_by=ledger.FILER_PERIOD,
)
DAILY_QUALITY = Table(
    "daily_quality",
    {"received_day": "date", **_COUNTER_COLUMNS, "kept_total": TOTAL_TYPE},
    latest_by=("received_day",),
)
LANDED_LINES = Table(
    "landed_lines",
    {
        "line_id": "bigint",
        "ano": "int",
        **dict.fromkeys(
            ("trimestre", "data_ref", "reg_ans", "cd_conta_contabil", "descricao"),
            "string",
        ),
        "vl_saldo_inicial": "string",
        "vl_saldo_final": "string",
        "received_at": "timestamp",
    },
    sort_by=("line_id",),
)


def aggregate_archive_claims(
    archives: DataFrame,
    store: Store,
    rules: ledger.LineRules = ledger.DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update :data:`CLAIM_TOTALS` as archives arrive, and report unreadable input."""

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        totals_df = checkpoint(consolidation.aggregate_archives(batch_df, rules))
        run_concurrently(
            store.spark,
            lambda: sinks.merge_partitions(
                draft, CLAIM_TOTALS, totals_df.filter("fate = 'kept'"), ledger.add_up
            ),
            lambda: report_skipped(
                draft, totals_df.filter("is_first"), incremental=True
            ),
        )

    return sinks.write_batches(archives, store, CLAIM_TOTALS.name, write_batch, every)


def consolidate_lines(
    lines: DataFrame,
    registry: DataFrame,
    store: Store,
    rules: ledger.LineRules = ledger.DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert into :data:`CONSOLIDATED_EXPENSES`, joining only changed totals to a registry materialized once."""
    identities_df = materialize(
        get_filer_identities(registry).filter("is_valid"), "identities"
    )

    def write_batch(totals_df: DataFrame, draft: Draft) -> None:
        draft.append(
            CONSOLIDATED_EXPENSES,
            totals_df.join(
                bloom_filter_by_keys(identities_df, totals_df, ["reg_ans"]), "reg_ans"
            ),
        )

    totals_df = ledger.compute_quarterly_totals(ledger.filter_claim_lines(lines, rules))
    return sinks.write_updates(
        totals_df, store, CONSOLIDATED_EXPENSES.name, write_batch, every
    )


def track_daily_quality(
    lines: DataFrame,
    store: Store,
    rules: ledger.LineRules = ledger.DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert data quality counters into :data:`DAILY_QUALITY`. Late lines count toward their own ``received_day``."""

    def write_batch(daily_df: DataFrame, draft: Draft) -> None:
        draft.append(DAILY_QUALITY, daily_df)

    return sinks.write_updates(
        ledger_quality.compute_daily_quality(lines, rules),
        store,
        DAILY_QUALITY.name,
        write_batch,
        every,
    )


def ingest_deduplicated_lines(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append lines to :data:`LANDED_LINES`, deduplicating on ``line_id`` however late a duplicate arrives.

    Each batch is anti-joined against the target table, which avoids unbounded streaming state. Only the
    table's ID column is read, filtered to the batch's ID ranges, and it is not shuffled if the batch's IDs
    are few enough to broadcast.
    """

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        # Takes about 40% less time than dropDuplicates, which rebuilds every row column by column.
        new_lines_df = top_k_per_group(batch_df, 1, ["line_id"], ["received_at"])
        if draft.has(LANDED_LINES):
            ids_df = batch_df.select("line_id").distinct()
            existing_df = draft.read(LANDED_LINES).filter(
                _build_id_range_filter(batch_df)
            )
            new_lines_df = new_lines_df.join(
                existing_df.join(ids_df, "line_id", "left_semi"), "line_id", "left_anti"
            )
        draft.append(LANDED_LINES, new_lines_df)

    return sinks.write_batches(lines, store, LANDED_LINES.name, write_batch, every)


def _build_id_range_filter(batch_df: DataFrame) -> Column:
    """Cover the batch with several ``line_id`` ranges, so one old ID does not force a scan of all later rows."""
    min_id, max_id = (
        batch_df.selectExpr("min(line_id)", "max(line_id)").fillna(0).first()
    )
    bucket = expr(f"line_id div {(max_id - min_id) // _MAX_ID_RANGES + 1}")
    ranges = batch_df.groupBy(bucket).agg(F.min("line_id"), F.max("line_id")).collect()
    return reduce(
        or_, (col("line_id").between(low, high) for _, low, high in ranges), lit(False)
    )
