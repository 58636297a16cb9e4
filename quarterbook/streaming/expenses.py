"""Streaming jobs over staged and loaded quarterly expenses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from quarterbook.frames import run_concurrently, union_all
from quarterbook.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.jobs.warehouse import REJECTED_EXPENSES
from quarterbook.operators import constraints, growth, states
from quarterbook.operators.companies import compute_company_totals
from quarterbook.operators.keys import filter_by_keys, bloom_filter_by_keys
from quarterbook.scratch import checkpoint
from quarterbook.sources.store import Draft, Store, Table
from quarterbook.streaming import sinks

LATEST_EXPENSES = Table(
    "latest_expenses",
    {
        "cnpj": "string",
        "ano": "int",
        "trimestre": "string",
        "src_order": "bigint",
        "razao_social": "string",
        "valor_despesas": AMOUNT_TYPE,
        "n_versions": "bigint",
    },
    partition_by=PERIOD_COLUMNS,
    sort_by=("cnpj",),
)
COMPANY_GROWTH = Table(
    "company_growth",
    {
        "cnpj": "string",
        "razao_social": "string",
        "total_trimestres": "bigint",
        "despesa_inicial": AMOUNT_TYPE,
        "despesa_final": AMOUNT_TYPE,
        growth.GROWTH_PCT_COLUMN: TOTAL_TYPE,
    },
    latest_by=("cnpj",),
)
COMPANY_TOTALS = Table(
    "company_totals",
    {"cnpj": "string", "total_despesas": TOTAL_TYPE, "num_trimestres": "bigint"},
    latest_by=("cnpj",),
)
STATE_TOTALS = Table(
    "state_totals",
    {"uf": "string", "total_despesas": TOTAL_TYPE, "num_operadoras": "bigint"},
)
STATE_SHARES = Table(
    "state_shares",
    {
        "uf": "string",
        "total_despesas": TOTAL_TYPE,
        "num_operadoras": "bigint",
        "percentual": "double",
    },
)


def upsert_latest_expenses(
    staged_df: DataFrame, companies: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each key's valid row with the highest ``src_order`` into :data:`LATEST_EXPENSES`; quarantine invalid rows."""

    def merge_versions(versions_df: DataFrame) -> DataFrame:
        latest_row = max_by(
            struct("src_order", *constraints.EXPENSE_FIELDS), "src_order"
        ).alias("newest")
        merged_df = versions_df.groupBy(*constraints.EXPENSE_KEY).agg(
            latest_row, F.sum("n_versions").alias("n_versions")
        )
        return merged_df.select(*constraints.EXPENSE_KEY, "newest.*", "n_versions")

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        validated_df = checkpoint(
            constraints.with_expense_rejection_reason(batch_df, companies)
        )
        valid_df = constraints.select_valid_expenses(validated_df).withColumn(
            "n_versions", lit(1)
        )
        run_concurrently(
            store.spark,
            lambda: sinks.merge_partitions(
                draft, LATEST_EXPENSES, valid_df, merge_versions
            ),
            lambda: draft.append(
                REJECTED_EXPENSES, validated_df.filter("reason IS NOT NULL")
            ),
        )

    return sinks.write_batches(
        staged_df, store, LATEST_EXPENSES.name, write_batch, every
    )


def track_growth(
    expenses: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update :data:`COMPANY_GROWTH`, handling out-of-order quarters. Keeps one state row per company."""

    def write_batch(updates_df: DataFrame, draft: Draft) -> None:
        draft.append(COMPANY_GROWTH, updates_df)

    return sinks.write_updates(
        growth.compute_company_growth(expenses),
        store,
        COMPANY_GROWTH.name,
        write_batch,
        every,
    )


def track_state_shares(
    expenses: DataFrame, companies: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update :data:`STATE_SHARES`. Running totals per company keep the distinct counts exact.

    The first batch after each start does a full recompute, because a company's state (UF) may have changed.
    Later batches apply deltas, subtracting each updated company's previous totals and adding its new ones.
    """
    is_initialized = False

    def compute_state_deltas(company_totals_df: DataFrame, sign: int) -> DataFrame:
        state_totals_df = states.compute_state_totals(
            company_totals_df,
            bloom_filter_by_keys(companies, company_totals_df, ["cnpj"]),
        )
        return state_totals_df.selectExpr(
            "uf",
            *(
                f"{sign} * {name} AS {name}"
                for name in ("total_despesas", "num_operadoras")
            ),
        )

    def write_batch(updates_df: DataFrame, draft: Draft) -> None:
        nonlocal is_initialized
        previous_df = filter_by_keys(draft.read(COMPANY_TOTALS), updates_df, ["cnpj"])
        draft.append(COMPANY_TOTALS, updates_df)
        if is_initialized:
            combined_df = union_all(
                draft.read(STATE_TOTALS),
                compute_state_deltas(updates_df, 1),
                compute_state_deltas(checkpoint(previous_df), -1),
            )
            state_totals_df = combined_df.groupBy("uf").sum().toDF(*combined_df.columns)
        else:
            state_totals_df = states.compute_state_totals(
                draft.read(COMPANY_TOTALS), companies
            )
        draft.replace(STATE_TOTALS, state_totals_df)
        draft.replace(
            STATE_SHARES, states.compute_state_shares(draft.read(STATE_TOTALS))
        )
        is_initialized = True

    return sinks.write_updates(
        compute_company_totals(expenses), store, STATE_SHARES.name, write_batch, every
    )
