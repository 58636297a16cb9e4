"""Expense aggregations by state. The data is heavily skewed to one state, so no operator moves a whole state into one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    inline,
    min_by,
    negative,
    struct,
    transform,
)

from quarterbook.functions import money
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators.companies import (
    compute_company_totals,
    join_known_states,
    with_company_attributes,
)
from quarterbook.operators.ranking import (
    compute_exact_quantiles,
    collect_sorted_list,
    top_k,
    top_k_per_group,
)

TOP_STATES = 5
CHART_STATES = 10
MARKET_LEADERS = 5
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_STATE_PERIOD = ["uf", *PERIOD_COLUMNS]


def compute_state_totals(company_totals: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute ``total_despesas``, ``num_operadoras`` and ``num_registros`` per ``uf``, with unknown states under null.

    Takes the output of :func:`compute_company_totals`, so the join processes one row per company and a row
    count gives the number of distinct companies.
    """
    return (
        company_totals.join(companies.select("cnpj", "uf"), "cnpj", "left")
        .groupBy("uf")
        .agg(
            money.total("total_despesas").alias("total_despesas"),
            count("*").alias("num_operadoras"),
            F.sum("num_trimestres").alias("num_registros"),
        )
    )


def collect_state_shares() -> Column:
    """Aggregate :func:`compute_state_totals` rows into an array of known states, largest first.

    Each state's ``percentual`` is its share of the grand total, which includes expenses with no state.
    The array stays small because states are two-letter codes.
    """
    sorted_states = collect_sorted_list(
        struct("uf", "total_despesas", "num_operadoras"),
        [negative("total_despesas"), "uf"],
    )
    grand_total = money.total("total_despesas")
    return transform(
        F.filter(sorted_states, lambda state: state["uf"].isNotNull()),
        lambda state: state.withField(
            "percentual", money.percent_share(state["total_despesas"], grand_total)
        ),
    )


def compute_state_shares(state_totals: DataFrame) -> DataFrame:
    """Return the result of :func:`collect_state_shares` as one row per state."""
    return state_totals.agg(collect_state_shares().alias("shares")).select(
        inline("shares")
    )


def get_top_states(
    expenses: DataFrame, companies: DataFrame, top_n: int = TOP_STATES
) -> DataFrame:
    """Return the :func:`compute_state_totals` rows of the known states with the highest expenses, ranked in ``pos``."""
    state_totals = compute_state_totals(
        compute_company_totals(expenses), companies
    ).filter("uf IS NOT NULL")
    return top_k(state_totals, top_n, "total_despesas", ["uf"])


def compute_state_distribution(
    expenses: DataFrame, companies: DataFrame, top_n: int = TOP_STATES
) -> DataFrame:
    """Return the top states with their counts and ``media_por_operadora``, the mean per expense row (not per company)."""
    return get_top_states(expenses, companies, top_n).select(
        "pos",
        "uf",
        "total_despesas",
        money.mean_amount("total_despesas", "num_registros").alias(
            "media_por_operadora"
        ),
        "num_operadoras",
        col("num_registros").alias("num_registros_trimestrais"),
    )


def build_chart_series(
    expenses: DataFrame, companies: DataFrame, top_n: int = CHART_STATES
) -> DataFrame:
    """Return the top states with their totals in ``billions``."""
    top_states = get_top_states(expenses, companies, top_n)
    return top_states.selectExpr(
        "pos", "uf", "total_despesas", "double(total_despesas) / 1e9 AS billions"
    )


def compute_market_concentration(
    expenses: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute market size, market leader, combined top-five share and ``hhi`` per state and quarter.

    The Herfindahl-Hirschman index is the sum of squared market shares, and equals 1 for a single company.
    """
    amounts = join_known_states(
        expenses.filter("valor_despesas > 0").select(
            "cnpj", *PERIOD_COLUMNS, "valor_despesas"
        ),
        companies,
    )
    markets = amounts.groupBy(*_STATE_PERIOD).agg(
        count("*").alias("num_operadoras"),
        money.total("valor_despesas").alias("total_despesas"),
        expr("sum(pow(valor_despesas, 2)) AS squares"),
    )
    leaders = (
        top_k_per_group(
            amounts, MARKET_LEADERS, _STATE_PERIOD, [desc("valor_despesas"), "cnpj"]
        )
        .groupBy(*_STATE_PERIOD)
        .agg(
            min_by("cnpj", "pos").alias("leader_cnpj"),
            F.sum("valor_despesas").alias("leading"),
        )
    )
    return markets.join(leaders, _STATE_PERIOD).selectExpr(
        *_STATE_PERIOD,
        "num_operadoras",
        "total_despesas",
        "leader_cnpj",
        "double(`leading`) / double(total_despesas) AS top_five_share",
        "squares / pow(total_despesas, 2) AS hhi",
    )


def compute_quartiles(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute exact quartiles of the expense amounts per state and quarter."""
    expenses_with_state = with_company_attributes(expenses, companies, "uf")
    quartiles = compute_exact_quantiles(
        expenses_with_state, _STATE_PERIOD, "valor_despesas", QUARTILES, ties=["id"]
    )
    return quartiles.withColumnRenamed("group_size", "num_registros")


def rollup(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Roll up expenses by state, company type and year (``depth`` 3), with subtotals up to the grand total (0).

    Each company has one state and one type, so counting it only in its first year gives exact distinct
    counts above the year level without carrying tax IDs through the rollup.
    """
    annual_totals = expenses.groupBy("cnpj", "ano").agg(
        F.sum("valor_despesas").alias("amount"), count("*").alias("n_rows")
    )
    flagged = annual_totals.withColumn(
        "is_first", col("ano") == F.min("ano").over(Window.partitionBy("cnpj"))
    )
    rollup_cols = ("uf", "modalidade", "ano")
    subtotals = (
        with_company_attributes(flagged, companies, "uf", "modalidade")
        .rollup(*rollup_cols)
        .agg(
            expr("3 - bit_count(grouping_id()) AS depth"),
            money.total("amount").alias("total_despesas"),
            expr(
                "IF(grouping(ano) = 0, count(*), count_if(is_first)) AS num_operadoras"
            ),
            F.sum("n_rows").alias("num_registros"),
        )
    )
    mean = money.mean_amount("total_despesas", "num_registros").alias("media_despesas")
    return subtotals.select(
        "depth", *rollup_cols, "total_despesas", mean, "num_operadoras", "num_registros"
    )
