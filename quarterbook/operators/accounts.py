"""Account-level breakdowns and reconciliation of filed balances.

Consolidation sums the closing balance of every claim line. These transformations show where that overstates
a quarter's expenses, and where a filer's own balances are inconsistent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    every,
    explode,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    struct,
    when,
)

from quarterbook.frames import with_columns_no_pushdown, estimate_size_bytes
from quarterbook.functions import money
from quarterbook.functions.periods import PERIOD_COLUMNS, QUARTERS, quarter_index
from quarterbook.functions.text import trimmed_key
from quarterbook.operators import ledger
from quarterbook.operators.ranking import top_k_per_group
from quarterbook.scratch import materialize

ACCOUNT = "cd_conta_contabil"

_ACCOUNT_KEY = [*ledger.FILER_PERIOD, "account"]
_FILER_YEAR = ["reg_ans", "ano"]
# Kept small because balances grow to many times their on-disk size when sorted with their ancestor accounts.
_STORED_BYTES_PER_TASK = 2 * 2**20


def compute_account_totals(
    lines: DataFrame, rules: ledger.LineRules = ledger.DEFAULT_RULES
) -> DataFrame:
    """Aggregate claims into ``n_lines`` and ``valor_despesas`` per period and ``account`` (empty if missing)."""
    claims_by_account = ledger.filter_claim_lines(lines, rules).groupBy(
        *PERIOD_COLUMNS, _account_key()
    )
    return claims_by_account.agg(
        count("*").alias("n_lines"), money.total("amount").alias("valor_despesas")
    )


def compute_leaf_totals(
    lines: DataFrame, rules: ledger.LineRules = ledger.DEFAULT_RULES
) -> DataFrame:
    """Split each filer's quarterly ``valor_despesas`` into ``parent_total`` and ``leaf_total``.

    Account codes are hierarchical: each extra digit identifies a sub-account. An account is a parent if the
    filer has a claim on one of its sub-accounts in the same quarter, so its balance double-counts theirs. Lines
    are aggregated per account first, so a window holds one filing's accounts, with children after their parent.
    """
    claims_by_account = ledger.filter_claim_lines(lines, rules).groupBy(
        *ledger.FILER_PERIOD, _account_key()
    )
    next_account = lead("account").over(
        Window.partitionBy(*ledger.FILER_PERIOD).orderBy("account")
    )
    is_parent = (col("account") != "") & next_account.startswith(col("account"))
    accounts = claims_by_account.agg(F.sum("amount").alias("amount")).withColumn(
        "is_parent", is_parent
    )
    return accounts.groupBy(*ledger.FILER_PERIOD).agg(
        money.total("amount").alias("valor_despesas"),
        money.total(expr("IF(is_parent, amount, NULL)")).alias("parent_total"),
        money.total(expr("IF(is_parent, NULL, amount)")).alias("leaf_total"),
    )


def compute_quarter_movements(
    lines: DataFrame, rules: ledger.LineRules = ledger.DEFAULT_RULES
) -> DataFrame:
    """Split each filer's quarterly ``closing_total`` into ``opening_total``, ``quarter_amount`` and ``unknown_total``.

    Expense accounts are year-to-date, so only the closing minus the opening balance belongs to the quarter.
    Opening balances are parsed in either number format. Lines whose opening balance still cannot be parsed
    are counted in ``n_without_opening``, and their closing balances are summed in ``unknown_total``.
    """
    claims = with_columns_no_pushdown(
        ledger.filter_claim_lines(lines, rules),
        opening=money.parse_amount("vl_saldo_inicial"),
    )
    return claims.groupBy(*ledger.FILER_PERIOD).agg(
        count("*").alias("n_lines"),
        count_if(isnull("opening")).alias("n_without_opening"),
        money.total("amount").alias("closing_total"),
        money.total("opening").alias("opening_total"),
        money.total(expr("amount - opening")).alias("quarter_amount"),
        money.total(expr("IF(opening IS NULL, amount, NULL)")).alias("unknown_total"),
    )


def compute_account_balances(lines: DataFrame) -> DataFrame:
    """Compute ``opening`` and ``closing`` balances per filer, ``account`` and valid quarter, including non-claims.

    A balance is null if any of its lines has a missing or unparseable amount.
    """
    valid_lines = ledger.filter_keyed_lines(lines).filter(
        isnotnull("ano") & col("trimestre").isin(*QUARTERS)
    )
    balance_columns = {"opening": "vl_saldo_inicial", "closing": "vl_saldo_final"}
    parsed = with_columns_no_pushdown(
        valid_lines,
        **{
            name: money.parse_amount(raw_column)
            for name, raw_column in balance_columns.items()
        },
    )
    sums = (
        when(every(isnotnull(name)), money.total(name)).alias(name)
        for name in balance_columns
    )
    return (
        parsed.groupBy(*ledger.FILER_PERIOD, _account_key())
        .agg(*sums)
        .filter("account != ''")
    )


def find_balance_discrepancies(lines: DataFrame) -> DataFrame:
    """Return accounts whose ``filed`` and ``expected`` balances differ, or where either cannot be parsed.

    The ``parts`` check expects a parent's closing balance to equal the sum of its children's. The ``carry``
    check expects an opening balance to equal the previous quarter's closing balance within the same year.
    """
    balances = materialize(compute_account_balances(lines), "balances")
    enriched_balances = _with_previous_closing(
        _with_parent_balance(
            _repartition_by_filer_year(balances), _collect_parent_code_lengths(balances)
        )
    )
    return _find_failed_checks(enriched_balances).selectExpr(
        *ledger.FILER_PERIOD,
        f"account AS {ACCOUNT}",
        "check_name",
        "filed",
        "expected",
        f"CAST(filed - expected AS {money.TOTAL_TYPE}) AS difference",
    )


def _repartition_by_filer_year(balances: DataFrame) -> DataFrame:
    """Repartition by filer and year so that both checks share a single shuffle.

    Each key has at most four rows per account, regardless of the number of input lines.
    """
    shuffle_partitions = int(
        balances.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return balances.repartition(
        max(
            shuffle_partitions, estimate_size_bytes(balances) // _STORED_BYTES_PER_TASK
        ),
        *_FILER_YEAR,
    )


def _collect_parent_code_lengths(balances: DataFrame) -> list[int]:
    """Collect the lengths of account codes that are a prefix of another code, or ``[1]`` if there are none.

    The list is short: a chart of accounts has few levels, and malformed codes rarely add one.
    """
    codes = (
        balances.select("account").distinct().withColumn("length", length("account"))
    )
    code_lengths = codes.select(collect_set("length")).scalar()
    prefixes = codes.withColumn("level", explode(code_lengths)).filter(
        "level <= length"
    )
    is_parent = expr("some(level = length) AND some(level < length) AS is_parent")
    parents = (
        prefixes.groupBy("level", left("account", "level"))
        .agg(is_parent)
        .filter("is_parent")
    )
    return sorted(parents.select(collect_set("level")).first()[0]) or [1]


def _with_parent_balance(balances: DataFrame, code_lengths: list[int]) -> DataFrame:
    """Add each account's ``parent`` and ``parent_closing``, which are null if it has no parent.

    The parent is the account in the same filing whose code is the longest proper prefix. In sorted order only
    longer codes fall between a prefix and the account, so the last preceding code of each length is the only candidate.
    """
    # Sort explicitly: the window's own sort would carry an extra column for every code length.
    sorted_balances = balances.sortWithinPartitions(*_ACCOUNT_KEY)
    preceding_window = (
        Window.partitionBy(*ledger.FILER_PERIOD)
        .orderBy("account")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parent_struct = expr("struct(account AS parent, closing AS parent_closing)")
    candidates = (
        last(when(length("account") == n, parent_struct), ignorenulls=True).over(
            preceding_window
        )
        for n in code_lengths
    )
    prefixes = expr("filter(candidates, above -> startswith(account, above.parent))")
    ancestors = sorted_balances.withColumn("candidates", array(*candidates)).select(
        *balances.columns, inline_outer(prefixes)
    )
    # Putting the quarter last lets the quarter-over-quarter comparison reuse this sort.
    return top_k_per_group(
        ancestors, 1, [*_FILER_YEAR, "account", "trimestre"], [desc("parent")]
    ).drop("pos")


def _with_previous_closing(balances: DataFrame) -> DataFrame:
    """Add each account's ``last_closing`` and ``breaks_carry``.

    ``breaks_carry`` is true if ``last_closing`` is from the previous quarter and does not match the opening balance.
    """
    account_year_window = Window.partitionBy(*_FILER_YEAR, "account").orderBy(
        "trimestre"
    )
    with_quarter = balances.withColumn("quarter", quarter_index())
    lagged = with_quarter.withColumn(
        "last", lag(struct("quarter", "closing")).over(account_year_window)
    )
    carry_mismatch = (
        "last.quarter = quarter - 1 AND (opening = last.closing) IS NOT TRUE"
    )
    return lagged.selectExpr(
        *balances.columns,
        "last.closing AS last_closing",
        f"{carry_mismatch} AS breaks_carry",
    )


def _find_failed_checks(enriched_balances: DataFrame) -> DataFrame:
    """Return one row per account and ``check_name`` whose ``filed`` balance does not match the ``expected`` sum."""
    # A union of the two checks would shuffle the balances twice.
    terms = enriched_balances.selectExpr(
        *ledger.FILER_PERIOD,
        """stack(2, 'parts', parent, parent_closing, closing,
                    'carry', IF(breaks_carry, account, NULL), opening, last_closing
           ) AS (check_name, account, filed, term)""",
    ).filter("account IS NOT NULL")
    # A groupBy would hold two hash tables on top of the task's sorts. A window sum plus deduplication needs one sort.
    check_key = [*_ACCOUNT_KEY, "check_name"]
    check_window = Window.partitionBy(*check_key, "filed")
    expected = when(
        every(isnotnull("term")).over(check_window),
        money.cast_to_total(F.sum("term").over(check_window)),
    )
    failed = terms.withColumn("expected", expected).filter(
        "(filed = expected) IS NOT TRUE"
    )
    return top_k_per_group(failed, 1, check_key, ["filed"])


def _account_key() -> Column:
    return coalesce(trimmed_key(ACCOUNT), lit("")).alias("account")
