"""Clean raw accounting lines and aggregate them by filer and quarter."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from quarterbook.frames import with_columns_no_pushdown
from quarterbook.functions import money
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.functions.text import contains_keyword, trimmed_key

# A line is a claim if its description contains one of these keywords.
CLAIM_KEYWORDS = ("EVENTO", "SINISTRO")
# Placeholder key values that indicate a missing filer.
BLANK_KEYS = ("", "nan")

FILER_PERIOD = ("reg_ans", *PERIOD_COLUMNS)
LINE_STATUSES = ("other", "blank_key", "unparsable", "non_positive", "kept")


@dataclass(frozen=True)
class LineRules:
    """Rules for identifying claim lines and parsing their amounts.

    If ``keywords`` is empty, every line is a claim. ``decimal_comma`` also accepts amounts like ``1.234,56``.
    """

    keywords: Sequence[str] = CLAIM_KEYWORDS
    amount_column: str = "vl_saldo_final"
    decimal_comma: bool = False

    def parse(self, column: str) -> Column:
        """Parse a string column as an amount, returning null for unsupported formats."""
        return (
            money.parse_amount(column)
            if self.decimal_comma
            else money.dot_amount(column)
        )


DEFAULT_RULES = LineRules()


def filer_key() -> Column:
    """Return the trimmed ``reg_ans``, or null if it is blank or a placeholder."""
    key = trimmed_key("reg_ans")
    return when(~key.isin(*BLANK_KEYS), key)


def filter_keyed_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that have a filer key, with ``reg_ans`` trimmed."""
    return with_columns_no_pushdown(lines, reg_ans=filer_key()).filter(
        "reg_ans IS NOT NULL"
    )


def filter_by_keywords(
    lines: DataFrame, keywords: Sequence[str] = CLAIM_KEYWORDS
) -> DataFrame:
    """Keep lines whose ``descricao`` contains a keyword (case-insensitive)."""
    return lines.filter(contains_keyword("descricao", keywords))


def classify_lines(lines: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Add the first applicable status from :data:`LINE_STATUSES` as ``fate``, and the parsed ``amount`` for claims."""
    has_keyword = (
        contains_keyword("descricao", rules.keywords) if rules.keywords else lit(True)
    )
    flagged = lines.withColumns({"reg_ans": filer_key(), "_has_keyword": has_keyword})
    amount = when(
        expr("_has_keyword AND reg_ans IS NOT NULL"), rules.parse(rules.amount_column)
    )
    status = expr("""
        CASE WHEN NOT _has_keyword THEN 'other'
             WHEN reg_ans IS NULL THEN 'blank_key'
             WHEN amount IS NULL THEN 'unparsable'
             WHEN amount <= 0 THEN 'non_positive'
             ELSE 'kept' END""")
    return (
        with_columns_no_pushdown(flagged, amount=amount)
        .withColumn("fate", status)
        .drop("_has_keyword")
    )


def filter_claim_lines(lines: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Keep claim lines with a filer key and a positive ``amount``. Reversals are dropped, not netted."""
    return classify_lines(lines, rules).filter("amount > 0").drop("fate")


def compute_quarterly_totals(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_lines`` and ``valor_despesas`` per filer and period. Partial aggregation limits hot-key skew."""
    return claims.groupBy(*by, *FILER_PERIOD).agg(
        count("*").alias("n_lines"), money.total("amount").alias("valor_despesas")
    )


def aggregate_lines(classified_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all aggregates needed for consolidation in a single pass over the classified lines.

    Kept lines are summed per filer and period. All other lines are only counted per status (``fate``).
    """
    masked_columns = (
        f"IF(fate = 'kept', {name}, NULL) AS {name}"
        for name in (*FILER_PERIOD, "amount")
    )
    return compute_quarterly_totals(
        classified_lines.selectExpr(*by, "fate", *masked_columns), [*by, "fate"]
    )


def add_up(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial totals, such as per-file or per-batch totals, into one row per filer and period."""
    return totals.groupBy(*by, *FILER_PERIOD).agg(
        F.sum("n_lines").alias("n_lines"),
        money.total("valor_despesas").alias("valor_despesas"),
    )


def status_counters(weight: str = "1") -> list[Column]:
    """Build the ``lines_read`` and ``lines_<status>`` aggregates, counting each row as ``weight`` lines."""
    conditions = {
        "read": "fate IS NOT NULL",
        **{status: f"fate = '{status}'" for status in LINE_STATUSES},
    }
    return [
        expr(f"coalesce(sum(IF({condition}, {weight}, 0)), 0) AS lines_{name}")
        for name, condition in conditions.items()
    ]


def compute_totals_by_notation(
    lines: DataFrame, rules: LineRules = DEFAULT_RULES
) -> DataFrame:
    """Compute claim counts and totals per filer and period, split by decimal separator (dot or comma)."""
    claims = filter_keyed_lines(
        filter_by_keywords(lines, rules.keywords) if rules.keywords else lines
    )
    positive_claims = with_columns_no_pushdown(
        claims, amount=money.parse_amount(rules.amount_column)
    ).filter("amount > 0")
    has_comma = col(rules.amount_column).contains(",")
    agg_exprs = []
    for notation, condition in (("dot", ~has_comma), ("comma", has_comma)):
        amount = when(condition, col("amount"))
        agg_exprs += [
            count(amount).alias(f"n_{notation}"),
            money.total(amount).alias(f"{notation}_total"),
        ]
    return positive_claims.groupBy(*FILER_PERIOD).agg(
        *agg_exprs, money.total("amount").alias("valor_despesas")
    )
