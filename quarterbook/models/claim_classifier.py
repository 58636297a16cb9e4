"""Estimate the probability that a line without a description is a claim, based on its account code.

The model is trained on lines with a description. Account codes are hierarchical: each additional digit
identifies a sub-account. An account's claim rate is smoothed towards the rate of its code prefix (``family``),
and that rate towards the global rate, so rare, truncated and unseen codes also get a reasonable estimate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, substring, zeroifnull

from quarterbook.functions.text import contains_keyword, is_not_blank
from quarterbook.operators.accounts import ACCOUNT
from quarterbook.operators.keys import lookup_join
from quarterbook.operators.ledger import CLAIM_KEYWORDS
from quarterbook.scratch import materialize

ACCOUNT_PREFIX_LENGTH = 3
# Weight of the prior rate in smoothing, as a pseudo-count of lines.
PRIOR_WEIGHT = 2.0


def count_claims_by_account(
    lines: DataFrame, keywords: Sequence[str] = CLAIM_KEYWORDS
) -> DataFrame:
    """Fit the model by counting, per account, the distinct ``described`` lines and the ``claims`` among them."""
    labelled_lines = lines.filter(is_not_blank("descricao")).select(
        "line_id", ACCOUNT, contains_keyword("descricao", keywords).alias("is_claim")
    )
    by_account = labelled_lines.distinct().groupBy(ACCOUNT)
    return by_account.agg(
        count("*").alias("described"), count_if("is_claim").alias("claims")
    )


def with_claim_probability(lines: DataFrame, account_counts: DataFrame) -> DataFrame:
    """Add a non-null ``p_claim`` column from each line's account and the output of :func:`count_claims_by_account`."""
    account_prefix = substring(ACCOUNT, 1, ACCOUNT_PREFIX_LENGTH).alias("family")
    prefix_counts = account_counts.groupBy(account_prefix).agg(
        F.sum("described").alias("family_described"),
        F.sum("claims").alias("family_claims"),
    )
    global_rate = account_counts.agg(
        _smoothed_rate(F.sum("claims"), F.sum("described"), lit(0.5))
    ).scalar()
    prefix_rate = _smoothed_rate(
        col("family_claims"), col("family_described"), global_rate
    )
    enriched_lines = lookup_join(
        lines.select("*", account_prefix),
        prefix_counts,
        ["family"],
        salt_by=["line_id"],
    )
    enriched_lines = lookup_join(
        enriched_lines, account_counts, [ACCOUNT], salt_by=["line_id"]
    )
    return enriched_lines.select(
        *lines.columns,
        _smoothed_rate(col("claims"), col("described"), prefix_rate).alias("p_claim")
    )


def classify_undescribed(
    lines: DataFrame, keywords: Sequence[str] = CLAIM_KEYWORDS
) -> DataFrame:
    """Return ``line_id``, the account and ``p_claim`` for each distinct line without a description."""
    undescribed_lines = (
        lines.filter(~is_not_blank("descricao")).select("line_id", ACCOUNT).distinct()
    )
    return with_claim_probability(
        undescribed_lines,
        materialize(count_claims_by_account(lines, keywords), "account-counts"),
    )


def _smoothed_rate(n_claims: Column, n_described: Column, prior: Column) -> Column:
    return (zeroifnull(n_claims) + prior * PRIOR_WEIGHT) / (
        zeroifnull(n_described) + PRIOR_WEIGHT
    )
