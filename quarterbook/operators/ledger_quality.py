"""Data quality checks and sketch-based profiling for raw accounting lines."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    xxhash64,
)

from quarterbook.functions import money
from quarterbook.functions.periods import (
    PERIOD_COLUMNS,
    quarter_from_date,
    parse_iso_date,
    to_utc_date,
)
from quarterbook.functions.text import is_not_blank
from quarterbook.operators import ledger
from quarterbook.operators.keys import (
    find_frequent_values,
    find_rows_with_duplicate_values,
)

DELIVERY_COLUMNS = ("line_id", "received_at")
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_field_flags(lines: DataFrame) -> DataFrame:
    """Flag whether each line has a positive closing balance, a non-blank key and a non-blank description."""
    return lines.select(
        "line_id",
        money.is_positive_number("vl_saldo_final").alias("amount_positive"),
        is_not_blank("reg_ans").alias("key_present"),
        is_not_blank("descricao").alias("description_present"),
    )


def derive_date_quarters(lines: DataFrame) -> DataFrame:
    """Derive each line's quarter from its date string and flag whether it matches the file's period."""
    return lines.withColumn("date", parse_iso_date("data_ref")).select(
        "line_id",
        isnotnull("date").alias("parsed"),
        quarter_from_date("date").alias("date_quarter"),
        expr(
            "concat(year(date), ' ', quarter(date), 'T') = concat(ano, ' ', trimestre) AS matches_period"
        ),
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return each group of duplicate lines with its content columns, ``first_line_id``, ``n_rows`` and ``n_line_ids``.

    Duplicates are rare, so content hashes are counted first. Only the candidates are then grouped by
    their full content, which also prevents false positives from hash collisions.
    """
    content_columns = [name for name in lines.columns if name not in DELIVERY_COLUMNS]
    return (
        find_rows_with_duplicate_values(
            lines.withColumn("_hash", xxhash64(*content_columns)), "_hash"
        )
        .groupBy(*content_columns)
        .agg(
            F.min("line_id").alias("first_line_id"),
            count("*").alias("n_rows"),
            count_distinct("line_id").alias("n_line_ids"),
        )
        .filter("n_rows > 1")
    )


def compute_daily_quality(
    lines: DataFrame, rules: ledger.LineRules = ledger.DEFAULT_RULES
) -> DataFrame:
    """Compute line status counts and ``kept_total`` per ``received_day`` (UTC)."""
    return (
        ledger.classify_lines(lines, rules)
        .groupBy(to_utc_date("received_at").alias("received_day"))
        .agg(
            *ledger.status_counters(),
            money.total(expr("IF(amount > 0, amount, NULL)")).alias("kept_total"),
        )
    )


def estimate_amount_quantiles(
    claims: DataFrame,
    quantiles: Mapping[str, float] = AMOUNT_QUANTILES,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Compute ``n_lines`` and approximate amount quantiles per period, accurate to within ``rank_error``."""
    sketch = percentile_approx(
        expr("bigint(amount * 100)"),
        list(quantiles.values()),
        math.ceil(1 / rank_error),
    )
    quantile_exprs = (
        f"CAST(cents[{i}] * 0.01 AS {money.AMOUNT_TYPE}) AS {name}"
        for i, name in enumerate(quantiles)
    )
    period_stats = claims.groupBy(*PERIOD_COLUMNS).agg(
        count("*").alias("n_lines"), sketch.alias("cents")
    )
    return period_stats.selectExpr(*PERIOD_COLUMNS, "n_lines", *quantile_exprs)


def estimate_distinct_filers(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Compute ``n_lines`` and approximate ``n_filers`` at each ``grain``: ``quarter``, ``year`` and ``all``.

    A single pass builds one HyperLogLog sketch per period, and these are unioned for the coarser grains.
    The standard error is about ``1.04 / sqrt(2 ** lg_config_k)``, or 0.8% by default.
    """
    quarterly_sketches = (
        ledger.filter_keyed_lines(lines)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("reg_ans", lg_config_k).alias("filers"),
        )
    )
    counts_by_grain = quarterly_sketches.rollup(*PERIOD_COLUMNS).agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' ELSE 'all' END AS grain"
        ),
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("filers")).alias("n_filers"),
    )
    return counts_by_grain.select("grain", *PERIOD_COLUMNS, "n_lines", "n_filers")


def find_heavy_hitter_filers(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate ``n_lines`` for all filers with at least ``min_share`` of keyed lines, and none with under half that."""
    # Use the midpoint of the two bounds so that the sketch error cannot cross either one.
    heavy_hitters = find_frequent_values(
        ledger.filter_keyed_lines(lines), "reg_ans", 0.75 * min_share
    )
    return heavy_hitters.withColumnRenamed("n_rows", "n_lines")
