"""Compare expenses with the overall mean and the quarterly means."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    greatest,
    struct,
    try_divide,
)

from quarterbook.functions import money
from quarterbook.functions.periods import PERIOD_COLUMNS

MIN_QUARTERS_ABOVE = 2


def filter_above_mean(expenses: DataFrame) -> DataFrame:
    """Return the expenses that strictly exceed the exact overall mean."""
    return expenses.filter(col("valor_despesas") > _overall_means(expenses)["lower"])


def count_above_average_companies(
    expenses: DataFrame, min_quarters: int = MIN_QUARTERS_ABOVE
) -> DataFrame:
    """Return one row with the overall mean and the number of (tax ID, name) pairs above it in enough quarters."""
    above_average = (
        filter_above_mean(expenses)
        .groupBy("cnpj", "razao_social")
        .count()
        .filter(col("count") >= min_quarters)
    )
    company_count = above_average.agg(F.count("*").alias("total_operadoras"))
    return company_count.withColumn(
        "media_geral_despesas", _overall_means(expenses)["nearest"]
    )


def find_above_average_companies(
    expenses: DataFrame, min_quarters: int = MIN_QUARTERS_ABOVE
) -> DataFrame:
    """Return the (tax ID, name) pairs above the overall or the quarterly mean in at least ``min_quarters`` quarters."""
    # Safe to broadcast: one row per quarter, and the warehouse allows at most 44 quarters.
    period_means = broadcast(
        expenses.groupBy(*PERIOD_COLUMNS).agg(_rounded_means().alias("period_mean"))
    )
    return (
        expenses.join(period_means, list(PERIOD_COLUMNS))
        .withColumn("overall_mean", _overall_means(expenses))
        .groupBy("cnpj", "razao_social")
        .agg(
            F.count("*").alias("n_periods"),
            expr("count_if(valor_despesas > overall_mean.lower) AS n_above_overall"),
            expr("count_if(valor_despesas > period_mean.lower) AS n_above_period"),
        )
        .filter(greatest("n_above_overall", "n_above_period") >= min_quarters)
    )


def _rounded_means() -> Column:
    """Build an aggregate of the mean rounded to the nearest cent (``nearest``) and floored to a cent (``lower``).

    An amount in whole cents exceeds the exact mean if and only if it exceeds the floored mean.
    """
    total = money.total("valor_despesas")
    count = F.count("*")
    floored_mean = floor(try_divide(total, count), 2).cast(money.AMOUNT_TYPE)
    return struct(
        money.mean_amount(total, count).alias("nearest"), floored_mean.alias("lower")
    )


def _overall_means(expenses: DataFrame) -> Column:
    return expenses.agg(_rounded_means()).scalar()
