"""Enrich consolidated expenses with the registry export and compute statistics per name and state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, desc, isnotnull, lit

from quarterbook.functions import moments, money
from quarterbook.functions.text import trimmed
from quarterbook.operators.companies import UNKNOWN
from quarterbook.operators.keys import deduplicate_by_key, lookup_join
from quarterbook.operators.ranking import with_position

REGISTRY_FIELDS = ("registro_ans", "modalidade", "uf")


def deduplicate_registry(staged_companies: DataFrame) -> DataFrame:
    """Keep the first row for each trimmed ``cnpj``, so that registry duplicates cannot fan out the expense join."""
    registry = staged_companies.select(
        trimmed("cnpj").alias("cnpj"), *REGISTRY_FIELDS, "src_order"
    )
    return deduplicate_by_key(registry, ["cnpj"])


def enrich(
    expenses: DataFrame, registry: DataFrame, salt_by: Sequence[str] = ()
) -> DataFrame:
    """Trim ``cnpj`` and add :data:`REGISTRY_FIELDS` from a registry with one row per tax ID.

    Every expense is kept with its original name; ``registered`` indicates whether it matched a company.
    See :func:`lookup_join` for ``salt_by``.
    """
    registry_lookup = registry.selectExpr(
        "cnpj", *REGISTRY_FIELDS, "true AS registered"
    )
    joined = lookup_join(
        expenses.withColumn("cnpj", trimmed("cnpj")),
        registry_lookup,
        ["cnpj"],
        salt_by=salt_by,
    )
    return joined.withColumn("registered", isnotnull("registered"))


def compute_name_statistics(
    expenses: DataFrame, registry: DataFrame | None, mean_type: str = money.TOTAL_TYPE
) -> DataFrame:
    """Compute the sum, mean, standard deviation and count of the decimal ``valor_despesas`` per name and registry state.

    This follows the export's definition: rows without a name or state are excluded, and the standard deviation
    of a single amount is 0. Without a registry, every state is ``N/A``. Expenses are pre-aggregated to one row
    per (tax ID, name) before the registry join.
    """
    named_expenses = expenses.filter("razao_social IS NOT NULL")
    partial_moments = named_expenses.groupBy("cnpj", "razao_social").agg(
        *moments.of_amounts("valor_despesas")
    )
    with_state = (
        partial_moments.withColumn("uf", lit(UNKNOWN))
        if registry is None
        else enrich(partial_moments, registry, ["razao_social"])
    )
    group_columns = ["razao_social", "uf"]
    combined_moments = (
        with_state.filter("uf IS NOT NULL")
        .groupBy(*group_columns)
        .agg(*moments.combined())
    )
    return combined_moments.select(
        *group_columns,
        moments.SUM,
        money.mean_amount(moments.SUM, moments.COUNT, mean_type).alias(
            "media_despesas"
        ),
        coalesce(moments.sample_deviation(), lit(0.0)).alias("desvio_padrao"),
        moments.COUNT,
    )


def total_desc_order() -> list[Column]:
    """Return the sort order for the statistics: total descending, then name and state."""
    return [desc("total_despesas"), asc("razao_social"), asc("uf")]


def rank_by_total(statistics: DataFrame) -> DataFrame:
    """Sort the statistics by :func:`total_desc_order` and add their rank as ``pos``."""
    return with_position(statistics, total_desc_order()).select(
        "pos", *statistics.columns
    )
