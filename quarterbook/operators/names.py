"""Company name conflict detection, canonicalization, and fuzzy matching for unknown tax IDs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    first,
    sort_array,
    upper,
)

from quarterbook.functions.text import trimmed
from quarterbook.operators.keys import lookup_join, find_orphans
from quarterbook.operators.similarity import find_nearest_texts
from quarterbook.scratch import materialize


def find_ambiguous_tax_ids(expenses: DataFrame) -> DataFrame:
    """Return tax IDs with more than one name. Comparing min and max avoids the extra shuffle of a distinct count."""
    by_tax_id = expenses.filter("cnpj IS NOT NULL").groupBy("cnpj")
    return (
        by_tax_id.agg(expr("min(razao_social) < max(razao_social) AS differ"))
        .filter("differ")
        .select("cnpj")
    )


def find_name_conflicts(expenses: DataFrame) -> DataFrame:
    """Return tax IDs with more than one name, along with ``n_names``, the sorted ``names`` and ``n_rows``.

    Rows are first aggregated to one per tax ID and name, so the collected lists hold only distinct names.
    """
    name_counts = (
        expenses.filter("cnpj IS NOT NULL").groupBy("cnpj", "razao_social").count()
    )
    names_by_tax_id = name_counts.groupBy("cnpj").agg(
        count("razao_social").alias("n_names"),
        sort_array(collect_list("razao_social")).alias("names"),
        F.sum("count").alias("n_rows"),
    )
    return names_by_tax_id.filter("n_names > 1")


def canonicalize_names(expenses: DataFrame) -> DataFrame:
    """Replace each expense's company name with the first one loaded for its tax ID, keeping ``original_name``."""
    canonical_name = first("razao_social").over(
        Window.partitionBy("cnpj").orderBy("id")
    )
    original_name = col("razao_social")
    canonicalized = expenses.select(
        "id",
        "cnpj",
        canonical_name.alias("razao_social"),
        original_name.alias("original_name"),
    )
    return canonicalized.withColumn("renamed", expr("razao_social != original_name"))


def suggest_companies(staged_expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Fuzzy-match each unknown tax ID and name pair to a company by name, returning ``match_cnpj`` and ``distance``.

    Names are trimmed and upper-cased for comparison. Both columns are null if no name is within edit distance 2.
    """
    normalized_name = upper(trimmed("razao_social")).alias("text")
    id_name_pairs = (
        staged_expenses.select("cnpj", "razao_social")
        .filter("razao_social IS NOT NULL")
        .distinct()
    )
    orphans = materialize(
        find_orphans(id_name_pairs, companies, ["cnpj"], ["razao_social"]).select(
            "*", normalized_name
        ),
        "orphans",
    )
    best_matches = find_nearest_texts(
        orphans.select("text"),
        companies.select(normalized_name, col("cnpj").alias("label")),
    )
    suggestions = lookup_join(orphans, best_matches, ["text"], salt_by=["cnpj"])
    return suggestions.selectExpr(
        "cnpj", "razao_social", "label AS match_cnpj", "distance"
    )
