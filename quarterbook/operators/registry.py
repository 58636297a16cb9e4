"""Clean and deduplicate the published registry, whose raw text rows may repeat registrations and tax IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, expr, isnull, when

from quarterbook.frames import with_columns_no_pushdown
from quarterbook.functions import tax_id
from quarterbook.functions.text import trimmed
from quarterbook.operators.graphs import connected_components
from quarterbook.operators.keys import deduplicate_by_key, lookup_join
from quarterbook.scratch import checkpoint

COMPANY_FIELDS = ("registro_ans", "razao_social", "modalidade", "uf")
# Spark collation names: binary order, and case- and accent-insensitive Portuguese dictionary order.
CODE_POINTS = "UTF8_BINARY"
PORTUGUESE = "pt_CI_AI"
# Placeholders that spreadsheets and data tools write for missing values.
MISSING_TOKENS = (
    *("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>"),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)


def name_sort_keys(collation: str = CODE_POINTS) -> list[Column]:
    """Return ascending sort keys for companies: name under the given collation (nulls last), then tax ID."""
    return [isnull("razao_social"), collate("razao_social", collation), col("cnpj")]


def nullify_placeholders(
    registry: DataFrame, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace tax IDs and company fields that exactly match one of ``tokens`` with null."""
    columns = {name: col(name) for name in ("cnpj", *COMPANY_FIELDS)}
    return registry.withColumns(
        {
            name: when(~column.isin(list(tokens)), column)
            for name, column in columns.items()
        }
    )


def with_tax_id_validation(df: DataFrame) -> DataFrame:
    """Strip non-digits from ``cnpj`` and add the validation columns ``verdict`` and ``is_valid``."""
    normalized = with_columns_no_pushdown(df, cnpj=tax_id.digits_only("cnpj"))
    validated = with_columns_no_pushdown(normalized, verdict=tax_id.verdict("cnpj"))
    return validated.withColumn("is_valid", col("verdict") == tax_id.VALID)


def get_filer_identities(registry: DataFrame) -> DataFrame:
    """Return ``cnpj``, ``razao_social`` and ``is_valid`` from the first row of each registration ``reg_ans``."""
    registrations = registry.select(
        trimmed("registro_ans").alias("reg_ans"), "cnpj", "razao_social", "src_order"
    )
    deduplicated = with_tax_id_validation(
        deduplicate_by_key(registrations, ["reg_ans"])
    )
    return deduplicated.selectExpr(
        "reg_ans", "cnpj", "nullif(razao_social, '') AS razao_social", "is_valid"
    )


def conform_registry(registry: DataFrame) -> DataFrame:
    """Keep the first row per 14-digit ``cnpj`` and convert empty strings to null. Check digits are not validated."""
    cleaned = registry.withColumns(
        {"cnpj": tax_id.digits_only("cnpj"), "registro_ans": trimmed("registro_ans")}
    )
    deduplicated = deduplicate_by_key(
        cleaned.select("cnpj", *COMPANY_FIELDS, "src_order").filter(
            "length(cnpj) = 14"
        ),
        ["cnpj"],
    )
    return deduplicated.selectExpr(
        "cnpj", *(f"nullif({name}, '') AS {name}" for name in COMPANY_FIELDS)
    )


def identity_groups(registry: DataFrame) -> DataFrame:
    """Group registrations that are linked, directly or transitively, by a shared valid tax ID.

    Returns each ``registro_ans`` with its ``group_id`` (the smallest registration in the group) and the
    group's ``n_registrations`` and ``n_cnpjs``. Registrations that share a tax ID are linked only to the
    smallest of them, so a widely shared ID produces one edge per registration rather than one per pair.
    """
    registrations = registry.select(
        trimmed("registro_ans").alias("node"), "cnpj"
    ).filter("node != ''")
    node_tax_ids = checkpoint(
        with_tax_id_validation(registrations)
        .selectExpr("node", "IF(is_valid, cnpj, NULL) AS cnpj")
        .distinct()
    )
    min_nodes = (
        node_tax_ids.filter("cnpj IS NOT NULL")
        .groupBy("cnpj")
        .agg(F.min("node").alias("other"))
    )
    edges = checkpoint(
        lookup_join(node_tax_ids, min_nodes, ["cnpj"], salt_by=["node"]).drop("cnpj")
    )

    # Count each tax ID only at its smallest registration, so a plain sum gives the group's distinct count.
    nodes = edges.groupBy("node").agg(expr("count_if(node = other) AS n_cnpjs"))
    members = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "node AS registro_ans", "coalesce(component, node) AS component", "n_cnpjs"
    )
    members = checkpoint(members)
    groups = members.groupBy("component").agg(
        F.min("registro_ans").alias("group_id"),
        count("*").alias("n_registrations"),
        F.sum("n_cnpjs").alias("n_cnpjs"),
    )
    return lookup_join(
        members.drop("n_cnpjs"), groups, ["component"], salt_by=["registro_ans"]
    ).drop("component")
