"""Process requests to delete a company or change its tax ID: ``(change_id, op, cnpj, new_cnpj)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnull,
    max_by,
    when,
)

from quarterbook.functions.tax_id import is_well_formed
from quarterbook.operators.graphs import resolve_chain_ends
from quarterbook.operators.keys import lookup_join, with_membership


def get_deleted_tax_ids(changes: DataFrame) -> DataFrame:
    """Return the distinct ``cnpj`` values that have a delete request."""
    return (
        changes.filter("op = 'delete' AND cnpj IS NOT NULL").select("cnpj").distinct()
    )


def exclude_companies(df: DataFrame, deleted_tax_ids: DataFrame) -> DataFrame:
    """Drop the rows of either warehouse table whose ``cnpj`` is in ``deleted_tax_ids``."""
    return df.join(deleted_tax_ids, "cnpj", "left_anti")


def get_latest_rekeys(changes: DataFrame) -> DataFrame:
    """Return the latest rekey request for each tax ID."""
    rekeys = changes.filter("op = 'rekey'").groupBy("cnpj")
    return rekeys.agg(
        F.max("change_id").alias("change_id"),
        max_by("new_cnpj", "change_id").alias("new_cnpj"),
    )


def get_pending_rekeys(changes: DataFrame, processed_rekeys: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_latest_rekeys` that are newer than every processed request for their tax ID."""
    last_processed = processed_rekeys.groupBy(col("cnpj").alias("judged_cnpj")).agg(
        F.max("change_id").alias("last_judged")
    )
    joined = get_latest_rekeys(changes).join(
        last_processed, expr("cnpj <=> judged_cnpj"), "left"
    )
    return joined.filter("last_judged IS NULL OR change_id > last_judged").drop(
        *last_processed.columns
    )


def validate_rekeys(rekeys: DataFrame, companies: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each request, or null if it can be applied. Expects one request per tax ID.

    All changes apply simultaneously, so a target tax ID counts as in use even if its current company is also rekeyed.
    """
    requests = with_membership(rekeys, companies, ["cnpj"], "is_known")
    requested_targets = requests.filter("is_known").selectExpr(
        "new_cnpj", "false AS in_use"
    )
    target_usage = (
        requested_targets.union(companies.selectExpr("cnpj", "true"))
        .groupBy("new_cnpj")
        .agg(bool_or("in_use").alias("in_use"), count("*").alias("claims"))
    )
    reason = (
        when(~col("is_known"), "unknown company")
        .when(isnull("new_cnpj") | ~is_well_formed("new_cnpj"), "malformed target")
        .when(col("in_use"), "target in use")
        .when(col("claims") > 1, "target wanted twice")
    )
    joined = lookup_join(requests, target_usage, ["new_cnpj"], salt_by=["change_id"])
    return joined.select("change_id", "cnpj", "new_cnpj", reason.alias("reason"))


def apply_rekeys(df: DataFrame, accepted_rekeys: DataFrame) -> DataFrame:
    """Replace ``cnpj`` in either warehouse table according to the accepted requests."""
    joined = df.join(accepted_rekeys.select("cnpj", "new_cnpj"), "cnpj", "left")
    return joined.withColumn("cnpj", coalesce("new_cnpj", "cnpj")).drop("new_cnpj")


def final_tax_ids(changes: DataFrame) -> DataFrame:
    """Resolve each former tax ID to its ``final_cnpj`` after all rekeys, with ``hops`` and the cycle flag ``endless``."""
    successors = get_latest_rekeys(
        changes.filter(is_well_formed("cnpj") & is_well_formed("new_cnpj"))
    )
    chain_ends = resolve_chain_ends(
        successors.selectExpr("cnpj AS node", "new_cnpj AS target")
    )
    return chain_ends.selectExpr(
        "node AS cnpj", "target AS final_cnpj", "hops", "target IS NULL AS endless"
    )
