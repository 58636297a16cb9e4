"""Validation and deduplication of embedding vectors before comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        lit(False),
    )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite vector.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    valid_embeddings = embeddings.filter(
        col("vec_id").isNotNull() & is_finite(col("embedding"))
    )
    return valid_embeddings.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
