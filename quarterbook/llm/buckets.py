"""Find the few nodes that share a bucket key, when each node has many keys and the keys may be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, struct

from quarterbook.llm.tables import save
from quarterbook.operators.keys import bloom_filter_by_keys

_MAX_BROADCAST_BUCKETS = 4096


def repartition_for_fan_out(nodes: DataFrame) -> DataFrame:
    """Spread narrow rows over all shuffle partitions. Sizing by bytes would give each task too many rows to explode."""
    return nodes.repartition(
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def join_bucket_members(keys: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the ``(key, node)`` rows that match one of the ``buckets``, with its size ``n`` and other columns.

    To avoid skew, a fixed number of the largest buckets is broadcast. Their members need no match from the
    shuffle join, so they pass through it with salted join keys.
    """
    buckets = save(buckets, "buckets")
    bucket_struct = struct(*buckets.drop("key").columns)
    largest_buckets = (
        buckets.orderBy(desc("n"), "key")
        .limit(_MAX_BROADCAST_BUCKETS)
        .select("key", bucket_struct.alias("large"))
    )
    candidates = bloom_filter_by_keys(keys, buckets, ["key"]).join(
        broadcast(largest_buckets), "key", "left"
    )
    bucket_lookup = buckets.select(
        col("key").alias("small_key"), bucket_struct.alias("small")
    )
    joined = candidates.join(
        bucket_lookup,
        expr("IF(large IS NULL, key, xxhash64(key, node)) = small_key"),
        "left",
    )
    matched = joined.withColumn("bucket", coalesce("large", "small")).filter(
        "bucket IS NOT NULL"
    )
    return save(matched.select(*keys.columns, "bucket.*"), "bucket-members")
