"""Skew-resistant joins, filters and deduplication by key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quarterbook.frames import is_broadcastable
from quarterbook.functions.text import ColumnOrName
from quarterbook.scratch import checkpoint, materialize

HOT_KEY_SHARE = 0.01

# Salts hash to arbitrary partitions, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 4
_SKETCHES_PER_MERGE = 1000
_BLOOM_WORDS, _BLOOM_BITS_PER_KEY = 2**17, 3


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: ColumnOrName = "src_order"
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value per key. Each task shuffles at most one row per key."""
    return (
        df.groupBy(*key).agg(min_by(struct("*"), order_by).alias("row")).select("row.*")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per key. Null keys never match.

    Spark broadcasts ``lookup_df`` if it is small. Otherwise, skew is handled in two ways:

    * If ``salt_by`` lists columns that distinguish rows sharing a key, :func:`find_hot_keys` runs as an extra
      pass. Hot-key rows are salted across all partitions, and their lookup rows are replicated to each.
    * Adaptive query execution splits any partition that is still too large. This requires the join to
      read both sides directly from a shuffle, which is not the case if ``lookup_df`` was just grouped by
      the same key. The null-safe comparison forces a separate shuffle for it.
    """
    lookup_df = lookup_df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
    may_be_skewed = salt_by and not (
        df.isStreaming or is_broadcastable(lookup_df) or is_broadcastable(df)
    )
    if may_be_skewed and (hot_key_hashes := find_hot_keys(df, key)):
        df, lookup_df = _salt_hot_keys(
            df, lookup_df, xxhash64(*key).isin(hot_key_hashes), salt_by
        )
        key = [*key, "_salt"]
    key_aliases = {name: f"_entry_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        "_salt", *key_aliases.values()
    )


def find_hot_keys(
    df: DataFrame, key: Sequence[str], min_share: float = HOT_KEY_SHARE
) -> list[int]:
    """Return the ``xxhash64`` of the few keys with about ``min_share`` or more of the rows in any 1,000-task group."""
    merged_sketches = _merge_frequency_sketches(
        df.select(xxhash64(*key).alias("key_hash")), "key_hash", min_share
    )
    # A key that reaches the threshold overall must also reach it in at least one merge group.
    hot_keys = merged_sketches.selectExpr(
        f"explode(filter(leaders, leader -> leader.count >= all_rows * {min_share}).item)"
    )
    return sorted({key_hash for (key_hash,) in hot_keys.collect()})


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values of a non-null column whose estimated count ``n_rows`` is at least ``min_share`` of all rows.

    The estimation error, as a fraction of all rows, is less than a tenth of ``min_share``.
    """
    merged_sketches = checkpoint(_merge_frequency_sketches(df, column, min_share))
    total_rows = merged_sketches.selectExpr("sum(all_rows)").scalar()
    top_items = merged_sketches.selectExpr("explode(leaders) AS leader")
    counts = top_items.groupBy(col("leader.item").alias(column)).agg(
        F.sum("leader.count").alias("n_rows")
    )
    return counts.filter(col("n_rows") >= total_rows * min_share)


def with_membership(
    df: DataFrame,
    members: DataFrame,
    key: Sequence[str],
    flag_column: str,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's key is in ``members``, which is unique by key."""
    joined = lookup_join(
        df, members.select(*key, lit(True).alias(flag_column)), key, salt_by=salt_by
    )
    return joined.withColumn(flag_column, isnotnull(flag_column))


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Pre-filter ``df`` for a join without shuffling it, keeping keys in ``keys_df`` plus some false positives.

    The Bloom filter has at most 2^23 bits, so it can be broadcast for any number of keys. Its false positive
    rate is under 1% for up to 500,000 keys. This is a no-op if the join itself will use a broadcast.
    The key columns must have the same types on both sides, or their hashes will differ.
    """
    if is_broadcastable(keys_df) or is_broadcastable(df):
        return df
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    word_index = f"pmod({key_hash} >> 32, {_BLOOM_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int({key_hash} >> {6 * i} & 63))"
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bloom_filter = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0"),
        "left_semi",
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep only rows whose key is in ``keys_df``. Suited to wide rows, as few non-matching rows are shuffled."""
    return bloom_filter_by_keys(df, keys_df, key).join(keys_df, list(key), "left_semi")


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], order_by: str = "src_order"
) -> DataFrame:
    """Return keys that occur more than once, with ``n_rows``, ``first_order`` and ``last_order``.

    As with a SQL unique constraint, keys containing a null are never considered duplicates.
    """
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(
            count("*").alias("n_rows"),
            F.min(order_by).alias("first_order"),
            F.max(order_by).alias("last_order"),
        )
        .filter("n_rows > 1")
    )


def find_rows_with_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return rows whose value in a non-null column occurs more than once.

    If there are too many duplicate values to broadcast, rows with the few hot values bypass the join,
    which would otherwise send all rows for a value to a single task.
    """
    duplicate_counts = materialize(
        df.groupBy(column).count().filter("count > 1"), "repeated-values"
    )
    hot_values = duplicate_counts.filter(
        col("count")
        >= duplicate_counts.selectExpr("sum(count)").scalar() * HOT_KEY_SHARE
    )
    is_hot = col(column).isin(
        []
        if is_broadcastable(duplicate_counts)
        else [row[column] for row in hot_values.collect()]
    )
    return df.filter(is_hot).unionByName(
        df.filter(~is_hot).join(duplicate_counts, column, "left_semi")
    )


def find_orphans(
    children: DataFrame,
    parents: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Return child rows whose foreign key has no nulls and is missing from ``parents``, which is unique by key."""
    flagged = with_membership(
        children.dropna(subset=list(key)), parents, key, "_has_parent", salt_by
    )
    return flagged.filter("NOT _has_parent").drop("_has_parent")


def _merge_frequency_sketches(
    df: DataFrame, column: str, min_share: float
) -> DataFrame:
    """Return the row count (``all_rows``) and top values with estimated counts (``leaders``) per 1,000 tasks.

    Each task builds one frequent-items sketch. A single task could not merge all of them for a very large table.
    """
    sketch = f"approx_top_k(`{column}`, {math.ceil(10 / min_share)}, {math.ceil(30 / min_share)})"
    return df.groupBy(expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}")).agg(
        count("*").alias("all_rows"), expr(sketch).alias("leaders")
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, is_hot: Column, salt_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` to hot rows and replicate hot lookup rows per salt. Hashing keeps task retries deterministic."""
    num_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_salt = when(is_hot, pmod(F.hash(*salt_by), num_salts)).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return df.withColumn("_salt", row_salt), lookup_df.withColumn(
        "_salt", explode(all_salts)
    )
