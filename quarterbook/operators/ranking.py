"""Exact ranking operators that avoid moving a whole table or a large group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    negative,
    posexplode,
    sort_array,
    struct,
)

from quarterbook.functions.text import ColumnOrName, as_column
from quarterbook.scratch import checkpoint, materialize


def collect_sorted_list(value: Column, order_by: Sequence[ColumnOrName]) -> Column:
    """Aggregate a group's values into an array sorted ascending by ``order_by``. Use only on groups of bounded size."""
    sort_keys = [
        as_column(key).alias(f"key_{index}") for index, key in enumerate(order_by)
    ]
    return sort_array(collect_list(struct(*sort_keys, value.alias("value"))))["value"]


def top_k(df: DataFrame, k: int, score_col: str, ties: Sequence[str]) -> DataFrame:
    """Return the ``k`` rows with the highest ``score_col``, with their 1-based rank in a leading ``pos`` column.

    Ties are broken by the ``ties`` columns, ascending. Each task emits only its local top ``k`` rows.
    """
    top_rows = df.orderBy(desc(score_col), *ties).limit(k)
    collected = top_rows.agg(
        collect_sorted_list(struct("*"), [negative(score_col), *ties]).alias("best")
    )
    return collected.select(posexplode("best")).selectExpr("pos + 1 AS pos", "col.*")


def top_k_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``pos``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("pos", row_number).filter(col("pos") <= k)


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "pos"
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, using a range-partitioned sort."""
    return with_row_number(_range_partition_and_sort(df, order_by), output_col)


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number that follows and preserves the existing partition and row order.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions. One row
    per partition is collected to the driver.
    """
    numbered = checkpoint(_with_partition_row_number(df))
    partition_stats = numbered.groupBy("_part").agg(F.min("_no"), count("*")).collect()
    offsets, next_number = {}, 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - first_id
        next_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return numbered.withColumn(
        output_col, expr(f"_no + array({offsets_sql})[_part]")
    ).drop("_part", "_no")


def with_group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "pos",
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``, and the row count as ``group_size``.

    A global sort splits a large group into one sorted run per partition. The window covers only the run
    sizes, and each row is joined to its own run's offset, so no task has to process a whole group. Both
    columns are null for rows with a null in ``group_cols``.
    """
    numbered = materialize(
        _with_partition_row_number(
            _range_partition_and_sort(df, [*group_cols, *order_by])
        ),
        "sorted",
    )
    run_keys = [*group_cols, "_part"]
    run_stats = numbered.groupBy(*run_keys).agg(
        F.min("_no").alias("_first"), count("*").alias("_size")
    )
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("_size").over(group_window.orderBy("_part")) - col("_size")
    offsets = run_stats.select(
        *run_keys,
        (rows_before + 1 - col("_first")).alias("_shift"),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    joined = numbered.join(materialize(offsets, "runs"), run_keys, "left")
    return joined.select(
        *df.columns, expr("_no + _shift").alias(output_col), "group_size"
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles of a non-null column per group, along with ``group_size``.

    ``quantiles`` maps output column names to fractions. Spark's ``percentile`` buffers a whole group in one
    task's memory; here only the two rows adjacent to each quantile are aggregated after a distributed sort.
    The tie-breaker columns in ``ties`` let the sort spread even a heavily skewed value across partitions.
    """
    ranked = with_group_position(
        df.select(*group_cols, value_col, *ties), group_cols, [value_col, *ties]
    )
    # Distance from each row's rank to the quantile's fractional rank. Rows closer than 1 are interpolated.
    distances = {
        name: f"abs(pos - 1 - {fraction!r}D * (group_size - 1))"
        for name, fraction in quantiles.items()
    }
    neighbours = ranked.filter(
        " OR ".join(f"{distance} < 1" for distance in distances.values())
    )
    weighted_sums = (
        expr(
            f"double(sum(CAST(greatest(1 - {distance}, 0) AS DECIMAL(10,9)) * `{value_col}`)) AS `{name}`"
        )
        for name, distance in distances.items()
    )
    return neighbours.groupBy(*group_cols, "group_size").agg(*weighted_sums)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def _with_partition_row_number(df: DataFrame) -> DataFrame:
    """Add the partition ID as ``_part`` and a row ID ``_no`` that is consecutive within each partition.

    Both are non-deterministic, so materialize the result before reusing it: recomputation, for example
    after an executor is lost, could produce different values.
    """
    return df.selectExpr(
        "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _no"
    )
