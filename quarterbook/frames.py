"""Utilities for building and running DataFrame jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, struct

_MIN_BYTES_PER_TASK = 128 * 2**10
_MAX_BYTES_PER_TASK = 128 * 2**20


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so expensive expressions are not re-evaluated.

    Spark pushes a filter through a projection by inlining the projected expression at every reference
    in the predicate. It cannot do that through a generator, so the columns come from a single-row generator.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, inline(array(columns_struct)))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a medium-sized input across the cores, before work that costs far more than the shuffle.

    Tiny inputs are not worth shuffling. Large inputs already have a task per core, and no single row is big
    enough to cause skew. Both are returned unchanged, as are streaming DataFrames, whose size is unknown.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MAX_BYTES_PER_TASK
        else rows
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark also uses to plan broadcast joins. Does not trigger a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether :func:`estimate_size_bytes` is at most :func:`get_broadcast_threshold`."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def find_any_row(rows: DataFrame) -> Row | None:
    """Return an arbitrary row, or ``None`` if there are none. Intended for checks that expect an empty result.

    A plain ``first`` scans progressively more partitions in successive jobs. A top-1 query scans them all in one.
    """
    return rows.orderBy(rows.columns[0]).first()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions in parallel threads to improve core utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
