"""Exact top-k inner product search, using tiled matrix multiplication, per-tile partial selection and a tree merge.

Neither side is broadcast, since both may grow with the data. Each task processes one block of queries against one
shard of the corpus, and emits only the top candidates for each query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
)
from pyspark.sql.types import IntegralType

from quarterbook.llm.batches import to_list_array, to_padded_matrix
from quarterbook.llm.tables import save
from quarterbook.llm.vectors import filter_valid_vectors

_MAX_SCORE = 2**63 - 1
_MIN_ROWS_PER_TASK = 1024


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the search. They bound per-task memory and never affect the result."""

    block_queries: int = 32_768
    shard_rows: int = 32_768
    tile_scores: int = 2**21
    lists_per_merge: int = 32


def search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ``k`` corpus rows with the highest inner product for each query, or all rows if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``,
    1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by the smaller ``vec_id``. Integer vectors give
    exact scores, clamped to the ``bigint`` range; other vectors give doubles.

    Rows with a null id, a null vector or a null or non-finite component are dropped, and the rest are deduplicated
    by id. Shorter vectors are zero-padded. If either input is empty, the result is empty.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    queries, corpus = save(filter_valid_vectors(queries), "queries"), save(
        filter_valid_vectors(corpus), "corpus"
    )
    n_blocks = max(1, math.ceil(queries.count() / tiling.block_queries))
    n_rows = corpus.count()
    shards_for_parallelism = min(
        corpus.sparkSession.sparkContext.defaultParallelism // n_blocks,
        n_rows // _MIN_ROWS_PER_TASK,
    )
    n_shards = max(1, math.ceil(n_rows / tiling.shard_rows), shards_for_parallelism)

    def search_shard(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        # With skip_own_id, fetch one extra hit in case the query's own row is among the top k.
        top_hits = _shard_top_k(
            block,
            shard,
            k + skip_own_id,
            np.int64 if is_integral else np.float64,
            tiling.tile_scores,
        )
        return top_hits.append_column("shard", pa.repeat(key[1], top_hits.num_rows))

    blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = _partition_and_replicate(
        corpus, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    schema = f"query_id bigint, vec_id array<bigint>, cost array<{'bigint' if is_integral else 'double'}>, shard int"
    shard_results = blocks.cogroup(shards).applyInArrow(search_shard, schema)
    hits = arrays_zip("cost", "vec_id")
    if skip_own_id:
        hits = F.filter(hits, lambda hit: hit["vec_id"] != col("query_id"))
    merged = _tree_merge(
        shard_results.select("query_id", "shard", hits.alias("hits")),
        n_shards,
        k,
        tiling.lists_per_merge,
    )
    return merged.selectExpr("query_id", "posexplode(hits) AS (place, hit)").selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id AS vec_id", "-hit.cost AS score"
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash each row's ``vec_id`` into ``partition_col`` and replicate the row for every value of ``replica_col``."""
    return df.withColumn(
        partition_col, pmod(F.hash("vec_id"), n_partitions)
    ).withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))


def _tree_merge(
    hit_lists: DataFrame, n_lists: int, k: int, lists_per_merge: int
) -> DataFrame:
    """Merge each query's ``n_lists`` hit lists, ``lists_per_merge`` at a time, into its sorted top ``k``."""
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while n_lists > lists_per_merge:
        hit_lists = hit_lists.groupBy(
            "query_id", expr(f"shard div {lists_per_merge}").alias("shard")
        ).agg(top_hits)
        n_lists = math.ceil(n_lists / lists_per_merge)
    return hit_lists.groupBy("query_id").agg(top_hits)


def _shard_top_k(
    block: pa.Table, shard: pa.Table, k: int, score_dtype: type, tile_scores: int
) -> pa.Table:
    """Return each query's top ``k`` rows in the shard. ``cost`` is the negated score, so the best hits sort first."""
    shard, k = shard.sort_by("vec_id"), min(k, shard.num_rows)
    indices = np.zeros((block.num_rows, k), np.int64)
    scores = np.zeros((block.num_rows, k), score_dtype)
    if k and block.num_rows:
        candidates = to_padded_matrix(shard["embedding"])
        queries = to_padded_matrix(block["embedding"], candidates.shape[1])[
            :, : candidates.shape[1]
        ]
        compute_dtype = (
            _select_exact_dtype(queries, candidates)
            if score_dtype is np.int64
            else np.float64
        )
        queries = queries.astype(compute_dtype)
        candidates = candidates.astype(compute_dtype)
        queries_per_tile = max(1, tile_scores // shard.num_rows)
        for start in range(0, block.num_rows, queries_per_tile):
            rows = slice(start, start + queries_per_tile)
            tile = queries[rows] @ candidates.T
            if compute_dtype is object:
                tile = tile.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
            indices[rows] = _top_k_indices(tile, k)
            scores[rows] = np.take_along_axis(tile, indices[rows], axis=1)
    lengths = np.full(block.num_rows, k)
    hit_ids = to_list_array(shard["vec_id"].to_numpy()[indices.ravel()], lengths)
    return pa.table(
        {
            "query_id": block["vec_id"],
            "vec_id": hit_ids,
            "cost": to_list_array(-scores.ravel(), lengths),
        }
    )


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that computes the inner products of these integer vectors exactly."""
    max_abs = [
        np.abs(matrix.astype(np.float64)).max(initial=0)
        for matrix in (queries, candidates)
    ]
    bound = max_abs[0] * max_abs[1] * queries.shape[1]
    return np.float64 if bound < 2**53 else np.int64 if bound < 2**62 else object


def _top_k_indices(tile: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, without sorting. Ties go to the lower index."""
    kth_score = np.partition(tile, -k, axis=1)[:, [-k]]
    is_above = tile > kth_score
    is_tied = tile == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )[1].reshape(-1, k)
