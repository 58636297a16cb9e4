"""Tests for exact top-k search, using a brute-force sort of all scores as the reference."""

import numpy as np

from quarterbook.llm import queries
from quarterbook.llm.tables import SCHEMAS
from quarterbook.llm.top_k import TilingConfig, search
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import corpus


def brute_force_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int, skip_own_id: bool = True
) -> list[tuple]:
    expected = []
    for query_id, query in query_rows:
        candidates = (
            row for row in corpus_rows if row[0] != query_id or not skip_own_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return expected


def make_embeddings_df(spark, rows: list[tuple], element_type: str = "bigint"):
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def test_nearest_embeddings_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, corpus_dir),
        queries.NEAREST_EMBEDDINGS_SQL,
        corpus_dir,
    )


def test_search_breaks_ties_across_tiles_and_merge_levels(
    spark, as_on_a_cluster, scalable_plans
):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (300, 4)).tolist()))
    tiling = TilingConfig(
        block_queries=16, shard_rows=20, tile_scores=64, lists_per_merge=3
    )
    result_df = search(
        make_embeddings_df(spark, rows[::7]),
        make_embeddings_df(spark, rows),
        9,
        tiling=tiling,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::7], rows, 9))


def test_search_supports_float_vectors_and_self_matches(spark):
    rows = list(enumerate(np.random.default_rng(2).standard_normal((50, 8)).tolist()))
    result_df = search(
        make_embeddings_df(spark, rows[:5], "double"),
        make_embeddings_df(spark, rows, "double"),
        3,
        skip_own_id=False,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:5], rows, 3, skip_own_id=False))


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    for large_value in (2**30, 3 * 10**9):
        rows = [
            (0, [large_value, 1]),
            (1, [large_value, 1]),
            (2, [large_value, 2]),
            (3, [-large_value, 0]),
        ]
        assert_same_rows(
            search(
                make_embeddings_df(spark, rows[:1]), make_embeddings_df(spark, rows), 5
            ),
            brute_force_top_k(rows[:1], rows, 5),
        )
    overflow_df = make_embeddings_df(spark, [(0, [2**62]), (1, [2**62])])
    assert {row.score for row in search(overflow_df, overflow_df, 1).collect()} == {
        2**63 - 1
    }


def test_nearest_embeddings_handles_extreme_float_values(spark, tmp_path):
    rows = [(0, [3e38, 1.0], 0), (1, [-3e38, 0.0], 0), (2, [0.0, -0.001], 0)]
    spark.createDataFrame(rows, SCHEMAS["embeddings"]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_same_rows(
        queries.nearest_embeddings(spark, str(tmp_path)),
        [(0, 1, 2, -64), (0, 2, 1, 1 - 2**63)],
    )


def test_search_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [3.0]), (2, []), (3, [1.0, 1.0, 5.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan")]),
        (7, [-float("inf")]),
        (None, [9.0]),
    ]
    df = corpus.with_colliding_columns(
        make_embeddings_df(spark, valid_rows + valid_rows[:2] + invalid_rows, "float")
    )
    assert_same_rows(search(df, df, 20), brute_force_top_k(valid_rows, valid_rows, 20))


def test_search_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(0, [1])])
    assert [
        search(*inputs, 3).collect()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[], [], []]
