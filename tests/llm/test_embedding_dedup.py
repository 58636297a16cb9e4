"""Tests for embedding deduplication and the HNSW index, checked against brute-force pairwise comparison."""

import numpy as np
import pytest

from quarterbook.llm import hnsw, queries
from quarterbook.llm.embedding_dedup import SearchConfig, find_duplicate_groups
from quarterbook.llm.tables import read_table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import corpus

SCHEMA = "vec_id bigint, embedding array<float>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.95
    )
    groups = corpus.find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, group, i == group) for i, group in groups.items()
    ]


def test_matches_brute_force_on_pairs_chains_and_dense_clusters(
    spark, as_on_a_cluster, scalable_plans
):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((1500, 32))
    near_threshold = base_vectors[:200] + 0.32 * rng.standard_normal((200, 32))
    chain = base_vectors[200] + np.cumsum(0.25 * rng.standard_normal((40, 32)), axis=0)
    dense_cluster = base_vectors[201] + 0.1 * rng.standard_normal((700, 32))
    parallel = base_vectors[202] * rng.integers(1, 200, (300, 1))
    vectors = rng.permutation(
        np.vstack([base_vectors, near_threshold, chain, dense_cluster, parallel])
    ).astype(np.float32)
    assert_same_rows(
        find_duplicate_groups(
            spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
        ),
        brute_force_dedup(vectors),
    )


def test_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    assert_same_rows(
        queries.near_duplicate_embeddings(spark, sample_dir), brute_force_dedup(vectors)
    )


@pytest.fixture(scope="module")
def graph():
    return hnsw.Graph.build(
        l2_normalize(np.random.default_rng(2).standard_normal((4500, 48))).astype(
            np.float32
        )
    )


def test_hnsw_recall_is_at_least_90_percent(graph):
    query_vectors = l2_normalize(
        np.random.default_rng(3).standard_normal((100, 48))
    ).astype(np.float32)
    approximate = graph.nearest(query_vectors, 64)[0]
    exact = np.argsort(-query_vectors @ graph.vectors.T)[:, :10]
    assert [len(layer) for layer in graph.layers] == [4500, 281, 17, 1]
    assert (
        np.mean(
            [
                np.isin(top_k, candidates).mean()
                for top_k, candidates in zip(exact, approximate, strict=True)
            ]
        )
        >= 0.9
    )


def test_beam_width_increases_until_target_recall_is_met(graph):
    query_vectors = l2_normalize(
        np.random.default_rng(4).standard_normal((200, 48))
    ).astype(np.float32)
    low_recall_beam, full_recall_beam = (
        graph.audited_beam(query_vectors, 0.45, recall) for recall in (0.3, 1.0)
    )
    assert low_recall_beam == hnsw.FIRST_BEAM < full_recall_beam
    pairs = {
        pair
        for batch in graph.within(query_vectors, 0.45, full_recall_beam)
        for pair in zip(*batch, strict=True)
    }
    assert pairs == set(
        map(tuple, np.argwhere(query_vectors @ graph.vectors.T >= 0.45))
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
    ] * 2
    # Each case is (ID, vector, expected neighbor count, expected group ID).
    cases = [
        *((i, vector, 0, i) for i, vector in enumerate(invalid_vectors)),
        (20, [1.0, 0.0], 3, 20),
        (21, [1.0, -0.0], 3, 20),
        (22, [3e38, 1e30], 3, 20),
        *[(23, [1e-44, 0.0], 3, 20)] * 2,
        (None, [1.0, 0.0], 0, None),
        (24, [1.0, 0.0, 0.0], 0, 24),
        (25, [-1.0, 0.0], 0, 25),
        (26, [2.0], 1, 26),
        (27, [3.0], 1, 26),
    ]
    rows = [case[:2] for case in cases]
    expected = [
        (vec_id, n_neighbors, group, vec_id == group)
        for vec_id, _, n_neighbors, group in cases
    ]
    assert_same_rows(
        find_duplicate_groups(
            corpus.with_colliding_columns(spark.createDataFrame(rows, SCHEMA))
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert (
        find_duplicate_groups(
            spark.createDataFrame([], SCHEMA), SearchConfig(min_shards=1)
        ).collect()
        == []
    )
