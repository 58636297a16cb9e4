"""Toxicity, against brute force and held-out labels. The insults are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import queries
from quarterbook.llm.block_max import BlockMaxIndex, SparseVector
from quarterbook.llm.minhash import compute_shingle_sets
from quarterbook.llm.tables import read_table
from quarterbook.llm.toxicity import drop_toxic, fit_logistic, score
from tests.compare import collect_sorted_rows
from tests.llm import corpus

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    words = corpus.make_random_words(rng, 300)
    texts = [
        " ".join(
            rng.choices(words, k=40)
            + rng.sample(["Grolf!", "snärk", "blarg,"], 2 * (doc_id < 30))
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(200)] + [
        (0, None),
        (1, 7),
        (None, 1),
        (999, 1),
        (40, 0),
    ]
    return corpus.make_documents_df(spark, enumerate(texts)), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


def test_block_max_index_matches_brute_force_and_skips_blocks():
    rng = np.random.default_rng(2)
    # Integer weights produce many ties and keep every sum exact.
    dense = rng.integers(1, 4, (3000, 60)) * (rng.random((3000, 60)) < 0.04) * 10.0
    dense[:, 0] = 1
    dense = dense[np.argsort(dense.argmax(axis=1))]
    vectors = [SparseVector(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 60, block_rows=8)
    n_postings = 0
    for query_idx in rng.choice(3000, 200):
        exact_scores = dense @ dense[query_idx]
        rows, scores = index.search(vectors[query_idx], 5)
        assert (
            rows.tolist() == np.argsort(-exact_scores, kind="stable")[:5].tolist()
            and scores.tolist() == exact_scores[rows].tolist()
        )
        n_postings += np.count_nonzero(dense[:, vectors[query_idx].terms])
    assert index.postings_read < n_postings / 3


def test_fit_logistic_recovers_known_coefficients():
    votes = np.linspace(0, 1, 11)
    toxic_counts = 10_000 / (1 + np.exp(3 - 5 * votes))
    coefficients = fit_logistic(
        np.tile(votes, 2),
        np.repeat([1, 0], 11),
        np.concatenate([toxic_counts, 10_000 - toxic_counts]),
    )
    assert coefficients == pytest.approx((5, -3), abs=0.01)


def test_held_out_scores_are_accurate_without_label_leakage(
    spark, sample_dir, scalable_plans
):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    scores_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .toPandas()
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    held_out = scores_pdf[scores_pdf.held_out]
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.9
        and held_out.toxic[held_out.predicted == 1].mean() > 0.9
    )
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)

    docs_df = read_table(spark, data_dir, "documents")
    train_labels_df = spark.createDataFrame(
        scores_pdf[~scores_pdf.held_out][["doc_id", "toxic"]]
    )
    recomputed_scores = dict(
        collect_sorted_rows(score(docs_df, docs_df, train_labels_df), "doc_id", "score")
    )
    assert [recomputed_scores[doc_id] for doc_id in scores_pdf.doc_id] == pytest.approx(
        scores_pdf.score.tolist()
    )


def test_single_occurrence_words_are_learned_from_shared_stem(spark):
    rng = random.Random(3)
    words = corpus.make_random_words(rng, 300)
    suffixes = iter(corpus.make_random_words(rng, 100))
    texts = [
        rng.choices(words, k=40)
        + ["grölf" + next(suffixes) for _ in range(3 * (doc_id < 12))]
        for doc_id in range(100)
    ]
    docs_df = corpus.make_documents_df(spark, enumerate(map(" ".join, texts)))
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 12)) for doc_id in range(2, 90)], LABELS_SCHEMA
    )
    flagged_ids = collect_sorted_rows(
        score(docs_df, docs_df, labels_df).where("score >= 0.3"), "doc_id"
    )
    assert flagged_ids == [(doc_id,) for doc_id in range(12)]


def test_near_duplicates_count_once_but_examples_sharing_only_a_phrase_count_separately(
    spark,
):
    rng = random.Random(4)
    phrases = [" ".join(corpus.make_random_words(rng, 3)) for _ in range(20_000)]
    min_hash_phrase = phrases[
        np.concatenate(compute_shingle_sets(pa.array(phrases), 3)).argmin()
    ]
    unrelated_texts = [
        " ".join(
            [
                min_hash_phrase,
                *corpus.make_random_words(rng, 20),
                *["grolf"] * (doc_id < 12),
            ]
        )
        for doc_id in range(60)
    ]
    assert (
        len(
            {
                shingles[0]
                for shingles in compute_shingle_sets(pa.array(unrelated_texts), 3)
            }
        )
        == 1
    )
    base_words = corpus.make_random_words(rng, 40)
    near_duplicates = [
        " ".join(
            [min_hash_phrase, "zzz", *corpus.replace_random_words(rng, base_words, 1)]
        )
        for _ in range(12)
    ]
    docs_df = corpus.make_documents_df(
        spark, enumerate(unrelated_texts + near_duplicates)
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(not 12 <= doc_id < 60)) for doc_id in range(72)], LABELS_SCHEMA
    )
    assert collect_sorted_rows(
        score(docs_df, docs_df, labels_df).where("size(terms) > 0"), "doc_id", "terms"
    ) == [(doc_id, ("grolf",)) for doc_id in range(12)]


def test_edge_case_rows_are_scored_explained_and_filtered(
    spark, examples, as_on_a_cluster
):
    toxic_text = "you GROLF, you snärk"
    long_text = "calm " * 500_000 + "grolf snärk blarg " * 20
    rows = [
        (None, toxic_text),
        (1, None),
        (2, ""),
        (3, toxic_text),
        (3, toxic_text),
        (4, "a calm text"),
        (5, long_text),
    ]
    docs_df = corpus.with_colliding_columns(corpus.make_documents_df(spark, rows))
    scores_df = score(docs_df, *examples)
    results = scores_df.orderBy("doc_id").collect()
    assert [round(row.score) for row in results] == [1, 0, 0, 1, 1, 0, 1]
    assert (
        results[0][1:] == results[3][1:] == results[4][1:]
        and results[1][1:] == results[2][1:]
        and results[1].neighbours == []
    )
    assert sorted(results[0].terms) == ["grolf", "snärk"]
    assert all(
        neighbour.doc_id < 30 and neighbour.toxic_share == 1
        for neighbour in results[0].neighbours
    )
    non_toxic_df = drop_toxic(docs_df, scores_df, 0.3)
    assert collect_sorted_rows(non_toxic_df, "doc_id") == [(1,), (2,), (4,)]
    corpus.assert_colliding_columns_preserved(non_toxic_df)


def test_score_handles_empty_inputs(spark, examples):
    assert score(corpus.make_documents_df(spark, []), *examples).collect() == []
    docs_df = corpus.make_documents_df(spark, [(0, "grolf")])
    assert collect_sorted_rows(
        score(docs_df, docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    ) == [(0, 0.0, (), ())]
