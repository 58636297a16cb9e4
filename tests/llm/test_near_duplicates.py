"""Tests for near-duplicate document detection, checked against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import queries
from quarterbook.llm.minhash import MinHashConfig, compute_shingle_sets
from quarterbook.llm.near_duplicates import drop_near_duplicates, find_groups
from quarterbook.llm.spanning import BlockSize
from quarterbook.llm.tables import read_table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import corpus


def make_shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_dedup(texts: dict, config: MinHashConfig) -> list[tuple]:
    shingles = {
        doc_id: make_shingles(text, config.shingle_words)
        for doc_id, text in texts.items()
    }

    def is_jaccard_similar(left: set, right: set) -> bool:
        n_common = len(left & right)
        return n_common > 0 and 100 * n_common >= config.min_percent * (
            len(left) + len(right) - n_common
        )

    groups = corpus.find_connected_components(
        shingles,
        (
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_jaccard_similar(shingles[a], shingles[b])
        ),
    )
    return [
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in groups.items()
    ]


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert_same_rows(
        queries.near_duplicate_documents(spark, sample_dir),
        brute_force_dedup(texts, MinHashConfig(3, 85)),
    )


def test_group_spanning_many_blocks_stays_connected(
    spark, as_on_a_cluster, scalable_plans
):
    rng = random.Random(1)
    original = corpus.make_random_words(rng, 200)
    variants = [
        corpus.replace_random_words(rng, original, rng.randint(0, 7)) for _ in range(60)
    ]
    for _ in range(40):
        variants.append(corpus.replace_random_words(rng, variants[-1], 3))
    rng.shuffle(variants)
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(variants)}
    expected = brute_force_dedup(texts, MinHashConfig())
    assert 1 < sum(row[-1] for row in expected) < 60
    assert_same_rows(
        find_groups(
            corpus.make_documents_df(spark, texts.items()), size=BlockSize(members=12)
        ),
        expected,
    )


def test_similarity_threshold_is_inclusive(spark):
    first, second = (
        corpus.make_random_words(random.Random(seed), 100) for seed in (2, 3)
    )
    texts = enumerate(
        " ".join(words) for words in (first, first[:85], second, second[:84])
    )
    groups_df = find_groups(
        corpus.make_documents_df(spark, texts), MinHashConfig(1, 85)
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_edge_case_rows(spark):
    long_doc = corpus.make_random_words(random.Random(4), 150_000)
    # Each case is (doc_id, text, expected shingle count, expected component_id).
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n\t", 0, 3),
        (4, "Two Words", 1, 4),
        *[(5, "two\x0bWORDS ", 1, 4)] * 2,
        (None, "two words", 1, None),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, " ".join(long_doc), 149_996, 8),
        (9, " ".join(long_doc[100:]), 149_896, 8),
        (10, " ".join(long_doc[:100_000]), 99_996, 10),
    ]
    docs_df = corpus.with_colliding_columns(
        corpus.make_documents_df(spark, (case[:2] for case in cases))
    )
    expected = [
        (doc_id, n_shingles, group_id, doc_id == group_id)
        for doc_id, _, n_shingles, group_id in cases
    ]
    assert_same_rows(find_groups(docs_df), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
    ]
    corpus.assert_colliding_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert find_groups(corpus.make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "scheme",
    [
        MinHashConfig(),
        MinHashConfig(3, 85),
        MinHashConfig(bits=1, n_hashes=256, chunk_errors=2),
        MinHashConfig(chunk_errors=0),
    ],
)
def test_signatures_within_hamming_radius_always_share_a_key(scheme):
    rng = np.random.default_rng(5)
    signature = rng.integers(2**scheme.bits, size=scheme.n_hashes, dtype=np.uint8)
    for _ in range(100):
        # Worst case: every chunk but one has exactly one more mismatch than it tolerates.
        error_positions = [
            rng.choice(chunk, scheme.chunk_errors + 1, replace=False)
            for chunk in scheme.chunks
        ]
        perturbed = signature.copy()
        perturbed[
            rng.permutation(np.concatenate(error_positions))[: scheme.radius]
        ] ^= 1
        assert len(np.intersect1d(*scheme.keys(np.stack([signature, perturbed]))))


def test_signature_hamming_distance_is_consistent_with_jaccard_similarity():
    config, distances = MinHashConfig(1, 80), []
    for seed in range(300):
        words = corpus.make_random_words(random.Random(seed), 100)
        left, right = map(
            config.signature,
            compute_shingle_sets(
                pa.array([" ".join(words[:90]), " ".join(words[10:])]), 1
            ),
        )
        distances.append(np.count_nonzero(left != right))
    assert np.mean(distances) == pytest.approx(0.2 * 128, abs=1)
    assert np.std(distances) == pytest.approx((0.2 * 0.8 * 128) ** 0.5, abs=0.6)
    assert max(distances) <= config.radius
