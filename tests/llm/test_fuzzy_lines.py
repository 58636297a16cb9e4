"""Tests for fuzzy line deduplication, checked against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, explode, expr, xxhash64

from quarterbook.llm import fuzzy_lines, queries, rare_runs
from quarterbook.llm.fuzzy_lines import (
    BITS,
    BLOCKS,
    FuzzyMatchConfig,
    dedup_lines,
    is_edit_similar,
    simhash,
    encode_words,
)
from quarterbook.llm.tables import read_table, save
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import corpus


def normalise_line(line: str) -> tuple:
    return tuple(re.findall(r"[^\W_]+", line.lower()))


def is_similar(left, right, min_percent: int = 80) -> bool:
    costs = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_word != right_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return 100 * costs[-1] <= (100 - min_percent) * max(len(left), len(right))


def brute_force_groups(lines: list, min_percent: int = 80) -> dict:
    indices = range(len(lines))
    edges = (
        (a, b)
        for a, b in combinations(indices, 2)
        if is_similar(lines[a], lines[b], min_percent)
    )
    return corpus.find_connected_components(indices, edges)


@pytest.mark.parametrize("min_percent", [80, 60])
def test_finds_all_similar_lines_down_to_threshold(spark, min_percent):
    rng, lines, expected = random.Random(5), [], []
    # Line sets have disjoint vocabularies. Those with a tiny vocabulary produce repeated n-grams and large buckets.
    line_sets = []
    for size in [*range(1, 41), 57, 120] * 3:
        original = corpus.make_random_words(rng, size)
        variant = list(original)
        for new_word in corpus.make_random_words(
            rng, size * (100 - min_percent) // 100 + (rng.random() < 0.3)
        ):
            i = rng.randrange(len(variant))
            variant[i : i + 1] = rng.choice([[], [new_word], [new_word, variant[i]]])
        line_sets.append([original, variant] if variant else [original])
    for size in (2, 3, 4):
        vocabulary = corpus.make_random_words(rng, size)
        line_sets.append(
            [rng.choices(vocabulary, k=rng.randint(4, 16)) for _ in range(80)]
        )
    for line_set in line_sets:
        groups = brute_force_groups(line_set, min_percent)
        expected += [
            (len(lines) + i, int(group_id != i)) for i, group_id in groups.items()
        ]
        lines += map(" ".join, line_set)
    deduped_df = dedup_lines(
        corpus.make_documents_df(spark, enumerate(lines)), FuzzyMatchConfig(min_percent)
    )
    assert_same_rows(deduped_df.select("doc_id", "n_lines_removed"), expected)


def test_many_lines_near_threshold_match_brute_force(spark):
    rng = random.Random(6)
    passage = corpus.make_random_words(rng, 20)
    vocabulary = corpus.make_random_words(rng, 12)
    lines = []
    for _ in range(160):
        split_index = rng.randrange(len(passage))
        lines.append(
            passage[split_index:]
            + rng.choices(vocabulary, k=rng.randint(2, 9))
            + passage[:split_index]
        )
    lines += [vocabulary[:1] * size for size in (40, 49, 70, 900, 1100, 1400)]
    groups = brute_force_groups(lines)
    assert len(set(groups.values())) == 40
    deduped_df = dedup_lines(
        corpus.make_documents_df(spark, enumerate(map(" ".join, lines)))
    )
    expected = [(i, int(group_id != i)) for i, group_id in groups.items()]
    assert_same_rows(deduped_df.select("doc_id", "n_lines_removed"), expected)


@pytest.mark.usefixtures("as_on_a_cluster", "scalable_plans", "without_python")
@pytest.mark.parametrize("n_lines", [10**6, 10**9])
def test_matches_brute_force_with_key_masks_for_large_corpora(
    spark, monkeypatch, n_lines
):
    masks = FuzzyMatchConfig().key_masks(n_lines)
    monkeypatch.setattr(FuzzyMatchConfig, "key_masks", lambda *_: masks)
    rng, lines = random.Random(1), []
    for size in (12, 40, 120):
        original = corpus.make_random_words(rng, size)
        # A reversed line has the same fingerprint but is not similar, so one bucket holds several groups.
        for words in (
            original,
            original[::-1],
            original[size // 2 :] + original[: size // 2],
        ):
            lines += [
                corpus.replace_random_words(rng, words, rng.randint(0, 3))[
                    rng.randint(0, 1) :
                ]
                for _ in range(20)
            ]
    rng.shuffle(lines)
    groups = brute_force_groups(lines)
    assert len(set(groups.values())) < len(lines) / 2
    rows, expected = [], []
    for doc_id in range(len(lines) // 4):
        line_indices = range(4 * doc_id, 4 * doc_id + 4)
        retained_lines = [" ".join(lines[i]) for i in line_indices if groups[i] == i]
        rows.append((doc_id, "\n".join(" ".join(lines[i]) for i in line_indices)))
        expected.append((doc_id, "\n".join(retained_lines), 4 - len(retained_lines)))
    assert_same_rows(dedup_lines(corpus.make_documents_df(spark, rows)), expected)


def test_removes_duplicates_and_preserves_unique_lines_in_sample_documents(
    spark, sample_dir
):
    def collect_lines(df) -> list[tuple]:
        return [
            words
            for (text,) in collect_sorted_rows(df, "text")
            for line in text.split("\n")
            if (words := normalise_line(line))
        ]

    before = set(collect_lines(read_table(spark, sample_dir, "documents")))
    after = collect_lines(queries.dedup_document_lines(spark, sample_dir))
    assert len(after) == len(set(after))
    removed_lines = before - set(after)
    vocabularies = {line: set(line) for line in before}
    assert removed_lines
    for line in removed_lines:
        candidates = (
            other
            for other in before - {line}
            if 2 * len(vocabularies[line] & vocabularies[other])
            > len(vocabularies[line])
        )
        assert any(is_similar(line, other) for other in candidates)


def test_duplicate_detection_scans_input_once_and_avoids_per_word_shuffle(
    spark, events, tmp_path
):
    rng = random.Random(7)
    path = str(tmp_path / "input-texts")
    lines = [corpus.make_random_words(rng, 500) for _ in range(400)] + [
        ["again"] * size for size in (3000, 3100, 4000)
    ]
    corpus.make_documents_df(spark, enumerate(map(" ".join, lines))).write.parquet(path)
    docs_df = spark.read.parquet(path)
    events.forget()
    deduped_df = dedup_lines(docs_df)
    assert events.actions_reading("struct<doc_id:bigint,text:string>") == 1
    assert sum(map(sum, events.shuffled_rows())) < sum(map(len, lines)) / 10
    assert collect_sorted_rows(deduped_df.filter("n_lines_removed > 0"), "doc_id") == [
        (401,)
    ]


def test_numbers_repeated_words_without_explode_or_shuffle(spark, events):
    rng = random.Random(8)
    lines = {
        size: rng.choices("abcde", k=size) for size in (1, 2, 7, 8, 30, 31, 20_000)
    }
    docs_df = corpus.make_documents_df(
        spark, ((size, " ".join(words)) for size, words in lines.items())
    )
    encoded_df = save(
        fuzzy_lines._build_line_nodes(docs_df).selectExpr("n AS node", "n", "codes"),
        "coded",
    )
    events.forget()
    numbered_df = save(rare_runs._number_repeated_words(encoded_df), "numbered")
    assert not [
        step for step in events.steps() if step.startswith(("Generate", "Exchange"))
    ]
    ngram_rows = collect_sorted_rows(rare_runs._hash_ngrams(numbered_df, 1))
    hashes_by_line = {
        size: {ngram_hash for node, ngram_hash in ngram_rows if node == size}
        for size in lines
    }
    for size, words in lines.items():
        expected_overlaps = [
            (Counter(words) & Counter(other_words)).total()
            for other_words in lines.values()
        ]
        assert [
            len(hashes_by_line[size] & hashes_by_line[other]) for other in lines
        ] == expected_overlaps


@pytest.mark.usefixtures("as_on_a_cluster")
def test_shared_ngrams_are_shuffled_in_batched_arrays(spark, events):
    rng = random.Random(9)
    lines = [corpus.make_random_words(rng, 300) for _ in range(1000)]
    # Each line also gets the first 24 words of the previous line, too few to be similar. One line has a near-duplicate.
    lines = [words + lines[i - 1][:24] for i, words in enumerate(lines)]
    docs_df = corpus.make_documents_df(
        spark,
        enumerate(
            map(" ".join, [*lines, corpus.replace_random_words(rng, lines[7], 20)])
        ),
    )
    encoded_df = save(
        fuzzy_lines._build_line_nodes(docs_df).selectExpr(
            "first.doc_id AS node", "n", "codes"
        ),
        "coded",
    )
    events.forget()
    candidates_df = rare_runs.find_candidate_buckets(encoded_df, 80)
    # No stage should receive one row per line from every task that found some of that line's n-grams.
    assert max(map(sum, events.shuffled_rows())) < 3 * len(lines)
    assert set(collect_sorted_rows(candidates_df, "node")) == {(7,), (1000,)}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lines_with_too_few_shared_ngrams_are_pruned_before_shuffle(spark, events):
    rng = random.Random(10)
    lines = [corpus.make_random_words(rng, 25) for _ in range(2000)]
    lines = [words + lines[i - 1][:5] for i, words in enumerate(lines)]
    docs_df = corpus.make_documents_df(
        spark,
        enumerate(
            map(" ".join, [*lines, corpus.replace_random_words(rng, lines[7], 3)])
        ),
    )
    encoded_df = save(
        fuzzy_lines._build_line_nodes(docs_df).selectExpr(
            "first.doc_id AS node", "n", "codes"
        ),
        "coded",
    )
    events.forget()
    candidates_df = rare_runs.find_candidate_buckets(encoded_df, 80)
    assert max(map(sum, events.shuffled_rows())) < len(lines) / 2
    assert set(collect_sorted_rows(candidates_df, "node")) == {(7,), (2000,)}


def test_simhash_is_weighted_bitwise_majority_of_word_hashes(spark):
    words = corpus.make_random_words(random.Random(2), 20_000) + ["é", "é", "x" * 99]
    line_df = spark.createDataFrame([(0, words)], "line int, words array<string>")
    hashes = dict(
        line_df.select(explode("words").alias("word"))
        .select("word", xxhash64("word"))
        .collect()
    )
    weighted_hashes = [
        (min(len(word.encode()), 15), value) for word, value in hashes.items()
    ]
    bit_sums = [
        sum(
            weight if value >> bit & 1 else -weight for weight, value in weighted_hashes
        )
        for bit in range(BITS)
    ]
    assert simhash(line_df).first().fingerprint == sum(
        1 << bit for bit in range(BITS) if bit_sums[bit] > 0
    )


def test_simhash_handles_very_long_lines(spark):
    words = expr("transform(sequence(1, id), number -> lpad(string(number), 20, 'x'))")
    lines_df = spark.range(100_000, 1_200_000, 1_000_000).withColumn("words", words)
    assert simhash(lines_df).filter("fingerprint >= 0").count() == 2


@pytest.mark.parametrize("n_lines", [0, 10**6, 10**9, 10**12])
def test_key_masks_tolerate_changes_in_any_three_blocks(n_lines):
    masks = FuzzyMatchConfig().key_masks(n_lines)
    assert all(2 ** mask.bit_count() > 2 * n_lines for mask in masks)
    for blocks in combinations(BLOCKS, 3):
        assert any(sum(blocks) & mask == 0 for mask in masks)


def test_edit_similarity_uses_word_level_distance(spark):
    rng = random.Random(3)
    pairs = [
        tuple(rng.choices("abc", k=rng.randint(1, 9)) for _ in range(2))
        for _ in range(300)
    ]
    df = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    results = df.select(
        is_edit_similar(encode_words(col("a")), encode_words(col("b")), 60)
    ).collect()
    assert [result for (result,) in results] == [
        is_similar(*pair, 60) for pair in pairs
    ]


def test_edit_similarity_matches_full_edit_distance_on_long_lines(spark):
    rng, pairs = random.Random(11), []
    for _ in range(300):
        line = rng.choices(
            corpus.make_random_words(rng, rng.choice([3, 30, 300])),
            k=rng.randint(40, 110),
        )
        variant = list(line)
        edit_types = rng.choice([[1], [0, 1, 2], [0], [2]])
        for i in sorted(
            rng.sample(range(len(line)), len(line) // 5 + rng.randint(-4, 4)),
            reverse=True,
        ):
            variant[i : i + 1] = [*corpus.make_random_words(rng, 1), variant[i]][
                : rng.choice(edit_types)
            ]
        pairs += [(line, variant), (variant, line)]
    df = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    results = df.select(
        is_edit_similar(encode_words(col("a")), encode_words(col("b")), 80)
    ).collect()
    assert [result for (result,) in results] == [is_similar(*pair) for pair in pairs]


def test_edit_similarity_runs_in_linear_time_on_long_lines_with_substitutions(
    spark, events
):
    words = [f"w{i}" for i in range(40_000)]
    variants = [
        ["other" if i % step == 0 else word for i, word in enumerate(words)]
        for step in (5, 4)
    ]
    df = spark.createDataFrame(
        [(words, variant) for variant in variants], "a array<string>, b array<string>"
    )
    pairs_df = save(
        df.select(encode_words(col("a")).alias("a"), encode_words(col("b")).alias("b")),
        "pairs",
    )
    events.forget()
    assert sorted(
        collect_sorted_rows(pairs_df.select(is_edit_similar(col("a"), col("b"), 80)))
    ) == [(False,), (True,)]
    # Computing the full edit distance would take over a billion steps per pair.
    assert events.cpu_seconds() < 3


def test_retains_correct_lines_in_documents_with_hundreds_of_lines(spark):
    rng = random.Random(12)
    first_doc = [f"line{i}" for i in range(200)]
    second_doc = [
        rng.choice([line, f"own{i}", "---"]) for i, line in enumerate(first_doc)
    ]
    retained_lines = [line for line in second_doc if line not in first_doc]
    deduped_df = dedup_lines(
        corpus.make_documents_df(
            spark, enumerate(map("\n".join, [first_doc, second_doc]))
        )
    )
    assert_same_rows(
        deduped_df,
        [
            (0, "\n".join(first_doc), 0),
            (1, "\n".join(retained_lines), len(second_doc) - len(retained_lines)),
        ],
    )


def test_handles_edge_case_rows(spark):
    long_line = corpus.make_random_words(random.Random(4), 20_000)
    # Each case is (doc_id, input text, expected text, expected n_lines_removed).
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "Olá, Mundo!\r\n\n---\nOLÁ   mundo\n---", "Olá, Mundo!\r\n\n---\n---", 1),
        (4, "olá mundo", "", 1),
        (None, "no id", "no id", 0),
        (5, "No ID", "", 1),
        *[(6, "twice", "twice", 0)] * 2,
        (7, "one text\ntwice", "one text", 1),
        (7, "twice\nanother text", "another text", 1),
        (8, " ".join(long_line), " ".join(long_line), 0),
        (9, " ".join(long_line[1:]) + "\nits own", "its own", 1),
        (10, "\n".join(["again"] * 20_000), "again", 19_999),
    ]
    deduped_df = dedup_lines(
        corpus.with_colliding_columns(
            corpus.make_documents_df(spark, (case[:2] for case in cases))
        )
    )
    expected = [(doc_id, *result) for doc_id, _, *result in cases]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_lines_removed"), expected)
    corpus.assert_colliding_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert dedup_lines(corpus.make_documents_df(spark, [])).collect() == []
