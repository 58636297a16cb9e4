"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pytest

import corpus_pipeline
from quarterbook.filesystem import Folder
from quarterbook.llm import fuzzy_lines
from quarterbook.llm.tables import SCHEMAS, read_table, save
from quarterbook.scratch import get_checkpoint_dir
from tests.compare import collect_sorted_rows
from tests.llm import corpus

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    # The texts have the same words but offset line breaks, so only shingling detects them as duplicates.
    words = corpus.make_random_words(random.Random(1), 200)
    wrapped_texts = [
        "\n".join(" ".join(words[max(i, 0) : i + 20]) for i in range(start, 200, 20))
        for start in (0, -10)
    ]
    near_duplicates_df = spark.createDataFrame(
        [(-2 + i, text, "en", "own", 0) for i, text in enumerate(wrapped_texts)],
        SCHEMAS["documents"],
    )
    results = {
        "input": read_table(spark, sample_dir, "documents").union(near_duplicates_df)
    }
    for name, stage in STAGES.items():
        results[name] = save(stage(spark, list(results.values())[-1], sample_dir), name)
    ids = {
        name: {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")}
        for name, df in results.items()
    }
    assert (
        ids["input"]
        > ids["toxicity"]
        > ids["line_dedup"]
        > ids["near_dedup"]
        > ids["mixing"]
        == ids["packing"]
    )
    assert all(
        df.dtypes == near_duplicates_df.dtypes for df in list(results.values())[:-1]
    )

    labels = dict(
        collect_sorted_rows(read_table(spark, sample_dir, "labels"), "doc_id", "toxic")
    )
    assert {labels[doc_id] for doc_id in labels.keys() - ids["toxicity"]} == {1}
    deduplicated = collect_sorted_rows(results["line_dedup"], "text", "n_chars")
    lines = [
        line
        for text, _ in deduplicated
        for line in text.split("\n")
        if any(map(str.isalnum, line))
    ]
    assert len(lines) == len(set(lines)) and all(
        len(text) == n_chars > 0 for text, n_chars in deduplicated
    )
    assert ids["line_dedup"] >= {-2, -1} and ids["near_dedup"] & {-2, -1} == {-2}
    assert results["mixing"].count() == len(ids["mixing"])


def test_removes_near_duplicate_with_small_edits_in_every_line(spark, sample_dir):
    rng = random.Random(3)
    original = [corpus.make_random_words(rng, rng.randint(10, 60)) for _ in range(40)]
    near_duplicate = [
        corpus.replace_random_words(rng, line, rng.randint(1, 2)) for line in original
    ]
    texts = ["\n".join(map(" ".join, lines)) for lines in (original, near_duplicate)]
    rows = [(i, text, "en", "own", len(text)) for i, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows, SCHEMAS["documents"])
    for name in ("line_dedup", "near_dedup"):
        docs_df = save(STAGES[name](spark, docs_df, sample_dir), name)
    assert collect_sorted_rows(docs_df, "doc_id", "text") == [(0, texts[0])]


def test_line_dedup_limits_candidate_pairs_for_shared_prefix_and_deletes_temp_files(
    spark, sample_dir, monkeypatch
):
    original_verify = fuzzy_lines._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(fuzzy_lines, "_verified", verify_spy)
    rng = random.Random(4)
    shared_prefix = corpus.make_random_words(rng, 70)
    texts = [
        " ".join(shared_prefix + corpus.make_random_words(rng, n_unique))
        for n_unique in [5, 25, 90] * 100
    ]
    docs_df = spark.createDataFrame(
        [(i, text, "en", "own", 0) for i, text in enumerate(texts)],
        SCHEMAS["documents"],
    )
    retained_ids = collect_sorted_rows(
        STAGES["line_dedup"](spark, docs_df, sample_dir), "doc_id"
    )
    assert sorted(retained_ids) == [(i,) for i in range(len(texts)) if i == 0 or i % 3]
    assert sum(pair_counts) < 2 * len(texts)
    assert not Folder(spark, get_checkpoint_dir(spark)).glob(
        "quarterbook/{lines,line-runs}-*"
    )


def test_pipeline_handles_edge_case_and_empty_tables(
    spark, odd_corpus_dir, empty_corpus_dir
):
    assert {
        row.doc_id
        for row in corpus_pipeline.run_pipeline(spark, odd_corpus_dir).collect()
    } <= {0, 1, 2, 3, 5}
    assert corpus_pipeline.run_pipeline(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_nulls_duplicate_rows_long_texts_and_extra_columns(
    spark, sample_dir, name
):
    long_text = " ".join(corpus.make_random_words(random.Random(2), 50_000))
    rows = [
        (None, None, None, None, None),
        (None, "no id", "en", "a", 5),
        (1, "", None, None, 0),
        (3, long_text, "en", "a", None),
    ]
    rows += [(2, "the same row", "en", "a", 12)] * 2
    docs_df = corpus.with_colliding_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"])
    )
    result_df = STAGES[name](spark, docs_df, sample_dir)
    ids = [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")]
    if name == "packing":
        assert set(ids) == {None, 1, 2, 3}
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert (
            set(ids) <= {None, 1, 2, 3}
            if name == "mixing"
            else ids == [None, None, 1, 2, 2, 3]
        )
