"""Tests for cluster-specific concerns: task failures, executors without this package installed, and data skew."""

import random
import subprocess
import sys

from pyspark import TaskContext, cloudpickle

from quarterbook.llm import fuzzy_lines, near_duplicates, packing, warc
from quarterbook.llm.minhash import MinHashConfig
from quarterbook.llm.tables import read_table
from tests.builders import failing_once
from tests.compare import collect_sorted_rows
from tests.llm import corpus


def test_scan_ignores_archives_from_failed_task_attempts(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_fill_file = warc._fill_file

    def write_then_fail_first_attempt(*args):
        result = original_fill_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")
        return result

    monkeypatch.setattr(warc, "_fill_file", write_then_fail_first_attempt)
    pages_df = read_table(spark, sample_dir, "pages")
    warc.write_archives(pages_df, str(tmp_path))
    assert list(tmp_path.glob("*.pending"))
    assert collect_sorted_rows(
        warc.records(warc.scan_archives(spark, str(tmp_path))), "page_id"
    ) == collect_sorted_rows(pages_df, "page_id")


def test_packing_is_deterministic_under_task_retries(spark):
    pieces_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0 AS piece", "id * id % 97 + 1 AS length"
    )
    assert collect_sorted_rows(
        packing.pack_pieces(failing_once(pieces_df), 128)
    ) == collect_sorted_rows(packing.pack_pieces(pieces_df, 128))


def test_pickled_task_code_runs_without_package_installed():
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).radius)"
    stdout = subprocess.check_output(
        [sys.executable, "-I", "-c", script], input=cloudpickle.dumps(MinHashConfig())
    )
    assert int(stdout) == MinHashConfig().radius


def test_large_near_duplicate_group_avoids_quadratic_shuffle(spark, events):
    rng = random.Random(1)
    original = corpus.make_random_words(rng, 200)
    docs_df = corpus.make_documents_df(
        spark,
        (
            (doc_id, " ".join(corpus.replace_random_words(rng, original, 1)))
            for doc_id in range(3000)
        ),
    )
    assert collect_sorted_rows(
        near_duplicates.find_groups(docs_df).groupBy("component_id").count()
    ) == [(0, 3000)]
    assert fuzzy_lines.dedup_lines(docs_df).filter("text != ''").count() < 30
    # Shuffle size should scale with the 128 keys per document, not with the 4.5 million pairs.
    assert max(map(sum, events.shuffled_rows())) < 150 * 3000
