"""Fixtures for corpus data directories and for asserting that no Python code runs on the executors."""

import re

import pytest

from quarterbook.llm.tables import SCHEMAS

EDGE_CASE_TABLES = {
    "documents": [
        (0, None, None, None, None),
        (1, "", "en", "a", 0),
        (2, " \n ", "xx", "a", 3),
        (3, "one line of text\nand a second 😀 line", "en", None, -1),
        (4, "one line of text\nand a second 😀 line", "de", "b", 36),
        (5, "eine ganz andere Zeile", "de", "b", 22),
    ],
    "labels": [(0, None, 1), (1, 1, None), (3, 1, 0), (5, 0, 0), (99, 1, 1)],
    "embeddings": [
        (0, [0.5, -0.01], 0),
        (1, [0.5, -0.01], None),
        (2, [0.0, 0.0], 1),
        (3, [float("inf"), 1.0], 1),
        (20, None, 1),
        (40, [None, 1.0], 1),
        (60, [float("nan"), 1.0], 1),
        (-20, [-1.0, 0.3], 1),
    ],
    "pages": [
        (7, "http://a.example/", "é" * 50),
        (3, None, "é" * 50),
        (9, "http://a.example/a b\r\nWARC-Type: revisit", "é" * 50),
        (1, "", "x" * 99),
        (2, "http://b.example/", "x" * 99),
        (4, "http://c.example/", None),
        (5, "http://c.example/", ""),
        (6, "http://d.example/", "\r\n\r\nWARC/1.1\r\n" * 200_000),
    ],
}


def write_tables(spark, base_dir, tables: dict) -> str:
    for table, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(table, []), schema).write.parquet(
            str(base_dir / f"{table}.parquet")
        )
    return str(base_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_python(events):
    """Fail the test if any physical plan it executed contains a Python, pandas or Arrow operator."""
    yield
    assert not [
        plan_node
        for plan_node in events.steps()
        if re.match(r"\w*(Python|Pandas|Arrow)", plan_node)
    ]
