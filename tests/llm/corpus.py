"""Synthetic test texts and tables, plus a reference implementation of connected components."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "doc",
    "new",
    "row",
    "node",
    "kept",
    "words",
    "rank",
    "salt",
    "copies",
    "score",
    "digest",
    "a.b",
)


def make_random_words(
    rng: random.Random, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` of them replaced by random words."""
    replacements = dict(
        zip(
            rng.sample(range(len(words)), n_edits),
            make_random_words(rng, n_edits),
            strict=True,
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert {
        tuple(row[name] for name in COLLIDING_COLUMN_NAMES) for row in df.collect()
    } == {COLLIDING_COLUMN_NAMES}


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
