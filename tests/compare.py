"""Order-insensitive comparison of DataFrames against DuckDB results or explicit expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def plain(value):
    """Recursively convert rows, structs and arrays to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows(map(plain, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order. Doubles are compared with a tolerance."""
    actual, expected = collect_sorted_rows(df), _sort_rows(map(plain, expected))
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of running ``query`` in DuckDB."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        expected = conn.sql(query).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(df, expected.to_pylist())


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def _sort_key(value):
    if value is None:
        return (0,)
    return (1, tuple(map(_sort_key, value)) if isinstance(value, tuple) else value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right
