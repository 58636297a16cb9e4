"""Check that every query with a reference DuckDB statement returns the same rows and types as that statement."""

import inspect

import pytest

from quarterbook import plans
from tests.compare import assert_matches_sql

QUERIES = plans.get_named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), SQL_STATEMENTS[name], sample_dir
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_across_many_partitions(
    spark, odd_dir, as_on_a_cluster, scalable_plans, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), SQL_STATEMENTS[name], empty_dir)
