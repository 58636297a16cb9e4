"""Test the generic operators against brute-force references, on data partitioned and skewed as on a cluster."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, sha2

from quarterbook import frames
from quarterbook.operators import graphs, keys, ranking, search, similarity
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster", "scalable_plans")

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have the hot key 0."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key", "uuid() AS filler"
    )


def max_task_shuffle_rows(events) -> int:
    return max(map(max, events.shuffled_rows()))


@pytest.mark.parametrize(
    ("n_rows", "is_dealt_out"), [(10, False), (10**6, True), (10**13, False)]
)
def test_spread_repartitions_only_medium_sized_inputs(spark, n_rows, is_dealt_out):
    df = spark.range(n_rows)
    assert (frames.spread(df) is not df) == (
        is_dealt_out and spark.sparkContext.defaultParallelism > 1
    )


def test_filter_does_not_recompute_no_pushdown_column(spark, capsys):
    hashed_df = frames.with_columns_no_pushdown(
        spark.range(5), digest=sha2(col("id").cast("string"), 256)
    )
    hashed_df.filter("digest > '1' AND digest < 'e'").explain()
    assert capsys.readouterr().out.count("sha2") == 1


def test_plan_check_detects_unscalable_operators(spark, events):
    df = spark.range(3)
    df.crossJoin(df.toDF("other")).selectExpr(
        "row_number() OVER (ORDER BY id)"
    ).collect()
    assert {step.split()[0] for step in events.unscalable_steps()} == {
        "CartesianProduct",
        "Window",
    }
    events.forget()


def test_deduplicate_by_key_takes_all_values_from_first_row(spark):
    df = make_df(
        spark,
        "key string, src_order int, value string",
        [("a", 2, "x"), ("a", 1, None), (None, 3, "y")],
    )
    assert collect_sorted_rows(keys.deduplicate_by_key(df, ["key"])) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]


def test_lookup_join_does_not_match_null_keys(spark):
    df = make_df(spark, "key string", [("",), (None,)])
    lookup_df = make_df(spark, "key string, value int", [("", 1), (None, 2)])
    assert collect_sorted_rows(keys.lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        ("", 1),
    ]


def test_lookup_join_splits_skewed_partition_when_lookup_side_is_aggregated(
    skewed, configure, events
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    key_counts_df = skewed.groupBy("key").count()
    keys.lookup_join(skewed, key_counts_df, ["key"]).write.format("noop").mode(
        "append"
    ).save()
    assert any("skew=true" in step for step in events.steps())
    assert max_task_shuffle_rows(events) < NUM_ROWS / 5


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_lookup_join_is_balanced_without_aqe(
    spark, skewed, configure, events, hot_key
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = skewed.selectExpr("id", f"IF(key = 0, {hot_key}, key) AS key")
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    joined_df = keys.lookup_join(df, lookup_df, ["key"], salt_by=["id"])
    assert joined_df.columns == ["id", "key", "value"]
    assert (
        joined_df.filter("value <=> IF(key < 100, -key, NULL)").count()
        == joined_df.count()
        == NUM_ROWS
    )
    assert max_task_shuffle_rows(events) < NUM_ROWS / 4


def test_lookup_join_skips_hot_key_detection_for_broadcastable_table(
    spark, skewed, configure, events
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    keys.lookup_join(
        skewed, spark.range(100).selectExpr("id AS key"), ["key"], salt_by=["id"]
    )
    assert events.steps() == []


def test_finds_duplicate_values_without_shuffle_skew(skewed, configure, events):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = skewed.selectExpr(
        "id", "IF(key BETWEEN 1 AND 400, (key + 3) div 4, key) AS key"
    )
    duplicates_df = keys.find_rows_with_duplicate_values(df, "key")
    assert collect_sorted_rows(
        duplicates_df.selectExpr("count_if(key = 0)", "count_if(key > 0)")
    ) == [(NUM_ROWS / 2, 200)]
    assert max_task_shuffle_rows(events) < NUM_ROWS / 4


def test_top_k_per_group_limits_skewed_group_before_shuffle(skewed, events):
    top_df = ranking.top_k_per_group(skewed, 1, ["key"], ["id"])
    assert collect_sorted_rows(top_df.selectExpr("count(*)", "count_if(id = key)")) == [
        (NUM_ROWS / 2 + 1, NUM_ROWS / 2 + 1)
    ]
    assert max_task_shuffle_rows(events) < NUM_ROWS / 4


def test_group_positions_are_exact_and_balanced_under_skew(skewed, configure, events):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"})
    ranked_df = ranking.with_group_position(
        skewed.drop("filler"), ["key"], [desc("id")]
    )
    is_correct = "IF(key = 0, pos = (90000 - id) / 2 AND group_size = 45000, pos = 1 AND group_size = 1)"
    assert ranked_df.filter(is_correct).count() == NUM_ROWS
    assert max_task_shuffle_rows(events) < NUM_ROWS / 4


def test_with_position_orders_by_code_point(spark):
    names = [
        "b",
        "B",
        "é",
        "",
        " z",
        "\N{HOSPITAL}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
        *map(str, range(200)),
    ]
    ranked_df = ranking.with_position(
        make_df(spark, "name string", zip(names)), ["name"]
    )
    assert [tuple(row) for row in ranked_df.collect()] == [
        (name, pos) for pos, name in enumerate(sorted(names), 1)
    ]


def test_top_k_breaks_ties_and_allows_fewer_than_k_rows(spark):
    df = make_df(spark, "name string, score int", [("b", 1), ("c", 2), ("a", 1)])
    assert collect_sorted_rows(ranking.top_k(df, 2, "score", ["name"])) == [
        (1, "c", 2),
        (2, "a", 1),
    ]
    assert ranking.top_k(df, 5, "score", ["name"]).count() == 3


def test_exact_quantiles(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(-20, 60) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 11, 1000)
    }
    df = make_df(
        spark,
        "size int, value int",
        [(size, value) for size, values in groups.items() for value in values],
    )
    probabilities = {"low": 0.0, "tenth": 0.1, "half": 0.5, "most": 0.75, "high": 1.0}
    expected = [
        (size, size, *np.quantile(values, [*probabilities.values()]).tolist())
        for size, values in groups.items()
    ]
    assert_same_rows(
        ranking.compute_exact_quantiles(df, ["size"], "value", probabilities), expected
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = make_df(
        spark, "node int, other int", [*chain, *star, *cycle, (7, None), (3000, 3000)]
    )
    components_df = graphs.connected_components(edges_df)
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(summary_df) == [
        (0, 300, 301),
        (1000, 1299, 300),
        (2000, 2002, 3),
    ]


def test_resolve_chain_ends_matches_sequential_traversal(spark):
    rng = random.Random(4)
    successors = {node: node + 1 for node in range(130)} | {
        node: rng.randrange(200, 402) for node in range(200, 400)
    }
    successors |= {500: 500, 501: 502, 502: 501} | {
        node: node - 1 for node in range(503, 600)
    }

    def find_chain_end(node):
        for hops in range(len(successors) + 1):
            if node not in successors:
                return node, hops
            node = successors[node]
        return None, None

    chain_ends_df = graphs.resolve_chain_ends(
        make_df(spark, "node int, target int", successors.items())
    )
    assert_same_rows(
        chain_ends_df, [(node, *find_chain_end(node)) for node in successors]
    )


def test_short_terms_use_nonempty_ngrams_and_wildcard_only_terms_match_by_length(spark):
    companies_df = make_df(
        spark,
        "cnpj string, razao_social string",
        [(f"{number:014d}", "name") for number in range(50)],
    )
    terms_df = make_df(spark, "term string", [("x",), ("y_z",), ("",), ("_" * 15,)])
    assert search._choose_ngram_lengths(
        make_df(spark, "text binary", [(b"x",), (b"long enough",)])
    ) == [1]
    assert collect_sorted_rows(
        search.match_terms(companies_df, terms_df).groupBy("term").count()
    ) == [("", 50)]


@pytest.mark.parametrize("n_terms", [5, 60, 1500])
def test_match_terms_returns_each_match_once(spark, n_terms):
    rng = random.Random(n_terms)
    companies = [
        (f"{rng.randrange(10**14):014d}", "".join(rng.choices("AaÇb 1", k=length)))
        for length in range(60)
    ]
    texts = (
        rng.choice(company).lower() for company in rng.choices(companies, k=n_terms)
    )
    terms = {
        text[rng.randrange(9) :][: rng.randrange(12)].replace("b", rng.choice("bb_%"))
        for text in texts
    }
    matches_df = search.match_terms(
        make_df(spark, "cnpj string, razao_social string", companies),
        make_df(spark, "term string", zip(terms)),
    )
    expected = [
        (term, *company)
        for term in terms
        for company in companies
        if any(
            re.search(term.replace("_", ".").replace("%", ".*"), text.lower())
            for text in company
        )
    ]
    assert_same_rows(matches_df, expected)


def add_typos(text: str, rng: random.Random, alphabet: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("crowd_pairs", [0, 4, 10**9])
@pytest.mark.parametrize("alphabet", ["AB", "ABCDEFGHÇ \N{HOSPITAL}"])
def test_find_nearest_texts_matches_brute_force(spark, alphabet, crowd_pairs):
    rng = random.Random(5)
    references = [
        ("".join(rng.choices(alphabet, k=rng.randrange(22))), f"{label:03d}")
        for label in range(120)
    ]
    probes = {add_typos(text, rng, alphabet) for text, _ in references * 12}
    matches_df = similarity.find_nearest_texts(
        make_df(spark, "text string", zip(probes)),
        make_df(spark, "text string, label string", references),
        crowd_pairs,
    )
    expected = [(probe, *brute_force.nearest(probe, references)) for probe in probes]
    assert_same_rows(matches_df, [row for row in expected if row[1]])


def test_find_nearest_texts_avoids_row_explosion_on_boilerplate_names(spark, events):
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # The company names are synthetic.
    references = [
        (
            f"COOPERATIVA DE SAÚDE DE {''.join(rng.choices(letters, k=8))} LTDA",
            f"{i:04d}",
        )
        for i in range(2000)
    ]
    expected = [
        (text[:25] + "0" + text[26:30] + "1" + text[30:], label, 2)
        for text, label in references[:100]
    ]
    probes_df = make_df(spark, "text string", [row[:1] for row in expected])
    assert_same_rows(
        similarity.find_nearest_texts(
            probes_df, make_df(spark, "text string, label string", references)
        ),
        expected,
    )
    assert events.rows_written() < 15 * len(references)
