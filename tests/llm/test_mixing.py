"""Tests for domain mixing: classifier accuracy on held-out documents and sampling rates against their targets."""

import logging
from collections import Counter

import numpy as np
import pytest

from quarterbook.llm import queries
from quarterbook.llm.mixing import fit_sampling_rates, plan_mix, resample
from quarterbook.llm.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm import corpus

MEMBERS_SCHEMA = "doc_id bigint, n_tokens bigint, posterior array<double>"
EXAMPLES_SCHEMA = "text string, domain string"


def expected_tokens(rates_df) -> np.ndarray:
    return sum(
        row.rate * row.n_tokens * np.array(row.posterior) for row in rates_df.collect()
    )


def test_classifies_sample_languages_and_meets_target_shares(
    spark, sample_dir, without_python, scalable_plans
):
    plan_df = queries.language_mix(spark, sample_dir)
    docs_df, labels_df = (
        read_table(spark, sample_dir, table) for table in ("documents", "labels")
    )
    unlabelled_df = docs_df.join(labels_df, "doc_id", "left_anti").join(
        plan_df, "doc_id"
    )
    assert (
        np.mean(
            [
                lang == domain
                for lang, domain in collect_sorted_rows(unlabelled_df, "lang", "domain")
            ]
        )
        > 0.97
    )
    plan_pdf = plan_df.toPandas()
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        shares = plan_pdf.n_tokens * plan_pdf[f"p_{language}"] / plan_pdf.n_tokens.sum()
        assert shares @ plan_pdf.rate == pytest.approx(weight, abs=2e-4)
        assert shares @ plan_pdf.copies == pytest.approx(weight, abs=0.04)
    assert ((plan_pdf.copies - plan_pdf.rate).abs() < 1).all()


def test_soft_memberships_meet_targets_with_rates_at_both_bounds(spark):
    rng = np.random.default_rng(1)
    rows = [
        (doc_id, int(rng.integers(1, 200)), rng.dirichlet([0.3] * 3).tolist())
        for doc_id in range(300)
    ]
    rates_df = fit_sampling_rates(
        spark.createDataFrame(rows, MEMBERS_SCHEMA),
        [14, 5, 1],
        total_tokens=20_000,
        max_rate=2.0,
    )
    assert expected_tokens(rates_df) == pytest.approx([14_000, 5_000, 1_000], abs=2.1)
    assert rates_df.selectExpr("min(rate)", "max(rate)").first() == (0.0, 2.0)


def test_infeasible_targets_return_least_squares_mix_and_log_warning(spark, caplog):
    memberships_df = spark.createDataFrame(
        [(0, 100, [0.5, 0.5]), (1, 100, [1.0, 0.0])], MEMBERS_SCHEMA
    )
    with caplog.at_level(logging.WARNING):
        rates_df = fit_sampling_rates(memberships_df, [0, 1], total_tokens=100)
    # With the second rate at 0, the residuals are 50r for the 150-token domain and 50r - 100 for the 50-token domain.
    # The weighted squared error is minimized at r = 1.5.
    assert [
        rate for _, rate in collect_sorted_rows(rates_df, "doc_id", "rate")
    ] == pytest.approx([1.5, 0], abs=1e-3)
    assert "misses its targets" in caplog.text


def test_scarcest_domain_limits_total_without_upsampling(spark):
    memberships_df = spark.createDataFrame(
        [(0, 900, [1.0, 0.0]), (1, 100, [0.0, 1.0])], MEMBERS_SCHEMA
    )
    assert expected_tokens(
        fit_sampling_rates(memberships_df, [1, 1], max_rate=1.0)
    ) == pytest.approx([95, 95])


def test_handles_edge_case_rows(spark, as_on_a_cluster):
    examples_df = spark.createDataFrame(
        [
            ("ja nein", "de"),
            ("yes no", "en"),
            (None, "en"),
            ("oui", None),
            ("sim", "pt"),
        ],
        EXAMPLES_SCHEMA,
    )
    rows = [
        (None, "JA " * 50_000),
        (1, None),
        (2, ""),
        (3, "yes " * 75_000),
        (3, "yes " * 75_000),
        (4, "unknown"),
    ]
    docs_df = corpus.with_colliding_columns(corpus.make_documents_df(spark, rows))
    plan_df = plan_mix(docs_df, examples_df, {"en": 1, "de": 3, "fr": 9})
    assert collect_sorted_rows(plan_df, "doc_id", "n_tokens", "domain") == [
        (None, 50_000, "de"),
        (1, 0, "en"),
        (2, 0, "en"),
        (3, 150_000, "en"),
        (4, 1, "en"),
    ]
    assert expected_tokens(plan_df) == pytest.approx([50_000, 150_000, 0], abs=25)
    resampled_df = resample(docs_df, plan_df)
    copies = dict(collect_sorted_rows(plan_df, "doc_id", "copies"))
    assert Counter(row.doc_id for row in resampled_df.collect()) == Counter(
        doc_id for doc_id, _ in rows for _ in range(copies[doc_id])
    )
    assert resampled_df.columns == docs_df.columns
    corpus.assert_colliding_columns_preserved(resampled_df)


def test_handles_empty_inputs(spark):
    empty_examples_df = spark.createDataFrame([], EXAMPLES_SCHEMA)
    targets = {"en": 1, "de": 1}
    assert (
        plan_mix(
            corpus.make_documents_df(spark, []), empty_examples_df, targets
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        plan_mix(
            corpus.make_documents_df(spark, [(0, "a b c d")]),
            empty_examples_df,
            targets,
        )
    ) == [(0, 4, (0.5, 0.5), 1.0, "en", 1)]
