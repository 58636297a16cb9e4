"""Secret scans. Every key, token and password here is made up for the tests."""

import hashlib
import math
import random
import re
import string

import pytest

from quarterbook.llm import queries
from quarterbook.llm.secret_scan import (
    ALPHABET,
    build_training_samples,
    detect_secrets,
    train_markov_models,
)
from quarterbook.llm.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm import corpus

SAMPLES_SCHEMA = "token string, is_random boolean"
PLAIN_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
WORDS = """
    account address buffer cache client column config connection context count create default delete element error
    event factory filter format handler header index input item length list manager message method module number
    object option output parser query reader record request response result server service session source state
    stream string table thread update user value
""".split()


def by_rules(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PLAIN_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_identifier(rng: random.Random, words: list[str]) -> str:
    parts = rng.sample(words, 4)
    return rng.choice(
        [
            "_".join(parts),
            "-".join(parts),
            "_".join(parts).upper(),
            parts[0] + "".join(map(str.title, parts[1:])),
        ]
    )


def make_random_key(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            rng.choice([ALPHABET[:62], ALPHABET[:64], string.hexdigits[:16]]),
            k=rng.randint(24, 48),
        )
    )


def compute_flagged_rate(spark, models, tokens: list[str]) -> float:
    scanned_df = detect_secrets(
        corpus.make_documents_df(spark, enumerate(f"é {token}." for token in tokens)),
        models,
    )
    return sum(
        ("random", 2, len(text) - 1) in spans
        for text, spans in collect_sorted_rows(scanned_df, "text", "secrets")
    ) / len(tokens)


@pytest.fixture(scope="module")
def untrained(spark):
    return train_markov_models(
        spark.createDataFrame(
            [("only_one_class", False), (None, True), ("no_label", None)],
            SAMPLES_SCHEMA,
        )
    )


def test_scan_secrets_matches_reference_regexes(spark, corpus_dir, without_python):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    rows = queries.scan_secrets(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        expected = [":".join(map(str, span)) for span in by_rules(texts[row.doc_id])]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PLAIN_RULES] == [
            sum(kind in span for span in expected) for kind in PLAIN_RULES
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected
        assert expected or not row.spans


def test_rules_handle_overlapping_and_partial_matches(spark, untrained):
    rng = random.Random(1)
    keywords = [
        "Token",
        "API_KEY",
        "pa\N{LATIN SMALL LETTER LONG S}swd",
        "to\N{KELVIN SIGN}en",
    ]
    fragments = [*keywords, *'==" 😀\n', ": ", "AKIA", "0123456789", "abcdef", "ZZZZ"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    assert {span[0] for text in texts for span in by_rules(text)} == set(PLAIN_RULES)
    results = collect_sorted_rows(
        detect_secrets(corpus.make_documents_df(spark, enumerate(texts)), untrained),
        "doc_id",
        "secrets",
    )
    assert [list(spans) for _, spans in results] == list(map(by_rules, texts))


def test_log_likelihood_ratio_matches_transition_counts(spark):
    models = train_markov_models(
        spark.createDataFrame([("abab", False), ("aa?b", True)], SAMPLES_SCHEMA),
        smoothing=0,
    )
    token_df = spark.createDataFrame([("aab",)], "token string")
    expected = math.log((1.5 / 34) / (0.5 / 35)) + math.log((0.5 / 34) / (2.5 / 35))
    assert token_df.select(models.log_likelihood_ratio(token_df.token)).first()[
        0
    ] == pytest.approx(expected, abs=0.002)


def test_held_out_accuracy_when_trained_on_labelled_samples(spark):
    rng = random.Random(2)
    samples = [
        sample
        for _ in range(3000)
        for sample in (
            (make_identifier(rng, WORDS), False),
            (make_random_key(rng), True),
        )
    ]
    models = train_markov_models(spark.createDataFrame(samples, SAMPLES_SCHEMA))
    assert (
        compute_flagged_rate(spark, models, [make_random_key(rng) for _ in range(300)])
        >= 0.98
    )
    assert (
        compute_flagged_rate(
            spark, models, [make_identifier(rng, WORDS) for _ in range(300)]
        )
        == 0
    )


def test_held_out_accuracy_when_trained_on_corpus(spark):
    rng = random.Random(3)
    training_text = " ".join(
        first + second for first in WORDS for second in ["", *WORDS]
    )
    models = train_markov_models(
        build_training_samples(corpus.make_documents_df(spark, [(0, training_text)]))
    )
    assert (
        compute_flagged_rate(spark, models, [make_random_key(rng) for _ in range(300)])
        >= 0.97
    )
    assert (
        compute_flagged_rate(
            spark, models, [make_identifier(rng, WORDS) for _ in range(300)]
        )
        <= 0.01
    )


def test_handles_edge_case_rows(spark, untrained):
    hex_key = "0123456789abcdef"
    long_text = "😀 0123456789abcdef " * 30_000
    rows = [
        (None, hex_key),
        (1, None),
        (2, ""),
        (3, hex_key),
        (3, hex_key),
        (4, long_text),
        (5, "f" * 300_000),
    ]
    scanned_df = detect_secrets(
        corpus.with_colliding_columns(corpus.make_documents_df(spark, rows)).selectExpr(
            "*", "1 AS secrets"
        ),
        untrained,
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "secrets") == [
        (doc_id, tuple(by_rules(text))) for doc_id, text in rows
    ]
    corpus.assert_colliding_columns_preserved(scanned_df.drop("secrets"))
