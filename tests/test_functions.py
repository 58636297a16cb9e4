"""Tests for column expressions, using explicit cases and random text checked against Python references."""

import fnmatch
import re
import sys
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, regexp_like

from quarterbook.functions import display, links, money, periods, tax_id, text
from tests import brute_force
from tests.builders import make_df, with_check_digits

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_batch_strategy(*fragments: str):
    """Return a strategy for batches of short strings built from the fragments, so one Spark job tests many cases."""
    return st.randoms(use_true_random=True).map(
        lambda rng: [
            "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(1500)
        ]
    )


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = make_df(spark, f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn("value")).collect()]

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_cases(column_fn, cases: dict, data_type="string"):
        assert (
            dict(zip(cases, apply(column_fn, cases, data_type), strict=True)) == cases
        )

    return assert_cases


def test_whitespace_chars_match_unicode_definition():
    python_only_separators = set("\x1c\x1d\x1e\x1f")
    unicode_whitespace = (
        set(filter(str.isspace, map(chr, range(sys.maxunicode))))
        - python_only_separators
    )
    assert set(text.WHITESPACE_CHARS) == unicode_whitespace


@pytest.mark.parametrize("trim", [text.trimmed, text.trimmed_key])
@batch_settings
@given(
    values=text_batch_strategy(
        *text.WHITESPACE_CHARS[::3], "a", "é", "~", "!", "\x00", "\N{ZERO WIDTH SPACE}"
    )
)
def test_trim_matches_python_strip(check, trim, values):
    check(trim, {value: value.strip() for value in values} | {None: None})


@batch_settings
@given(
    text_batch_strategy(
        "eve",
        "EvE",
        "nto",
        "NTO",
        "nẗo",
        "sini",
        "ßini",
        "SİNİ",
        "ſını",
        "stro",
        "ﬆro",
        "ã",
        " ",
    )
)
def test_contains_keyword_matches_uppercased_text(check, values):
    cases = {
        value: "EVENTO" in value.upper() or "SINISTRO" in value.upper()
        for value in values
    }
    check(
        lambda col: text.contains_keyword(col, ["evento", "SINISTRO"]),
        cases | {None: False},
    )


def test_contains_keyword_treats_keywords_as_literals(check):
    cases = {
        "a PROVISÃO (x)": True,
        "pRoviSão (X)": True,
        "provisao (x)": False,
        "provisão x": False,
    }
    check(lambda col: text.contains_keyword(col, ["provisão (x)"]), cases)


@batch_settings
@given(text_batch_strategy(*"ab%%__\\.(\n", "\N{HOSPITAL}"))
def test_wildcard_to_regex_matches_fnmatch(check, terms):
    name = "ab\\.(\n\N{HOSPITAL}ba"
    cases = {
        term: fnmatch.fnmatchcase(name, f"%{term}%".replace("%", "*").replace("_", "?"))
        for term in terms
    }
    check(lambda term: regexp_like(lit(name), text.wildcard_to_regex(term)), cases)


def test_wildcard_to_regex_avoids_catastrophic_backtracking(check):
    check(
        lambda term: regexp_like(lit("a" * 255), text.wildcard_to_regex(term)),
        {"a%" * 60 + "b": False},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_integers(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    check(
        text.whole_number,
        {
            " +2025\t": 2025,
            "-0007": -7,
            "2025.0": None,
            "2147483648": None,
            "": None,
            "1e3": None,
        },
    )


@batch_settings
@given(text_batch_strategy(*"0159..eE+- ,", "005", "9999999"))
def test_parses_decimal_point_amounts(check, values):
    bounded_exponent_values = (
        value for value in values if not re.search(r"[eE][+-]?\d{16}", value)
    )
    check(
        money.dot_amount,
        {value: brute_force.parse_amount(value) for value in bounded_exponent_values},
    )


def test_parses_extreme_exponents_without_expanding_them(check):
    tiny_mantissa = "0." + "0" * 60 + "1e62"
    huge_mantissa = "1" + "0" * 60 + "e-59"
    check(
        money.dot_amount,
        {
            "1e-999999999": 0,
            "1e2147483647": None,
            "0e" + "9" * 400: 0,
            tiny_mantissa: 10,
            huge_mantissa: 10,
        },
    )


def test_parses_decimal_comma_amounts(check):
    cases = {
        "1.234,565": Decimal("1234.57"),
        "-12,5": Decimal("-12.50"),
        "1.23,4": None,
        "1,": None,
        "1.234": None,
    }
    check(money.comma_amount, cases)


def test_percent_change_rounds_half_away_from_zero(check):
    cases = {Decimal("200.01"): Decimal("0.01"), Decimal("199.99"): Decimal("-0.01")}
    check(
        lambda after: money.percent_change(lit(Decimal("200.00")), after),
        cases,
        money.AMOUNT_TYPE,
    )
    check(
        lambda before: money.percent_change(before, lit(1)),
        {Decimal(0): None},
        money.AMOUNT_TYPE,
    )


def test_mean_amount_avoids_double_rounding(check):
    total_with_mean_below_half_cent = Decimal("49999.99")
    check(
        lambda total: money.mean_amount(total, lit(10**7)),
        {total_with_mean_below_half_cent: 0},
        money.TOTAL_TYPE,
    )


def test_tax_id_validation_status(check):
    cases = {
        "00000000000191": "valid",
        "00000000000181": "first_digit",
        "00000000000192": "second_digit",
    }
    check(
        tax_id.verdict,
        cases | {"0" * 14: "repeated", "191": "length", "": "length", None: None},
    )


@batch_settings
@given(st.lists(st.integers(1, 10**12 - 1), min_size=20, max_size=20))
def test_exactly_one_pair_of_check_digits_is_valid(check, numbers):
    candidates = (
        f"{number:012d}{check_digits:02d}"
        for number in numbers
        for check_digits in range(100)
    )
    check(
        tax_id.is_valid,
        {
            candidate: candidate == with_check_digits(candidate[:12])
            for candidate in candidates
        },
    )


def test_tax_id_normalization_and_formatting(check):
    check(
        tax_id.digits_only,
        {" CNPJ 01.2/3-4": "01234", "\N{ARABIC-INDIC DIGIT ONE}": "", None: ""},
    )
    check(tax_id.without_punctuation, {" 01.2/3-4x": " 01234x", None: None})
    check(
        tax_id.punctuated,
        {
            "00000000000191": "00.000.000/0001-91",
            "00000000000191\n": "00000000000191\n",
        },
    )


def test_parses_period_from_file_name(check):
    cases = {
        "3T2025.csv": "20253T",
        "9T00019": "19T",
        "3t2025.csv": None,
        "x_3T2025": None,
        "3T202": None,
    }
    check(lambda name: concat(*periods.parse_period_from_name(name).values()), cases)


def test_formats_amounts_for_display(check):
    full_cases = {
        Decimal("1234567.8"): "R$ 1.234.567,80",
        Decimal("-0.5"): "-R$ 0,50",
        None: "R$ 0,00",
    }
    check(display.full_amount, full_cases, money.TOTAL_TYPE)
    short_cases = {
        Decimal(24_205_000_000): "R$ 24.21 bi",
        Decimal("999999.99"): "R$ 1000.00 mil",
        Decimal(7): "R$ 7.00",
    }
    check(
        display.short_amount,
        short_cases | {Decimal(10**6): "R$ 1.00 mi", None: "R$ 0"},
        money.TOTAL_TYPE,
    )


def test_formats_labels_for_display(check):
    check(
        lambda col: display.truncate_text(col, 3),
        {"saúde": "saú...", "saú": "saú", None: ""},
    )
    check(display.or_placeholder, {"": "-", None: "-", " ": " "})


def test_extracts_links_from_irregular_html(check):
    cases = {
        "<A\nHREF = 'a b'><a href=c/><a href><a name=x><abbr href=no>": [
            "a b",
            "c/",
            "",
        ],
        '<a title="> href=no" data-href="no" href="1" href="2">': ["1"],
        '<img alt="<a href=no>"><style><a href=no></style><a href="it\'s">': ["it's"],
        '<script>"<!--"</SCRIPT ><a href=1><!-- <script> --><a href=2><!-- <a href=no>': [
            "1",
            "2",
        ],
        '<a href="?a=1&amp;amp;b&copy=2&ccedil;&#47;&#x1F3E5;&#0;&#99999999999;&nope;&lt &">': [
            "?a=1&amp;b&copy=2ç/\N{HOSPITAL}"
            + "\N{REPLACEMENT CHARACTER}" * 2
            + "&nope;< &"
        ],
        '<a href="&#150;&#x80;&#129;">': ["\N{EN DASH}\N{EURO SIGN}\x81"],
        None: None,
    }
    check(links.anchor_links, cases)


def test_link_extraction_does_not_overflow_stack_on_long_page(apply):
    page = (
        f"<!--{'-x' * 200_000}--><a {'x=1 ' * 50_000} href=last>"
        + "<a href=more>" * 20_000
    )
    assert apply(links.anchor_links, [page]) == [["last"] + ["more"] * 20_000]
