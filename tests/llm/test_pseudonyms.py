"""Pseudonyms. Every number, address and date here is made up for the tests."""

import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, size

from quarterbook.llm import queries
from quarterbook.llm.pseudonyms import feistel_permute, pseudonymize
from quarterbook.llm.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm import corpus

KEY = "a key for the tests"
VALID_IDENTIFIERS = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["001-01-0001", "899-99-9999", "667-12-3456"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "ip": ["192.0.2.17", "255.100.99.0"],
    "email": ["ana.lima7@mail.example.com", "b_c+d@example.org"],
    "date": [
        "2020-02-29",
        "2020/02/29",
        "29.02.2020",
        "02/29/2020",
        "February 29, 2020",
        "29 February 2020",
    ],
}
INVALID_IDENTIFIERS = """
    4111111111111112 DE88370400440532013000 000-12-3456 666-12-3456 900-12-3456 123-00-4567 123-45-0000 256.1.1.1
    1.2.3.04 1.2.3.4.5 2021-02-29 1899-12-31 2100-01-01 13/13/2020 x4111111111111111 0.4111111111111111 2025550143
    a@b 3.14
"""


def pseudonymize_texts(
    spark, texts: list[str], key: str = KEY, inverse: bool = False
) -> list[str]:
    result_df = pseudonymize(
        corpus.make_documents_df(spark, enumerate(texts)), key, inverse=inverse
    )
    return [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(card: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(card)[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, list[str]]:
    docs_df = corpus.make_documents_df(
        spark,
        enumerate(
            f"see ({'; '.join(values)})." for values in VALID_IDENTIFIERS.values()
        ),
    )
    rows_by_kind = dict(
        zip(
            VALID_IDENTIFIERS,
            pseudonymize(docs_df, KEY).orderBy("doc_id").collect(),
            strict=True,
        )
    )
    for kind, row in rows_by_kind.items():
        assert [pseudonym.kind for pseudonym in row.pseudonyms] == [kind] * len(
            VALID_IDENTIFIERS[kind]
        )
        assert (
            row.text
            == f"see ({'; '.join(pseudonym.value for pseudonym in row.pseudonyms)})."
        )
    return {
        kind: [pseudonym.value for pseudonym in row.pseudonyms]
        for kind, row in rows_by_kind.items()
    }


def test_pseudonyms_differ_from_input_and_preserve_format_and_validity(pseudonyms):
    for kind, values in VALID_IDENTIFIERS.items():
        for value, pseudonym in zip(values[:4], pseudonyms[kind], strict=False):
            assert pseudonym != value and shape(pseudonym) == shape(value)
    assert all(map(passes_luhn, pseudonyms["card"]))
    for iban in (value.replace(" ", "") for value in pseudonyms["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        int(octet) <= 255
        for address in pseudonyms["ip"]
        for octet in address.split(".")
    )


def test_equal_values_get_consistent_pseudonyms_across_formats(pseudonyms):
    assert extract_digits(pseudonyms["card"][0]) == extract_digits(
        pseudonyms["card"][1]
    )
    assert len({extract_digits(phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def test_inverse_restores_values_only_with_correct_key(spark, pseudonyms):
    originals, pseudonymized = (
        [value for values in values_by_kind.values() for value in values]
        for values_by_kind in (VALID_IDENTIFIERS, pseudonyms)
    )
    assert pseudonymize_texts(spark, pseudonymized, inverse=True) == originals
    assert not set(
        pseudonymize_texts(spark, pseudonymized, "another key", inverse=True)
    ) & set(originals)


def test_invalid_identifiers_are_left_unchanged(spark):
    assert (
        pseudonymize_texts(spark, INVALID_IDENTIFIERS.split())
        == INVALID_IDENTIFIERS.split()
    )


def test_feistel_network_permutes_entire_domain(spark):
    radices = (5, 13, 2, 7)
    domain = list(product(*map(range, radices)))
    rows = [(list(zip(digits, radices, strict=True)),) for digits in domain]
    df = spark.createDataFrame(rows, "places array<struct<digit:int,radix:int>>")
    outputs = [
        tuple(output)
        for (output,) in df.select(
            feistel_permute(col("places"), KEY, lit("kind"))
        ).collect()
    ]
    assert sorted(outputs) == domain
    assert (
        sum(output == digits for output, digits in zip(outputs, domain, strict=True))
        < 10
    )


def test_distinct_dates_map_to_distinct_valid_dates(spark):
    input_dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in (*range(0, 73_049, 50), 73_048)
    ]
    output_dates = {
        date.fromisoformat(day) for day in pseudonymize_texts(spark, input_dates)
    }
    assert len(output_dates) == len(input_dates) and all(
        1900 <= day.year <= 2099 for day in output_dates
    )


def test_replaces_pii_and_preserves_other_text_in_sample_documents(
    spark, sample_dir, without_python
):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\b\d{16}\b"
    )
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    n_replaced = 0
    for row in queries.pseudonymize_documents(spark, sample_dir).collect():
        assert pii_pattern.split(row.text) == pii_pattern.split(texts[row.doc_id])
        pii_values = [
            value
            for value in pii_pattern.findall(texts[row.doc_id])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        n_replaced += row.n_replaced
    assert n_replaced > 20


def test_handles_edge_case_rows(spark, pseudonyms):
    address = VALID_IDENTIFIERS["ip"][0]
    pseudonym = pseudonyms["ip"][0]
    padding = "😀" + "x" * 500_000 + " 1" * 100_000 + " and "
    rows = [
        (1, None),
        (2, ""),
        (None, address),
        (3, address),
        (3, address),
        (4, padding + address),
    ]
    result_df = pseudonymize(
        corpus.with_colliding_columns(corpus.make_documents_df(spark, rows)).withColumn(
            "pseudonyms", lit(1)
        ),
        KEY,
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", size("pseudonyms"))
    ) == [
        (None, pseudonym, 1),
        (1, None, 0),
        (2, "", 0),
        *[(3, pseudonym, 1)] * 2,
        (4, padding + pseudonym, 1),
    ]
    corpus.assert_colliding_columns_preserved(result_df)
    assert pseudonymize_texts(spark, []) == []
