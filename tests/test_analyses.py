"""Tests for the analytical queries against hand-computed results.

The synthetic companies cover ties, reporting gaps, name changes and half-cent rounding.
"""

from decimal import Decimal as D

import pytest

from quarterbook.plans import (
    identity,
    rankings,
    reports,
    series,
    service,
    states,
    warehouse,
)
from tests.builders import (
    cnpj,
    make_company_rows,
    make_expense_rows,
    with_row_numbers,
    write_table,
)
from tests.compare import assert_same_rows, collect_sorted_rows

A, B, C, E, F, G = map(cnpj, range(1, 7))
COMPANIES = [
    (1, "Alfa", "SP"),
    (2, "Beta", "SP"),
    (3, "alfa", "sp"),
    (4, "Éter", None),
    (5, "Alfa", "RJ"),
    (6, "", "RJ"),
]
# The ten amounts sum to 1,250.05, so their mean (125.005) falls on a half-cent rounding boundary.
EXPENSES = [
    # Renamed company, loaded out of order, with a reporting gap across the year boundary. Growth is 0.005%.
    (1, "Alfa", "3T2025", "200.01"),
    (1, "Zeta", "3T2024", "200.00"),
    # Growth is 0.008%, which ties with company 1 after rounding.
    (2, "Beta", "2T2025", "125.00"),
    (2, "Beta", "3T2025", "125.01"),
    # Growth is -0.005%, and the company stops reporting before the latest quarter.
    (3, "alfa", "3T2024", "200.00"),
    (3, "alfa", "4T2024", "199.99"),
    (4, "Éter", "3T2024", "10.00"),
    (4, "Éter", "1T2025", "50.00"),
    (4, "Éter", "3T2025", "30.00"),
    (5, "Alfa", "3T2025", "110.04"),
]
RISE, FALL = D("0.01"), D("-0.01")
GROWTH = {
    A: (200, D("200.01"), RISE),
    B: (125, D("125.01"), RISE),
    C: (200, D("199.99"), FALL),
    E: (10, 30, 200),
}
EXPECTED = {
    rankings.top_growth: [
        (1, "Éter", E, *GROWTH[E]),
        (2, "Zeta", A, *GROWTH[A]),
        (3, "Beta", B, *GROWTH[B]),
        (4, "alfa", C, *GROWTH[C]),
    ],
    rankings.first_last_values: [
        (A, "Zeta", 2, *GROWTH[A]),
        (B, "Beta", 2, *GROWTH[B]),
        (C, "alfa", 2, *GROWTH[C]),
        (E, "Éter", 3, *GROWTH[E]),
    ],
    rankings.growth_leaders_by_state: [
        ("SP", 1, A, "Zeta", *GROWTH[A]),
        ("SP", 2, B, "Beta", *GROWTH[B]),
        ("sp", 1, C, "alfa", *GROWTH[C]),
    ],
    rankings.full_span_growth: [(1, E, *GROWTH[E]), (2, A, *GROWTH[A])],
    rankings.top_companies: [
        (1, C, "alfa", D("399.99"), "sp"),
        (2, B, "Beta", D("250.01"), "SP"),
        (3, A, "Alfa", D("200.01"), "SP"),
        (4, A, "Zeta", 200, "SP"),
        (5, F, "Alfa", D("110.04"), "RJ"),
    ],
    rankings.rows_above_mean: [
        (1, A, "Alfa", "3T", 2025, D("200.01")),
        (2, A, "Zeta", "3T", 2024, 200),
        (4, B, "Beta", "3T", 2025, D("125.01")),
        (5, C, "alfa", "3T", 2024, 200),
        (6, C, "alfa", "4T", 2024, D("199.99")),
    ],
    rankings.above_average_count: [(1, D("125.01"))],
    rankings.above_average_companies: [(C, "alfa", 2, 2, 1)],
    states.state_distribution: [
        (1, "SP", D("650.02"), D("162.51"), 2, 4),
        (2, "sp", D("399.99"), 200, 1, 2),
        (3, "RJ", D("110.04"), D("110.04"), 1, 1),
    ],
    states.state_share: [
        ("SP", D("650.02"), 2, 52.0),
        ("sp", D("399.99"), 1, 32.0),
        ("RJ", D("110.04"), 1, 8.8),
    ],
    states.state_concentration: [
        ("RJ", 2025, "3T", 1, D("110.04"), F, 1.0, 1.0),
        ("SP", 2024, "3T", 1, 200, A, 1.0, 1.0),
        ("SP", 2025, "2T", 1, 125, B, 1.0, 1.0),
        ("SP", 2025, "3T", 2, D("325.02"), A, 1.0, (200.01**2 + 125.01**2) / 325.02**2),
        ("sp", 2024, "3T", 1, 200, C, 1.0, 1.0),
        ("sp", 2024, "4T", 1, D("199.99"), C, 1.0, 1.0),
    ],
    states.expense_medians: [
        ("N/A", 2024, "3T", 1, 10.0, 10.0, 10.0),
        ("N/A", 2025, "1T", 1, 50.0, 50.0, 50.0),
        ("N/A", 2025, "3T", 1, 30.0, 30.0, 30.0),
        ("RJ", 2025, "3T", 1, 110.04, 110.04, 110.04),
        ("SP", 2024, "3T", 1, 200.0, 200.0, 200.0),
        ("SP", 2025, "2T", 1, 125.0, 125.0, 125.0),
        ("SP", 2025, "3T", 2, 143.76, 162.51, 181.26),
        ("sp", 2024, "3T", 1, 200.0, 200.0, 200.0),
        ("sp", 2024, "4T", 1, 199.99, 199.99, 199.99),
    ],
    series.quarter_over_quarter: [
        (A, 2024, "3T", 200, None, None, 200, 1),
        (A, 2025, "3T", D("200.01"), None, RISE, D("200.01"), 1),
        (B, 2025, "2T", 125, None, None, 125, 1),
        (B, 2025, "3T", D("125.01"), RISE, None, D("250.01"), 2),
        (C, 2024, "3T", 200, None, None, 200, 1),
        (C, 2024, "4T", D("199.99"), FALL, None, D("399.99"), 2),
        (E, 2024, "3T", 10, None, None, 10, 1),
        (E, 2025, "1T", 50, None, None, 60, 2),
        (E, 2025, "3T", 30, None, 200, 80, 2),
        (F, 2025, "3T", D("110.04"), None, None, D("110.04"), 1),
    ],
    series.period_ranks: [
        (1, A, "20253T", "3T2025", 2, 1, 2),
        (2, A, "20243T", "3T2024", 1, 2, 2),
        (3, B, "20252T", "2T2025", 1, 2, 2),
        (4, B, "20253T", "3T2025", 2, 1, 2),
        (5, C, "20243T", "3T2024", 1, 2, 2),
        (6, C, "20244T", "4T2024", 2, 1, 2),
        (7, E, "20243T", "3T2024", 1, 3, 3),
        (8, E, "20251T", "1T2025", 2, 2, 3),
        (9, E, "20253T", "3T2025", 3, 1, 3),
        (10, F, "20253T", "3T2025", 1, 1, 1),
    ],
    series.reporting_gaps: [
        (A, "4T2024", "2T2025", 3, False),
        (C, "1T2025", "3T2025", 3, True),
        (E, "4T2024", "4T2024", 1, False),
        (E, "2T2025", "2T2025", 1, False),
    ],
    series.expense_trends: [(E, 3, 5.0, 0.25, 45.0)],
    series.yearly_quarter_matrix: [
        (A, 2024, None, None, 200, None, 200, 1),
        (A, 2025, None, None, D("200.01"), None, D("200.01"), 1),
        (B, 2025, None, 125, D("125.01"), None, D("250.01"), 2),
        (C, 2024, None, None, 200, D("199.99"), D("399.99"), 2),
        (E, 2024, None, None, 10, None, 10, 1),
        (E, 2025, 50, None, 30, None, 80, 2),
        (F, 2025, None, None, D("110.04"), None, D("110.04"), 1),
    ],
    reports.registry_directory: [
        (G, "", "RJ", 1, 1, 1, 1),
        (A, "Alfa", "SP", 2, 1, 1, 1),
        (F, "Alfa", "RJ", 3, 1, 2, 1),
        (B, "Beta", "SP", 4, 1, 2, 1),
        (C, "alfa", "sp", 5, 1, 1, 1),
        (E, "Éter", None, 6, 1, None, None),
    ],
    warehouse.restatement_diff: [
        (A, 2025, "3T", "restated", D("200.01"), D("200.02"), RISE),
        (B, 2025, "3T", "renamed", D("125.01"), D("125.01"), 0),
        (C, 2025, "3T", "added", None, 7, 7),
        (F, 2025, "3T", "dropped", D("110.04"), None, D("-110.04")),
    ],
    warehouse.registry_diff: [
        (B, "changed", ("modalidade", "uf")),
        (cnpj(7), "added", ()),
        *((tax_id, "absent", ()) for tax_id in (C, E, F, G)),
    ],
    warehouse.quarterly_refresh: [
        ("Alfa", "SP", 1, 1, None, 1, D("200.01"), "updated"),
        ("Zeta", "SP", 200, 200, None, 1, 200, "unchanged"),
        ("Beta", "SP", None, None, None, None, D("250.01"), "removed"),
        ("Beta", "MG", 125, 125, None, 1, None, "inserted"),
        ("BETA", "MG", D("125.01"), D("125.01"), None, 1, None, "inserted"),
        (
            "alfa",
            "sp",
            D("406.99"),
            D("135.66"),
            D("111.43"),
            3,
            D("399.99"),
            "updated",
        ),
        ("Éter", "N/A", 90, 30, 20, 3, 90, "unchanged"),
        ("Alfa", "RJ", D("110.04"), D("110.04"), None, 1, D("110.04"), "unchanged"),
        ("Nova", "N/A", 9, 9, None, 1, None, "inserted"),
    ],
}
STAGED_COMPANIES = [
    (A, "R1", "Alfa", "Cooperativa", "SP"),
    (B, "R2", "Beta", None, "MG"),
    (cnpj(7), None, "Nova", None, None),
]
STAGED_AMOUNTS = [
    (A, "Alfa", "200.015"),
    (A, "Alfa", "1"),
    (B, "BETA", "125.005"),
    (C, "alfa", "7"),
    (E, "Éter", "3e1"),
    (cnpj(7), "Nova", "9"),
]


def write_input_tables(path, companies, expenses) -> str:
    write_table(path, "companies", make_company_rows(*companies))
    write_table(path, "expenses", make_expense_rows(*expenses))
    return str(path)


def quarters(count: int) -> list[str]:
    return [f"{i % 4 + 1}T{2020 + i // 4}" for i in range(count)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("by-hand")
    write_table(path, "staged_companies", with_row_numbers(STAGED_COMPANIES))
    write_table(
        path,
        "staged_expenses",
        with_row_numbers(
            (*company, "3T", "2025", amount) for *company, amount in STAGED_AMOUNTS
        ),
    )
    return write_input_tables(path, COMPANIES, EXPENSES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tables, query):
    assert_same_rows(query(spark, tables), EXPECTED[query])


def test_analysis_script_report_returns_query_results_as_strings(spark, tables):
    assert collect_sorted_rows(
        service.analysis_script_report(spark, tables), "result_no", "row_no", "fields"
    ) == [
        (1, 1, ("companies", "6")),
        (1, 2, ("expenses", "10")),
        (1, 3, ("aggregates", "6")),
        (2, 1, ("Éter", E, "10.00", "30.00", "200.00")),
        (2, 2, ("Zeta", A, "200.00", "200.01", "0.01")),
        (2, 3, ("Beta", B, "125.00", "125.01", "0.01")),
        (2, 4, ("alfa", C, "200.00", "199.99", "-0.01")),
        (3, 1, ("SP", "650.02", "162.51", "2", "4")),
        (3, 2, ("sp", "399.99", "200.00", "1", "2")),
        (3, 3, ("RJ", "110.04", "110.04", "1", "1")),
        (4, 1, ("1", "125.01")),
    ]


def test_rollup_subtotals_count_distinct_companies_across_years(spark, tables):
    assert collect_sorted_rows(
        states.expense_rollup(spark, tables)
        .filter("uf IS NULL OR uf = 'SP'")
        .drop("modalidade")
    ) == [
        (0, None, None, D("1250.05"), D("125.01"), 5, 10),
        (1, "SP", None, D("650.02"), D("162.51"), 2, 4),
        (2, "SP", None, D("650.02"), D("162.51"), 2, 4),
        (3, "SP", 2024, 200, 200, 1, 1),
        (3, "SP", 2025, D("450.02"), D("150.01"), 2, 3),
    ]


def test_canonical_name_uses_load_order_not_quarter_order(spark, tables):
    assert collect_sorted_rows(
        identity.canonical_names(spark, tables).filter("renamed")
    ) == [(2, A, "Alfa", "Zeta", True)]


def test_ties_are_broken_by_key_and_labels_round_half_up(spark, tmp_path):
    name = "Ç" * 31
    amounts = ["3405000000", "1005000", "1005000", "1000", "999.99", "999.99"]
    companies = [
        (company_id, name, uf)
        for company_id, uf in enumerate([None, "SP", "RJ", "MG", "ba", "BA"], 1)
    ] + [(7, "", None)]
    data_dir = write_input_tables(
        tmp_path,
        companies,
        [
            (company_id, name[company_id - 1 :], "1T2025", amount)
            for company_id, amount in enumerate(amounts, 1)
        ],
    )
    assert collect_sorted_rows(
        reports.leaderboard_report(spark, data_dir).drop(
            "total_despesas", "chart_label"
        )
    ) == [
        (1, A, name[:30] + "...", "-", "R$ 3.41 bi"),
        (2, B, name[:30], "SP", "R$ 1.01 mi"),
        (3, C, name[:29], "RJ", "R$ 1.01 mi"),
        (4, E, name[:28], "MG", "R$ 1.00 mil"),
        (5, F, name[:27], "ba", "R$ 999.99"),
    ]
    assert_same_rows(
        states.top_states_series(spark, data_dir).drop("total_despesas"),
        [
            (1, "RJ", 0.001005),
            (2, "SP", 0.001005),
            (3, "MG", 1e-6),
            (4, "BA", 9.9999e-7),
            (5, "ba", 9.9999e-7),
        ],
    )
    report_cards = collect_sorted_rows(reports.company_report_cards(spark, data_dir))
    assert report_cards[0] == (
        A,
        "00.000.001/0001-36",
        name,
        "R1",
        "Cooperativa",
        "-",
        3405000000,
        1,
        "R$ 3.405.000.000,00",
    )
    assert report_cards[-1][2:] == (
        "Operadora",
        "R7",
        "Cooperativa",
        "-",
        0,
        0,
        "R$ 0,00",
    )


def test_outlier_requires_eleven_quarters_and_oldest_quarter_starts_second_page(
    spark, tmp_path
):
    # A single spike among n otherwise equal amounts has a z-score of (n - 1) / sqrt(n): 2.85 for n=10, 3.02 for n=11.
    expenses_with_spikes = [
        (company_id, "X", period, "5000" if period == "1T2020" else "100")
        for company_id, n_quarters in ((1, 10), (2, 11))
        for period in quarters(n_quarters)
    ]
    data_dir = write_input_tables(tmp_path, COMPANIES, expenses_with_spikes)
    assert_same_rows(
        series.unusual_expenses(spark, data_dir), [(B, 2020, "1T", 5000, 10 / 11**0.5)]
    )
    assert collect_sorted_rows(reports.history_page_subtotals(spark, data_dir)) == [
        (A, 1, 10, 5900, "R$ 5.900,00"),
        (B, 1, 10, 1000, "R$ 1.000,00"),
        (B, 2, 1, 5000, "R$ 5.000,00"),
    ]
