"""Tests for the consolidated expense audits, using synthetic ledger lines with totals that are easy to verify."""

import random
from decimal import Decimal

import pytest

from quarterbook.operators import accounts, consolidation, ledger
from quarterbook.plans import audit
from quarterbook.plans.ledger import cleaning_funnel
from tests.builders import cnpj, make_df, instant, with_row_numbers, write_table
from tests.compare import assert_matches_sql, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("scalable_plans")


def make_claims_df(spark, *lines):
    """Build a DataFrame of 2025 claim lines from ``(reg_ans, quarter, account, opening, closing)`` tuples."""
    rows = [
        (
            2025,
            quarter,
            None,
            reg_ans,
            account,
            "Eventos",
            opening,
            closing,
            instant("2025-12-01"),
        )
        for reg_ans, quarter, account, opening, closing in lines
    ]
    return make_df(spark, "ledger_lines", with_row_numbers(rows))


def test_account_is_parent_only_with_children_in_same_filing(spark):
    balance_by_account = {
        "4": "100",
        "41": "70",
        " 4111": "30",
        "4112": "40",
        "42": "30",
        "5": "1",
        None: "2",
    }
    claims_df = make_claims_df(
        spark,
        *(
            ("001", "1T", account, "0", amount)
            for account, amount in balance_by_account.items()
        ),
        ("001", "2T", "41", "0", "9"),
        ("002", "1T", "4", "0", "8"),
        ("002", "1T", "41", "0", "-8"),
    )
    assert collect_sorted_rows(accounts.compute_leaf_totals(claims_df).drop("ano")) == [
        ("001", "1T", 273, 170, 103),
        ("001", "2T", 9, 0, 9),
        ("002", "1T", 8, 0, 8),
    ]


def test_quarter_movements_sum_to_last_closing_balance(spark):
    balances = [("1T", "0", "10"), ("2T", "10", "25,50"), ("3T", "25,50", "20")]
    claims_df = make_claims_df(
        spark,
        *(
            ("001", quarter, "41", opening, closing)
            for quarter, opening, closing in balances
        ),
    )
    movements_df = accounts.compute_quarter_movements(
        claims_df, ledger.LineRules(decimal_comma=True)
    )
    assert collect_sorted_rows(
        movements_df, "trimestre", "n_without_opening", "quarter_amount"
    ) == [
        ("1T", 0, 10),
        ("2T", 0, Decimal("15.50")),
        ("3T", 0, Decimal("-5.50")),
    ]


def test_quarter_amount_excludes_lines_with_unparseable_opening_balance(spark):
    claims_df = make_claims_df(
        spark, ("001", "2T", "41", "1.000,50", "1200"), ("001", "2T", "42", "n/d", "70")
    )
    assert collect_sorted_rows(accounts.compute_quarter_movements(claims_df)) == [
        ("001", 2025, "2T", 2, 1, 1270, Decimal("1000.50"), Decimal("199.50"), 70)
    ]


def test_reconciles_balances_against_direct_children_and_previous_quarter(spark):
    q1_balances = {
        "4": "100",
        "41": "70",
        "41111": "30",
        "41112": "39,99",
        "42": "30",
        "5": "1",
        "51": "n/d",
    }
    claims_df = make_claims_df(
        spark,
        *(
            ("001", "1T", account, "0", closing)
            for account, closing in q1_balances.items()
        ),
        *[(" 001", "2T", "42", "15", "-5")] * 2,
        ("001", "2T", "41", "71", "80"),
        ("001", "4T", "41", "1", "2"),
        ("nan", "2T", "41", "1", "2"),
        ("002", "2T", "41", "1", "2"),
    )
    assert collect_sorted_rows(
        accounts.find_balance_discrepancies(claims_df).drop("reg_ans", "ano")
    ) == [
        ("1T", "41", "parts", 70, Decimal("69.99"), Decimal("0.01")),
        ("1T", "5", "parts", 1, None, None),
        ("2T", "41", "carry", 71, 70, 1),
    ]


def test_reconciliation_sums_duplicate_lines_and_ignores_incomplete_keys(spark):
    rows = [
        (1, 2025, "1T", "001", "4", None, "0", "10"),
        *[(2, 2025, "1T", "001", "41", None, "0", "10")] * 2,
        *((3, 2025, "1T", "001", code, None, "0", "7") for code in (None, "", " ")),
        *(
            (4, *filing_key, code, None, "0", code)
            for filing_key in [
                (None, "1T", "001"),
                (2025, None, "001"),
                (2025, "9T", "001"),
                (2025, "1T", None),
            ]
            for code in ("4", "42")
        ),
    ]
    assert collect_sorted_rows(
        accounts.find_balance_discrepancies(make_df(spark, "balance_lines", rows))
    ) == [("001", 2025, "1T", "4", "parts", 10, 20, -10)]


def test_unparseable_balance_is_reported_once_per_check(spark):
    claims_df = make_claims_df(
        spark,
        ("001", "1T", "4", "0", None),
        ("001", "2T", "4", None, None),
        ("001", "2T", "41", "0", "1"),
        ("001", "2T", "42", "0", "1"),
    )
    assert collect_sorted_rows(
        accounts.find_balance_discrepancies(claims_df).drop("reg_ans", "ano")
    ) == [
        ("2T", "4", "carry", None, None, None),
        ("2T", "4", "parts", None, 2, None),
    ]


def test_carry_forward_check_runs_without_child_accounts(spark):
    claims_df = make_claims_df(
        spark, ("001", "1T", "41", "0", "5"), ("001", "2T", "41", "6", "7")
    )
    assert collect_sorted_rows(accounts.find_balance_discrepancies(claims_df)) == [
        ("001", 2025, "2T", "41", "carry", 6, 5, 1)
    ]
    assert (
        collect_sorted_rows(accounts.find_balance_discrepancies(make_claims_df(spark)))
        == []
    )


def test_reconciliation_matches_sql_on_ragged_account_hierarchies(
    spark, as_on_a_cluster, tmp_path
):
    rng = random.Random(0)

    def make_random_line():
        filing_key = (
            rng.choice([2024, 2025]),
            f"{rng.randint(1, 4)}T",
            f"{rng.randrange(6):03d}",
        )
        code = "".join(rng.choices("12.é😀", k=rng.randint(1, 5)))
        return (
            *filing_key,
            code,
            None,
            *rng.choices(["0", "1", "-1", "2,00", None], [8, 4, 4, 2, 1], k=2),
        )

    write_table(
        tmp_path,
        "balance_lines",
        with_row_numbers(make_random_line() for _ in range(3000)),
    )
    assert_matches_sql(
        audit.reconcile_balances(spark, str(tmp_path)),
        audit.RECONCILE_BALANCES_SQL,
        str(tmp_path),
    )


def test_malformed_account_codes_do_not_add_hierarchy_levels(spark, events):
    codes = [
        "4",
        "41",
        "411",
        *(f"x{length}".ljust(length, "-") for length in range(5, 40)),
    ]
    assert (
        collect_sorted_rows(
            accounts.find_balance_discrepancies(
                make_claims_df(
                    spark, *(("001", "1T", code, "0", "1") for code in codes)
                )
            )
        )
        == []
    )
    assert (
        max(step.count("last(") for step in events.steps() if step.startswith("Window"))
        == 2
    )


def test_suggests_registration_only_for_unambiguous_numeric_match(spark):
    ledger_keys = ["010", "10", "010.0", "1", "10.5", "2", "0.0", "x", "3"]
    totals_df = ledger.compute_quarterly_totals(
        ledger.filter_claim_lines(
            make_claims_df(spark, *((key, "1T", "41", "0", "5") for key in ledger_keys))
        )
    )
    registry_keys = ["010", " 010", "02", "002", "000", "0x", "", None]
    registry_df = make_df(
        spark,
        "registry_raw",
        with_row_numbers((key, cnpj(1), "A", None, None) for key in registry_keys),
    )
    assert collect_sorted_rows(
        consolidation.find_recoverable_sums(totals_df, registry_df),
        "reg_ans",
        "registro_ans",
    ) == [
        ("0.0", "000"),
        ("010.0", "010"),
        ("10", "010"),
    ]


def test_invalid_tax_id_totals_match_funnel_counts(spark, odd_dir):
    funnel = cleaning_funnel(spark, odd_dir).first()
    assert (
        audit.invalid_tax_id_totals(spark, odd_dir).count()
        == funnel.sums_empty_cnpj + funnel.sums_invalid_cnpj
        > 0
    )
