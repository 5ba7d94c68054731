"""Tests for reports on a small dataset with hand-calculated expected values."""

from __future__ import annotations

from datetime import date

import pytest

from loanstrata.audits.reconciliation import (
    payout_reconciliation,
    schedule_reconciliation,
)
from loanstrata.audits.repairs import label_variants, orphan_repairs
from loanstrata.origination.applicants import (
    arrears_at_application,
    repeat_applications,
)
from loanstrata.plans.agency_files import resent_agency_files
from loanstrata.portfolio.behaviour import cure_curve, late_payment_streaks
from loanstrata.portfolio.cash import effective_annual_rate, payment_shortfalls
from loanstrata.portfolio.history import daily_overdue_balance, vintage_curves
from loanstrata.portfolio.migration import roll_rates
from loanstrata.portfolio.positions import loan_snapshot
from tests.support.compare import assert_rows_equal
from tests.support.folders import create_data_folder


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    """Create a loan book for one customer with a repaid loan, a delinquent loan and two later applications."""
    return create_data_folder(
        tmp_path_factory.mktemp("book"),
        customers=[("c", "2020-01-01", "1990-01-01", "North", "BASIC")],
        loan_applications=[
            ("a1", "c", "2023-01-01", "CASH", "MOBILE", "1000", "1", "700", "APPROVED"),
            ("a2", "c", "2025-08-20", "CASH", "MOBILE", "350", "5", "650", "APPROVED"),
            ("a3", "c", "2025-11-18", "CASH", "MOBILE", "200", "3", "600", "REJECTED"),
            ("a4", "c", "2025-11-19", "cash ", "MOBILE", "200", "3", "600", "APPROVED"),
        ],
        disbursements=[
            ("repaid", "a1", "2023-01-02", "1000", "0.25", "1"),
            ("slipping", "a2", "2025-09-01", "400", "0.5", "5"),
        ],
        installments=[
            ("i0", "repaid", "1", "2024-01-02", "1250", "2024-01-02", "1260"),
            ("i1", "slipping", "1", "2025-10-01", "100", "2025-10-01", "100"),
            ("i2", "slipping", "2", "2025-10-31", "100", "2025-11-19", "70"),
            ("i3", "slipping", "2", "2025-11-30", "100", None, None),
            ("i4", "slipping", "4", "2026-01-10", "100", "2026-01-20", "100"),
            ("i5", "slipping", "9", "2026-02-09", "100", None, None),
            ("i6", "Slipping ", "5", "2026-03-11", "100", None, None),
        ],
    )


def test_days_past_due_uses_oldest_unpaid_installment(spark, book):
    assert_rows_equal(
        loan_snapshot(spark, book).drop("application_id", "customer_id", "product"),
        [
            ("repaid", 1, 0, 0.0, 0.0, 0, "closed"),
            ("slipping", 4, 2, 300.0, 200.0, 46, "31-60"),
        ],
    )


def test_loan_is_current_on_installment_due_date(spark, book):
    assert_rows_equal(
        roll_rates(spark, book).select("month_end", "from_state", "to_state"),
        [
            (date(2025, 10, 31), "current", "current"),
            (date(2025, 11, 30), "current", "current"),
            (date(2025, 12, 31), "current", "31-60"),
        ],
    )


def test_installment_is_overdue_from_due_date_until_day_before_payment(spark, book):
    expected = {
        date(2025, 10, 30): 0,
        date(2025, 10, 31): 1,
        date(2025, 11, 18): 1,
        date(2025, 11, 19): 0,
    }
    balances_df = daily_overdue_balance(spark, book)
    assert_rows_equal(
        balances_df.filter(balances_df.balance_date.isin(*expected)),
        [("CASH", day, count, 100.0 * count) for day, count in expected.items()],
    )


def test_vintage_counts_loan_as_bad_in_month_it_reaches_31_days_past_due(spark, book):
    cohort_df = vintage_curves(spark, book).filter("applied_month = '2025-08-01'")
    assert_rows_equal(
        cohort_df.select("age_months", "bad_count"),
        [(0, 0), (1, 0), (2, 0), (3, 0), (4, 1)],
    )


def test_streak_includes_installments_paid_late(spark, book):
    streak = ("slipping", "i2", date(2025, 10, 31), date(2026, 1, 10), 3, 2, True)
    assert_rows_equal(late_payment_streaks(spark, book), [streak])


def test_cure_curve_drops_censored_installments_from_risk_set(spark, book):
    assert_rows_equal(cure_curve(spark, book), [("CASH", 19, 2, 1, 0.5)])


def test_effective_rate_equals_flat_rate_for_single_repayment_after_one_year(
    spark, book
):
    assert_rows_equal(
        effective_annual_rate(spark, book).filter("disbursement_id = 'repaid'"),
        [("repaid", 0.25, 1, 1.25)],
    )


def test_underpayments_and_overpayments_are_summed_separately(spark, book):
    assert_rows_equal(
        payment_shortfalls(spark, book).select(
            "paid_month", "short_amount", "excess_amount"
        ),
        [
            (date(2024, 1, 1), 0.0, 10.0),
            (date(2025, 10, 1), 0.0, 0.0),
            (date(2025, 11, 1), 30.0, 0.0),
        ],
    )


def test_repeat_applications_uses_inclusive_90_day_lookback(spark, book):
    assert_rows_equal(
        repeat_applications(spark, book).drop("customer_id"),
        [
            ("a1", 1, None, None, None, 0),
            ("a2", 2, "a1", "APPROVED", 962, 0),
            ("a3", 3, "a2", "APPROVED", 90, 1),
            ("a4", 4, "a3", "REJECTED", 1, 1),
        ],
    )


def test_payment_on_application_date_clears_arrears(spark, book):
    assert_rows_equal(
        arrears_at_application(spark, book).select(
            "application_id", "due_count", "delinquent_count"
        ),
        [("a1", 0, 0), ("a2", 1, 0), ("a3", 3, 1), ("a4", 3, 0)],
    )


def test_reconciliation_reports_disbursement_and_schedule_mismatches(spark, book):
    issues_df = payout_reconciliation(spark, book).select("application_id", "issue")
    assert_rows_equal(issues_df, [("a2", "overpaid"), ("a4", "not_paid")])
    assert_rows_equal(
        schedule_reconciliation(spark, book), [("slipping", 5, 5, 2, 1, 1)]
    )


def test_suggests_case_and_whitespace_corrections_for_ids_and_labels(spark, book):
    assert_rows_equal(
        orphan_repairs(spark, book), [("installments", "i6", "Slipping ", "slipping")]
    )
    assert_rows_equal(label_variants(spark, book), [("product", "cash ", "CASH", 1)])


def test_file_is_duplicate_only_if_rows_and_order_match(spark, tmp_path):
    files = {
        "a": ["x", "y"],
        "copy": ["x", "y"],
        "swapped": ["y", "x"],
        "cut": ["x"],
        "bare": [],
        "bare too": [],
    }
    lines = [
        (file_name, line_no, text)
        for file_name, rows in files.items()
        for line_no, text in enumerate(["application_id", *rows], start=1)
    ]
    assert_rows_equal(
        resent_agency_files(
            spark, create_data_folder(tmp_path, application_lines=lines)
        ),
        [("copy", "a", 3)],
    )
