"""Job tests against a small synthetic lender dataset with hand-calculated expected results.

Loan d1 is repaid early, d2 has no payments by the cutoff, and d3 has no matching application. Application a3 has
two conflicting rows and one application has a null ID.
"""

from __future__ import annotations

import math
from datetime import date, datetime
from typing import NamedTuple

import pytest

from loanstrata.audits.layer_checks import reconcile_row_counts
from loanstrata.catalog import find_jobs
from loanstrata.plans.silver import Silver
from loanstrata.tables import INSTALLMENTS
from tests.support.compare import assert_rows_equal
from tests.support.folders import create_data_folder

JOBS = find_jobs()
AUGUST, SEPTEMBER, OCTOBER = (date(2025, month, 1) for month in (8, 9, 10))


def february(day: int, second: int = 0) -> datetime:
    return datetime(2026, 2, day, 0, 0, second)


RAW_RECORDS = {
    "customers": [
        ("c1", "2020-01-01", "1985-06-01", "North", "BASIC"),
        ("c1", "2020-01-01", "1985-06-01", "North", "BASIC"),
        ("c2", "2025-10-11", "31/12/1990", " ", "ELITE"),
    ],
    "loan_applications": [
        ("a1", "c1", "2025-08-01", "CASH", "WEB", "300", "3", "700", "APPROVED"),
        ("a2", "c2", "2025-08-03", "CASH", "WEB", "-5", "2", "420", "APPROVED"),
        ("a3", "c9", "2025-09-01", "CASH", "SHOP", "x", None, "710", "PENDING"),
        ("a3", "c9", "2025-09-01", "CASH", "SHOP", "100", None, "710", "PENDING"),
        (None, None, "2025-09-02", "CASH", "SHOP", "50", None, None, "REJECTED"),
    ],
    "disbursements": [
        ("d1", "a1", "2025-08-05", "300", "0.5", "3"),
        ("d2", "a2", "13/08/2025", "200", "64%", "2"),
        ("d3", "a9", None, "10", "0.1", "1"),
    ],
    "installments": [
        ("i1", "d1", "1", "2025-09-04", "160", "2025-09-04", "160"),
        ("i2", "d1", "2", "2026-02-04", "160", "2025-10-04", "150"),
        ("i3", "d2", "1", "2025-09-12", "120"),
        ("i4", "d2", "2", "2026-01-15", "120", "2026-01-16", "120"),
        ("i5", "d3", "1", "soon", "10"),
    ],
    "customer_updates": [(1, 1, february(2), "c1", None, None, "South", "BASIC")],
    "application_updates": [
        (
            1,
            1,
            february(1),
            "a4",
            "c1",
            "2026-02-01",
            "CARD",
            "WEB",
            None,
            None,
            None,
            "PENDING",
        ),
        (
            2,
            2,
            february(2),
            "a4",
            "c1",
            "2026-02-01",
            "CASH",
            "WEB",
            None,
            None,
            None,
            "APPROVED",
        ),
        (
            3,
            2,
            february(3),
            "a3",
            "c9",
            "2025-09-01",
            "CASH",
            "SHOP",
            None,
            None,
            None,
            "APPROVED",
        ),
    ],
    # Boundary cases: exactly 21 days after approval, and 21 days plus one second.
    "disbursement_updates": [
        (1, 1, february(23), "d4", "a4"),
        (2, 2, february(24, 1), "d5", "a3"),
    ],
    # The payment for i1 is reversed, and i6 is a late-arriving record.
    "installment_updates": [
        (1, 1, february(5), "i1", "d1", "1", "2025-09-04", "160"),
        (2, 2, february(4), "i6", "d3"),
    ],
    "application_lines": [
        ("f", 1, "\ufeffstatus,application_id\r"),
        ("f", 2, '"say ""no""",a7\r'),
        ("f", 3, "  "),
        ("f", 4, "PENDING"),
        ("f", 5, ",a8,more"),
        ("f", 6, '"cut'),
    ],
    "loss_ledger": [
        (1, "d2", "WRITE_OFF", "2025-12-31", "240"),
        (1, "d2", "WRITE_OFF", "2025-12-31", "240"),
        (2, "d2", "RECOVERY", "2026-01-15", "40.5"),
        (3, "d2", "RECOVERY", "2026-01-16", "100"),
        (4, "d1", "RECOVERY", "2025-11-01", "7"),
        (5, "d1", "LEGAL_FEE", "2025-11-01", "7"),
        (6, "d3", "WRITE_OFF", "2027-01-01", "7"),
        (7, "d1", "WRITE_OFF", "2025-11-01", "NaN"),
    ],
}


class Case(NamedTuple):
    """Expected output rows for a job, with an optional column selection, filter and parameter overrides."""

    rows: list[tuple]
    columns: str = "*"
    where: str = "true"
    options: dict[str, object] | None = None


def expected_psi(month_counts: list[int], baseline_counts: list[int]) -> float:
    """Compute the population stability index (PSI) from the counts in bins 400 and 700; the other 13 are empty."""
    shares = [
        [(n + 0.5) / (sum(counts) + 7.5) for n in counts + [0] * 13]
        for counts in (month_counts, baseline_counts)
    ]
    return sum(
        (actual - baseline) * math.log(actual / baseline)
        for actual, baseline in zip(*shares)
    )


@pytest.fixture(scope="module")
def lender_dir(tmp_path_factory):
    return create_data_folder(tmp_path_factory.mktemp("lender"), **RAW_RECORDS)


def test_quarantine_cascade_writes_both_partitions_to_default_output_dir(
    spark, lender_dir
):
    output_files = JOBS["customer_quarantine_cascade"](spark, lender_dir).inputFiles()
    for route, expected_ids in [
        ("clean", [("a1",), ("a2",)]),
        ("quarantine", [("a3",)]),
    ]:
        partition_files = [
            path
            for path in output_files
            if f"/loan_applications/route={route}/" in path
        ]
        assert_rows_equal(
            spark.read.parquet(*partition_files).select("application_id"), expected_ids
        )


def test_row_count_reconciliation_detects_row_dropped_during_cleaning(
    spark, lender_dir
):
    class RowDroppingSilver(Silver):
        def survivors(self, spec, *columns):
            df = super().survivors(spec, *columns)
            return df.filter("installment_id <> 'i1'") if spec is INSTALLMENTS else df

    unbalanced_df = reconcile_row_counts(
        RowDroppingSilver.over(spark, lender_dir)
    ).filter("NOT is_balanced")
    assert_rows_equal(unbalanced_df, [("installments", 5, 0, 1, 3, False)])


def test_null_ids_do_not_count_as_fan_out(spark, tmp_path):
    applications = [
        {"application_id": "a1", "status": "APPROVED"},
        {"status": "REJECTED"},
    ]
    impact_df = JOBS["fan_out_impact"](
        spark, create_data_folder(tmp_path, loan_applications=applications)
    )
    assert_rows_equal(
        impact_df.select("basis", "metric_value"),
        [("published", 0.5), ("one_row_per_application", 0.5)],
    )


def test_latest_cohort_has_highest_delinquency_rate_in_large_sample(spark, data_root):
    highlights_df = JOBS["segment_highlights"](spark, str(data_root / "sf0.1"))
    highest_df = highlights_df.filter(
        "metric = 'delinquency_rate' AND segment_type = 'applied_month' AND extreme = 'highest'"
    )
    assert_rows_equal(
        highest_df.select("segment_value", "metric_value", "is_small"),
        [("2025-12-01", 0.1425, True)],
    )
