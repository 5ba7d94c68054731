"""Tests for the three business metrics and their data quality checks, on a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from loanstrata.audits.layer_checks import check_bounds, check_segment_sums
from loanstrata.plans.metrics import (
    all_metrics,
    approval_rate,
    delinquency_rate,
    time_to_disbursement,
)
from loanstrata.portfolio.history import delinquency_backfill
from tests.support.compare import assert_rows_equal
from tests.support.folders import create_data_folder, create_df

STACKED_SCHEMA = "metric STRING, segment_type STRING, hit_count BIGINT, base_count BIGINT, metric_value DOUBLE"


def make_application(application_id, applied_at, product, channel, status):
    return {
        "application_id": application_id,
        "applied_at": applied_at,
        "product": product,
        "channel": channel,
        "status": status,
    }


def make_installment(installment_id, disbursement_id, due_date, paid_at):
    return {
        "installment_id": installment_id,
        "disbursement_id": disbursement_id,
        "due_date": due_date,
        "paid_at": paid_at,
    }


def total(df):
    return df.filter("segment_type = 'total'").drop("segment_type", "segment_value")


@pytest.fixture(scope="module")
def lender(tmp_path_factory):
    return create_data_folder(
        tmp_path_factory.mktemp("lender"),
        loan_applications=[
            make_application("a1", "2025-10-03", "CASH", "MOBILE", "APPROVED"),
            make_application("a1", "2025-10-03", "CASH", "MOBILE", "APPROVED"),
            make_application("a2", "2025-10-31", "CASH", "BRANCH", "PENDING"),
            make_application("a3", "2025-11-10", "CARD", "MOBILE", "APPROVED"),
            make_application("a4", "2025-11-12", "CARD", None, "approved"),
            make_application("a5", None, "CARD", "MOBILE", "APPROVED"),
            make_application("a6", "2025-11-30", "CARD", "MOBILE", None),
        ],
        disbursements=[
            ("d1", "a1", "10/10/2025"),
            ("d2", "a2", "2025-11-02"),
            ("d3", "a3", "2025-11-08"),
            ("d5", "a5", "2025-11-20"),
            ("orphan", "a9", "2025-11-20"),
        ],
        installments=[
            make_installment("paid late", "d1", "2025-11-09", "2025-12-20"),
            make_installment("paid on the cutoff", "d1", "2025-12-09", "2026-01-15"),
            make_installment("paid a day after it", "d1", "2026-01-08", "2026-01-16"),
            make_installment("due on the cutoff", "d2", "2026-01-15", None),
            make_installment("due a day after it", "d3", "2026-01-16", None),
            make_installment("undated", "d3", None, None),
            make_installment("of an orphan", "orphan", "2025-12-20", None),
        ],
    )


def test_approval_rate_includes_pending_in_denominator_and_keeps_null_segments(
    spark, lender
):
    assert_rows_equal(
        approval_rate(spark, lender),
        [
            ("total", "ALL", 3, 6, 0.5),
            ("product", "CASH", 1, 2, 0.5),
            ("product", "CARD", 2, 4, 0.5),
            ("channel", "MOBILE", 3, 4, 0.75),
            ("channel", "BRANCH", 0, 1, 0.0),
            ("channel", None, 0, 1, 0.0),
            ("applied_month", "2025-10-01", 1, 2, 0.5),
            ("applied_month", "2025-11-01", 1, 3, 0.3333),
            ("applied_month", None, 1, 1, 1.0),
        ],
    )


def test_time_to_disbursement_keeps_negative_lags_and_counts_rows_with_null_dates(
    spark, lender
):
    assert_rows_equal(
        time_to_disbursement(spark, lender),
        [
            ("total", "ALL", 3, 2.5),
            ("product", "CASH", 1, 7.0),
            ("product", "CARD", 2, -2.0),
            ("channel", "MOBILE", 3, 2.5),
            ("applied_month", "2025-10-01", 1, 7.0),
            ("applied_month", "2025-11-01", 1, -2.0),
            ("applied_month", None, 1, None),
        ],
    )


def test_delinquency_rate_is_computed_as_of_end_of_cutoff_day(spark, lender):
    assert_rows_equal(
        delinquency_rate(spark, lender),
        [
            ("total", "ALL", 2, 4, 0.5),
            ("product", "CASH", 2, 4, 0.5),
            ("channel", "MOBILE", 1, 3, 0.3333),
            ("channel", "BRANCH", 1, 1, 1.0),
            ("applied_month", "2025-10-01", 2, 4, 0.5),
        ],
    )


def test_delinquency_rate_accepts_custom_cutoff(spark, lender):
    assert_rows_equal(
        total(delinquency_rate(spark, lender, date(2025, 12, 10))), [(2, 2, 1.0)]
    )


def test_empty_input_returns_only_total_row_per_metric(spark, empty_dir):
    metrics = ("approval_rate", "time_to_disbursement", "delinquency_rate")
    assert_rows_equal(
        all_metrics(spark, empty_dir),
        [(name, "total", "ALL", None, 0, None) for name in metrics],
    )


def test_conflicting_application_rows_fan_out_across_disbursements(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path,
        loan_applications=[
            make_application("a", day, "CASH", "MOBILE", "APPROVED")
            for day in ("2025-05-01", "2025-05-02")
        ],
        disbursements=[("d1", "a", "2025-05-04"), ("d2", "a", "2025-05-10")],
        installments=[make_installment("i", "d1", "2025-06-03", None)],
    )
    assert_rows_equal(
        total(all_metrics(spark, data_dir)),
        [
            ("approval_rate", 2, 2, 1.0),
            ("time_to_disbursement", None, 4, 5.5),
            ("delinquency_rate", 2, 2, 1.0),
        ],
    )


def test_backfill_overwrites_only_recomputed_partitions(
    spark, lender, empty_dir, tmp_path
):
    delinquency_backfill(spark, lender, str(tmp_path), months=4)
    delinquency_backfill(
        spark, empty_dir, str(tmp_path), cutoff=date(2025, 12, 15), months=1
    )
    assert_rows_equal(
        total(spark.read.parquet(f"{tmp_path}/delinquency_history")).select(
            "cutoff_date", "due_count"
        ),
        [
            (date(2025, 10, 15), 0),
            (date(2025, 11, 15), 1),
            (date(2025, 12, 15), 0),
            (date(2026, 1, 15), 4),
        ],
    )


def test_segment_sum_check_detects_count_mismatch_and_missing_segment_type(spark):
    rows = [
        ("approval_rate", segment_type, hits, 10)
        for segment_type, hits in [("total", 4), ("product", 4), ("channel", 3)]
    ]
    assert_rows_equal(
        check_segment_sums(create_df(spark, rows, STACKED_SCHEMA)).select(
            "segment_type", "passed"
        ),
        [("product", True), ("channel", False), ("applied_month", False)],
    )


def test_bounds_check_detects_out_of_range_and_null_values(spark):
    values_by_metric = {
        "approval_rate": [0.0, 1.0],
        "delinquency_rate": [-0.1, 1.2],
        "time_to_disbursement": [0.0, 9.5, None],
    }
    rows = [
        {"metric": name, "metric_value": value}
        for name, values in values_by_metric.items()
        for value in values
    ]
    assert_rows_equal(
        check_bounds(create_df(spark, rows, STACKED_SCHEMA)).select(
            "metric", "null_count", "violation_count", "passed"
        ),
        [
            ("approval_rate", 0, 0, True),
            ("delinquency_rate", 0, 2, False),
            ("time_to_disbursement", 1, 1, False),
        ],
    )
