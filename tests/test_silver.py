"""Tests for the silver cleaning and quarantine rules, using inputs small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import date

import pytest

from loanstrata.operators.cleaning import clean
from loanstrata.plans.loan_book import loan_book_build
from loanstrata.plans.quarantine import customer_quarantine_cascade, quarantine_landing
from loanstrata.plans.silver import Silver, read_silver, silver_build
from loanstrata.portfolio.behaviour import late_payment_streaks
from loanstrata.portfolio.positions import customer_exposure
from loanstrata.tables import (
    APPLICATIONS,
    CUSTOMERS,
    DISBURSEMENTS,
    EXTRACTS,
    FACT_TABLES,
    INSTALLMENTS,
)
from tests.support.compare import assert_rows_equal
from tests.support.folders import add_file, create_data_folder, create_df


def clean_records(spark, spec, records):
    return clean(create_df(spark, records, spec.raw_schema), spec)


@pytest.fixture
def chain_dir(tmp_path):
    """Create one valid loan, plus disbursements and installments covering each referential integrity violation."""
    return create_data_folder(
        tmp_path / "raw",
        customers=[("c1",)],
        loan_applications=[
            ("a1", "c1", "2025-01-01"),
            ("a1", "c1", "2025-01-02"),
            ("a2", "stranger"),
        ],
        disbursements=[
            ("d1", "a1"),
            ("d2", "A1", "14/05/2025", "900"),
            ("d3", None),
            ("d4", "a2"),
        ],
        installments=[
            ("i1", "d1"),
            ("i2", "d2"),
            ("i3", "d1 "),
            ("i4", None),
            ("i5", "d4"),
        ],
    )


@pytest.mark.parametrize("spec", EXTRACTS, ids=lambda spec: spec.name)
def test_cleaned_output_matches_declared_schema(spark, spec):
    assert (
        clean_records(spark, spec, []).dtypes
        == create_df(spark, [], spec.clean_schema).dtypes
    )


def test_only_null_or_blank_province_is_imputed_and_flagged(spark):
    provinces = {"c1": None, "c2": "  ", "c3": "UNKNOWN", "c4": " north "}
    clean_df = clean_records(
        spark,
        CUSTOMERS,
        [{"customer_id": key, "province": name} for key, name in provinces.items()],
    )
    assert_rows_equal(
        clean_df.select("customer_id", "province", "is_province_imputed"),
        [
            ("c1", "UNKNOWN", True),
            ("c2", "UNKNOWN", True),
            ("c3", "UNKNOWN", False),
            ("c4", " north ", False),
        ],
    )


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_keeps_greatest_raw_row_per_id_regardless_of_input_order(
    spark, step
):
    rows = [
        ("c1", "2020-01-01", "1999-01-01", "Z"),
        ("c1", "unreadable", "1980-06-01", "A"),
        ("c1", None, "2001-01-01", "Z"),
        (None, "2021-01-01", None, "B"),
        (None, "2020-01-01", None, "C"),
    ]
    assert_rows_equal(
        clean_records(spark, CUSTOMERS, rows[::step]).select(*CUSTOMERS.columns[:4]),
        [("c1", None, date(1980, 6, 1), "A"), (None, date(2021, 1, 1), None, "B")],
    )


def test_applications_drop_only_exact_raw_duplicates(spark):
    rows = [
        {"application_id": "a1", "term_months": term} for term in ("12", "12", "012")
    ]
    assert_rows_equal(
        clean_records(spark, APPLICATIONS, rows).select(
            "application_id", "term_months"
        ),
        [("a1", 12), ("a1", 12)],
    )


def test_invalid_amount_is_nulled_and_flagged_without_dropping_row(spark):
    expected = [("250.5", 250.5, False), ("0", 0.0, False), ("NaN", math.nan, False)]
    expected += [(text, None, True) for text in ("-1", "-Infinity", "many", None)]
    clean_df = clean_records(
        spark,
        APPLICATIONS,
        [{"status": text, "requested_amount": text} for text, _, _ in expected],
    )
    assert_rows_equal(
        clean_df.select("status", "requested_amount", "is_requested_amount_invalid"),
        expected,
    )


def test_disbursements_accept_both_date_formats_and_keep_negative_values(spark):
    rows = [
        ("d1", "a", "2025-03-09", "-80", "0.64", "6"),
        ("d2", "a", "09/03/2025", "80", "64.0%", "6.5"),
    ]
    assert_rows_equal(
        clean_records(spark, DISBURSEMENTS, rows),
        [
            ("d1", "a", date(2025, 3, 9), -80.0, 0.64, 6),
            ("d2", "a", date(2025, 3, 9), 80.0, None, None),
        ],
    )


def test_installment_is_paid_when_payment_date_is_valid(spark):
    payments = [
        ("i1", "2025-03-09", None),
        ("i2", "09/03/2025", "50"),
        ("i3", None, "50"),
    ]
    rows = [
        dict(zip(("installment_id", "paid_at", "paid_amount"), payment))
        for payment in payments
    ]
    assert_rows_equal(
        clean_records(spark, INSTALLMENTS, rows).select("installment_id", "is_paid"),
        [("i1", True), ("i2", False), ("i3", False)],
    )


def test_quarantine_cascades_and_duplicate_parents_do_not_fan_out(spark, chain_dir):
    silver = Silver.over(spark, chain_dir)
    disbursements = silver.split(DISBURSEMENTS)
    installments = silver.split(INSTALLMENTS)
    assert_rows_equal(disbursements.clean.select("disbursement_id"), [("d1",), ("d4",)])
    assert_rows_equal(
        disbursements.quarantined,
        [("d2", "A1", date(2025, 5, 14), 900.0, None, None), ("d3", *[None] * 5)],
    )
    assert_rows_equal(installments.clean.select("installment_id"), [("i1",), ("i5",)])
    assert_rows_equal(
        installments.quarantined.select("installment_id"), [("i2",), ("i3",), ("i4",)]
    )


def test_quarantine_landing_rerun_appends_only_new_records_and_preserves_columns(
    spark, chain_dir, tmp_path
):
    expected = [
        ("disbursements", "d2", "A1", "missing_parent"),
        ("disbursements", "d3", None, "null_parent"),
        ("installments", "i2", "d2", "quarantined_parent"),
        ("installments", "i3", "d1 ", "missing_parent"),
        ("installments", "i4", None, "null_parent"),
    ]
    assert_rows_equal(quarantine_landing(spark, chain_dir, str(tmp_path)), expected)

    add_file(chain_dir, "installments", [(None, "d9")])
    expected.append(("installments", None, "d9", "missing_parent"))
    for _ in range(2):
        assert_rows_equal(quarantine_landing(spark, chain_dir, str(tmp_path)), expected)

    missing_parent_df = spark.read.parquet(
        f"{tmp_path}/quarantine/source_table=disbursements/reason=missing_parent"
    )
    assert_rows_equal(
        missing_parent_df.select("disbursement_id", "disbursed_amount"), [("d2", 900.0)]
    )


def test_unknown_customer_quarantine_cascades_only_to_related_records(
    spark, chain_dir, tmp_path
):
    quarantined_df = customer_quarantine_cascade(spark, chain_dir, str(tmp_path))
    assert_rows_equal(
        quarantined_df.drop("source_table"),
        [(key, "a2", "stranger") for key in ("a2", "d4", "i5")],
    )
    for spec, key in zip(FACT_TABLES, ["a1", "d1", "i1"]):
        clean_df = spark.read.parquet(
            f"{tmp_path}/customer_cascade/{spec.name}/route=clean"
        )
        assert set(spec.columns) <= set(clean_df.columns)
        assert_rows_equal(clean_df.select(spec.key, "customer_id"), [(key, "c1")])


def test_silver_rebuild_overwrites_tables_and_clears_resolved_quarantine(
    spark, chain_dir, tmp_path
):
    silver_build(spark, chain_dir, str(tmp_path))
    repaired_dir = create_data_folder(
        tmp_path / "repaired", loan_applications=[("a7",)], disbursements=[("d7", "a7")]
    )
    silver_build(spark, repaired_dir, str(tmp_path))

    row_counts = {
        name: df.count()
        for name, df in read_silver(spark, f"{tmp_path}/silver").items()
    }
    assert {name: count for name, count in row_counts.items() if count} == {
        "loan_applications": 1,
        "disbursements": 1,
    }
    assert len(row_counts) == 6


def test_read_silver_rejects_partially_written_layer(spark, tmp_path):
    (tmp_path / "customers" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="incomplete"):
        read_silver(spark, str(tmp_path))
