"""Tests for downstream outputs: views, reports from persisted tables, change feeds and the publishing quality gate."""

from __future__ import annotations

import math
from datetime import date

import pytest

from loanstrata.cli import gold, sql
from loanstrata.incremental.kept_tables import upserted_gold_run
from loanstrata.incremental.silver_upkeep import quarantine_release
from loanstrata.plans.fact_views import fact_views_sql
from loanstrata.plans.publishing import (
    set_baseline_and_publish,
    publish_if_baseline_matches,
)
from loanstrata.sources.raw import RawTables
from tests.support.compare import assert_rows_equal
from tests.support.folders import create_data_folder

RAW_RECORDS = {
    "loan_applications": [
        {"application_id": "a1", "applied_at": "2025-12-01", "status": "APPROVED"}
    ],
    "disbursements": [("d1", "a1", "04/12/2025"), ("orphan", "a0")],
    "installments": [
        ("i1", "d1", "1", "2026-01-03", "10", "2026-01-20"),
        ("i2", "orphan"),
    ],
}


def version_key(change: dict[str, object]) -> tuple:
    return change["updated_at"], change["update_id"]


def test_republishing_with_new_cutoff_overwrites_facts(spark, tmp_path):
    data_dir = create_data_folder(tmp_path, **RAW_RECORDS)
    query = "SELECT is_delinquent FROM installment_facts"
    assert_rows_equal(
        fact_views_sql(spark, data_dir, f"{tmp_path}/out"), [(None, 3, 1, 1, 1, 1.0)]
    )
    assert_rows_equal(
        fact_views_sql(spark, data_dir, f"{tmp_path}/out", date(2026, 1, 20), query),
        [(False,)],
    )


def test_gold_reads_incremental_silver_and_rejects_unfinished_load(spark, tmp_path):
    quarantine_release(
        spark, create_data_folder(tmp_path, **RAW_RECORDS), f"{tmp_path}/state"
    )
    totals_df = gold(spark, f"{tmp_path}/layers", state_dir=f"{tmp_path}/state").filter(
        "segment_type = 'total'"
    )
    assert_rows_equal(totals_df.select("metric_value"), [(1.0,), (3.0,), (1.0,)])
    with pytest.raises(FileNotFoundError, match="has finished"):
        gold(spark, f"{tmp_path}/layers", state_dir=f"{tmp_path}/nothing")


def test_metrics_are_published_only_when_totals_match_baseline(spark, tmp_path):
    def list_published_files() -> set[str]:
        return {str(path) for path in tmp_path.glob("gate/gold/*/*.csv")}

    output_dir = f"{tmp_path}/gate"
    baseline_tables = RawTables(
        spark, create_data_folder(tmp_path / "accepted", **RAW_RECORDS)
    )
    partial_tables = RawTables(
        spark,
        create_data_folder(
            tmp_path / "short",
            **RAW_RECORDS | {"installments": RAW_RECORDS["installments"][1:]},
        ),
    )
    baseline = dict(
        set_baseline_and_publish(spark, baseline_tables, output_dir).collect()
    )
    initial_files = list_published_files()

    report_df = publish_if_baseline_matches(spark, partial_tables, output_dir)
    failed_checks = [
        ("installments", 2, 1),
        ("due_count", 1, 0),
        ("delinquent_count", 1, 0),
    ]
    assert_rows_equal(
        report_df.filter("is_published OR NOT passed"),
        [(*check, False, False) for check in failed_checks],
    )
    assert (
        report_df.count() == len(baseline) == 11
        and list_published_files() == initial_files
    )

    assert all(
        row.is_published
        for row in publish_if_baseline_matches(
            spark, baseline_tables, output_dir, pins=baseline
        ).collect()
    )
    assert len(list_published_files() - initial_files) == 3
