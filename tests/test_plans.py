"""Tests for physical plan properties that determine a job's cost on a cluster but do not affect its results."""

from __future__ import annotations

import re

import pytest
from loanstrata.plans.metrics import all_metrics, time_to_disbursement
from loanstrata.portfolio.behaviour import cure_curve
from loanstrata.portfolio.positions import collections_worklist


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def scanned_columns(plan: str) -> list[list[str]]:
    return sorted(
        re.findall(r"(\w+):string", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    )


def test_all_metrics_scans_each_table_once(spark, sample_dir, plan_of):
    scans = scanned_columns(plan_of(all_metrics(spark, sample_dir)))
    assert [columns[0] for columns in scans] == [
        "application_id",
        "disbursement_id",
        "installment_id",
    ]


def test_status_filter_is_pushed_down_through_deduplication(spark, sample_dir, plan_of):
    assert "EqualTo(status,APPROVED)" in plan_of(
        time_to_disbursement(spark, sample_dir)
    )


def test_unused_columns_are_pruned(spark, sample_dir, plan_of):
    scans = scanned_columns(plan_of(cure_curve(spark, sample_dir)))
    assert [columns[-1] for columns in scans] == [
        "product",
        "application_id",
        "paid_at",
    ]


def test_worklist_applies_window_group_limit_before_each_shuffle(
    large_scale_spark, sample_dir, plan_of
):
    assert (
        plan_of(collections_worklist(large_scale_spark, sample_dir)).count(
            "row_number(), 25, Partial"
        )
        == 2
    )
