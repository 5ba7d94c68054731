"""Tests comparing sketch estimates and the audit sample with exact results computed row by row."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from loanstrata.estimates.distinct_customers import (
    approx_active_payers,
    approx_distinct_applicants,
)
from loanstrata.estimates.distributions import (
    approx_amount_quantiles,
    loan_audit_sample,
)
from loanstrata.sources.outputs import read_table
from tests.support.compare import collect_rows, run_reference_sql


def approx_count(count: int):
    return pytest.approx(count, rel=0.03)


@pytest.fixture(params=["hostile", "large"])
def data_dir(request, hostile_dir, data_root):
    """Return the adversarial or large dataset path. The large dataset's customer count exceeds sketch capacity."""
    return hostile_dir if request.param == "hostile" else str(data_root / "sf0.1")


def test_distinct_applicants_are_estimated_for_every_segment(spark, data_dir):
    applicants = defaultdict(set)
    approved = defaultdict(set)
    for row in run_reference_sql("application_segments", data_dir).records():
        segment = row["segment_type"], row["segment_value"]
        applicants[segment].add(row["customer_id"])
        approved[segment].add(
            row["customer_id"] if row["status"] == "APPROVED" else None
        )

    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(approx_distinct_applicants(spark, data_dir))
    }
    assert estimates == {
        segment: (
            approx_count(len(ids - {None})),
            approx_count(len(approved[segment] - {None})),
        )
        for segment, ids in applicants.items()
    }
