"""Compare each job with its reference SQL query on sample, adversarial and empty datasets.

The adversarial dataset runs with the cluster-scale query plans to cover salting and slicing.
"""

from __future__ import annotations

import re

import pytest

from loanstrata.catalog import find_jobs
from tests.support.compare import Result, run_reference_sql
from tests.support.sessions import prefetch_results

JOBS = find_jobs()

SETTINGS = {
    "sample": ("spark", "sample_dir"),
    "hostile": ("large_scale_spark", "hostile_dir"),
    "empty": ("spark", "empty_dir"),
}

# These jobs have no SQL equivalent and are only smoke-tested here; test_estimates and test_models check their output.
JOBS_WITHOUT_SQL = {
    "application_anomalies",
    "approval_model",
    "approx_active_payers",
    "approx_amount_quantiles",
    "approx_distinct_applicants",
    "collections_forecast",
    "customer_clusters",
    "disbursement_delay_model",
    "early_default_model",
    "loan_audit_sample",
}


@pytest.fixture(scope="module", params=SETTINGS)
def outcomes(request):
    spark, data_dir = map(request.getfixturevalue, SETTINGS[request.param])

    def run_job_and_reference(name: str) -> tuple[Result, Result | None]:
        actual = Result.of(JOBS[name](spark, data_dir))
        return actual, (
            None if name in JOBS_WITHOUT_SQL else run_reference_sql(name, data_dir)
        )

    yield from prefetch_results(request, run_job_and_reference)


def test_readme_lists_every_job(pytestconfig):
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert not set(JOBS) - set(documented_jobs)
