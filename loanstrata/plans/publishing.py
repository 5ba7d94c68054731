"""Pre-publish validation: a run overwrites the metric files only if its control totals match the baseline.

This catches regressions in reruns that should change nothing, such as after a code release or a resent extract.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from loanstrata.functions.lending import DEFAULT_CUTOFF
from loanstrata.functions.numbers import sum_columns
from loanstrata.operators.frames import create_literal_df, union_all
from loanstrata.operators.segments import is_total
from loanstrata.plans.gold import metric_tables, write_metric_files
from loanstrata.plans.silver import QUARANTINE_PREFIX, Silver, write_silver
from loanstrata.sources.outputs import read_table, replace_table
from loanstrata.tables import APPLICATIONS, CUSTOMERS, DISBURSEMENTS, INSTALLMENTS

# For each silver table, the control totals it contributes to and the SQL predicate for the rows to count.
_SILVER_TOTALS = {
    CUSTOMERS.name: {"province_imputed": "is_province_imputed"},
    APPLICATIONS.name: {"amount_invalid": "is_requested_amount_invalid"},
    DISBURSEMENTS.name: {
        "disbursements": "true",
        "disbursement_undated": "disbursed_at IS NULL",
    },
    QUARANTINE_PREFIX + DISBURSEMENTS.name: {"disbursement_quarantined": "true"},
    INSTALLMENTS.name: {"installments": "true"},
    QUARANTINE_PREFIX + INSTALLMENTS.name: {"installments": "true"},
}
_GOLD_TOTALS = (
    "total_count",
    "approved_count",
    "disbursed_count",
    "due_count",
    "delinquent_count",
)
TOTALS = (
    *dict.fromkeys(
        name for conditions in _SILVER_TOTALS.values() for name in conditions
    ),
    *_GOLD_TOTALS,
)

_REPORT_SCHEMA = "total_name STRING, pinned_value BIGINT, actual_value BIGINT, passed BOOLEAN, is_published BOOLEAN"


class _Candidate(NamedTuple):
    totals: dict[str, int]
    metrics: dict[str, DataFrame]


def _run(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    publish_dir: str,
    cutoff: date,
) -> _Candidate:
    """Run the full pipeline in a staging directory, without modifying published output."""
    silver = write_silver(spark, Silver(raw_tables), f"{publish_dir}/candidate")
    metrics = metric_tables(silver, cutoff)
    silver_counts = [
        silver[table].agg(
            *[
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            ]
        )
        for table, conditions in _SILVER_TOTALS.items()
    ]
    totals = union_all(
        [*silver_counts, *(df.filter(is_total()) for df in metrics.values())]
    ).agg(*sum_columns(*TOTALS))
    return _Candidate(totals.first().asDict(), metrics)


def set_baseline_and_publish(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    publish_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Save a run's totals as the baseline in ``<publish_dir>/pins``, publish its metrics, and return the baseline."""
    baseline = _run(spark, raw_tables, publish_dir, cutoff)
    rows = [
        {"total_name": name, "pinned_value": value}
        for name, value in baseline.totals.items()
    ]
    baseline_df = replace_table(
        create_literal_df(spark, rows, "total_name STRING, pinned_value BIGINT"),
        publish_dir,
        "pins",
    )
    write_metric_files(spark, baseline.metrics, f"{publish_dir}/gold")
    return baseline_df


def publish_if_baseline_matches(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    publish_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    pins: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run the pipeline and overwrite ``<publish_dir>/gold`` if every control total matches the baseline.

    ``pins`` holds the expected totals and defaults to the stored baseline, which is never modified here.
    Returns one check result per total. A total with no baseline value fails its check.
    """
    if pins is None:
        pins = dict(read_table(spark, publish_dir, "pins").collect())
    candidate = _run(spark, raw_tables, publish_dir, cutoff)
    checks = [
        {
            "total_name": name,
            "pinned_value": pins.get(name),
            "actual_value": value,
            "passed": value == pins.get(name),
        }
        for name, value in candidate.totals.items()
    ]
    is_published = all(check["passed"] for check in checks)
    if is_published:
        write_metric_files(spark, candidate.metrics, f"{publish_dir}/gold")
    return create_literal_df(
        spark,
        [check | {"is_published": is_published} for check in checks],
        _REPORT_SCHEMA,
    )
