"""Data quality checks for the silver and gold layers. Failures are reported in the output and never fail the job."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from loanstrata.functions.lending import DEFAULT_CUTOFF
from loanstrata.functions.numbers import rounded_ratio, sum_or_zero, sum_columns
from loanstrata.operators.cleaning import conform, enforce_primary_key
from loanstrata.operators.frames import explode_records, alias_columns, union_all
from loanstrata.operators.integrity import REASON
from loanstrata.operators.segments import is_total
from loanstrata.plans.metrics import (
    DIMENSIONS,
    METRICS,
    all_metrics,
    aggregate_cells,
    aggregate_segments,
    silver_arrears,
    stack_metrics,
)
from loanstrata.plans.silver import Silver
from loanstrata.tables import (
    APPLICATIONS,
    CUSTOMERS,
    DISBURSEMENTS,
    EXTRACTS,
    INSTALLMENTS,
)


class _QualityCheckSpec(NamedTuple):
    """Quality rules for a table: input columns, conditions to count on clean rows and an optional quarantine rule."""

    columns: tuple[str, ...]
    conditions: dict[str, str]
    quarantine: str | None = None


_QUALITY_CHECKS = {
    CUSTOMERS: _QualityCheckSpec(
        ("province",), {"province_imputed": "is_province_imputed"}
    ),
    APPLICATIONS: _QualityCheckSpec(
        ("applied_at", "requested_amount"),
        {
            "amount_invalid": "is_requested_amount_invalid",
            "application_undated": "applied_at IS NULL",
        },
    ),
    DISBURSEMENTS: _QualityCheckSpec(
        ("disbursed_at",),
        {"disbursement_undated": "disbursed_at IS NULL"},
        quarantine="disbursement_quarantined",
    ),
    INSTALLMENTS: _QualityCheckSpec(
        ("due_date", "paid_at"),
        {
            "installment_undated": "due_date IS NULL",
            "installment_unpaid": "NOT is_paid",
        },
        quarantine="installment_quarantined",
    ),
}


def reconcile_row_counts(silver: Silver) -> DataFrame:
    """Reconcile raw row counts with duplicate, quarantined and silver counts, each computed independently."""
    counts = []
    for spec in EXTRACTS:
        table_name = lit(spec.name).alias("table_name")
        group_counts = (
            silver.raw[spec.name]
            .groupBy(*([spec.key] if spec.one_row_per_key else spec.columns))
            .count()
        )
        counts.append(
            group_counts.agg(
                table_name,
                *alias_columns(
                    raw_count=F.sum("count"), repeat_count=F.sum(col("count") - 1)
                ),
            )
        )
        output_aggs = alias_columns(
            quarantined_count=count(REASON), silver_count=count_if(isnull(REASON))
        )
        counts.append(silver.checked(spec, spec.key).agg(table_name, *output_aggs))
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(
            *sum_columns(
                "raw_count", "repeat_count", "quarantined_count", "silver_count"
            )
        )
        .withColumn(
            "is_balanced",
            expr("raw_count = repeat_count + quarantined_count + silver_count"),
        )
    )


def count_rule_hits(silver: Silver) -> DataFrame:
    """Count the rows checked and matched by each quality rule, in a single pass per table."""
    is_clean = isnull(REASON)
    reports = []
    for spec, checks in _QUALITY_CHECKS.items():
        rules = [
            {
                "rule_name": name,
                "checked_count": count_if(is_clean),
                "hit_count": count_if(is_clean & expr(condition)),
            }
            for name, condition in checks.conditions.items()
        ]
        if checks.quarantine:
            rules.append(
                {
                    "rule_name": checks.quarantine,
                    "checked_count": count("*"),
                    "hit_count": count(REASON),
                }
            )
        reports.append(
            silver.checked(spec, *checks.columns).select(explode_records(rules))
        )
    return union_all(reports).withColumn(
        "hit_rate", rounded_ratio("hit_count", "checked_count")
    )


def check_segment_sums(metrics: DataFrame) -> DataFrame:
    """Check that each dimension's segment counts sum to the total row of each stacked metric."""
    segment_types = when(is_total(), lit(list(DIMENSIONS))).otherwise(
        array("segment_type")
    )
    exploded = metrics.withColumn("is_total", is_total()).withColumn(
        "segment_type", explode(segment_types)
    )
    is_total_row = col("is_total")
    is_segment_row = ~col("is_total")
    return (
        exploded.groupBy("metric", "segment_type")
        .agg(
            *alias_columns(
                segment_count=count_if(is_segment_row),
                segment_base=sum_or_zero(when(is_segment_row, col("base_count"))),
                total_base=sum_or_zero(when(is_total_row, col("base_count"))),
                segment_hits=sum_or_zero(when(is_segment_row, col("hit_count"))),
                total_hits=sum_or_zero(when(is_total_row, col("hit_count"))),
            )
        )
        .withColumn(
            "passed", expr("segment_base = total_base AND segment_hits = total_hits")
        )
    )


def check_bounds(metrics: DataFrame) -> DataFrame:
    """Validate stacked metrics: rates must be between 0 and 1, and mean day counts must be positive."""
    value = col("metric_value")
    is_share = col("metric").isin(
        [metric.name for metric in METRICS if metric.is_share]
    )
    return (
        metrics.groupBy("metric")
        .agg(
            *alias_columns(
                row_count=count("*"),
                null_count=count_if(value.isNull()),
                violation_count=count_if(
                    when(is_share, ~value.between(0, 1)).otherwise(value <= 0)
                ),
                least_value=F.min(value),
                greatest_value=F.max(value),
            )
        )
        .withColumn("passed", expr("null_count = 0 AND violation_count = 0"))
    )


def row_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every raw row was kept, dropped as a duplicate or quarantined.

    ``is_balanced`` is false if cleaning loses or adds rows.
    """
    return reconcile_row_counts(Silver.over(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows that are imputed, flagged, missing a date or quarantined.

    A sharp change in a rate between runs suggests an upstream change. A row can match several rules.
    """
    return count_rule_hits(Silver.over(spark, data_dir))


def segment_sum_check(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Check that segment counts sum to the total for every metric and dimension.

    A failure means that rows were dropped from a grouping or double-counted across segments.
    """
    return check_segment_sums(all_metrics(spark, data_dir, cutoff))


def metric_bounds_check(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Check that every published rate and mean is non-null and within bounds.

    Rates must be between 0 and 1 and mean delays must be positive. Review the result before publishing.
    """
    return check_bounds(all_metrics(spark, data_dir, cutoff))


def fan_out_impact(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare each metric's published total with its total after deduplicating applications by id.

    Rows with a null id cannot conflict, so they are included in both totals.
    """
    silver = Silver.over(spark, data_dir)
    published = silver.survivors(APPLICATIONS)
    deduplicated = conform(
        enforce_primary_key(silver.raw[APPLICATIONS.name], APPLICATIONS), APPLICATIONS
    )
    null_id_rows = published.filter(isnull("application_id"))
    scenarios = {
        "published": published,
        "one_row_per_application": union_all([deduplicated, null_id_rows]),
    }
    applications = union_all(
        df.withColumn("basis", lit(basis)) for basis, df in scenarios.items()
    )
    disbursements = silver.survivors(DISBURSEMENTS, "disbursed_at")
    cells = aggregate_cells(
        applications, disbursements, silver_arrears(silver, cutoff), ["basis"]
    )
    totals = stack_metrics(aggregate_segments(cells, ["basis"], with_total=False))
    return totals.drop("segment_type").withColumnRenamed("segment_value", "basis")
