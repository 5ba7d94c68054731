"""The three business metrics, overall and by product, channel and application month.

Each metric is a ratio of additive measures. The measures are rolled up from installments to
loans, applications, cells (one per product, channel and month) and finally segments. Each
table is read once, every join has a unique key on one side, and ratios are computed last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_date, when

from loanstrata.functions.lending import (
    APPROVED,
    DEFAULT_CUTOFF,
    has_status,
    is_delinquent,
    is_due,
)
from loanstrata.functions.numbers import rounded_ratio, sum_columns
from loanstrata.functions.periods import month_start
from loanstrata.operators.frames import explode_records, alias_columns
from loanstrata.operators.segments import SEGMENT_KEY, is_total, roll_up
from loanstrata.plans.silver import Silver
from loanstrata.tables import APPLICATIONS, DISBURSEMENTS, INSTALLMENTS

DIMENSIONS = ("product", "channel", "applied_month")


@dataclass(frozen=True)
class Metric:
    """A published metric: ``numerator`` divided by ``denominator``, reported with its population count ``base``."""

    name: str
    value: str
    numerator: str
    denominator: str
    base: str
    digits: int

    @property
    def is_share(self) -> bool:
        """Whether the metric is a proportion of its population, in which case the numerator is also published."""
        return self.denominator == self.base

    def hits(self) -> Column:
        """Return the published numerator, or null if the metric is a mean or its population is empty."""
        return (
            when(col(self.base) > 0, col(self.numerator))
            if self.is_share
            else lit(None).cast("bigint")
        )

    def figure(self) -> Column:
        return rounded_ratio(self.numerator, self.denominator, self.digits)

    def table(self, segments: DataFrame, *keys: str) -> DataFrame:
        """Build the metric's output table from the total row and every segment with a non-empty population."""
        numerator_columns = [self.hits().alias(self.numerator)] if self.is_share else []
        populated_df = segments.filter(is_total() | (col(self.base) > 0))
        return populated_df.select(
            *keys,
            *SEGMENT_KEY,
            *numerator_columns,
            self.base,
            self.figure().alias(self.value),
        )


# Pending applications stay in the denominator, so a cohort's size does not change as they are decided.
APPROVAL_RATE = Metric(
    "approval_rate", "approval_rate", "approved_count", "total_count", "total_count", 4
)
# A disbursement with a missing date counts as disbursed but is excluded from the mean.
TIME_TO_DISBURSEMENT = Metric(
    "time_to_disbursement",
    "avg_days_to_disbursement",
    "lag_days",
    "lag_count",
    "disbursed_count",
    2,
)
DELINQUENCY_RATE = Metric(
    "delinquency_rate",
    "delinquency_rate",
    "delinquent_count",
    "due_count",
    "due_count",
    4,
)
METRICS = (APPROVAL_RATE, TIME_TO_DISBURSEMENT, DELINQUENCY_RATE)

# The additive measure columns that the metrics are computed from.
MEASURES = tuple(
    dict.fromkeys(
        name for m in METRICS for name in (m.base, m.denominator, m.numerator)
    )
)


def arrears_per_loan(installments: DataFrame, cutoff: date) -> DataFrame:
    """Count due and delinquent installments per ``disbursement_id``."""
    return installments.groupBy("disbursement_id").agg(
        *alias_columns(
            due_count=count_if(is_due(cutoff)),
            delinquent_count=count_if(is_delinquent(cutoff)),
        )
    )


def aggregate_cells(
    applications: DataFrame,
    disbursements: DataFrame | None = None,
    arrears: DataFrame | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
    how: str = "left",
) -> DataFrame:
    """Aggregate the additive measures by ``dimensions``, which are columns of ``applications``.

    ``applications`` provides the approval measures, ``disbursements`` adds the disbursement measures and
    ``arrears`` (see ``arrears_per_loan``) adds the delinquency measures. Orphans need not be filtered
    first, since they match no application. ``how="inner"`` drops parents without children,
    which is cheaper and sufficient when only the measures of the last supplied table are needed.

    Silver retains conflicting rows for an application, and each row counts once per matching
    disbursement. These pairs are counted by multiplying the two sides' aggregates, avoiding join fan-out.
    """
    is_approved = has_status(APPROVED)
    applications = applications.withColumn("applied_month", month_start("applied_at"))
    approval_aggs = alias_columns(
        total_count=count("*"), approved_count=count_if(is_approved)
    )
    if disbursements is None:
        return applications.groupBy(*dimensions).agg(*approval_aggs)

    applied_day = when(is_approved, unix_date("applied_at"))
    application_totals = applications.groupBy("application_id", *dimensions).agg(
        *approval_aggs,
        *alias_columns(
            dated_approvals=count(applied_day), applied_days=F.sum(applied_day)
        ),
    )
    disbursement_aggs = alias_columns(
        payouts=count("*"),
        dated_payouts=count("disbursed_at"),
        payout_days=F.sum(unix_date("disbursed_at")),
    )
    measure_exprs = {
        "total_count": "total_count",
        "approved_count": "approved_count",
        "disbursed_count": "approved_count * payouts",
        "lag_count": "dated_approvals * dated_payouts",
        "lag_days": "dated_approvals * payout_days - dated_payouts * applied_days",
    }
    if arrears is not None:
        disbursements = disbursements.join(arrears, "disbursement_id", how)
        disbursement_aggs += sum_columns("due_count", "delinquent_count")
        measure_exprs |= {
            "due_count": "total_count * due_count",
            "delinquent_count": "total_count * delinquent_count",
        }

    return (
        application_totals.join(
            disbursements.groupBy("application_id").agg(*disbursement_aggs),
            "application_id",
            how,
        )
        .groupBy(*dimensions)
        .agg(
            *[
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in measure_exprs.items()
            ]
        )
    )


def aggregate_segments(
    cells: DataFrame, dimensions: Sequence[str] = DIMENSIONS, with_total: bool = True
) -> DataFrame:
    """Roll up the measures from ``aggregate_cells`` by segment."""
    measures = [column for column in cells.columns if column not in dimensions]
    return roll_up(cells, dimensions, sum_columns(*measures), with_total)


def silver_arrears(silver: Silver, cutoff: date) -> DataFrame:
    """Compute ``arrears_per_loan`` directly from the raw installments, via ``Silver.survivors``."""
    return arrears_per_loan(
        silver.survivors(INSTALLMENTS, "due_date", "paid_at"), cutoff
    )


def silver_cells(silver: Silver, cutoff: date, how: str = "left") -> DataFrame:
    """Run ``aggregate_cells`` on all three fact tables, by product, channel and month."""
    disbursements = silver.survivors(DISBURSEMENTS, "disbursed_at")
    return aggregate_cells(
        silver.survivors(APPLICATIONS),
        disbursements,
        silver_arrears(silver, cutoff),
        how=how,
    )


def with_metric_values(measures_df: DataFrame) -> DataFrame:
    """Add a value column for each of the three metrics to a DataFrame of aggregated measures."""
    return measures_df.withColumns(
        {metric.value: metric.figure() for metric in METRICS}
    )


def stack_metrics(segments: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the three metrics to long format: ``metric``, segment, ``hit_count``, ``base_count`` and value."""
    exploded_metrics = explode_records(
        {
            "metric": m.name,
            "hit_count": m.hits(),
            "base_count": col(m.base),
            "metric_value": m.figure(),
        }
        for m in METRICS
    )
    return (
        segments.select(*keys, *SEGMENT_KEY, exploded_metrics)
        .filter(is_total() | (col("base_count") > 0))
        .select(
            *keys, "metric", *SEGMENT_KEY, "hit_count", "base_count", "metric_value"
        )
    )


def to_long_format(metric_df: DataFrame, metric: Metric, *keys: str) -> DataFrame:
    """Convert a single metric's table to the long format used by ``stack_metrics``."""
    columns = alias_columns(
        hit_count=metric.hits(),
        base_count=col(metric.base),
        metric_value=col(metric.value),
    )
    return metric_df.select(
        lit(metric.name).alias("metric"), *keys, *SEGMENT_KEY, *columns
    )


def approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all applications, including pending ones, that were approved.

    Reported overall and by product, channel and application month; nulls form their own segment.
    Applications with an invalid amount or an unknown customer are included.
    """
    cells = aggregate_cells(Silver.over(spark, data_dir).survivors(APPLICATIONS))
    return APPROVAL_RATE.table(aggregate_segments(cells))


def time_to_disbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of days from application to disbursement for approved applications.

    Segmented like ``approval_rate``. If either date is missing, the disbursement is counted but excluded from
    the mean. Disbursements dated before their application are included in the mean.
    """
    silver = Silver.over(spark, data_dir)
    approved_df = silver.survivors(APPLICATIONS).filter(col("status") == APPROVED)
    cells = aggregate_cells(
        approved_df, silver.survivors(DISBURSEMENTS, "disbursed_at"), how="inner"
    )
    return TIME_TO_DISBURSEMENT.table(aggregate_segments(cells))


def delinquency_rate(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the share of installments due by the cutoff that were still unpaid on that date.

    Segmented like ``approval_rate``, using each installment's application. This is a point-in-time snapshot, so
    the value for a past date does not change when a late payment arrives.
    """
    cells = silver_cells(Silver.over(spark, data_dir), cutoff, how="inner")
    return DELINQUENCY_RATE.table(aggregate_segments(cells))


def all_metrics(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the three metrics in long format, with a single pass over each raw table."""
    return stack_metrics(
        aggregate_segments(silver_cells(Silver.over(spark, data_dir), cutoff))
    )
