"""Finer-grained breakdowns of the three gold business metrics, plus the application funnel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    grouping,
    lit,
    struct,
    when,
)

from loanstrata.functions.lending import DEFAULT_CUTOFF, is_open
from loanstrata.functions.numbers import sum_columns
from loanstrata.operators.frames import explode_records, alias_columns
from loanstrata.operators.segments import is_total
from loanstrata.operators.skew import lookup_join
from loanstrata.plans.loan_book import open_book
from loanstrata.plans.metrics import (
    DIMENSIONS,
    MEASURES,
    all_metrics,
    aggregate_cells,
    aggregate_segments,
    silver_arrears,
    silver_cells,
    stack_metrics,
    with_metric_values,
)
from loanstrata.plans.silver import Silver
from loanstrata.tables import APPLICATIONS, CUSTOMERS, DISBURSEMENTS

CUSTOMER_DIMENSIONS = ("province", "segment", "birth_decade")


def cohort_scorecard(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the three metrics in wide format by month, product and channel, including all subtotals.

    The ``by_`` flags distinguish subtotal rows from groups whose dimension value is null.
    """
    cells = silver_cells(Silver.over(spark, data_dir), cutoff)
    flags = {
        "by_month": "applied_month",
        "by_product": "product",
        "by_channel": "channel",
    }
    cube_df = cells.cube(*DIMENSIONS).agg(
        *[(grouping(dimension) == 0).alias(flag) for flag, dimension in flags.items()],
        *sum_columns(*MEASURES),
    )
    return with_metric_values(cube_df).select(
        *flags,
        *flags.values(),
        "total_count",
        "approved_count",
        "approval_rate",
        "disbursed_count",
        "avg_days_to_disbursement",
        "due_count",
        "delinquent_count",
        "delinquency_rate",
    )


def metrics_by_customer_group(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the three metrics by province, customer segment and birth decade.

    Unknown customers are grouped under null. Counting and rounding match the published metrics, so the counts
    for each dimension sum to the published totals.
    """
    silver = Silver.over(spark, data_dir)
    customers = silver.survivors(CUSTOMERS).withColumn(
        "birth_decade", expr("year(birth_date) div 10 * 10")
    )
    applications = lookup_join(
        silver.survivors(APPLICATIONS),
        customers.select("customer_id", *CUSTOMER_DIMENSIONS),
        silver.hot_parents(APPLICATIONS),
        spread_by=struct(*APPLICATIONS.columns),
        how="left",
    )
    disbursements = silver.survivors(DISBURSEMENTS, "disbursed_at")
    cells = aggregate_cells(
        applications, disbursements, silver_arrears(silver, cutoff), CUSTOMER_DIMENSIONS
    )
    return stack_metrics(
        aggregate_segments(cells, CUSTOMER_DIMENSIONS, with_total=False)
    )


def segment_highlights(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    small_share: float = 0.005,
) -> DataFrame:
    """Return each metric's lowest and highest product, channel and month, along with its overall value.

    All non-null segments are ranked. ``is_small`` flags segments with less than ``small_share`` of the
    population, such as the latest cohort or a misspelled value.
    """
    segment = struct("metric_value", "base_count", "segment_value")
    total = F.max(when(is_total(), segment)).over(Window.partitionBy("metric"))
    extremes = [
        {"extreme": "lowest", "segment": F.min(segment)},
        {"extreme": "highest", "segment": F.max(segment)},
    ]
    return (
        all_metrics(spark, data_dir, cutoff)
        .withColumn("total", total)
        .filter(~is_total())
        .dropna(subset=["segment_value", "metric_value"])
        .groupBy("metric", "segment_type", "total")
        .agg(explode_records(extremes))
        .select(
            "metric",
            "segment_type",
            "extreme",
            "segment.segment_value",
            "segment.base_count",
            "segment.metric_value",
            col("total.metric_value").alias("total_value"),
            (col("segment.base_count") < col("total.base_count") * small_share).alias(
                "is_small"
            ),
        )
    )


def application_funnel(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count applications reaching approval, disbursement, first payment and full repayment, by cohort and channel.

    Each stage is a subset of the previous one, as of the cutoff, so the counts show where applications drop off.
    """
    book = open_book(spark, data_dir)
    payments = book.per_loan(
        ["paid_at"],
        any_paid=bool_or(~is_open(cutoff)),
        any_open=bool_or(is_open(cutoff)),
    )
    stage_flags = (
        book.payouts("disbursed_at")
        .join(payments, "disbursement_id", "left")
        .groupBy("application_id")
        .agg(
            *alias_columns(
                any_disbursed=bool_or(col("disbursed_at") <= lit(cutoff)),
                any_paid=bool_or("any_paid"),
                any_open=bool_or("any_open"),
            )
        )
    )
    is_disbursed = col("is_approved") & col("any_disbursed")
    is_paying = is_disbursed & col("any_paid")
    return (
        book.applications("applied_month", "channel", "is_approved")
        .join(stage_flags, "application_id", "left")
        .groupBy("applied_month", "channel")
        .agg(
            *alias_columns(
                applied_count=count("*"),
                approved_count=count_if("is_approved"),
                disbursed_count=count_if(is_disbursed),
                paying_count=count_if(is_paying),
                repaid_count=count_if(is_paying & ~col("any_open")),
            )
        )
    )
