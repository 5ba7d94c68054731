"""Approval rate and disbursement lag trends. Both jobs pre-aggregate individual records to per-day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    sequence,
)

from loanstrata.functions.numbers import rounded_ratio, sum_columns
from loanstrata.operators.frames import alias_columns
from loanstrata.plans.loan_book import open_book
from loanstrata.sources.workspace import materialize

LAG_PERCENTS = (50, 90, 99)


def rolling_approval_rate(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute each channel's approval rate over a trailing window of ``days``, skipping dates with an empty window.

    This surfaces changes in policy or applicant mix weeks earlier than monthly cohorts do.
    """
    daily_counts = materialize(
        open_book(spark, data_dir)
        .applications("channel", "applied_at", "is_approved")
        .groupBy("channel", "applied_at")
        .agg(
            *alias_columns(
                approved_count=count_if("is_approved"), total_count=count("*")
            )
        )
    )
    max_date = daily_counts.agg(F.max("applied_at")).scalar()
    return (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("as_of_date", date_add("applied_at", "age"))
        .filter(col("as_of_date") <= max_date)
        .groupBy("channel", "as_of_date")
        .agg(*sum_columns("approved_count", "total_count"))
        .withColumn("approval_rate", rounded_ratio("approved_count", "total_count"))
    )


def disbursement_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of days to disbursement by product and channel, using a histogram of the lags.

    Percentiles expose the long tail that a mean hides. Each one is an observed lag, with no interpolation.
    """
    window = Window.partitionBy("product", "channel")
    histogram = (
        open_book(spark, data_dir)
        .timed_loans("product", "channel")
        .groupBy("product", "channel", col("days_to_disbursement").alias("days"))
        .count()
        .filter("days IS NOT NULL")
        .withColumns(
            {
                "so_far": F.sum("count").over(window.orderBy("days")),
                "loans": F.sum("count").over(window),
            }
        )
    )
    return histogram.groupBy("product", "channel").agg(
        F.sum("count").alias("loan_count"),
        F.min("days").alias("min_days"),
        *[
            expr(f"min(days) FILTER (WHERE so_far * 100 >= loans * {p}) AS p{p}_days")
            for p in LAG_PERCENTS
        ],
        F.max("days").alias("max_days"),
    )
