"""Approximate distinct customer counts, using mergeable sketches to avoid shuffling the ids.

A theta sketch retains the smallest hashes of its input values. It is exact up to its nominal size and
is unaffected by duplicates or input order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from loanstrata.functions.lending import APPROVED, has_status
from loanstrata.functions.numbers import sum_or_zero
from loanstrata.functions.periods import month_number, month_start
from loanstrata.operators.cleaning import conform
from loanstrata.operators.frames import alias_columns
from loanstrata.operators.segments import roll_up
from loanstrata.plans.loan_book import LoanBook, open_book
from loanstrata.plans.metrics import DIMENSIONS
from loanstrata.sources.outputs import replace_table
from loanstrata.sources.raw import read_raw
from loanstrata.sources.workspace import job_folder
from loanstrata.tables import APPLICATIONS

# 2^14 hashes: at most 128 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def customer_sketch(condition: Column | None = None) -> Column:
    """Build a theta sketch aggregate over non-null ``customer_id`` values, optionally filtered by ``condition``."""
    is_included = (
        isnotnull("customer_id")
        if condition is None
        else isnotnull("customer_id") & condition
    )
    # Hash the id first because the sketch ignores empty strings, which are valid ids.
    return theta_sketch_agg(when(is_included, xxhash64("customer_id")), SKETCH_BITS)


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicants and approved customers, in total and by product, channel and month.

    Distinct counts are not additive across segments, and exact counts would shuffle every id once per dimension.
    """
    # Sketches ignore duplicates, so the deduplication shuffle can be skipped.
    applications = conform(read_raw(spark, data_dir, APPLICATIONS.name), APPLICATIONS)
    estimates = alias_columns(
        applicant_estimate=theta_sketch_estimate(customer_sketch()),
        approved_estimate=theta_sketch_estimate(customer_sketch(has_status(APPROVED))),
    )
    return roll_up(
        applications.withColumn("applied_month", month_start("applied_at")),
        DIMENSIONS,
        estimates,
    )


def write_payer_summaries(book: LoanBook, output_dir: str) -> DataFrame:
    """Write monthly payment counts and payer sketches to ``<output_dir>/payer_summaries``."""
    summaries = (
        book.installments("customer_id", "paid_at")
        .filter("customer_id IS NOT NULL AND paid_at IS NOT NULL")
        .groupBy(month_start("paid_at").alias("paid_month"))
        .agg(*alias_columns(payment_count=count("*"), payers=customer_sketch()))
    )
    return replace_table(summaries, output_dir, "payer_summaries")


def payers_between(
    summaries: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count payments and estimate distinct payers over an inclusive month range, using only the stored summaries."""
    return summaries.filter(col("paid_month").between(first_month, last_month)).agg(
        sum_or_zero("payment_count").alias("payment_count"),
        theta_sketch_estimate(theta_union_agg("payers", SKETCH_BITS)).alias(
            "payer_estimate"
        ),
    )


def payer_trend(summaries: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and lifetime distinct payers. The windows process only one row per month."""
    month_window = Window.orderBy(month_number("paid_month"))

    def estimate_rolling_payers(start_offset: int) -> Column:
        merged_sketch = theta_union_agg("payers", SKETCH_BITS).over(
            month_window.rangeBetween(start_offset, 0)
        )
        return theta_sketch_estimate(merged_sketch)

    return summaries.select(
        "paid_month",
        "payment_count",
        theta_sketch_estimate("payers").alias("month_estimate"),
        estimate_rolling_payers(-11).alias("year_estimate"),
        estimate_rolling_payers(Window.unboundedPreceding).alias("lifetime_estimate"),
    )


def approx_active_payers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly payer summaries and use them to report the active payer trend.

    Use ``payers_between`` to query the same summaries for any other month range.
    """
    job_dir = job_folder(spark, output_dir, "payers")
    return payer_trend(write_payer_summaries(open_book(spark, data_dir), job_dir))
