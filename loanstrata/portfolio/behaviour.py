"""Borrower repayment behaviour: the payment history that arrears snapshots deliberately exclude."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    product,
    struct,
    when,
)

from loanstrata.functions.lending import DEFAULT_CUTOFF, is_due, is_open
from loanstrata.functions.numbers import rounded_ratio
from loanstrata.operators.dedup import min_row_per_key
from loanstrata.operators.frames import alias_columns
from loanstrata.operators.skew import lookup_join
from loanstrata.operators.timeline import Timeline
from loanstrata.plans.loan_book import open_book
from loanstrata.tables import INSTALLMENTS

# Installment numbers have gaps and duplicates, so schedules are ordered by due date.
SCHEDULE_ORDER = ("due_date", "installment_id")


def first_payment_default(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    grace_days: int = 30,
) -> DataFrame:
    """Return the share of loans whose first installment stayed unpaid for ``grace_days``, per cohort and channel.

    First payment default suggests fraud or poor underwriting. A loan is included only if its grace period
    has fully elapsed by the cutoff.
    """
    book = open_book(spark, data_dir)
    eligible_df = book.schedule("due_date", "paid_at").filter(
        is_due(cutoff - timedelta(days=grace_days))
    )
    first_installments_df = min_row_per_key(
        eligible_df, "disbursement_id", order=SCHEDULE_ORDER
    )
    is_defaulted = is_open(date_add("due_date", grace_days))
    return (
        book.loans("applied_month", "channel", totals=first_installments_df)
        .filter("installment_id IS NOT NULL")
        .groupBy("applied_month", "channel")
        .agg(
            *alias_columns(
                observed_count=count("*"), default_count=count_if(is_defaulted)
            )
        )
        .withColumn("default_rate", rounded_ratio("default_count", "observed_count"))
    )


def early_settlement_rate(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    early_days: int = 30,
) -> DataFrame:
    """Return the share of loans fully repaid more than ``early_days`` before maturity, per cohort and product.

    Only loans that were disbursed by the cutoff and have at least one due date are included.
    """
    book = open_book(spark, data_dir)
    schedule_summary_df = book.per_loan(
        ["due_date", "paid_at"],
        last_due=F.max("due_date"),
        last_paid=F.max("paid_at"),
        any_open=bool_or(is_open(cutoff)),
    )
    days_before_maturity = datediff("last_due", "last_paid")
    days_saved = when(
        ~col("any_open") & (days_before_maturity > early_days), days_before_maturity
    )
    return (
        book.loans(
            "applied_month", "product", "disbursed_at", totals=schedule_summary_df
        )
        .filter(isnotnull("last_due") & (col("disbursed_at") <= lit(cutoff)))
        .groupBy("applied_month", "product")
        .agg(
            *alias_columns(
                loan_count=count("*"),
                early_count=count(days_saved),
                mean_days_early=avg(days_saved),
            )
        )
        .withColumn("early_rate", rounded_ratio("early_count", "loan_count"))
    )


def late_payment_streaks(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Find streaks of two or more consecutive late installments per loan.

    Uses gaps-and-islands grouping: the running count of preceding on-time installments is constant
    within a streak, so it serves as the streak id.
    """
    book = open_book(spark, data_dir)
    timeline = Timeline(
        book.guide(INSTALLMENTS, "disbursement_id", "due_date"),
        "disbursement_id",
        SCHEDULE_ORDER,
    )
    is_late = is_open(col("due_date"))
    windowed_df = timeline.scan(
        book.schedule("due_date", "paid_at").filter(
            is_due(cutoff) & isnotnull("disbursement_id")
        ),
        sum_before={"punctual_before": (~is_late).cast("int")},
        first_after={"has_next": lit(True)},
    )
    agg_exprs = {
        "first_installment_id": min_by("installment_id", struct(*SCHEDULE_ORDER)),
        "first_due_date": F.min("due_date"),
        "last_due_date": F.max("due_date"),
        "streak_length": count("*"),
        "delinquent_count": count_if(is_open(cutoff)),
        "is_ongoing": bool_or(isnull("has_next")),
    }
    runs_df = (
        windowed_df.filter(is_late)
        .groupBy("disbursement_id", "punctual_before")
        .agg(*alias_columns(**agg_exprs))
    )
    streaks_df = runs_df.filter("streak_length >= 2").select(
        "disbursement_id", *agg_exprs
    )
    return lookup_join(
        streaks_df,
        book.loans().select("disbursement_id"),
        timeline.hot,
        "first_installment_id",
    )


def cure_curve(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the Kaplan-Meier share of overdue installments still unpaid, per product and days overdue.

    Installments still open at the cutoff are right-censored rather than treated as never paid.
    """
    duration = datediff(least("paid_at", lit(cutoff)), "due_date")
    histogram_df = (
        open_book(spark, data_dir)
        .installments("product", "due_date", "paid_at")
        .filter(duration > 0)
        .groupBy("product", duration.alias("days_overdue"))
        .agg(
            *alias_columns(
                ended_count=count("*"), cured_count=count_if(~is_open(cutoff))
            )
        )
    )
    product_window = Window.partitionBy("product")
    survival = product(1 - col("cured_count") / col("at_risk_count")).over(
        product_window.orderBy("days_overdue")
    )
    return (
        histogram_df.withColumn(
            "at_risk_count",
            F.sum("ended_count").over(product_window.orderBy(desc("days_overdue"))),
        )
        .filter("cured_count > 0")
        .select(
            "product",
            "days_overdue",
            "at_risk_count",
            "cured_count",
            survival.alias("still_open_share"),
        )
    )
