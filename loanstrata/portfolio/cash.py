"""Disbursement and repayment cash flows, and the effective cost of borrowing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    first,
    isnull,
    lit,
    struct,
    when,
)

from loanstrata.functions.discounting import annual_growth_factor
from loanstrata.functions.lending import DEFAULT_CUTOFF, is_open
from loanstrata.functions.numbers import sum_or_zero, sum_columns
from loanstrata.functions.periods import month_start
from loanstrata.operators.frames import explode_records, alias_columns, union_all
from loanstrata.plans.loan_book import open_book

DAYS_PER_YEAR = 365


def monthly_cash_flow(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return disbursed, scheduled, open and collected amounts per product and month, including future months.

    Disbursements and collections up to the cutoff are attributed to the month they occurred. Scheduled and open
    amounts are attributed to the month they fall due.
    """
    book = open_book(spark, data_dir)
    loans_df = book.loans("product", "disbursed_at", "disbursed_amount")
    disbursements_df = loans_df.filter(col("disbursed_at") <= lit(cutoff)).select(
        "product", month_start("disbursed_at").alias("flow_month"), "disbursed_amount"
    )
    scheduled_flow = {
        "flow_month": month_start("due_date"),
        "scheduled_amount": col("due_amount"),
        "open_amount": when(is_open(cutoff), col("due_amount")),
        "collected_amount": 0.0,
    }
    collected_flow = {
        "flow_month": when(~is_open(cutoff), month_start("paid_at")),
        "scheduled_amount": 0.0,
        "open_amount": 0.0,
        "collected_amount": col("paid_amount"),
    }
    installments_df = book.installments(
        "product", "due_date", "due_amount", "paid_at", "paid_amount"
    )
    repayments_df = installments_df.select(
        "product", explode_records([scheduled_flow, collected_flow])
    )
    cumulative_window = Window.partitionBy("product").orderBy("flow_month")
    return (
        union_all([disbursements_df, repayments_df.filter("flow_month IS NOT NULL")])
        .groupBy("product", "flow_month")
        .agg(
            *sum_columns(
                "disbursed_amount",
                "scheduled_amount",
                "open_amount",
                "collected_amount",
            )
        )
        .withColumn(
            "collected_to_date", F.sum("collected_amount").over(cumulative_window)
        )
    )


def payment_shortfalls(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarise underpaid and overpaid installments per product and payment month.

    A payment of any amount clears an installment's delinquency, so shortfalls are only reported here.
    """
    excess = col("paid_amount") - col("due_amount")
    return (
        open_book(spark, data_dir)
        .installments("product", "due_amount", "paid_at", "paid_amount")
        .filter(~is_open(cutoff))
        .groupBy("product", month_start("paid_at").alias("paid_month"))
        .agg(
            *alias_columns(
                payment_count=count("*"),
                unreadable_count=count_if(isnull(excess)),
                short_count=count_if(excess < 0),
                short_amount=sum_or_zero(when(excess < 0, -excess)),
                excess_count=count_if(excess > 0),
                excess_amount=sum_or_zero(when(excess > 0, excess)),
            )
        )
    )


def effective_annual_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve each loan's effective annual rate from its disbursement and schedule, alongside the stated flat rate.

    ``annual_factor`` is one plus the effective rate. Installments are pre-aggregated by due date,
    so even a pooled loan has at most one cash flow per day.
    """
    book = open_book(spark, data_dir)
    daily_flows_df = (
        book.schedule("due_date", "due_amount")
        .filter("due_amount > 0")
        .groupBy("disbursement_id", "due_date")
        .agg(*alias_columns(amount=F.sum("due_amount"), installments=count("*")))
    )
    cash_flow = struct(
        (datediff("due_date", "disbursed_at") / DAYS_PER_YEAR).alias("years"), "amount"
    )
    return (
        book.loans("disbursed_at", "disbursed_amount", "annual_interest_rate")
        # Use a sort-merge join: broadcasting the daily flows would run the solver on only the few loan partitions.
        .join(daily_flows_df.hint("merge"), "disbursement_id")
        .filter("disbursed_amount > 0 AND due_date > disbursed_at")
        .groupBy("disbursement_id")
        .agg(
            first("annual_interest_rate").alias("annual_interest_rate"),
            F.sum("installments").alias("flow_count"),
            annual_growth_factor(
                collect_list(cash_flow), first("disbursed_amount")
            ).alias("annual_factor"),
        )
    )
