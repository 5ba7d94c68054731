"""Point-in-time loan and customer positions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
    when,
)

from loanstrata.functions import lending
from loanstrata.functions.lending import DEFAULT_CUTOFF, NO_SCHEDULE, OPEN_STATES
from loanstrata.functions.numbers import or_zero, sum_columns
from loanstrata.operators.dedup import top_n_per_key
from loanstrata.operators.frames import alias_columns
from loanstrata.plans.loan_book import LoanBook, open_book
from loanstrata.tables import UNKNOWN_PROVINCE

_BALANCES = ("open_amount", "overdue_amount")


def loan_positions(book: LoanBook, cutoff: date, *columns: str) -> DataFrame:
    """Return loans disbursed by the cutoff, with ``columns`` and their balances and arrears as of that date."""
    is_delinquent = lending.is_delinquent(cutoff)
    due_amount = col("due_amount")
    totals_df = book.per_loan(
        ["due_date", "due_amount", "paid_at"],
        dated_count=count("due_date"),
        due_count=count_if(lending.is_due(cutoff)),
        delinquent_count=count_if(is_delinquent),
        open_amount=F.sum(
            when(isnotnull("due_date") & lending.is_open(cutoff), due_amount)
        ),
        overdue_amount=F.sum(when(is_delinquent, due_amount)),
        oldest_open_due=lending.oldest_open_due_date(cutoff),
    )
    loans_df = book.loans("disbursed_at", *columns, totals=totals_df)
    oldest_open_due = col("oldest_open_due")
    state = when(
        col("dated_count") > 0, lending.arrears_state(oldest_open_due, cutoff)
    ).otherwise(NO_SCHEDULE)
    return loans_df.filter(col("disbursed_at") <= lit(cutoff)).withColumns(
        {name: or_zero(name) for name in ("due_count", "delinquent_count", *_BALANCES)}
        | {
            "days_past_due": lending.days_past_due(oldest_open_due, cutoff),
            "loan_state": state,
        }
    )


def customer_positions(book: LoanBook, cutoff: date) -> DataFrame:
    """Return every customer with application and loan totals. Each fact table is aggregated before the join."""
    applications_df = book.applications("customer_id", "applied_at", "is_approved")
    application_totals_df = applications_df.groupBy("customer_id").agg(
        count("*").alias("application_count"),
        count_if("is_approved").alias("approved_count"),
        F.max("applied_at").alias("last_applied_at"),
    )
    loan_totals_df = (
        loan_positions(book, cutoff, "customer_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("loan_count"),
            *sum_columns(*_BALANCES),
            F.max("days_past_due").alias("max_days_past_due"),
        )
    )
    return (
        book.customers("province", "segment")
        .join(application_totals_df, "customer_id", "left")
        .join(loan_totals_df, "customer_id", "left")
        .fillna(
            0,
            [
                "application_count",
                "approved_count",
                "loan_count",
                *_BALANCES,
                "max_days_past_due",
            ],
        )
    )


def loan_snapshot(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each loan's open balance, overdue amount and arrears bucket at the cutoff.

    Days past due are measured from the oldest unpaid installment. A loan is ``closed`` if no installment is
    unpaid, and ``no_schedule`` if none has a due date.
    """
    return loan_positions(
        open_book(spark, data_dir), cutoff, "customer_id", "product"
    ).select(
        "disbursement_id",
        "application_id",
        "customer_id",
        "product",
        "due_count",
        "delinquent_count",
        *_BALANCES,
        "days_past_due",
        "loan_state",
    )


def overdue_aging(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute portfolio at risk, assigning each loan's full open balance to the bucket of its oldest arrears.

    One late installment puts the whole remaining balance at risk. ``open_share`` is the bucket's share of
    its product's open balance.
    """
    buckets_df = (
        loan_positions(open_book(spark, data_dir), cutoff, "customer_id", "product")
        .filter(col("loan_state").isin(*OPEN_STATES))
        .groupBy("product", "loan_state")
        .agg(
            *alias_columns(
                loan_count=count("*"), borrower_count=count_distinct("customer_id")
            ),
            *sum_columns(*_BALANCES),
        )
    )
    product_total = F.sum("open_amount").over(Window.partitionBy("product"))
    return buckets_df.withColumn("open_share", try_divide("open_amount", product_total))


def customer_exposure(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one row per customer with application and loan counts, open balance and maximum days past due.

    Customers without activity get zero totals. Activity of unknown customers is excluded.
    """
    return customer_positions(open_book(spark, data_dir), cutoff)


def collections_worklist(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    loans_per_province: int = 25,
) -> DataFrame:
    """Return the loans with the largest overdue amounts in each province, for its collections team.

    Each province gets up to ``loans_per_province`` loans, with ties broken by most days past due. Loans of
    unknown customers are assigned to the UNKNOWN province.
    """
    book = open_book(spark, data_dir)
    priority_order = [
        desc("overdue_amount"),
        desc("days_past_due"),
        asc("disbursement_id"),
    ]
    overdue_df = (
        loan_positions(book, cutoff, "customer_id")
        .filter("delinquent_count > 0")
        .select(
            "disbursement_id",
            "customer_id",
            F.round("overdue_amount", 2).alias("overdue_amount"),
            "days_past_due",
        )
    )
    # Each customer has one province, so a loan outside the customer's top N cannot be in the province's top N.
    # Pre-filtering per customer therefore gives the same result and keeps a house account from skewing the join.
    candidates_df = top_n_per_key(
        overdue_df,
        ["customer_id"],
        priority_order,
        loans_per_province,
        "customer_priority",
    )
    with_province_df = candidates_df.join(
        book.customers("province"), "customer_id", "left"
    )
    ranked_df = top_n_per_key(
        with_province_df.fillna(UNKNOWN_PROVINCE, ["province"]),
        ["province"],
        priority_order,
        loans_per_province,
        "priority",
    )
    return ranked_df.select("province", "priority", *overdue_df.columns)
