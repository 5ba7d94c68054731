"""Point-in-time applicant history as of the application date.

Both jobs convert a customer's history into dated deltas and compute running totals, which avoids
joining each application to the customer's other applications or installments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from loanstrata.functions.numbers import sum_columns
from loanstrata.operators.frames import explode_records, union_all
from loanstrata.operators.skew import HotKeys, lookup_join
from loanstrata.operators.timeline import Timeline
from loanstrata.plans.loan_book import open_book
from loanstrata.tables import APPLICATIONS

_CUSTOMER_DATE_KEY = ("customer_id", "applied_at")


def repeat_applications(
    spark: SparkSession, data_dir: str, recent_days: int = 90
) -> DataFrame:
    """Sequence each customer's applications to distinguish new applicants, returning customers and retries.

    ``recent_count`` is the number of the customer's applications in the ``recent_days`` before the application date.
    """
    book = open_book(spark, data_dir)
    events = explode_records(
        [
            {"day": col("applied_at"), "is_application": True, "step": 0},
            {"day": date_add("applied_at", 1), "is_application": False, "step": 1},
            {
                "day": date_add("applied_at", recent_days + 1),
                "is_application": False,
                "step": -1,
            },
        ]
    )
    event_rows, sample_source = (
        read(APPLICATIONS, *_CUSTOMER_DATE_KEY, "status")
        .dropna(subset=_CUSTOMER_DATE_KEY)
        .select("*", events)
        for read in (book.facts, book.guide)
    )
    # Keeping one event per application preserves the distribution and limits the stored sample to 1% of the table.
    sample_source = sample_source.filter(
        col("step") == pmod(xxhash64("application_id"), lit(3)) - 1
    )
    is_application = col("is_application")
    history = Timeline(
        sample_source,
        "customer_id",
        ["day", "is_application", "application_id", "step"],
    ).scan(
        event_rows,
        sum_before={
            "earlier_count": is_application.cast("int"),
            "recent_count": col("step"),
        },
        last_before={
            "previous": when(
                is_application, struct("application_id", "status", "applied_at")
            )
        },
    )
    return history.filter(is_application).selectExpr(
        "application_id",
        "customer_id",
        "earlier_count + 1 AS sequence_no",
        "previous.application_id AS previous_application_id",
        "previous.status AS previous_status",
        "datediff(applied_at, previous.applied_at) AS days_since_previous",
        "recent_count",
    )


def arrears_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's due and delinquent installments as of the application date.

    An overdue installment adds 1 on its due date and subtracts 1 when paid. Deltas are aggregated per day first,
    so a customer's window has at most one row per day, however many installments a house account has.
    """
    book = open_book(spark, data_dir)
    applications = book.applications(*_CUSTOMER_DATE_KEY, "is_approved").dropna(
        subset=_CUSTOMER_DATE_KEY
    )
    paid_late = col("paid_at") > col("due_date")
    due_event = {
        "day": col("due_date"),
        "due": 1,
        "delinquent": coalesce(paid_late.cast("int"), lit(1)),
    }
    cure_event = {"day": when(paid_late, col("paid_at")), "due": 0, "delinquent": -1}
    installments = book.installments("customer_id", "due_date", "paid_at")
    deltas = installments.select(
        "customer_id", explode_records([due_event, cure_event])
    ).dropna(subset=["customer_id", "day"])
    application_events = applications.select(
        "customer_id", col("applied_at").alias("day"), lit(1).alias("asked")
    )

    running_window = Window.partitionBy("customer_id").orderBy("day")
    daily_counts = (
        union_all([deltas, application_events])
        .groupBy("customer_id", "day")
        .agg(*sum_columns("due", "delinquent", "asked"))
        .withColumns(
            {
                "due_count": F.sum("due").over(running_window),
                "delinquent_count": F.sum("delinquent").over(running_window),
            }
        )
        .filter("asked > 0")
        .select(
            "customer_id",
            col("day").alias("applied_at"),
            "due_count",
            "delinquent_count",
        )
    )
    joined = lookup_join(
        applications,
        daily_counts,
        HotKeys(book.guide(APPLICATIONS, *_CUSTOMER_DATE_KEY), *_CUSTOMER_DATE_KEY),
        "application_id",
    )
    return joined.select(*applications.columns, "due_count", "delinquent_count")
