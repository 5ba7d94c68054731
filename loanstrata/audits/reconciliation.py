"""Reconciliation checks across application decisions, disbursements and repayment schedules.

Child rows are pre-aggregated by parent key before joining, so a skewed key contributes only one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, datediff, expr, isnotnull, lit

from loanstrata.functions.numbers import or_zero
from loanstrata.operators.frames import explode_records, alias_columns, union_all
from loanstrata.plans.loan_book import open_book
from loanstrata.plans.silver import Silver
from loanstrata.tables import APPLICATIONS, DISBURSEMENTS, INSTALLMENTS

# The data model allows at most one child per parent in this relationship.
_ONE_TO_ONE_RELATION = "application_disbursements"


def children_histogram(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Count parents by their number of child rows, including zero. Orphan rows are ignored."""
    child_counts = parents.select(key).join(children.groupBy(key).count(), key, "left")
    return child_counts.groupBy(or_zero("count").alias("child_count")).agg(
        count("*").alias("parent_count")
    )


def disbursement_parent_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disbursements by application status to check that only approved applications are funded.

    Quarantined disbursements are included with ``parent_found`` set to false, so the shares sum to 1.
    """
    disbursement_counts = (
        Silver.over(spark, data_dir)
        .survivors(DISBURSEMENTS, "application_id")
        .groupBy("application_id")
        .count()
    )
    statuses = (
        open_book(spark, data_dir).applications("status").withColumn("found", lit(True))
    )
    status_counts = (
        disbursement_counts.join(statuses, "application_id", "left")
        .groupBy(isnotnull("found").alias("parent_found"), "status")
        .agg(F.sum("count").alias("disbursement_count"))
    )
    # The unpartitioned window is safe because there is only one row per status.
    return status_counts.withColumn(
        "share", expr("disbursement_count / sum(disbursement_count) OVER ()")
    )


def fk_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cardinality of each foreign key relationship, flagging applications with multiple disbursements.

    The data model allows one disbursement per application; a second one causes double counting in the metrics.
    Parents without children have a child count of 0.
    """
    book = open_book(spark, data_dir)
    relations = {
        "customer_applications": children_histogram(
            book.customers(), book.applications("customer_id"), "customer_id"
        ),
        _ONE_TO_ONE_RELATION: children_histogram(
            book.applications(), book.payouts(), "application_id"
        ),
        "disbursement_installments": children_histogram(
            book.loans(), book.schedule(), "disbursement_id"
        ),
    }
    histograms = union_all(
        df.select(lit(name).alias("relation"), "*") for name, df in relations.items()
    )
    return histograms.withColumn(
        "breaks_model", expr(f"relation = '{_ONE_TO_ONE_RELATION}' AND child_count > 1")
    )


def payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List applications that were funded without approval, funded more than once, overfunded, or approved but unfunded.

    An application with several issues is listed once, under the first that applies.
    """
    book = open_book(spark, data_dir)
    agg_exprs = alias_columns(
        loan_count=count("*"), disbursed_total=F.sum("disbursed_amount")
    )
    disbursement_totals = (
        book.payouts("disbursed_amount").groupBy("application_id").agg(*agg_exprs)
    )
    issue = expr("""
        CASE WHEN loan_count > 0 AND NOT is_approved THEN 'not_approved'
             WHEN loan_count > 1 THEN 'paid_twice'
             WHEN disbursed_total > requested_amount THEN 'overpaid'
             WHEN loan_count IS NULL AND is_approved THEN 'not_paid' END""")
    return (
        book.applications("status", "is_approved", "requested_amount")
        .join(disbursement_totals, "application_id", "left")
        .select(
            "application_id",
            "status",
            "requested_amount",
            *alias_columns(
                loan_count=or_zero("loan_count"),
                disbursed_total=or_zero("disbursed_total"),
                issue=issue,
            ),
        )
        .filter("issue IS NOT NULL")
    )


def schedule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans whose installment numbers do not run from 1 to the loan term exactly once.

    Gaps understate the amount due and duplicates overstate it. ``stray_count`` covers numbers that are unparseable
    or out of range. A loan without a valid term is expected to have no installments.
    """
    book = open_book(spark, data_dir)
    terms = book.loans("term_months").drop("application_id")
    valid_number = expr(
        "CASE WHEN installment_number BETWEEN 1 AND term_months THEN installment_number END"
    )
    # Encode installment numbers as 64-bit bitmasks so that a typical loan shuffles as a single row.
    installment_counts = (
        book.join_parents(INSTALLMENTS, book.schedule("installment_number"), terms)
        .withColumn("number", valid_number)
        .groupBy("disbursement_id", expr("number div 64"))
        .agg(
            *alias_columns(
                rows=count("*"),
                numbered=count("number"),
                bits=expr("bit_or(shiftleft(1L, number & 63))"),
            )
        )
        .groupBy("disbursement_id")
        .agg(
            *alias_columns(
                rows=F.sum("rows"),
                numbered=F.sum("numbered"),
                numbers=F.sum(bit_count("bits")),
            )
        )
    )
    return (
        terms.join(installment_counts, "disbursement_id", "left")
        .fillna(0, ["rows", "numbered", "numbers"])
        .selectExpr(
            "disbursement_id",
            "term_months",
            "rows AS installment_count",
            "greatest(term_months, 0) - numbers AS missing_count",
            "numbered - numbers AS repeated_count",
            "rows - numbered AS stray_count",
        )
        .filter("missing_count > 0 OR repeated_count > 0 OR stray_count > 0")
    )


def _find_date_order_violations(
    df: DataFrame, key: str, **rules: tuple[str, str]
) -> DataFrame:
    """Find events dated before their prerequisite. Each rule is an ``(event, prerequisite)`` pair of date columns."""
    date_diffs = explode_records(
        {
            "rule_name": name,
            "record_id": col(key),
            "days_early": datediff(prerequisite_col, event_col),
        }
        for name, (event_col, prerequisite_col) in rules.items()
    )
    return df.select(date_diffs).filter("days_early > 0")


def timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records with out-of-order dates, such as a disbursement dated before its application.

    These dates parse successfully and pass cleaning, but still distort the metrics. Equal or null dates
    are not violations.
    """
    book = open_book(spark, data_dir)
    customers = book.customers("created_at", "birth_date")
    applications = book.join_parents(
        APPLICATIONS, book.applications("customer_id", "applied_at"), customers
    )
    loans = book.loans("disbursed_at", "applied_at")
    return union_all(
        [
            _find_date_order_violations(
                customers,
                "customer_id",
                created_before_birth=("created_at", "birth_date"),
            ),
            _find_date_order_violations(
                applications,
                "application_id",
                applied_before_created=("applied_at", "created_at"),
            ),
            _find_date_order_violations(
                loans,
                "disbursement_id",
                disbursed_before_applied=("disbursed_at", "applied_at"),
            ),
            _find_date_order_violations(
                book.installments("due_date", "paid_at", "disbursed_at"),
                "installment_id",
                due_before_disbursed=("due_date", "disbursed_at"),
                paid_before_disbursed=("paid_at", "disbursed_at"),
            ),
        ]
    )
