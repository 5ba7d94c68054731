"""An audit table of all fact rows excluded from the clean tables because of a foreign key violation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from loanstrata.operators.frames import union_all
from loanstrata.operators.integrity import (
    REASON,
    ROUTE,
    check_parents,
    split_by_route,
    with_route,
)
from loanstrata.plans.loan_book import FACTS, LoanBook, open_book
from loanstrata.plans.silver import CHECKED_TABLES, Silver
from loanstrata.sources.files import Folder
from loanstrata.sources.outputs import replace_tables
from loanstrata.sources.workspace import job_folder
from loanstrata.tables import APPLICATIONS, DISBURSEMENTS, FACT_TABLES, INSTALLMENTS


def get_quarantined_rows(silver: Silver) -> DataFrame:
    """Return all quarantined rows with their original columns, plus source table, record id, parent id and reason."""
    return union_all(
        silver.checked(spec)
        .filter(isnotnull(REASON))
        .withColumns(
            {
                "source_table": lit(spec.name),
                "record_id": col(spec.key),
                "parent_id": col(spec.parent.key),
            }
        )
        for spec in CHECKED_TABLES
    )


def append_quarantine(df: DataFrame, output_dir: str) -> DataFrame:
    """Append records not already in ``<output_dir>/quarantine`` and return the full table.

    The table is partitioned by source table and reason. It is append-only, so each record stays as it
    was when first quarantined. The write is idempotent: rerunning or resuming a load adds no duplicates.
    """
    spark = df.sparkSession
    path = f"{output_dir}/quarantine"
    if Folder(spark, output_dir).has("quarantine"):
        existing_df = spark.read.schema(df.schema).parquet(path)
        join_condition = [
            df.source_table == existing_df.source_table,
            df.record_id.eqNullSafe(existing_df.record_id),
        ]
        df = df.join(existing_df, join_condition, "left_anti")
    partition_columns = ["source_table", REASON]
    # Each task holds only a few rejected rows; rebalance to avoid writing a small file per task and reason.
    df.hint("rebalance").write.parquet(
        path, mode="append", partitionBy=partition_columns
    )
    return spark.read.schema(df.schema).parquet(path)


def quarantine_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append rejected disbursements and installments to the quarantine table and list all its records.

    This shows auditors which rows the metrics exclude and why: a missing foreign key, an unknown parent, or a
    quarantined parent.
    """
    rejected_df = get_quarantined_rows(Silver.over(spark, data_dir))
    quarantine_df = append_quarantine(
        rejected_df, job_folder(spark, output_dir, "landing")
    )
    return quarantine_df.select("source_table", "record_id", "parent_id", REASON)


def check_customers(book: LoanBook) -> dict[str, DataFrame]:
    """Return the three fact tables by name, with ``reason`` set where the root application has no known customer.

    This is the only foreign key that silver does not enforce. Every row includes the root application's
    ``application_id`` and ``customer_id``.
    """
    facts = {spec: book.facts(spec, *FACTS[spec]) for spec in FACT_TABLES}
    root_columns = ("application_id", "customer_id", REASON)
    hot_keys = book.hot_parents(APPLICATIONS)
    applications = check_parents(
        facts[APPLICATIONS], book.customers(), hot_keys, "application_id"
    )
    loans = book.join_parents(
        DISBURSEMENTS, facts[DISBURSEMENTS], applications.select(*root_columns)
    )
    installments = book.join_parents(
        INSTALLMENTS,
        facts[INSTALLMENTS],
        loans.select("disbursement_id", *root_columns),
    )
    return {
        APPLICATIONS.name: applications,
        DISBURSEMENTS.name: loans,
        INSTALLMENTS.name: installments,
    }


def customer_quarantine_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List applications with unknown customers, and the loans and installments that would be quarantined with them.

    Valid and rejected rows are written with all their columns to
    ``customer_cascade/<table>/route=clean`` and ``route=quarantine``, respectively.
    """
    routed_tables = {
        name: with_route(df)
        for name, df in check_customers(open_book(spark, data_dir)).items()
    }
    job_dir = job_folder(spark, output_dir, "cascade")
    routed_tables = replace_tables(
        spark, routed_tables, f"{job_dir}/customer_cascade", partition_by=[ROUTE]
    )
    return union_all(
        split_by_route(routed_tables[spec.name]).quarantined.select(
            lit(spec.name).alias("source_table"),
            col(spec.key).alias("record_id"),
            "application_id",
            "customer_id",
        )
        for spec in FACT_TABLES
    )
