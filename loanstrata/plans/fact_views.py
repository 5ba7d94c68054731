"""SQL access to the star schema and the two wide fact tables that hold the derived business columns."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanstrata.concurrency import run_concurrently
from loanstrata.functions.lending import DEFAULT_CUTOFF
from loanstrata.plans.facts import installment_rows, loan_rows
from loanstrata.plans.loan_book import LoanBook
from loanstrata.plans.silver import Silver, write_silver
from loanstrata.plans.star_schema import publish_views
from loanstrata.sources.outputs import replace_tables
from loanstrata.sources.raw import RawTables
from loanstrata.sources.workspace import job_folder

DELINQUENCY_BY_PAYOUT_DELAY = """
SELECT *, round(try_divide(delinquent_count, due_count), 4) AS delinquency_rate
FROM (
    SELECT product, days_to_disbursement, count(*) AS loan_count,
           coalesce(sum(due), 0) AS due_count, coalesce(sum(delinquent), 0) AS delinquent_count
    FROM loan_facts LEFT JOIN (
        SELECT disbursement_id, count_if(is_due) AS due, count_if(is_delinquent) AS delinquent
        FROM installment_facts GROUP BY disbursement_id
    ) USING (disbursement_id)
    GROUP BY product, days_to_disbursement
)"""


def build_wide_facts(book: LoanBook, cutoff: date) -> dict[str, DataFrame]:
    """Build the two wide fact tables, keyed by view name."""
    return {
        "loan_facts": loan_rows(book),
        "installment_facts": installment_rows(book, cutoff),
    }


def fact_views_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    statement: str = DELINQUENCY_BY_PAYOUT_DELAY,
) -> DataFrame:
    """Write silver and the two wide fact tables, register all seven views, and run a SQL statement against them.

    The default statement reports delinquency by product and disbursement lag. The views are session-scoped.
    """
    raw_tables = RawTables(spark, data_dir)
    job_dir = job_folder(spark, output_dir, "layers")
    silver_task = partial(write_silver, spark, Silver(raw_tables), f"{job_dir}/silver")
    facts_task = partial(
        replace_tables,
        spark,
        build_wide_facts(LoanBook(raw_tables), cutoff),
        f"{job_dir}/facts",
    )
    silver, facts = run_concurrently(spark, [silver_task, facts_task])
    publish_views(silver, facts)
    return spark.sql(statement)
