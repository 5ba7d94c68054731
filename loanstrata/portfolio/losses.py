"""Realised losses, from the ledger of write-offs and recoveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from loanstrata.functions.lending import DEFAULT_CUTOFF
from loanstrata.functions.numbers import sum_or_zero, usable_amount
from loanstrata.functions.parsing import decimal_number, iso_date
from loanstrata.operators.frames import alias_columns
from loanstrata.operators.integrity import REASON, ROUTE, split_by_route, with_route
from loanstrata.operators.skew import HotKeys, lookup_join
from loanstrata.plans.loan_book import LoanBook, open_book
from loanstrata.sources.outputs import replace_tables
from loanstrata.sources.raw import LOSS_LEDGER, read_raw
from loanstrata.sources.workspace import job_folder

WRITE_OFF, RECOVERY = "WRITE_OFF", "RECOVERY"
LOAN_COLUMNS = ("product", "channel", "applied_month")


def validate_ledger_entries(ledger_df: DataFrame, book: LoanBook) -> DataFrame:
    """Deduplicate entries and add loan columns, parsed ``day`` and ``money``, and the first error as ``fault``."""
    loans_df = book.loans(*LOAN_COLUMNS).select(
        "disbursement_id", *LOAN_COLUMNS, lit(True).alias("has_loan")
    )
    entries_df = lookup_join(
        ledger_df.distinct(),
        loans_df,
        HotKeys(ledger_df, "disbursement_id"),
        "entry_id",
        "left",
    ).withColumns(
        {
            "day": iso_date(col("booked_at")),
            "money": usable_amount(decimal_number(col("amount"))),
        }
    )
    validation_error = (
        when(isnull("day"), "unreadable_date")
        .when(isnull("money"), "unusable_amount")
        .when(
            ~col("entry_type").isin(WRITE_OFF, RECOVERY).eqNullSafe(True),
            "unknown_type",
        )
        .when(isnull("has_loan"), "unknown_loan")
    )
    return entries_df.withColumn("fault", validation_error).drop("has_loan")


def quarantined_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid ledger entries with their raw values and quarantine reason. No cutoff is applied."""
    ledger_df = read_raw(spark, data_dir, LOSS_LEDGER)
    invalid_df = validate_ledger_entries(ledger_df, open_book(spark, data_dir)).filter(
        isnotnull("fault")
    )
    return invalid_df.select(*ledger_df.columns, col("fault").alias(REASON))


def loan_losses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each loan's write-offs, recoveries and net loss as booked by the cutoff.

    Recoveries count even if they precede, exceed or lack a write-off, so net loss can be negative. Valid entries
    are written to ``ledger/route=clean`` and invalid ones, with their ``fault``, to ``route=quarantine``.
    """
    validated_df = validate_ledger_entries(
        read_raw(spark, data_dir, LOSS_LEDGER), open_book(spark, data_dir)
    )
    routed_tables = {
        "ledger": with_route(validated_df.withColumn(REASON, col("fault")))
    }
    stored_df = replace_tables(
        spark,
        routed_tables,
        job_folder(spark, output_dir, "losses"),
        partition_by=[ROUTE],
    )["ledger"]

    def when_entry_type(entry_type: str, column: str) -> Column:
        return when(col("entry_type") == entry_type, col(column))

    agg_exprs = alias_columns(
        written_off_at=F.min(when_entry_type(WRITE_OFF, "day")),
        entry_count=count("*"),
        written_off_amount=sum_or_zero(when_entry_type(WRITE_OFF, "money")),
        recovered_amount=sum_or_zero(when_entry_type(RECOVERY, "money")),
    )
    booked_df = split_by_route(stored_df).clean.filter(col("day") <= lit(cutoff))
    losses_df = booked_df.groupBy("disbursement_id", *LOAN_COLUMNS).agg(*agg_exprs)
    return losses_df.withColumn(
        "net_loss", F.round(col("written_off_amount") - col("recovered_amount"), 2)
    )
