"""Streaming interval join of approvals and payouts, which may arrive in either order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from loanstrata.concurrency import run_concurrently
from loanstrata.functions.lending import APPROVED
from loanstrata.functions.periods import time_bucket, whole_seconds_between
from loanstrata.operators.changes import (
    VERSION_SCHEMA,
    filter_recent_rows,
    get_unseen_changes,
)
from loanstrata.operators.frames import union_all
from loanstrata.operators.skew import salted_join
from loanstrata.sources.raw import FILES_PER_BATCH, stream_raw
from loanstrata.sources.store import StoredTable, TableStore, open_store
from loanstrata.streaming.sink import drain_stream
from loanstrata.tables import APPLICATIONS, DISBURSEMENTS

# Maximum time from an approval to a matching payout, in 24-hour days.
MATCH_DAYS = 21

APPROVALS = StoredTable("approvals", f"application_id STRING, {VERSION_SCHEMA}")
PAYOUTS = StoredTable(
    "payouts", f"application_id STRING, disbursement_id STRING, {VERSION_SCHEMA}"
)
MATCHES = StoredTable(
    "matches",
    "approval_update_id BIGINT, payout_update_id BIGINT, application_id STRING, disbursement_id STRING, "
    "wait_seconds BIGINT",
)


def union_approvals_and_payouts(
    application_feed: DataFrame, disbursement_feed: DataFrame
) -> DataFrame:
    """Union approvals and payouts into one event stream with an ``is_payout`` flag."""
    columns = ("application_id", "update_id", "updated_at")
    approvals_df = application_feed.filter(col("status") == APPROVED).select(
        *columns, lit(False).alias("is_payout")
    )
    payouts_df = disbursement_feed.filter("application_id IS NOT NULL")
    return union_all(
        [
            approvals_df,
            payouts_df.select(
                *columns, "disbursement_id", lit(True).alias("is_payout")
            ),
        ]
    )


def _join_approvals_to_payouts(
    approvals_df: DataFrame, payouts_df: DataFrame
) -> DataFrame:
    """Join on application ID and time bucket so that only events close in time are compared."""
    bucket = time_bucket("updated_at", MATCH_DAYS)
    bucketed_approvals_df = approvals_df.select(
        "application_id",
        explode(array(bucket, bucket + 1)).alias("slot"),
        col("update_id").alias("approval_update_id"),
        col("updated_at").alias("approved_at"),
    )
    bucketed_payouts_df = payouts_df.withColumn("slot", bucket).withColumnRenamed(
        "update_id", "payout_update_id"
    )
    return (
        salted_join(
            bucketed_approvals_df,
            bucketed_payouts_df,
            ["application_id", "slot"],
            "approval_update_id",
            "payout_update_id",
        )
        .filter(
            f"updated_at - approved_at BETWEEN INTERVAL '0' DAY AND INTERVAL '{MATCH_DAYS}' DAY"
        )
        .withColumn("wait_seconds", whole_seconds_between("approved_at", "updated_at"))
    )


def match_payouts(store: TableStore, events: DataFrame) -> None:
    """Store unseen events and append exactly those matches in which at least one side is new."""
    existing_approvals_df = store.read(APPROVALS)

    def append_unseen_events(table: StoredTable, condition: str) -> DataFrame:
        return store.add(
            table, get_unseen_changes(events.filter(condition), store.read(table))
        )

    new_approvals_df, new_payouts_df = run_concurrently(
        store.spark,
        [
            partial(append_unseen_events, APPROVALS, "NOT is_payout"),
            partial(append_unseen_events, PAYOUTS, "is_payout"),
        ],
    )
    # Skip reading stored events that are too old to match any new event.
    payouts_df = filter_recent_rows(store.read(PAYOUTS), new_approvals_df, "updated_at")
    lower_bounds_df = new_payouts_df.selectExpr(
        f"updated_at - INTERVAL '{MATCH_DAYS}' DAY AS updated_at"
    )
    approvals_df = filter_recent_rows(
        existing_approvals_df, lower_bounds_df, "updated_at"
    )
    store.add(
        MATCHES,
        union_all(
            [
                _join_approvals_to_payouts(new_approvals_df, payouts_df),
                _join_approvals_to_payouts(approvals_df, new_payouts_df),
            ]
        ),
    )


def stream_disbursement_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream both feeds and match approvals to subsequent payouts, recording the wait time for each pair.

    This tracks time to disbursement as events arrive. A payout matches every approval of the same application in
    the preceding three weeks, and each pair is appended once.
    """
    feeds = (
        stream_raw(spark, data_dir, spec.feed, files_per_batch)
        for spec in (APPLICATIONS, DISBURSEMENTS)
    )
    store = open_store(spark, output_dir, "payout_matching")
    drain_stream(union_approvals_and_payouts(*feeds), store, match_payouts)
    return store.read(MATCHES)
