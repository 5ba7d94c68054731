"""Decision metrics from the application feed: time to decision and approval rate restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, struct

from loanstrata.functions.lending import APPROVED, PENDING, REJECTED
from loanstrata.functions.numbers import rounded_ratio
from loanstrata.functions.periods import hours_between
from loanstrata.operators.dedup import CHANGE_ORDER, min_row_per_key, latest_per_key
from loanstrata.operators.frames import explode_records, alias_columns
from loanstrata.operators.skew import HotKeys, lookup_join
from loanstrata.plans.loan_book import derive_facts, open_book
from loanstrata.sources.raw import read_raw
from loanstrata.tables import APPLICATIONS


def approval_rate_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly cohort's approval rate before and after applying all feed changes to the extract.

    This shows how much published metrics will be restated. A date correction can move an application to another
    cohort, but ``decided_count`` is attributed to the cohort in which it was pending.
    """
    columns = ("applied_month", "status")
    latest_changes = latest_per_key(
        read_raw(spark, data_dir, APPLICATIONS.feed), "application_id"
    )
    old = (
        open_book(spark, data_dir)
        .applications(*columns)
        .select("application_id", struct(*columns).alias("old"))
    )
    new = derive_facts(latest_changes, APPLICATIONS, *columns).select(
        "application_id", struct(*columns).alias("new")
    )
    joined = old.join(new, "application_id", "full")
    is_decided = (col("old.status") == PENDING) & col("new.status").isin(
        APPROVED, REJECTED
    )
    sides = explode_records(
        [
            {"side": "before", "standing": col("old"), "decided": is_decided},
            {"side": "after", "standing": coalesce("new", "old"), "decided": False},
        ]
    )
    aggregates = []
    for side in ("before", "after"):
        side_filter = col("side") == side
        total = count_if(side_filter)
        approved = count_if(side_filter & (col("standing.status") == APPROVED))
        rate = rounded_ratio(approved, total)
        aggregates += [
            total.alias(f"total_{side}"),
            approved.alias(f"approved_{side}"),
            rate.alias(f"rate_{side}"),
        ]
    return (
        joined.select(sides)
        .filter("standing IS NOT NULL")
        .groupBy("standing.applied_month")
        .agg(*aggregates, count_if("decided").alias("decided_count"))
    )


def pending_decision_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait times per channel, from an application's first PENDING row to the first subsequent decision.

    The channel comes from the first PENDING row. Undecided applications count as opened but have no wait time.
    """
    feed = read_raw(spark, data_dir, APPLICATIONS.feed)
    pending = feed.filter(col("status") == PENDING).select(
        "application_id", *CHANGE_ORDER, "channel"
    )
    first_pending = min_row_per_key(
        pending, "application_id", order=CHANGE_ORDER
    ).withColumnsRenamed({"updated_at": "opened_at", "update_id": "opened_by"})
    decisions = feed.filter(col("status").isin(APPROVED, REJECTED)).select(
        "application_id", *CHANGE_ORDER, "status"
    )
    later_decisions = lookup_join(
        decisions.distinct(),
        first_pending,
        HotKeys(decisions, "application_id"),
        "update_id",
    ).filter(
        "updated_at > opened_at OR (updated_at = opened_at AND update_id > opened_by)"
    )
    first_decisions = min_row_per_key(
        later_decisions.select(*decisions.columns), "application_id", order=CHANGE_ORDER
    )
    wait_hours = hours_between("opened_at", "updated_at")
    return (
        first_pending.join(first_decisions, "application_id", "left")
        .groupBy("channel")
        .agg(
            *alias_columns(
                opened_count=count("*"),
                decided_count=count("status"),
                approved_count=count_if(col("status") == APPROVED),
                mean_wait_hours=avg(wait_hours),
                max_wait_hours=F.max(wait_hours),
            )
        )
    )
