"""Streaming views of the application feed. Results are independent of arrival order and micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnotnull, isnull, lit

from loanstrata.functions.lending import APPROVED, PENDING, REJECTED, has_status
from loanstrata.functions.numbers import negate_columns, sum_columns
from loanstrata.operators.changes import (
    VERSION_SCHEMA,
    get_unseen_changes,
    get_newer_changes,
)
from loanstrata.operators.cleaning import conform
from loanstrata.operators.dedup import CHANGE_ORDER
from loanstrata.operators.frames import alias_columns, union_all
from loanstrata.operators.segments import SEGMENT_KEY
from loanstrata.operators.timeline import Timeline
from loanstrata.plans.metrics import APPROVAL_RATE, aggregate_cells, aggregate_segments
from loanstrata.sources.raw import FILES_PER_BATCH, stream_raw
from loanstrata.sources.store import StoredTable, TableStore, open_store
from loanstrata.streaming.sink import drain_stream
from loanstrata.tables import APPLICATIONS

CURRENT_APPLICATIONS = StoredTable(
    "applications",
    f"{APPLICATIONS.clean_schema}, {VERSION_SCHEMA}",
    ("application_id",),
)
APPROVAL_SEGMENTS = StoredTable(
    "approval_rate",
    "segment_type STRING, segment_value STRING, approved_count BIGINT, total_count BIGINT, approval_rate DOUBLE",
)
_ERROR_COUNTS_SCHEMA = (
    "invalid_amount_count BIGINT, undated_count BIGINT, unknown_status_count BIGINT"
)
CHECKED_UPDATES = StoredTable(
    "checked_updates", f"update_id BIGINT, update_date DATE, {_ERROR_COUNTS_SCHEMA}"
)
DAILY_QUALITY = StoredTable(
    "daily_quality",
    f"update_date DATE, received_count BIGINT, update_count BIGINT, {_ERROR_COUNTS_SCHEMA}",
)
OPENINGS = StoredTable(
    "openings", f"customer_id STRING, application_id STRING, {VERSION_SCHEMA}"
)
# All openings (PENDING events) for the customers in the current micro-batch.
_AFFECTED_OPENINGS = StoredTable("touched_openings", OPENINGS.schema)
BURSTS = StoredTable(
    "bursts",
    "customer_id STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, application_count BIGINT",
    key=("customer_id",),
)

# Maximum gap between a customer's consecutive new applications within one burst.
BURST_GAP_HOURS = 72


def upsert_applications(store: TableStore, changes: DataFrame) -> DataFrame:
    """Upsert and return the changes that are newer than the stored rows, applying the silver cleaning rules."""
    newer_df = get_newer_changes(
        changes, store.read_all_versions(CURRENT_APPLICATIONS), "application_id"
    )
    return store.add(CURRENT_APPLICATIONS, conform(newer_df, APPLICATIONS))


def update_approval_rate(store: TableStore, changes: DataFrame) -> None:
    """Update the approval rate incrementally by retracting replaced rows and adding their new versions."""
    snapshot = store.snapshot()
    upserted_df = upsert_applications(store, changes)
    replaced_df = snapshot.read(
        CURRENT_APPLICATIONS, having=upserted_df.select("application_id")
    )
    retractions_df = aggregate_cells(replaced_df).withColumns(
        negate_columns("total_count", "approved_count")
    )
    deltas_df = aggregate_segments(
        union_all([aggregate_cells(upserted_df), retractions_df])
    )
    by_segment = union_all([store.read(APPROVAL_SEGMENTS), deltas_df]).groupBy(
        *SEGMENT_KEY
    )
    store.replace(
        APPROVAL_SEGMENTS,
        APPROVAL_RATE.table(
            by_segment.agg(*sum_columns("total_count", "approved_count"))
        ),
    )


def update_feed_quality(store: TableStore, changes: DataFrame) -> None:
    """Add a micro-batch to the daily quality counts. All counts except ``received_count`` exclude duplicates."""
    checks_df = conform(changes, APPLICATIONS).select(
        "update_id",
        *alias_columns(
            update_date=col("updated_at").cast("date"),
            invalid_amount_count=col("is_requested_amount_invalid").cast("bigint"),
            undated_count=isnull("applied_at").cast("bigint"),
            unknown_status_count=(~has_status(APPROVED, REJECTED, PENDING)).cast(
                "bigint"
            ),
        ),
    )
    new_updates_df = store.add(
        CHECKED_UPDATES, get_unseen_changes(checks_df, store.read(CHECKED_UPDATES))
    )
    daily_df = store.read(DAILY_QUALITY)
    received_df = checks_df.select("update_date", lit(1).alias("received_count"))
    counts_df = union_all(
        [daily_df, received_df, new_updates_df.withColumn("update_count", lit(1))]
    )
    store.replace(
        DAILY_QUALITY,
        counts_df.groupBy("update_date").agg(*sum_columns(*daily_df.columns[1:])),
    )


def update_bursts(store: TableStore, changes: DataFrame) -> None:
    """Store new PENDING rows and recompute their customers' bursts, since a late row can merge two bursts."""
    pending_df = changes.filter(has_status(PENDING) & isnotnull("customer_id"))
    incoming_df = pending_df.select("customer_id", "application_id", *CHANGE_ORDER)
    affected_keys_df = store.add(
        OPENINGS, get_unseen_changes(incoming_df, store.read(OPENINGS))
    ).select("customer_id")

    openings_df = store.replace(
        _AFFECTED_OPENINGS, store.read(OPENINGS, having=affected_keys_df)
    )
    timeline = Timeline(openings_df, "customer_id", CHANGE_ORDER)
    lagged_df = timeline.scan(
        openings_df, last_before={"previous_at": col("updated_at")}
    )
    new_burst_flag = expr(
        f"if(updated_at - previous_at <= INTERVAL '{BURST_GAP_HOURS}' HOUR, 0, 1)"
    )
    bursts_df = (
        timeline.scan(lagged_df, sum_before={"bursts_before": new_burst_flag})
        .groupBy(
            "customer_id", (col("bursts_before") + new_burst_flag).alias("burst_no")
        )
        .agg(
            *alias_columns(
                first_at=F.min("updated_at"),
                last_at=F.max("updated_at"),
                application_count=count_distinct("application_id"),
            )
        )
    )
    # Bursts only grow or merge, so the upsert always replaces an affected customer's stored bursts.
    store.add(BURSTS, bursts_df.filter("application_count >= 2"))


def stream_application_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the feed into a cleaned, typed table with the latest state of each application.

    Changes are ordered by event time, so a late-arriving change never overwrites a newer one.
    """
    store = open_store(spark, output_dir, "application_upsert")
    drain_stream(
        stream_raw(spark, data_dir, APPLICATIONS.feed, files_per_batch),
        store,
        upsert_applications,
    )
    return store.read(CURRENT_APPLICATIONS)


def stream_approval_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the approval rate per segment as decisions and corrections arrive on the feed.

    Each application is counted once, in its latest state. Segments with no remaining applications are dropped.
    """
    store = open_store(spark, output_dir, "live_approval_rate")
    drain_stream(
        stream_raw(spark, data_dir, APPLICATIONS.feed, files_per_batch),
        store,
        update_approval_rate,
    )
    return store.read(APPROVAL_SEGMENTS)


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the feed into daily counts of duplicates, invalid amounts, unparseable dates and unknown statuses.

    Rows are counted by event date, regardless of arrival time. Duplicates contribute only to ``received_count``.
    """
    store = open_store(spark, output_dir, "feed_quality")
    drain_stream(
        stream_raw(spark, data_dir, APPLICATIONS.feed, files_per_batch),
        store,
        update_feed_quality,
    )
    return store.read(DAILY_QUALITY)


def stream_application_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize the feed by customer to detect bursts of applications opened in quick succession.

    Bursts can indicate fraud or financial distress. A burst contains at least two applications and ends after a gap
    of more than three days.
    """
    store = open_store(spark, output_dir, "application_bursts")
    drain_stream(
        stream_raw(spark, data_dir, APPLICATIONS.feed, files_per_batch),
        store,
        update_bursts,
    )
    return store.read(BURSTS)
