"""Streaming views of the installment feed. Results are independent of arrival order and micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from loanstrata.concurrency import run_concurrently
from loanstrata.functions.lending import is_delinquent, is_due
from loanstrata.functions.numbers import sum_or_zero, sum_columns
from loanstrata.incremental.silver_upkeep import IncrementalSilver, pending_changes
from loanstrata.operators.changes import (
    VERSION_SCHEMA,
    advance_progress,
    get_unseen_changes,
    with_null_version,
    get_newer_changes,
    build_signed_deltas,
)
from loanstrata.operators.cleaning import conform, enforce_primary_key
from loanstrata.operators.frames import alias_columns, union_all
from loanstrata.operators.integrity import REASON, check_parents
from loanstrata.operators.skew import HotKeys
from loanstrata.plans.silver import Silver
from loanstrata.sources.raw import FILES_PER_BATCH, RawTables, read_raw, stream_raw
from loanstrata.sources.store import StoredTable, TableStore, open_store
from loanstrata.sources.workspace import materialize
from loanstrata.streaming.sink import drain_stream
from loanstrata.tables import APPLICATIONS, DISBURSEMENTS, INSTALLMENTS

# Default as-of date for streaming arrears reports.
LIVE_CUTOFF = date(2026, 3, 14)

_CHANGE_SCHEMA = f"{VERSION_SCHEMA}, {INSTALLMENTS.clean_schema}"
CLEAN_CHANGES = StoredTable("clean", _CHANGE_SCHEMA)
QUARANTINED_CHANGES = StoredTable("quarantine", f"{_CHANGE_SCHEMA}, {REASON} STRING")

CURRENT_INSTALLMENTS = StoredTable(
    "installments",
    f"installment_id STRING, disbursement_id STRING, due_date DATE, paid_at DATE, {VERSION_SCHEMA}",
    key=("installment_id",),
)
# Signed deltas that sum to a loan's installment counts. ``open_since`` is the due date if delinquent, otherwise null.
LOAN_ENTRIES = StoredTable(
    "loan_entries",
    "disbursement_id STRING, open_since DATE, installment_count BIGINT, due_count BIGINT",
)
# Loans with no remaining installments are retained with an installment_count of 0.
LOAN_ARREARS = StoredTable(
    "loan_arrears",
    "disbursement_id STRING, installment_count BIGINT, due_count BIGINT, delinquent_count BIGINT, "
    "oldest_open_due_date DATE",
    key=("disbursement_id",),
)


def upsert_current_loans(
    store: TableStore, raw_tables: Mapping[str, DataFrame]
) -> None:
    """Sync the stored applications and disbursements with their feeds, writing only changed rows."""
    silver = IncrementalSilver(store)
    tables = (APPLICATIONS, DISBURSEMENTS)
    if store.is_new:
        silver.load(Silver(raw_tables), tables)
        store.commit()
    batches, changes = pending_changes(store, raw_tables, tables)
    if batches:
        silver.merge_loans(changes)
        store.commit(**advance_progress(store.progress, batches))


def route_installments(store: TableStore, changes: DataFrame) -> None:
    """Append each unseen change to the clean table, or to the quarantine table with its rejection reason."""
    processed_df = union_all(
        [store.read(CLEAN_CHANGES), store.read(QUARANTINED_CHANGES)]
    )
    new_df = conform(get_unseen_changes(changes, processed_df), INSTALLMENTS)
    loans_df = IncrementalSilver(store).read(
        DISBURSEMENTS, having=changes.select("disbursement_id")
    )
    validated_df = materialize(
        check_parents(
            new_df, loans_df, HotKeys(changes, "disbursement_id"), "update_id"
        )
    )
    routes = {CLEAN_CHANGES: isnull(REASON), QUARANTINED_CHANGES: isnotnull(REASON)}
    run_concurrently(
        store.spark,
        [
            partial(store.add, table, validated_df.filter(condition))
            for table, condition in routes.items()
        ],
    )


def stream_installment_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate streamed installment changes against stored disbursements and return each change with its route.

    Disbursements are refreshed at the start of each run. Each change is routed once, on arrival.
    """
    store = open_store(spark, output_dir, "installment_routing")
    upsert_current_loans(store, RawTables(spark, data_dir))
    drain_stream(
        stream_raw(spark, data_dir, INSTALLMENTS.feed, files_per_batch),
        store,
        route_installments,
    )
    return union_all(
        [store.read(CLEAN_CHANGES), store.read(QUARANTINED_CHANGES)]
    ).select(
        "update_id",
        "installment_id",
        "disbursement_id",
        "due_date",
        "paid_at",
        "is_paid",
        coalesce(REASON, lit("clean")).alias("route"),
    )


def _build_loan_entries(installments_df: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate installments by loan and ``open_since``. The ``sign`` column is 1 to add a row and -1 to retract it."""
    return (
        installments_df.filter("disbursement_id IS NOT NULL")
        .groupBy(
            "disbursement_id",
            when(is_delinquent(cutoff), col("due_date")).alias("open_since"),
        )
        .agg(
            *alias_columns(
                installment_count=F.sum("sign"),
                due_count=sum_or_zero(when(is_due(cutoff), col("sign"))),
            )
        )
    )


def _aggregate_arrears(net_entries_df: DataFrame) -> DataFrame:
    """Build ``LOAN_ARREARS`` from one net entry per loan and ``open_since``. Dates that net to zero are not open."""
    return net_entries_df.groupBy("disbursement_id").agg(
        *sum_columns("installment_count", "due_count"),
        expr("sum(if(open_since IS NULL, 0, installment_count)) AS delinquent_count"),
        expr(
            "min(open_since) FILTER (WHERE installment_count > 0) AS oldest_open_due_date"
        ),
    )


def initialize_loan_arrears(
    store: TableStore, extract_df: DataFrame, cutoff: date
) -> None:
    """Load the extract into a new store. An existing store must have been built with the same cutoff."""
    store.require(cutoff=str(cutoff))
    if store.is_new:
        deduplicated_df = enforce_primary_key(
            extract_df, INSTALLMENTS, ["disbursement_id", "due_date", "paid_at"]
        )
        installments_df = store.replace(
            CURRENT_INSTALLMENTS,
            with_null_version(conform(deduplicated_df, INSTALLMENTS)),
        )
        entries_df = store.replace(
            LOAN_ENTRIES,
            _build_loan_entries(installments_df.withColumn("sign", lit(1)), cutoff),
        )
        store.replace(LOAN_ARREARS, _aggregate_arrears(entries_df))
        store.commit()


def update_loan_arrears(store: TableStore, changes: DataFrame) -> None:
    """Upsert changes and apply their deltas to each loan's arrears, without recounting even a pooled loan's schedule."""
    snapshot = store.snapshot()
    newer_df = get_newer_changes(
        changes, snapshot.read_all_versions(CURRENT_INSTALLMENTS), "installment_id"
    )
    upserted_df = store.add(CURRENT_INSTALLMENTS, conform(newer_df, INSTALLMENTS))
    replaced_df = snapshot.read(
        CURRENT_INSTALLMENTS, having=upserted_df.select("installment_id")
    )

    cutoff = date.fromisoformat(store.progress["cutoff"])
    affected_keys_df = store.add(
        LOAN_ENTRIES,
        _build_loan_entries(build_signed_deltas(upserted_df, replaced_df), cutoff),
    ).select("disbursement_id")
    by_loan_and_date = store.read(LOAN_ENTRIES, having=affected_keys_df).groupBy(
        "disbursement_id", "open_since"
    )
    store.add(
        LOAN_ARREARS,
        _aggregate_arrears(
            by_loan_and_date.agg(*sum_columns("installment_count", "due_count"))
        ),
    )


def stream_loan_arrears(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    cutoff: date = LIVE_CUTOFF,
) -> DataFrame:
    """Maintain each loan's arrears as of ``cutoff`` from streamed payments, bounced payments and new schedules.

    The first run loads the extract. A change can reverse a payment or move an installment to another loan.
    Loans are not validated against disbursements.
    """
    store = open_store(spark, output_dir, "loan_arrears")
    initialize_loan_arrears(store, read_raw(spark, data_dir, INSTALLMENTS.name), cutoff)
    drain_stream(
        stream_raw(spark, data_dir, INSTALLMENTS.feed, files_per_batch),
        store,
        update_loan_arrears,
    )
    return store.read(LOAN_ARREARS).filter("installment_count > 0")
