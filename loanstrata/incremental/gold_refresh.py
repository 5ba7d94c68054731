"""Incremental refresh of the three gold metrics, with the same results as a full reload.

Installments are the largest table, so they are never fully re-aggregated: the rows a batch replaces
are subtracted from stored per-loan counts and its new rows are added. Segment metrics are maintained
the same way: the previous contributions of the affected applications are retracted and their new
contributions are added. Correcting an application can therefore move its installment counts to
another segment without reading any installments.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from loanstrata.concurrency import run_concurrently
from loanstrata.functions.lending import DEFAULT_CUTOFF, is_due, is_open
from loanstrata.functions.numbers import negate_columns, sum_or_zero, sum_columns
from loanstrata.incremental.silver_upkeep import Changes, IncrementalSilver, MergeResult
from loanstrata.operators.changes import (
    get_pending_batches,
    advance_progress,
    upsert_rows,
    build_signed_deltas,
)
from loanstrata.operators.frames import alias_columns, union_all
from loanstrata.operators.segments import SEGMENT_KEY, is_total
from loanstrata.plans.metrics import (
    MEASURES,
    METRICS,
    arrears_per_loan,
    aggregate_cells,
    aggregate_segments,
    stack_metrics,
    with_metric_values,
)
from loanstrata.plans.silver import Silver
from loanstrata.sources.raw import RawTables
from loanstrata.sources.store import StoredTable, TableStore, open_store
from loanstrata.tables import APPLICATIONS, DISBURSEMENTS, FACT_TABLES, INSTALLMENTS

log = logging.getLogger(__name__)

# Signed deltas; sum them per loan to get the current counts.
LOAN_COUNTS = StoredTable(
    "loan_counts", "disbursement_id STRING, due_count BIGINT, delinquent_count BIGINT"
)
# One row per batch and segment, with the three metrics and their underlying measures. Rows from the initial load
# have a null batch_no.
PUBLISHED_METRICS = StoredTable(
    "metrics",
    "batch_no INT, segment_type STRING, segment_value STRING, "
    + ", ".join(
        [f"{name} BIGINT" for name in MEASURES]
        + [f"{metric.value} DOUBLE" for metric in METRICS]
    ),
    key=("batch_no",),
)


def refresh_gold(
    store: TableStore, raw: Mapping[str, DataFrame], cutoff: date = DEFAULT_CUTOFF
) -> None:
    """Load the extracts if the store is new, then apply and publish each pending batch.

    If the last processed batch has new rows because its feeds landed separately, it is completed and republished.
    New rows in earlier batches are rejected, because they would invalidate the metrics published since.
    """
    store.require(cutoff=str(cutoff))
    if store.is_new:
        silver = IncrementalSilver(store)
        silver.load(Silver(raw))
        counts = store.replace(
            LOAN_COUNTS, arrears_per_loan(silver.read(INSTALLMENTS), cutoff)
        )
        _publish_metrics(
            store,
            _aggregate_segment_measures(
                silver.read(APPLICATIONS), silver.read(DISBURSEMENTS), counts
            ),
            None,
        )
        store.commit()

    feeds = {spec: raw[spec.feed] for spec in FACT_TABLES}
    last_batch_no = store.progress.get("batch_no")
    pending = get_pending_batches(
        union_all(feeds.values()),
        store.progress,
        None if last_batch_no is None else last_batch_no - 1,
    )
    for batch_no, row_count in pending.items():
        batch = {
            spec: feed.filter(col("batch_no") == batch_no)
            for spec, feed in feeds.items()
        }
        _apply_batch(store, batch_no, batch, cutoff)
        store.commit(**advance_progress(store.progress, {batch_no: row_count}))
        log.info("published the metrics of batch %s", batch_no)


def _publish_metrics(
    store: TableStore, segments: DataFrame, batch_no: int | None
) -> None:
    store.add(
        PUBLISHED_METRICS,
        with_metric_values(segments).withColumn("batch_no", lit(batch_no)),
    )


def _apply_batch(
    store: TableStore, batch_no: int, batch: Changes, cutoff: date
) -> None:
    """Apply a batch to silver, loan counts and metrics. Affected rows are read once from the pre-batch snapshot."""
    snapshot = store.snapshot()
    merge = IncrementalSilver(store).merge(batch)
    # A reassigned disbursement affects both its old and its new application.
    affected_ids = union_all(
        df.select("application_id")
        for df in (merge.applications, merge.payouts, merge.former_payouts)
    )

    def stage_applications() -> DataFrame:
        return store.stage(
            "touched_applications",
            IncrementalSilver(snapshot).read(APPLICATIONS, having=affected_ids),
        )

    def stage_loans() -> tuple[DataFrame, DataFrame]:
        affected_loans = store.stage(
            "touched_loans",
            IncrementalSilver(snapshot).read(DISBURSEMENTS, having=affected_ids),
        )
        loan_ids = union_all(
            df.select("disbursement_id") for df in (affected_loans, merge.payouts)
        )
        return affected_loans, store.stage(
            "touched_counts", snapshot.read(LOAN_COUNTS, having=loan_ids)
        )

    write_deltas = partial(store.add, LOAN_COUNTS, _loan_count_deltas(merge, cutoff))
    applications, (disbursements, counts), deltas = run_concurrently(
        store.spark, [stage_applications, stage_loans, write_deltas]
    )

    previous = snapshot.read(PUBLISHED_METRICS).filter(
        col("batch_no").eqNullSafe(snapshot.progress.get("batch_no"))
    )
    retractions = _aggregate_segment_measures(
        applications, disbursements, counts
    ).withColumns(negate_columns(*MEASURES))
    additions = _aggregate_segment_measures(
        upsert_rows(applications, merge.applications, APPLICATIONS.key),
        upsert_rows(disbursements, merge.payouts, DISBURSEMENTS.key),
        counts.unionByName(deltas),
    )
    segments = (
        union_all([previous, retractions, additions])
        .groupBy(*SEGMENT_KEY)
        .agg(*sum_columns(*MEASURES))
    )
    _publish_metrics(
        store, segments.filter(is_total() | (col("total_count") > 0)), batch_no
    )


def _loan_count_deltas(merge: MergeResult, cutoff: date) -> DataFrame:
    """Compute a batch's deltas to the due and delinquent installment counts per loan."""
    due_installments = build_signed_deltas(
        merge.installments, merge.replaced_installments
    ).filter(is_due(cutoff))
    aggregates = alias_columns(
        due_count=F.sum("sign"),
        delinquent_count=sum_or_zero(when(is_open(cutoff), col("sign"))),
    )
    return due_installments.groupBy("disbursement_id").agg(*aggregates)


def _aggregate_segment_measures(
    applications: DataFrame, disbursements: DataFrame, counts: DataFrame
) -> DataFrame:
    """Aggregate measures per segment for the given applications, excluding orphaned disbursements and counts."""
    arrears = counts.groupBy("disbursement_id").agg(
        *sum_columns("due_count", "delinquent_count")
    )
    return aggregate_segments(aggregate_cells(applications, disbursements, arrears))


def incremental_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Apply pending feed batches to silver and gold, and return the metrics published after each batch."""
    store = open_store(spark, output_dir, "gold_refresh")
    refresh_gold(store, RawTables(spark, data_dir), cutoff)
    return stack_metrics(
        store.read(PUBLISHED_METRICS).filter(isnotnull("batch_no")), "batch_no"
    )
