"""Watermark-based incremental bronze load: pull the rows changed since the last load and upsert them by key.

This is the cheapest way to sync with a source, but it skips late-arriving rows.
``missed_update_audit`` reports the skipped updates.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, isnotnull, lit

from loanstrata.concurrency import run_concurrently
from loanstrata.functions.periods import whole_seconds_between
from loanstrata.operators.changes import (
    VERSION_SCHEMA,
    get_pending_batches,
    advance_progress,
    with_null_version,
)
from loanstrata.operators.cleaning import TableSpec, enforce_primary_key
from loanstrata.operators.dedup import CHANGE_ORDER, latest_per_key
from loanstrata.operators.frames import union_all
from loanstrata.operators.skew import HotKeys, lookup_join
from loanstrata.sources.raw import RawTables
from loanstrata.sources.store import StoredTable, TableStore
from loanstrata.sources.workspace import job_folder
from loanstrata.tables import EXTRACTS, INSTALLMENTS

log = logging.getLogger(__name__)

_LOAD_SCHEMA = (
    "batch_no INT, pulled_count BIGINT, skipped_count BIGINT, inserted_count BIGINT, updated_count BIGINT, "
    "stored_count BIGINT, watermark STRING"
)

# Store that records each table's version as of the last load that completed for all four tables.
_FINISHED_LOADS = "finished_loads"


class BronzeMirror:
    """A source table replica stored as raw strings, one row per key, with a watermark and an optional load log."""

    def __init__(
        self,
        spark: SparkSession,
        bronze_dir: str,
        spec: TableSpec,
        version: int | None = None,
    ):
        self.store = TableStore(spark, f"{bronze_dir}/{spec.name}", version)
        self._spec = spec
        self._table = StoredTable(
            "rows", f"{spec.raw_schema}, {VERSION_SCHEMA}", (spec.key,)
        )

    def rows(self) -> DataFrame:
        return self.store.read_whole(self._table)

    def loads(self) -> DataFrame:
        """Return the load log, with one row per merged batch."""
        entries = self.store.journal(_LOAD_SCHEMA).filter(isnotnull("batch_no"))
        entries = entries.withColumn(
            "watermark", col("watermark").cast("timestamp_ntz")
        )
        return entries.select(lit(self._spec.name).alias("table_name"), "*")

    def catch_up(self, raw: RawTables, keep_log: bool) -> None:
        """Load the extract on the first run, then merge all pending batches.

        Key lookups are only needed for the load log. Without ``keep_log``, a merge never reads the stored table.
        """
        store, feed = self.store, raw[self._spec.feed]
        store.require(log="kept" if keep_log else "none")
        if store.is_new:
            stored = store.replace(
                self._table,
                with_null_version(
                    enforce_primary_key(raw[self._spec.name], self._spec)
                ),
            )
            store.commit(stored_count=stored.count() if keep_log else None)
        for batch_no, row_count in get_pending_batches(
            feed, store.progress, store.progress.get("batch_no")
        ).items():
            stats = self._merge(feed.filter(col("batch_no") == batch_no), keep_log)
            store.commit(
                **advance_progress(store.progress, {batch_no: row_count}), **stats
            )
            log.info("merged batch %s into %s: %s", batch_no, self._spec.name, stats)

    def _merge(self, batch: DataFrame, keep_log: bool) -> dict[str, Any]:
        key = self._spec.key
        snapshot = self.store.snapshot()
        watermark = lit(snapshot.progress.get("watermark")).cast("timestamp_ntz")
        batch = batch.withColumn(
            "is_pulled", coalesce(col("updated_at") > watermark, lit(True))
        )

        def collect_stats() -> dict[str, Any]:
            if not keep_log:
                return {
                    "watermark": batch.agg(
                        greatest(F.max("updated_at"), watermark).cast("string")
                    ).first()[0]
                }
            stats = _compute_merge_stats(
                batch,
                snapshot.read_all_versions(self._table, batch.select(key)),
                key,
                watermark,
            )
            return stats | {
                "stored_count": snapshot.progress["stored_count"]
                + stats["inserted_count"]
            }

        upsert = partial(
            self.store.add, self._table, latest_per_key(batch.filter("is_pulled"), key)
        )
        return run_concurrently(self.store.spark, [collect_stats, upsert])[0]


def _compute_merge_stats(
    batch: DataFrame, existing: DataFrame, key: str, watermark: Column
) -> dict[str, Any]:
    """Compute a batch's merge counts and new watermark, given the ``existing`` rows for its keys."""
    changes = batch.select(key, *CHANGE_ORDER, "is_pulled").distinct()
    existing_keys = existing.selectExpr(key, "true AS is_stored")
    stats_per_key = (
        union_all([changes, existing_keys])
        .groupBy(key)
        .agg(
            expr("count_if(is_pulled) AS pulled"),
            expr("count_if(NOT is_pulled) AS skipped"),
            expr("count(is_stored) > 0 AS is_stored"),
            expr("max(updated_at) AS latest"),
        )
    )
    totals = stats_per_key.agg(
        expr("sum(pulled) AS pulled_count"),
        expr("sum(skipped) AS skipped_count"),
        expr("count_if(pulled > 0 AND NOT is_stored) AS inserted_count"),
        expr("count_if(pulled > 0 AND is_stored) AS updated_count"),
        greatest(F.max("latest"), watermark).cast("string").alias("watermark"),
    )
    return totals.first().asDict()


def read_bronze_tables(spark: SparkSession, bronze_dir: str) -> dict[str, DataFrame]:
    """Read the four bronze tables as of the last completed ``incremental_bronze_load``, with the extract schemas.

    Batches from an in-progress or interrupted load are not visible, so the tables are consistent with each other.
    """
    versions = TableStore(spark, f"{bronze_dir}/{_FINISHED_LOADS}").progress
    if not versions:
        raise FileNotFoundError(f"no load into {bronze_dir} has finished")
    mirrors = {
        spec: BronzeMirror(spark, bronze_dir, spec, versions[spec.name])
        for spec in EXTRACTS
    }
    return {
        spec.name: mirror.rows().select(*spec.columns)
        for spec, mirror in mirrors.items()
    }


def incremental_bronze_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending feed batches into all four bronze tables and return the full load log.

    The first run bootstraps from the extracts. For each batch, the log counts the rows pulled and skipped and the
    keys inserted and updated.
    """
    raw = RawTables(spark, data_dir)
    bronze_dir = job_folder(spark, output_dir, "bronze")
    mirrors = {spec.name: BronzeMirror(spark, bronze_dir, spec) for spec in EXTRACTS}
    run_concurrently(
        spark,
        [partial(mirror.catch_up, raw, keep_log=True) for mirror in mirrors.values()],
    )
    versions = {name: mirror.store.version for name, mirror in mirrors.items()}
    finished_loads = TableStore(spark, f"{bronze_dir}/{_FINISHED_LOADS}")
    if finished_loads.progress != versions:
        finished_loads.commit(**versions)
    return union_all(mirror.loads() for mirror in mirrors.values())


def incremental_installment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending feed batches into the bronze installments table and return it.

    This is the most expensive table to reload in full. An update replaces the whole row, and rows unchanged
    since the extract have a null ``update_id``.
    """
    mirror = BronzeMirror(spark, job_folder(spark, output_dir, "bronze"), INSTALLMENTS)
    mirror.catch_up(RawTables(spark, data_dir), keep_log=False)
    return mirror.rows()


def missed_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving rows a watermark load skips. ``is_lost`` flags those not superseded by a newer row."""
    raw = RawTables(spark, data_dir)
    changes = union_all(
        raw[spec.feed].selectExpr(
            f"'{spec.feed}' AS feed_name",
            "batch_no",
            f"{spec.key} AS record_id",
            *CHANGE_ORDER,
        )
        for spec in EXTRACTS
    )
    earlier_batches = (
        Window.partitionBy("feed_name")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        changes.groupBy("feed_name", "batch_no")
        .agg(F.max("updated_at").alias("latest"))
        .select(
            "feed_name",
            "batch_no",
            F.max("latest").over(earlier_batches).alias("watermark"),
        )
    )
    latest_changes = latest_per_key(changes, "feed_name", "record_id").selectExpr(
        "feed_name", "update_id", "true AS newest"
    )
    return (
        lookup_join(
            changes.distinct(),
            watermarks,
            HotKeys(changes, "feed_name", "batch_no"),
            "update_id",
        )
        .filter("updated_at <= watermark")
        .join(latest_changes, ["feed_name", "update_id"], "left")
        .select(
            "feed_name",
            "update_id",
            "batch_no",
            "record_id",
            whole_seconds_between("updated_at", "watermark").alias("seconds_behind"),
            isnotnull("newest").alias("is_lost"),
        )
    )
