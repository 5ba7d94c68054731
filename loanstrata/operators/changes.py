"""Change data capture (CDC) operators for feeds with duplicate, late and out-of-order records."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from loanstrata.operators.dedup import CHANGE_ORDER, latest_per_key
from loanstrata.operators.frames import union_all
from loanstrata.operators.skew import HotKeys, lookup_join

# Version columns identifying the change that produced a stored row; null for rows from the initial extract.
VERSION_SCHEMA = "update_id BIGINT, updated_at TIMESTAMP_NTZ"


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns to extract rows, so that any change supersedes them."""
    return df.selectExpr(
        "*",
        "CAST(NULL AS BIGINT) AS update_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
    )


def filter_recent_rows(
    target: DataFrame, changes: DataFrame, version_col: str
) -> DataFrame:
    """Return the versioned target rows whose ``version_col`` is at least its minimum in ``changes``.

    Versions mostly increase, so few rows match. Spark supports Parquet predicate pushdown on ``update_id`` but not
    on TIMESTAMP_NTZ columns, so the null check is what lets the scan skip unversioned extract rows.
    """
    return target.filter(
        isnotnull("update_id")
        & (col(version_col) >= changes.agg(F.min(version_col)).scalar())
    )


def get_newer_changes(changes: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return each key's latest change if newer than all its rows in ``target``, which may include superseded rows."""
    version = struct(*CHANGE_ORDER)
    existing = filter_recent_rows(target, changes, "updated_at").select(
        col(key).alias("_key"), version.alias("_stamp")
    )
    is_outdated = (col(key) == col("_key")) & (version <= col("_stamp"))
    return latest_per_key(changes, key).join(existing, is_outdated, "left_anti")


def get_unseen_changes(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Deduplicate changes and exclude those whose ``update_id`` is already in ``target``."""
    return changes.distinct().join(
        filter_recent_rows(target, changes, "update_id"), "update_id", "left_anti"
    )


def upsert_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` (one row per key) into ``target`` (a plain scan), replacing all rows with a matching key."""
    unchanged = lookup_join(
        target, updates.select(key), HotKeys(target, key), struct("*"), "left_anti"
    )
    return unchanged.unionByName(updates)


def build_signed_deltas(added: DataFrame, retracted: DataFrame) -> DataFrame:
    """Union added and retracted rows with a ``sign`` of 1 and -1, which sums to the net change in row count."""
    return union_all(
        [added.withColumn("sign", lit(1)), retracted.withColumn("sign", lit(-1))]
    )


def get_pending_batches(
    feed: DataFrame, checkpoint: Mapping[str, Any], watermark: int | None = None
) -> dict[int, int]:
    """Return the row count of each batch that is unapplied or whose count has changed, in batch order.

    Jobs whose earlier results depend on each batch's contents set ``watermark`` to the last finalised batch number.
    Late rows in a batch at or below it raise ``ValueError``, so they are never silently skipped.
    """
    applied = checkpoint.get("applied_rows", {})
    counts = sorted(feed.groupBy("batch_no").count().collect())
    pending = {
        batch_no: count
        for batch_no, count in counts
        if count != applied.get(str(batch_no))
    }
    if pending and watermark is not None and min(pending) <= watermark:
        raise ValueError(
            f"batch {min(pending)} has changed since the job went past it; "
            "deliver its new rows under a later batch_no, or start again in a new output folder"
        )
    return pending


def advance_progress(
    checkpoint: Mapping[str, Any], batches: Mapping[int, int]
) -> dict[str, Any]:
    """Return the checkpoint to commit after applying some of the batches from ``get_pending_batches``."""
    applied = checkpoint.get("applied_rows", {}) | {
        str(batch_no): count for batch_no, count in batches.items()
    }
    return {"batch_no": max(map(int, applied)), "applied_rows": applied}
