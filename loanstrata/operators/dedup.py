"""Deduplication and top-N selection per key. An ordering always picks the rows, so reruns are deterministic.

All of these reduce hot keys map-side, so a key with a third of all rows costs no more
after the shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, struct

from loanstrata.operators.parcels import PackedShuffle, ArrowTransform
from loanstrata.operators.skew import run_of, aggregate_per_key

# Changes to a record are ordered by update time, then by the source's sequence number.
CHANGE_ORDER = ("updated_at", "update_id")


def _pick_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    sort_columns = [
        column for column in dict.fromkeys([*order, *rows.columns]) if column not in key
    ]
    if not sort_columns:
        return rows.distinct()
    selected = rows.groupBy(*key).agg(agg_func(struct(*sort_columns)).alias("_row"))
    return selected.selectExpr(
        *[f"`{name}`" if name in key else f"_row.`{name}`" for name in rows.columns]
    )


def greatest_per_key(
    rows: DataFrame, *key: str, order: Sequence[str] = ()
) -> DataFrame:
    """Return the greatest row per key by ``order``, breaking ties on the remaining columns.

    Nulls sort lowest, and null keys form a single group.
    """
    return _pick_row_per_key(rows, key, order, F.max)


def make_dedup_step(key: str) -> ArrowTransform:
    """Build a task-local Arrow version of ``greatest_per_key`` for string or integer columns. Preserves row order."""

    def deduplicate(rows: pa.Table) -> pa.Table:
        group_ids = pc.dictionary_encode(
            rows[key].combine_chunks(), null_encoding="encode"
        ).indices.to_numpy()
        keep_mask = np.bincount(group_ids)[group_ids] == 1
        duplicate_indices = np.flatnonzero(~keep_mask)
        sort_keys = [(name, "descending") for name in rows.column_names]
        sorted_indices = duplicate_indices[
            pc.sort_indices(rows.take(duplicate_indices), sort_keys).to_numpy()
        ]
        keep_mask[
            sorted_indices[np.unique(group_ids[sorted_indices], return_index=True)[1]]
        ] = True
        return rows.filter(keep_mask)

    return deduplicate


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct rows of a large table of string columns, using a packed shuffle."""

    def deduplicate(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    return PackedShuffle(rows, F.hash(*rows.columns), deduplicate).apply(deduplicate)


def greatest_in_runs(scan: DataFrame, key: str) -> DataFrame:
    """Deduplicate a plain scan like ``greatest_per_key``, keeping consecutive ids co-located.

    Hash partitioning by id would spread a loan's installments across the cluster. Partitioning by run
    (ids with a common prefix) keeps them together, so they are combined map-side before any later
    shuffle by loan and compress well on disk. Runs only affect partitioning; ids are still compared in full.
    """
    with_run = scan.withColumn("_run", run_of(key))
    sort_keys = [desc(name) for name in scan.columns if name != key] or [desc(key)]

    def keep_greatest(rows: DataFrame) -> DataFrame:
        return top_n_per_key(rows, ["_run", key], sort_keys, 1, "_place")

    return aggregate_per_key(with_run, "_run", keep_greatest).drop("_run", "_place")


def min_row_per_key(rows: DataFrame, *key: str, order: Sequence[str] = ()) -> DataFrame:
    """Return the smallest row per key, using the same ordering as ``greatest_per_key``."""
    return _pick_row_per_key(rows, key, order, F.min)


def latest_per_key(changes: DataFrame, *key: str) -> DataFrame:
    """Return the latest change per key. Rows with a null timestamp are treated as the oldest."""
    return greatest_per_key(changes, *key, order=CHANGE_ORDER)


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based row number in ``rank_column``.

    For limits of up to 1,000, Spark applies the ``row_number`` filter both before and after the shuffle.
    """
    ranked = rows.withColumn(
        rank_column, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(f"`{rank_column}` <= {n:d}")
