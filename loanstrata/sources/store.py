"""Parquet state tables for incremental jobs, with atomic multi-table commits.

Plain Parquet has no ``MERGE``, and rewriting a large table for every batch would cost as much as a
full reload. Tables therefore use merge-on-read: each write adds a directory (a *part*) containing
only the changed rows, and reads use an anti-join to drop rows superseded by later parts.

Each commit writes a small JSON manifest with every table's parts and the job's progress, and readers
use the latest manifest. A failure at any point leaves the previous state readable, and a batch's data
and progress are always committed together. This module never deletes files; see ``unused_parts``.
"""

from __future__ import annotations

import copy
import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct
from pyspark.sql.types import StructType

from loanstrata.operators.frames import create_empty_df
from loanstrata.operators.parcels import exclude_keys
from loanstrata.operators.sizing import can_broadcast
from loanstrata.operators.skew import (
    HotKeys,
    can_broadcast_keys,
    filter_by_keys,
    lookup_join,
)
from loanstrata.sources.buckets import bucketed_lookup, read_hot_key_stats
from loanstrata.sources.files import Folder
from loanstrata.sources.workspace import job_folder

# A table with this many parts is compacted before the next one is added.
MOST_PARTS = 12
# Compaction skips the base (first) part while its size exceeds this multiple of all delta (later) parts combined.
_FIRST_PART_LEAD = 4

_SEQUENCE = "_sequence"


@dataclass(frozen=True)
class StoredTable:
    """A table's name and schema. If ``key`` is set, new rows replace all stored rows with the same key."""

    name: str
    schema: str
    key: tuple[str, ...] = ()

    @property
    def part_schema(self) -> str:
        return f"{self.schema}, {_SEQUENCE} INT"


class TableStore:
    """Versioned store for a job's tables. An instance reads its own writes; others see them after ``commit``.

    Only one job may write to a directory at a time. Different tables may be written from different threads.
    Pass an earlier ``version`` to read the tables as of that commit (time travel).
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = folder
        self._commits = Folder(spark, f"{folder}/_commits")
        self._commit_names = [
            name for name in self._commits.names() if name.endswith(".json")
        ][:version]
        manifest = (
            json.loads(self._commits.read_text(self._commit_names[-1]))
            if self._commit_names
            else {}
        )
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self._parts: dict[str, list[str]] = manifest.get("parts", {})

    @property
    def is_new(self) -> bool:
        return not self._commit_names

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return len(self._commit_names)

    def journal(self, schema: str) -> DataFrame:
        """Return the progress fields in ``schema`` for every commit. Requires at least one commit."""
        commits_df = self.spark.read.schema(f"progress STRUCT<{schema}>").json(
            f"{self.folder}/_commits/*.json"
        )
        return commits_df.select("progress.*")

    def require(self, **settings: str) -> None:
        """Record settings that the stored tables depend on, raising if they differ from previously recorded values."""
        for name, value in settings.items():
            if self.progress.setdefault(name, value) != value:
                raise ValueError(
                    f"{self.folder} was built with {name} {self.progress[name]}, not {value}"
                )

    def snapshot(self) -> TableStore:
        """Return a snapshot for reading the current tables, isolated from later writes to this store."""
        snapshot = copy.copy(self)
        snapshot._parts = dict(self._parts)
        return snapshot

    def has(self, table: StoredTable) -> bool:
        return table.name in self._parts

    def read(self, table: StoredTable, having: DataFrame | None = None) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame.

        If ``having`` is given, the table is semi-joined with it on all of its columns. This happens
        before superseded rows are removed and avoids shuffling the base part, which is the largest.
        """
        return self._current_rows(table, self._parts.get(table.name, []), having)

    def read_whole(self, table: StoredTable) -> DataFrame:
        """Like ``read``, but optimized for full scans: it shuffles far less, at the cost of predicate pushdown."""
        parts = self._parts.get(table.name, [])
        delta_df = self._scan(table, parts[1:])
        if len(table.key) != 1 or len(parts) < 2 or can_broadcast(delta_df):
            return self.read(table)
        unchanged_df = exclude_keys(
            self._scan(table, parts[:1]).drop(_SEQUENCE), delta_df.select(*table.key)
        )
        return unchanged_df.unionByName(self._current_rows(table, parts[1:]))

    def read_all_versions(
        self, table: StoredTable, having: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but may include superseded rows. Sufficient for checking which keys exist."""
        return self._pick(table, self._parts.get(table.name, []), having).drop(
            _SEQUENCE
        )

    def add(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, or append them if the table has no key. Return a scan of the written rows."""
        if len(self._parts.get(table.name, [])) >= MOST_PARTS:
            self._compact(table)
        return self._write(table, rows, after=self._parts.get(table.name, []))

    def replace(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from its previous contents."""
        return self._write(table, rows, after=[])

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result of the current batch so it is computed once and its size is known."""
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)
        return self.replace(StoredTable(name, schema), rows)

    def commit(self, **progress: Any) -> None:
        """Atomically commit all pending writes together with the job's progress."""
        name = f"{len(self._commit_names):010d}.json"
        progress = self.progress | progress
        self._commits.publish_text(
            name, json.dumps({"progress": progress, "parts": self._parts})
        )
        self._commit_names.append(name)
        self.progress = progress

    def unused_parts(self) -> list[str]:
        """List directories orphaned by compaction, overwrites or failed runs. Safe to delete while no job is running."""
        return [
            f"{self.folder}/{table}/{part}"
            for table, parts in self._parts.items()
            for part in Folder(self.spark, f"{self.folder}/{table}").names()
            if part not in parts
        ]

    def _scan(self, table: StoredTable, parts: list[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, table.part_schema)
        return self.spark.read.schema(table.part_schema).parquet(
            *[f"{self.folder}/{table.name}/{p}" for p in parts]
        )

    def _pick(
        self, table: StoredTable, parts: list[str], having: DataFrame | None
    ) -> DataFrame:
        if having is None or not parts:
            return self._scan(table, parts)
        if can_broadcast_keys(having):
            return filter_by_keys(self._scan(table, parts), having, few=True)
        base_df = bucketed_lookup(
            self._scan(table, parts[:1]),
            f"{self.folder}/{table.name}/{parts[0]}",
            having,
        )
        return (
            base_df.unionByName(
                filter_by_keys(self._scan(table, parts[1:]), having, few=False)
            )
            if parts[1:]
            else base_df
        )

    def _current_rows(
        self, table: StoredTable, parts: list[str], having: DataFrame | None = None
    ) -> DataFrame:
        df = self._pick(table, parts, having)
        if not table.key or len(parts) < 2:
            return df.drop(_SEQUENCE)
        # Wrap the key in a struct to make the join null-safe.
        key = struct(*table.key).alias("_key")
        df = df.select("*", key)
        delta_keys_df = self._scan(table, parts[1:]).select(
            key, col(_SEQUENCE).alias("_later")
        )
        if can_broadcast(delta_keys_df):
            is_superseded = expr(f"_key = _later_key AND {_SEQUENCE} < _later")
            df = df.join(
                broadcast(delta_keys_df.toDF("_later_key", "_later")),
                is_superseded,
                "left_anti",
            )
        else:
            max_sequence_df = delta_keys_df.groupBy("_key").agg(
                F.max("_later").alias("_later")
            )
            hot_keys = HotKeys(self._scan(table, parts[:1]).select(key), "_key")
            base_folder = Folder(self.spark, f"{self.folder}/{table.name}/{parts[0]}")
            # A struct hashes the same as its fields, so saved hot key stats can be reused to avoid sampling.
            if (
                hot_key_stats := read_hot_key_stats(base_folder, table.key)
            ) is not None:
                hot_keys.loads = hot_key_stats
            df = lookup_join(df, max_sequence_df, hot_keys, struct("*"), "left").filter(
                f"{_SEQUENCE} >= coalesce(_later, 0)"
            )
        return df.drop(_SEQUENCE, "_key", "_later")

    def _write(
        self, table: StoredTable, rows: DataFrame, after: list[str]
    ) -> DataFrame:
        part = f"{len(self._commit_names):010d}-{uuid.uuid4().hex}"
        sequenced_df = rows.withColumn(_SEQUENCE, lit(len(after))).to(
            StructType.fromDDL(table.part_schema)
        )
        sequenced_df.write.parquet(
            f"{self.folder}/{table.name}/{part}", compression="zstd"
        )
        self._parts[table.name] = [*after, part]
        return self._scan(table, [part]).drop(_SEQUENCE)

    def _compact(self, table: StoredTable) -> None:
        """Compact the delta parts into one, including the base part only once they are large enough relative to it."""
        parts = self._parts[table.name]
        base_size, *delta_sizes = map(
            Folder(self.spark, f"{self.folder}/{table.name}").size, parts
        )
        num_retained = 1 if base_size > _FIRST_PART_LEAD * sum(delta_sizes) else 0
        self._write(
            table,
            self._current_rows(table, parts[num_retained:]),
            after=parts[:num_retained],
        )


def open_store(spark: SparkSession, output_dir: str | None, job: str) -> TableStore:
    """Open the job's store in ``output_dir``, or in a new directory if none is given.

    A directory used by another job is rejected, because its saved progress would cause this job to skip rows.
    """
    store = TableStore(spark, job_folder(spark, output_dir, job))
    store.require(job=job)
    return store
