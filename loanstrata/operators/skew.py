"""Skew-tolerant joins and aggregations, for keys that hold a large share of the rows.

House accounts, pooled loans and missing ids all produce hot keys. Adaptive query execution splits a
skewed join only when both inputs come directly from a shuffle, which a deduplicated parent table
does not, so hot keys are detected up front and salted explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from loanstrata.operators.sizing import (
    can_broadcast,
    fits_in_memory,
    input_bytes,
    is_measured_broadcastable,
    shuffle_partitions,
)
from loanstrata.sources.workspace import materialize_as_parquet

SAMPLE_FRACTION = 0.01
# Keys with fewer rows are too small to cause skew, regardless of their share.
MIN_HOT_ROWS = 2000
# A key is hot if it has more rows than an average shuffle partition. Its salt buckets are this many times
# smaller than that partition.
PIECES_PER_PARTITION = 8
# Ids that differ only in this many trailing characters form a run.
RUN_CHARACTERS = 2

_MAX_CACHE_ENTRIES = 1024


class HotKeyStats(NamedTuple):
    """A hot key's estimated row count and number of salt buckets."""

    rows: int
    pieces: int


def run_of(key: str) -> Column:
    """Hash the id's prefix, so that all ids in a run get the same value."""
    return expr(
        f"hash(left(string(`{key}`), length(string(`{key}`)) - {RUN_CHARACTERS}))"
    )


def _compute_hot_key_stats(
    counts: DataFrame, fraction: float, n_keys: int = 1
) -> list[dict[int, HotKeyStats]]:
    """Find the hot values of several keys from row counts over a ``fraction`` of the data.

    ``counts`` has a ``count`` per key index (``number``) and value ``hash``. A null hash marks the
    total row count, which is the same for all keys.
    """
    n_partitions = shuffle_partitions(counts)
    counts = counts.filter(col("count") >= MIN_HOT_ROWS * fraction).orderBy(
        desc("count"), "number", "hash"
    )
    # Per key, fewer than n_partitions values can exceed the average partition size.
    top_counts = (
        counts.select("number", "hash", "count").limit(n_keys * n_partitions).collect()
    )
    rows_per_partition = top_counts[0]["count"] / n_partitions if top_counts else 0
    rows_per_salt = max(rows_per_partition / PIECES_PER_PARTITION, 1)
    stats: list[dict[int, HotKeyStats]] = [{} for _ in range(n_keys)]
    for key_index, key_hash, count in top_counts:
        if key_hash is not None and count > rows_per_partition:
            stats[key_index][key_hash] = HotKeyStats(
                round(count / fraction), math.ceil(count / rows_per_salt)
            )
    return stats


# Sampled hot key statistics, keyed by plan hash, input size and shuffle partition count.
_hot_key_cache: dict[tuple[int, int, int], dict[int, HotKeyStats]] = {}


class HotKeys:
    """The hot values of a key, which may include null. They affect partitioning only, never results.

    They are detected lazily, by a job over a sample of ``source``. That should be a plain scan with
    roughly the same key distribution as the rows to be processed, such as the table before cleaning.
    ``row_cost`` is the per-row cost relative to a join; higher values cause smaller tables to be sampled too.
    With ``extra_columns``, ``sample`` is materialized so that it can be reused without rescanning the source.
    """

    def __init__(
        self,
        source: DataFrame,
        *columns: str,
        row_cost: int = 1,
        extra_columns: Sequence[str] = (),
    ):
        self.guide = source
        self.columns = list(columns)
        self._row_cost = row_cost
        self._kept = extra_columns

    @cached_property
    def sample(self) -> DataFrame:
        """A ``SAMPLE_FRACTION`` sample of the source, with the key, id and extra columns."""
        columns = dict.fromkeys([*self.columns, *self._ids, *self._kept])
        sample = self.guide.select(*columns).sample(SAMPLE_FRACTION, seed=0)
        return materialize_as_parquet(sample) if self._kept else sample

    @cached_property
    def loads(self) -> dict[int, HotKeyStats]:
        """Hot key statistics by key hash, most frequent first. Empty if the table fits in one task.

        The same pass profiles the source's id columns and their runs, which other steps are likely to need. All
        results are cached, so the same files are sampled only once per process, across jobs and batches.
        """
        if fits_in_memory(self.guide, tasks=1 / self._row_cost):
            return {}
        cache_key = self._name(self._hash)
        if (cached_stats := _hot_key_cache.get(cache_key)) is not None:
            return cached_stats
        id_hashes = [
            xxhash64(key) for name in self._ids for key in (col(name), run_of(name))
        ]
        hash_exprs = {cache_key: self._hash} | {
            id_cache_key: key
            for key in id_hashes
            if (id_cache_key := self._name(key)) not in _hot_key_cache
        }
        hashes = self.sample.select(
            posexplode(array(*hash_exprs.values())).alias("number", "hash")
        )
        counts = hashes.groupingSets(
            [["number", "hash"], ["number"]], "number", "hash"
        ).count()
        new_entries = dict(
            zip(
                hash_exprs,
                _compute_hot_key_stats(counts, SAMPLE_FRACTION, len(hash_exprs)),
            )
        )
        if len(_hot_key_cache) >= _MAX_CACHE_ENTRIES:
            _hot_key_cache.clear()
        _hot_key_cache.update(new_entries)
        return new_entries[cache_key]

    @classmethod
    def counted(cls, counts: DataFrame, key: str, count_column: str) -> HotKeys:
        """Detect hot keys from precomputed row counts per key, without sampling."""
        hot = cls(counts, key)
        total = counts.agg(lit(None).cast("long"), F.sum(count_column))
        hashed = (
            counts.select(hot._hash, count_column).union(total).toDF("hash", "count")
        )
        (hot.loads,) = _compute_hot_key_stats(
            hashed.withColumn("number", lit(0)), fraction=1
        )
        return hot

    @property
    def is_hot(self) -> Column:
        return self._hash.isin(*self.loads)

    def scatter(
        self, df: DataFrame, spread_by: Column | str, salt_column: str
    ) -> DataFrame:
        """Assign each row to a salt bucket of its key. Hashing ``spread_by`` keeps task retries deterministic."""
        return df.withColumn(
            salt_column, pmod(xxhash64(spread_by), self._pieces).cast("int")
        )

    def replicate(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return df.withColumn(salt_column, explode(sequence(lit(0), self._pieces - 1)))

    def _name(self, key: Column) -> tuple[int, int, int]:
        keys = self.guide.select(key.alias("key"))
        return (
            keys._jdf.queryExecution().optimizedPlan().semanticHash(),
            input_bytes(keys),
            shuffle_partitions(keys),
        )

    @property
    def _ids(self) -> list[str]:
        """The source's string id columns, such as ``customer_id``."""
        string_columns = (
            name for name, dtype in self.guide.dtypes if dtype == "string"
        )
        return [
            name
            for name in string_columns
            if name.endswith("_id") and name.isidentifier()
        ]

    @property
    def _hash(self) -> Column:
        return xxhash64(*self.columns)

    @property
    def _pieces(self) -> Column:
        if not self.loads:
            return lit(1)
        entries = ", ".join(
            f"{key}L, {stats.pieces}" for key, stats in self.loads.items()
        )
        return coalesce(when(self.is_hot, expr(f"map({entries})")[self._hash]), lit(1))


def lookup_join(
    df: DataFrame,
    parents: DataFrame,
    hot: HotKeys,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-tolerant many-to-one join to ``parents`` on ``hot.columns``.

    ``parents`` has one row per key, so it is no larger than its input. If that input is small, it
    is broadcast. Otherwise both sides are shuffled, with hot keys salted by ``spread_by``, which
    should distinguish rows that share a key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted {how} join would repeat unmatched parents")
    if can_broadcast(parents):
        return df.join(broadcast(parents), hot.columns, how)
    # If each partition of the parents fits in memory, a shuffle hash join avoids sorting the much larger side.
    use_hash_join = fits_in_memory(parents, shuffle_partitions(parents))
    join_keys = hot.columns
    if hot.loads:
        df = hot.scatter(df, spread_by, "_salt")
        parents = hot.replicate(parents, "_salt")
        join_keys = [*join_keys, "_salt"]
    return df.join(
        parents.hint("shuffle_hash") if use_hash_join else parents, join_keys, how
    ).drop("_salt")


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether ``keys`` can be broadcast, including when it is a small batch filtered from a large feed."""
    return can_broadcast(keys) or is_measured_broadcastable(keys)


def filter_by_keys(
    scan: DataFrame, keys: DataFrame, few: bool | None = None
) -> DataFrame:
    """Semi-join a plain scan on all columns of ``keys``. Small key sets are broadcast to avoid a shuffle.

    Pass the result of ``can_broadcast_keys`` as ``few`` if it is already known.
    """
    if can_broadcast_keys(keys) if few is None else few:
        return scan.join(broadcast(keys), keys.columns, "left_semi")
    return lookup_join(
        scan, keys.distinct(), HotKeys(scan, *keys.columns), struct("*"), "left_semi"
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join two plain scans, salting keys that are hot on either or both sides."""
    hot_left = HotKeys(left, *on)
    hot_right = HotKeys(right, *on)
    left = hot_right.replicate(
        hot_left.scatter(left, left_id, "_left_salt"), "_right_salt"
    )
    right = hot_left.replicate(
        hot_right.scatter(right, right_id, "_right_salt"), "_left_salt"
    )
    return left.join(right, [*on, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def aggregate_per_key(
    scan: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations, each grouping by at least ``key``, to a plain scan.

    Non-skewed keys are shuffled once for the whole chain. Hot keys are shuffled once per step instead,
    so that they are partially aggregated map-side at the scan and at every later step.
    """
    hot = HotKeys(scan, key)
    if not hot.loads:
        return aggregate(scan.repartition(key))
    return aggregate(scan.filter(~hot.is_hot).repartition(key)).unionByName(
        aggregate(scan.filter(hot.is_hot))
    )
