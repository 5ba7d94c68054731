"""Bulk key lookups against a large, immutable Parquet directory without shuffling it.

The first lookup on a set of columns writes a copy bucketed by key range, which keeps adjacent rows together and
preserves compression. Subsequent lookups shuffle only the lookup keys to match the bucketing. Hot keys are salted
in the copy to prevent bucket skew.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_list, struct, xxhash64

from loanstrata.operators.parcels import PackedShuffle, estimate_bucket_count
from loanstrata.operators.sizing import fits_in_memory, shuffle_partitions
from loanstrata.operators.skew import HotKeys, HotKeyStats, run_of
from loanstrata.sources.files import Folder

_SALT, _RUN = "_bucket_salt", "_bucket_run"
_COPY_LOCK = threading.Lock()


def bucketed_lookup(source_df: DataFrame, path: str, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``source_df``, a scan of ``path``, with ``keys_df`` on all columns of ``keys_df``."""
    spark = source_df.sparkSession
    folder = Folder(source_df.sparkSession, path)
    layout_file = _layout_file_name(keys_df.columns)
    with _COPY_LOCK:
        if not folder.has(layout_file):
            folder.publish_text(
                layout_file,
                json.dumps(_write_bucketed_copy(source_df, path, keys_df.columns)),
            )
    layout = json.loads(folder.read_text(layout_file))

    # Spark reads bucketing metadata only from the catalog, so register a table and drop it once it is resolved.
    table_name = f"buckets_{uuid.uuid4().hex}"
    location = f"{path}/{layout['copy']}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({source_df.schema.toDDL()}, {_RUN} BIGINT) USING parquet "
        f"CLUSTERED BY ({_RUN}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")

    hot_keys = HotKeys(source_df, *keys_df.columns)
    hot_keys.loads = _parse_hot_key_stats(layout)
    key = (
        struct(*keys_df.columns) if len(keys_df.columns) > 1 else col(*keys_df.columns)
    )
    lookup_df = hot_keys.replicate(keys_df.dropna().distinct(), _SALT).withColumn(
        "_run", _salted_run_hash(keys_df.columns)
    )
    lookup_df = (
        lookup_df.repartition(layout["buckets"], "_run")
        .groupBy("_run")
        .agg(collect_list(key).alias("_keys"))
    )
    # Use a shuffle hash join when each task's keys fit in memory, to avoid sorting the copy on every lookup.
    if fits_in_memory(keys_df, layout["buckets"]):
        lookup_df = lookup_df.hint("shuffle_hash")
    # Use array_contains because an equi-join on the key columns would shuffle the bucketed copy.
    join_condition = (col(_RUN) == col("_run")) & array_contains("_keys", key)
    return bucketed_df.join(lookup_df, join_condition, "left_semi").select(
        *source_df.columns
    )


def read_hot_key_stats(
    folder: Folder, columns: Sequence[str]
) -> dict[int, HotKeyStats] | None:
    """Return the hot key stats saved when ``folder`` was bucketed by ``columns``, or ``None`` if it never was."""
    layout_file = _layout_file_name(columns)
    return (
        _parse_hot_key_stats(json.loads(folder.read_text(layout_file)))
        if folder.has(layout_file)
        else None
    )


def _layout_file_name(columns: Sequence[str]) -> str:
    return f"_by_runs_of_{'_and_'.join(columns)}.json"


def _salted_run_hash(columns: Sequence[str]) -> Column:
    return xxhash64(*map(run_of, columns), _SALT)


def _parse_hot_key_stats(layout: dict) -> dict[int, HotKeyStats]:
    return {int(key): HotKeyStats(*stats) for key, stats in layout["hot"].items()}


def _write_bucketed_copy(
    source_df: DataFrame, path: str, columns: Sequence[str]
) -> dict[str, object]:
    """Write a bucketed copy and return its layout. An underscore prefix hides the copy from scans of ``path``."""
    hot_keys = HotKeys(source_df, *columns)
    num_buckets = max(shuffle_partitions(source_df), estimate_bucket_count(source_df))
    table_name = f"buckets_{uuid.uuid4().hex}"
    df = (
        hot_keys.scatter(source_df, struct("*"), _SALT)
        .withColumn(_RUN, _salted_run_hash(columns))
        .drop(_SALT)
    )
    # Partition by Spark's bucketing hash so that each bucket is written by one task as a single file.
    df = PackedShuffle(df, F.hash(_RUN), buckets=num_buckets).apply(
        lambda bucket: bucket
    )
    df.write.bucketBy(num_buckets, _RUN).saveAsTable(
        table_name, format="parquet", path=f"{path}/_{table_name}", compression="zstd"
    )
    source_df.sparkSession.sql(f"DROP TABLE {table_name}")
    return {"copy": f"_{table_name}", "buckets": num_buckets, "hot": hot_keys.loads}
