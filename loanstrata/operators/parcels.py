"""Shuffle the rows of a large table as compressed Parquet blocks.

A row-by-row shuffle is several times the size of its input files. Here each task serializes a bucket's rows
into one Parquet block, which a grouped Arrow function decodes. Results never depend on the bucketing.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from loanstrata.operators.sizing import input_bytes, shuffle_partitions
from loanstrata.operators.skew import HotKeys, run_of

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target bucket size, in input file bytes. A reduce task holds one bucket in memory at a time.
_BUCKET_BYTES = 3 << 20
_BUCKETS_PER_TASK = 3
_MIN_TASK_BYTES = 1 << 20
# A map task buffers this many bytes of rows before packing them.
_BUFFER_BYTES = 48 << 20

BUCKET = "_bucket"

ArrowTransform = Callable[[pa.Table], pa.Table]


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate the bucket count from the input size, or use the shuffle partition count if the size is unknown."""
    size = input_bytes(rows)
    return (
        math.ceil(size / _BUCKET_BYTES)
        if size < sys.maxsize
        else shuffle_partitions(rows)
    )


class PackedShuffle:
    """A shuffle that buckets rows by an integer ``bucket_key``, which must have no remaining hot values.

    ``combiner`` runs map-side and may drop rows before the shuffle, such as duplicates within a task.
    """

    def __init__(
        self,
        rows: DataFrame,
        bucket_key: Column,
        combiner: ArrowTransform | None = None,
        buckets: int | None = None,
    ):
        cores = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            1 + input_bytes(rows) // _MIN_TASK_BYTES,
        )
        self._tasks = max(
            math.ceil(estimate_bucket_count(rows) / _BUCKETS_PER_TASK), cores
        )
        self._buckets = buckets or _BUCKETS_PER_TASK * self._tasks
        self.schema = StructType(
            [StructField(field.name, field.dataType) for field in rows.schema]
        )

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                table = table.combine_chunks()
                yield _pack_buckets(combiner(table) if combiner else table)

        blocks = self.addressed(rows, bucket_key).mapInArrow(
            pack_partition, f"{BUCKET} INT, parcel BINARY"
        )
        self._parcels = blocks.repartition(self._tasks, BUCKET)

    def addressed(self, rows: DataFrame, bucket_key: Column) -> DataFrame:
        """Add the ``BUCKET`` column, derived from ``bucket_key``, to any DataFrame."""
        return rows.withColumn(BUCKET, pmod(bucket_key, lit(self._buckets)).cast("int"))

    def apply(self, func: ArrowTransform) -> DataFrame:
        """Apply the schema-preserving ``func`` to each bucket's rows."""
        return self._parcels.groupBy(BUCKET).applyInArrow(
            lambda blocks: func(_unpack_blocks(blocks)), self.schema
        )

    def values(self, column: str) -> DataFrame:
        """Return the distinct values of ``column`` per ``BUCKET``."""

        def get_distinct_values(blocks: pa.Table) -> pa.Table:
            values = pc.unique(_unpack_blocks(blocks, [column])[column])
            return pa.table(
                {BUCKET: pa.repeat(blocks[BUCKET][0], len(values)), column: values}
            )

        schema = StructType([self._parcels.schema[BUCKET], self.schema[column]])
        return self._parcels.groupBy(BUCKET).applyInArrow(get_distinct_values, schema)

    def meet(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        *extra_fields: StructField,
    ) -> DataFrame:
        """Cogroup with ``other`` by ``BUCKET`` and apply ``func`` to each non-empty bucket and its matching rows."""
        schema = StructType([*self.schema, *extra_fields])
        empty_table = to_arrow_schema(schema).empty_table()

        def process_bucket(blocks: pa.Table, other_rows: pa.Table) -> pa.Table:
            return (
                func(_unpack_blocks(blocks), other_rows) if len(blocks) else empty_table
            )

        other_grouped = other.repartition(self._tasks, BUCKET).groupBy(BUCKET)
        return (
            self._parcels.groupBy(BUCKET)
            .cogroup(other_grouped)
            .applyInArrow(process_bucket, schema)
        )


def exclude_keys(scan: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join a large plain scan with the single column of ``keys``, using null-safe equality."""
    (key,) = keys.columns
    hot = HotKeys(scan, key)
    bucket_key = F.hash(run_of(key), "_salt")
    shuffle = PackedShuffle(hot.scatter(scan, struct("*"), "_salt"), bucket_key)

    def anti_join(rows: pa.Table, excluded_keys: pa.Table) -> pa.Table:
        return (
            rows.filter(pc.invert(pc.is_in(rows[key], excluded_keys[key])))
            if len(excluded_keys)
            else rows
        )

    return shuffle.meet(
        shuffle.addressed(hot.replicate(keys.distinct(), "_salt"), bucket_key),
        anti_join,
    ).drop("_salt")


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_buckets(table: pa.Table) -> pa.RecordBatch:
    """Serialize each bucket to one Parquet block. Row order is preserved, as adjacent rows tend to be similar."""
    bucket_ids = table[BUCKET].to_numpy()
    sorted_indices = np.argsort(bucket_ids, kind="stable")
    buckets, offsets, counts = np.unique(
        bucket_ids[sorted_indices], return_index=True, return_counts=True
    )
    rows = table.drop_columns(BUCKET).take(sorted_indices)
    encodings = {
        field.name: "DELTA_BYTE_ARRAY"
        for field in rows.schema
        if pa.types.is_string(field.type)
    }
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    blocks = []
    for offset, count in zip(offsets, counts):
        sink = pa.BufferOutputStream()
        pq.write_table(
            rows.slice(offset, count),
            sink,
            compression="zstd",
            column_encoding=encodings,
            **write_options,
        )
        blocks.append(sink.getvalue().to_pybytes())
    return pa.record_batch({BUCKET: buckets, "parcel": pa.array(blocks, pa.binary())})


def _unpack_blocks(blocks: pa.Table, columns: list[str] | None = None) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(block.as_buffer())) for block in blocks["parcel"]
    )
    return pa.concat_tables(
        file.read(columns, use_threads=False) for file in files
    ).combine_chunks()
