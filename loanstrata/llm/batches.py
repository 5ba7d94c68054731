"""Helpers for processing Arrow batches on executors in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from loanstrata.llm.arrays import lengths_to_offsets

# Bytes of text processed at a time. Each input byte needs tens of bytes of intermediate arrays.
SLICE_BYTES = 1 << 21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the session's Arrow batch size at about one slice, unless a limit is already configured.

    Spark's default-sized batches are buffered several times over, off-heap and in every worker.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 15 // 16)


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array) -> Iterator[slice]:
    return slices(pc.binary_length(texts).fill_null(0).to_numpy())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds a bounded amount of text."""
    for batch in batches:
        for row_slice in text_slices(batch[column]):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a text column."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
            or [func(texts)]
        )

    return arrow_udf(apply, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Repartition by an integer key and call ``func`` on tables of complete groups, sorted by that key.

    Unlike ``applyInArrow``, this passes many small groups per call. The caller must bound the group size.
    """

    def iter_complete_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
                yield pa.Table.from_batches([*pending, batch[:last_group_start]])
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield pa.Table.from_batches(pending)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in iter_complete_groups(batches):
            results = list(func(groups.combine_chunks()))
            if results:
                yield from pa.concat_tables(results).combine_chunks().to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)
