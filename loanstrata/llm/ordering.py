"""Window functions over a global ordering, computed per range partition so no single task processes all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from loanstrata.llm.scratch import materialize
from loanstrata.operators.sizing import shuffle_partitions


def _range_partition(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` and materialize it for reuse, because every job would resample the range bounds."""
    partitioned = df.repartitionByRange(shuffle_partitions(df), *order_cols)
    return materialize(partitioned.withColumn("slice", spark_partition_id()), "slices")


def with_global_rank(df: DataFrame, order_col: Column) -> DataFrame:
    """Add a zero-based global ``rank`` column. The ordering must have no ties."""
    df = _range_partition(df, [order_col])
    offset = F.sum("count").over(Window.orderBy("slice")) - col("count")
    # Small enough to broadcast: one row per shuffle partition.
    offsets = broadcast(
        df.groupBy("slice").count().select("slice", offset.alias("before"))
    )
    rank = (
        col("before")
        + row_number().over(Window.partitionBy("slice").orderBy(order_col))
        - 1
    )
    return df.join(offsets, "slice").withColumn("rank", rank).drop("slice", "before")


def with_neighbours(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add the previous and next rows as ``before`` and ``after`` structs, null at the ends. Requires a unique sort key."""
    row_struct = struct(
        *order_cols, *[name for name in df.columns if name not in order_cols]
    )
    partitioned = _range_partition(df, order_cols).select(
        "slice", row_struct.alias("row"), lit(True).alias("own")
    )
    # Pad each partition with the last row of the previous partition and the first row of the next.
    bounds_window = Window.orderBy("slice")
    bounds = partitioned.groupBy("slice").agg(
        F.min("row").alias("head"), F.max("row").alias("tail")
    )
    bounds = bounds.select(
        "slice",
        array(lag("tail").over(bounds_window), lead("head").over(bounds_window)).alias(
            "rows"
        ),
    )
    padding = bounds.select(
        "slice", explode(array_compact("rows")).alias("row"), lit(False).alias("own")
    )
    row_window = Window.partitionBy("slice").orderBy(
        *[f"row.{name}" for name in order_cols]
    )
    neighbour_cols = {
        "before": lag("row").over(row_window),
        "after": lead("row").over(row_window),
    }
    return (
        partitioned.unionByName(padding)
        .withColumns(neighbour_cols)
        .filter("own")
        .select("row.*", *neighbour_cols)
    )
