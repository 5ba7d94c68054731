"""DataFrame size estimates, for choosing between a cheap plan and one that scales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files. Inputs of unknown size are treated as very large.

    Spark's own estimate multiplies the sizes of joined tables, which is meaningless for a join that
    produces one row per key.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_in_memory(df: DataFrame, tasks: float = 1) -> bool:
    """Return whether the input size, divided by ``tasks``, is within the session's broadcast threshold.

    Always false when ``spark.sql.autoBroadcastJoinThreshold`` disables broadcasting.
    """
    return input_bytes(df) <= _broadcast_limit(df) * tasks


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast, assuming it has no more rows than its input."""
    return fits_in_memory(df)


def is_measured_broadcastable(df: DataFrame) -> bool:
    """Return whether the rows, cast to strings, fit the broadcast threshold. Triggers a job that scans them."""
    threshold = _broadcast_limit(df)
    total_bytes = expr("coalesce(sum(octet_length(string(struct(*)))), 0)")
    return threshold > 0 and df.agg(total_bytes).first()[0] <= threshold


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
