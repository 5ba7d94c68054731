"""Stratified sampling with exact sample sizes, without sorting whole strata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, sampling_interval: int, seed: int
) -> DataFrame:
    """Sample ``ceil(n / sampling_interval)`` rows from each stratum of size n, adding ``stratum_size`` and ``weight``.

    Rows are selected in the order of a seeded hash of ``key``, which must be unique, so the sample
    does not depend on input order. Each stratum is bucketed by the hash's leading bits. The bucket
    counts determine each bucket's quota, and only buckets with a positive quota are ranked.
    ``df`` is read twice.
    """
    key_hash = xxhash64(lit(seed).cast("bigint"), key)
    bucketed = df.withColumns(
        {
            "_stratum": struct(*strata),
            "_bucket": shiftright(key_hash, 64 - _BUCKET_BITS),
        }
    )
    stratum_window = Window.partitionBy("_stratum")
    quotas = (
        bucketed.groupBy("_stratum", "_bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "_drawn",
            expr(f"(stratum_size + {sampling_interval - 1}) div {sampling_interval}"),
        )
        .withColumn(
            "_wanted",
            col("_drawn")
            - F.sum("count").over(stratum_window.orderBy("_bucket"))
            + col("count"),
        )
        .filter("_wanted > 0")
        .drop("count")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy(key_hash, key)
    )
    return (
        bucketed.join(quotas, ["_stratum", "_bucket"])
        .withColumn("_place", rank_in_bucket)
        .filter("_place <= _wanted")
        .select(*df.columns, "stratum_size", expr("stratum_size / _drawn AS weight"))
    )
