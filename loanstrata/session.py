"""SparkSession setup with defaults tuned for these jobs. None of the settings affect results."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Incremental jobs reuse the same few hundred generated classes in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

QUERY_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean and quarantine partitions are written together; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Task overhead is low in local mode, and Spark's minimum partition sizes would leave most cores idle on small tables.
LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to spark-submit is used.

    Query and local defaults apply only to keys not set by ``settings`` or the cluster configuration.
    """
    conf = (
        SparkConf()
        .setAppName("loanstrata")
        .setAll({**STARTUP_SETTINGS, **(settings or {})}.items())
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    defaults = dict(QUERY_DEFAULTS)
    if is_local(spark):
        defaults |= {
            **LOCAL_DEFAULTS,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
