"""Scratch storage that is accessible to all executors and survives executor loss.

Data is stored in the shared directory configured by ``spark.checkpoint.dir``. If it is not set,
only local sessions fall back to a temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanstrata.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared directory, setting it as the SparkContext checkpoint directory if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="loanstrata-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that plans reusing it compute it only once."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet to provide size statistics and enable column pruning."""
    path = job_folder(df.sparkSession, None, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
