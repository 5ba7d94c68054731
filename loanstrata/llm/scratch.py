"""Intermediate tables in the session's shared directory. They truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanstrata.sources.workspace import job_folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table that outlives the operator, and read it back."""
    return _write(rows, job_folder(rows.sparkSession, None, label))


class ScratchDir:
    """Context manager that creates a directory for an operator's temporary tables and deletes it on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = job_folder(spark, None, label)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __enter__(self) -> ScratchDir:
        if self._files.exists(self._path):
            raise FileExistsError(self._folder)
        self._files.mkdirs(self._path)
        return self

    def __exit__(self, *_: object) -> None:
        self._files.delete(self._path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to a temporary Parquet table and read it back."""
        return _write(rows, f"{self._folder}/{uuid.uuid4().hex}")


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
