"""Readers for raw Parquet tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from loanstrata.sources.outputs import check_write_complete
from loanstrata.tables import EXTRACTS

AGENCY_LINES = "application_lines"
LOSS_LEDGER = "loss_ledger"

# Maximum number of feed files per micro-batch, which limits reprocessing after a failure.
FILES_PER_BATCH = 1000

# CDC metadata columns. In each feed row, they are followed by the full after-image of one record.
CHANGE_SCHEMA = "update_id BIGINT, batch_no INT, updated_at TIMESTAMP_NTZ"

SCHEMAS = {
    **{spec.name: spec.raw_schema for spec in EXTRACTS},
    **{spec.feed: f"{CHANGE_SCHEMA}, {spec.raw_schema}" for spec in EXTRACTS},
    AGENCY_LINES: "file_name STRING, line_number BIGINT, raw_line STRING",
    LOSS_LEDGER: "entry_id BIGINT, disbursement_id STRING, entry_type STRING, booked_at STRING, amount STRING",
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with an explicit schema, so no file is opened until the query runs.

    Extracts are fully overwritten, so a partially written one is rejected. Feeds can be read during appends.
    """
    if any(name == spec.name for spec in EXTRACTS):
        check_write_complete(spark, data_dir, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_raw(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream. ``files_per_batch`` limits the number of files per micro-batch."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # A glob pattern lets the file source accept a single file as well as a directory.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", data_dir)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(f"{escaped_dir}/{{{name}}}.parquet")
    )


class RawTables(dict[str, DataFrame]):
    """Mapping of table name to raw DataFrame. Each table is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._spark = spark
        self._data_dir = data_dir

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, read_raw(self._spark, self._data_dir, name))
