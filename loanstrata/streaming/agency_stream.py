"""Streaming ingestion of agency files, with deduplication of redelivered rows and files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from loanstrata.concurrency import run_concurrently
from loanstrata.operators.cleaning import conform
from loanstrata.plans.agency_files import BROKEN, parse_lines
from loanstrata.sources.raw import AGENCY_LINES, SCHEMAS, stream_raw
from loanstrata.sources.store import StoredTable, TableStore, open_store
from loanstrata.streaming.sink import drain_stream
from loanstrata.tables import APPLICATIONS

# The raw text is the deduplication key, so it is stored alongside the typed values.
AGENCY_APPLICATIONS = StoredTable(
    "applications",
    f"{APPLICATIONS.clean_schema}, raw STRUCT<{APPLICATIONS.raw_schema}>",
)
BROKEN_LINES = StoredTable(
    "broken_lines", SCHEMAS[AGENCY_LINES], key=("file_name", "line_number")
)
_PARSED_LINES = StoredTable(
    "parsed_lines", f"{SCHEMAS[AGENCY_LINES]}, {APPLICATIONS.raw_schema}, shape STRING"
)


def ingest_files(store: TableStore, lines: DataFrame) -> None:
    """Append new applications and quarantine malformed lines. ``lines`` must contain complete files."""
    parsed_df = store.replace(_PARSED_LINES, parse_lines(lines))
    is_malformed = col("shape") == BROKEN
    incoming_df = parsed_df.filter(~is_malformed).select(
        struct(*APPLICATIONS.columns).alias("raw")
    )
    existing_df = store.read(AGENCY_APPLICATIONS, having=incoming_df)
    new_df = (
        incoming_df.distinct()
        .join(existing_df, "raw", "left_anti")
        .select("raw.*", "raw")
    )
    outputs = {
        AGENCY_APPLICATIONS: conform(new_df, APPLICATIONS),
        BROKEN_LINES: parsed_df.filter(is_malformed),
    }
    run_concurrently(
        store.spark, [partial(store.add, table, df) for table, df in outputs.items()]
    )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream agency files into a cleaned, deduplicated applications table.

    Set ``files_per_batch`` only if no agency file spans multiple Parquet files in the source table.
    """
    store = open_store(spark, output_dir, "file_ingest")
    drain_stream(
        stream_raw(spark, data_dir, AGENCY_LINES, files_per_batch), store, ingest_files
    )
    return store.read(AGENCY_APPLICATIONS).drop("raw")
