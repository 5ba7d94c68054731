"""Reporting from the persisted state of incremental jobs, without reading any extract or feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanstrata.functions.lending import DEFAULT_CUTOFF
from loanstrata.incremental.bronze_upsert import (
    incremental_bronze_load,
    read_bronze_tables,
)
from loanstrata.incremental.silver_upkeep import IncrementalSilver
from loanstrata.plans.gold import build_gold, stack_tables, write_metric_files
from loanstrata.plans.silver import Silver, write_silver
from loanstrata.sources.store import TableStore
from loanstrata.sources.workspace import job_folder
from loanstrata.tables import FACT_TABLES

_SILVER_STATE_JOBS = ("gold_refresh", "quarantine_release")


def has_silver_tables(spark: SparkSession, state_dir: str) -> bool:
    """Return whether ``state_dir`` belongs to a job that persists the three silver fact tables rather than bronze."""
    return TableStore(spark, state_dir).progress.get("job") in _SILVER_STATE_JOBS


def load_silver_from_state(
    spark: SparkSession, state_dir: str, layers_dir: str
) -> dict[str, DataFrame]:
    """Load silver tables, keyed by name, from an incremental job's output directory without modifying it.

    Bronze tables from ``incremental_bronze_load`` are first cleaned and written to ``<layers_dir>/silver``.
    """
    if has_silver_tables(spark, state_dir):
        silver = IncrementalSilver(TableStore(spark, state_dir))
        return {spec.name: silver.split(spec).clean for spec in FACT_TABLES}
    return write_silver(
        spark, Silver(read_bronze_tables(spark, state_dir)), f"{layers_dir}/silver"
    )


def report_from_kept_tables(
    spark: SparkSession, state_dir: str, layers_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> dict[str, DataFrame]:
    """Publish the star schema from ``load_silver_from_state``, then overwrite and read back ``<layers_dir>/gold``."""
    tables = build_gold(load_silver_from_state(spark, state_dir, layers_dir), cutoff)
    return write_metric_files(spark, tables, f"{layers_dir}/gold")


def upserted_gold_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Run the incremental bronze load, then rebuild silver and the metric files from the bronze tables alone.

    Unlike with a full reload of the extracts, each application is counted once. Late-arriving rows skipped by
    the watermark do not affect the metrics.
    """
    layers_dir = job_folder(spark, output_dir, "layers")
    incremental_bronze_load(spark, data_dir, f"{layers_dir}/upserted")
    return stack_tables(
        report_from_kept_tables(spark, f"{layers_dir}/upserted", layers_dir, cutoff)
    )
