"""Full-refresh Parquet tables, each stored in a named subdirectory of the job's output directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanstrata.concurrency import run_concurrently
from loanstrata.sources.files import Folder

_COMPLETE = "_COMPLETE"
# Marker created next to a table before its first write. Once it exists, the table is valid only if marked complete.
_REBUILT = "_REBUILT_"


def replace_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    partition_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Overwrite each table at ``<folder>/<name>`` and return DataFrames that read the written files.

    Completion markers are added only after all writes succeed, so a failure cannot expose a mix of old and new data.
    """

    def write_table(name: str) -> DataFrame:
        writer = (
            tables[name]
            .write.partitionBy(*partition_by)
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(f"{folder}/{name}", mode="overwrite", compression="zstd")
        return spark.read.schema(tables[name].schema).parquet(f"{folder}/{name}")

    output_folder = Folder(spark, folder)
    for name in tables:
        if not output_folder.has(_REBUILT + name):
            output_folder.publish_text(_REBUILT + name, "")
    written_dfs = run_concurrently(
        spark, [partial(write_table, name) for name in tables]
    )
    for name in tables:
        Folder(spark, f"{folder}/{name}").publish_text(_COMPLETE, "")
    return dict(zip(tables, written_dfs))


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a single table. See ``replace_tables``."""
    return replace_tables(df.sparkSession, {name: df}, folder)[name]


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table written by ``replace_tables``, raising if its completion marker is missing."""
    if not Folder(spark, f"{folder}/{name}").has(_COMPLETE):
        raise FileNotFoundError(
            f"{folder}/{name} is missing or incomplete; build it again"
        )
    return spark.read.load(f"{folder}/{name}", format="parquet", schema=schema)


def check_write_complete(spark: SparkSession, folder: str, name: str) -> None:
    """Raise if ``replace_tables`` or another Spark job has an unfinished write to ``<folder>/<name>``."""
    output_folder = Folder(spark, folder)
    if output_folder.has(f"{name}/_temporary") or (
        output_folder.has(_REBUILT + name)
        and not output_folder.has(f"{name}/{_COMPLETE}")
    ):
        raise FileNotFoundError(f"{folder}/{name} is incomplete; build it again")
