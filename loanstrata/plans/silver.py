"""Silver layer: typed, deduplicated tables. Disbursements and installments without a valid parent are quarantined."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit

from loanstrata.operators.cleaning import TableSpec, clean, conform
from loanstrata.operators.dedup import distinct_rows
from loanstrata.operators.frames import union_all
from loanstrata.operators.integrity import (
    REASON,
    ROUTE,
    ValidationSplit,
    check_parents,
    deduplicate_and_check_parents,
    split_by_reason,
    split_by_route,
    with_route,
)
from loanstrata.operators.sizing import fits_in_memory
from loanstrata.operators.skew import HotKeys
from loanstrata.sources.outputs import read_table, replace_tables
from loanstrata.sources.raw import RawTables
from loanstrata.sources.workspace import job_folder
from loanstrata.tables import (
    APPLICATIONS,
    CUSTOMERS,
    DISBURSEMENTS,
    EXTRACTS,
    INSTALLMENTS,
)

QUARANTINE_PREFIX = "quarantine_"

# Tables whose foreign key is enforced. Applications with an unknown customer are kept.
CHECKED_TABLES = (DISBURSEMENTS, INSTALLMENTS)


class Silver:
    """Builds the silver layer as lazy DataFrames over the raw tables.

    Methods that take ``columns`` return those columns plus the table's primary key, foreign key and
    related flags, or all columns if none are given. Pruning columns reduces the deduplication shuffle.
    """

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = raw
        self._hot_parents: dict[TableSpec, HotKeys] = {}

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> Silver:
        return cls(RawTables(spark, data_dir))

    def hot_parents(self, spec: TableSpec) -> HotKeys:
        """Return the hot (skewed) values of a table's foreign key."""
        return self._hot_parents.setdefault(
            spec, HotKeys(self.raw[spec.name], spec.parent.key)
        )

    def survivors(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Return the typed, deduplicated table before foreign key validation."""
        foreign_key = [spec.parent.key] if spec.parent else []
        return clean(
            self.raw[spec.name], spec, [*foreign_key, *columns] if columns else None
        )

    def checked(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Return the typed, deduplicated rows with a ``reason`` column that is null unless the row is quarantined."""
        raw_df = self.raw[spec.name]
        # Packing rows is only worth the overhead for full-width rows and for the largest table.
        use_packing = (spec.ids_in_runs or not columns) and not fits_in_memory(raw_df)
        if spec not in CHECKED_TABLES:
            if use_packing and not spec.one_row_per_key:
                df = conform(distinct_rows(raw_df.select(*spec.columns)), spec)
            else:
                df = self.survivors(spec, *columns)
            return df.withColumn(REASON, lit(None).cast("string"))
        parent_df = self.standing(spec.parent)
        if not use_packing:
            return check_parents(
                self.survivors(spec, *columns),
                parent_df,
                self.hot_parents(spec),
                spec.key,
            )
        required_cols = {spec.key, spec.parent.key, *(columns or spec.columns)}
        df = deduplicate_and_check_parents(
            raw_df.select(*spec.columns_through(required_cols)),
            parent_df,
            spec.parent.key,
            spec.key,
        )
        df = conform(df.drop(*set(spec.columns) - required_cols), spec)
        return df.select(*df.drop(REASON).columns, REASON)

    def split(self, spec: TableSpec, *columns: str) -> ValidationSplit:
        """Split a table into clean and quarantined rows with the same column types."""
        return split_by_reason(self.checked(spec, *columns))

    def tables(self) -> dict[str, DataFrame]:
        """Return the four clean tables and two quarantine tables, keyed by name."""
        return _tables_by_name({spec: self.split(spec) for spec in EXTRACTS})

    def standing(self, parent_spec: TableSpec) -> DataFrame:
        """Return one row per parent key, including ``reason`` if the parent's rows can also be quarantined."""
        if parent_spec in CHECKED_TABLES:
            return self.checked(parent_spec, parent_spec.key)
        # Cleaning preserves every key, so the keys can be read directly from the raw table.
        return self.raw[parent_spec.name].select(parent_spec.key).distinct()


def _tables_by_name(
    splits: Mapping[TableSpec, ValidationSplit],
) -> dict[str, DataFrame]:
    quarantine_tables = {
        QUARANTINE_PREFIX + spec.name: splits[spec].quarantined
        for spec in CHECKED_TABLES
    }
    return {
        spec.name: split.clean for spec, split in splits.items()
    } | quarantine_tables


def write_silver(
    spark: SparkSession, silver: Silver, silver_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the silver layer as Parquet and return its six tables, read back from storage.

    A clean table and its quarantine table are written in one pass and committed together as the partitions
    ``<table>/route=clean`` and ``<table>/route=quarantine``.
    """
    routed_tables = {spec.name: with_route(silver.checked(spec)) for spec in EXTRACTS}
    stored_tables = replace_tables(
        spark, routed_tables, silver_dir, partition_by=[ROUTE]
    )
    return _tables_by_name(
        {spec: split_by_route(stored_tables[spec.name]) for spec in EXTRACTS}
    )


def read_silver(spark: SparkSession, silver_dir: str) -> dict[str, DataFrame]:
    """Read the six tables written by ``write_silver``, keyed by name."""

    def read_split(spec: TableSpec) -> ValidationSplit:
        return split_by_route(
            read_table(
                spark, silver_dir, spec.name, f"{spec.clean_schema}, {ROUTE} STRING"
            )
        )

    return _tables_by_name({spec: read_split(spec) for spec in EXTRACTS})


def id_count(spec: TableSpec) -> Column:
    """Count the distinct ids in a silver table, avoiding the distinct shuffle when ids are already unique."""
    return count(spec.key) if spec.one_row_per_key else count_distinct(spec.key)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with dates parsed and missing provinces imputed and flagged.

    Customers with invalid values are kept so that their applications and loans retain a dimension row.
    """
    return Silver.over(spark, data_dir).survivors(CUSTOMERS)


def silver_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed applications with exact duplicates removed and invalid amounts nulled and flagged.

    Rows with an invalid amount are kept because their decision still counts toward the approval rate.
    Conflicting rows that share an id are also kept; ``key_conflicts`` lists them.
    """
    return Silver.over(spark, data_dir).survivors(APPLICATIONS)


def silver_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per disbursement whose application exists. ``Silver.split`` also returns the orphans."""
    return Silver.over(spark, data_dir).split(DISBURSEMENTS).clean


def quarantined_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disbursements with a null or unknown application id, using the clean table's column types."""
    return Silver.over(spark, data_dir).split(DISBURSEMENTS).quarantined


def silver_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per installment of a clean disbursement, with an ``is_paid`` flag.

    ``is_paid`` depends only on a parseable payment date. A missing date is valid and means the installment is open.
    """
    return Silver.over(spark, data_dir).split(INSTALLMENTS).clean


def quarantined_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installments whose disbursement is missing or quarantined, using the clean table's column types."""
    return Silver.over(spark, data_dir).split(INSTALLMENTS).quarantined


def silver_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver layer and return each table's counts of rows, distinct ids and rows without nulls.

    The counts are computed from the written tables, so they reflect what downstream jobs will read.
    """
    stored_tables = write_silver(
        spark,
        Silver.over(spark, data_dir),
        f"{job_folder(spark, output_dir, 'layers')}/silver",
    )
    specs = {spec.name: spec for spec in EXTRACTS}
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            id_count(specs[name.removeprefix(QUARANTINE_PREFIX)]).alias("id_count"),
            expr(f"count({', '.join(df.columns)}) AS complete_count"),
        )
        for name, df in stored_tables.items()
    )
