"""The loan book: customers, applications, loans and installments with their primary keys enforced.

Silver retains conflicting rows for an application and values such as NaN, because the published
metrics count them. Analyses that join and aggregate need one row per id and amounts that are safe to sum.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, lit, when

from loanstrata.functions.lending import is_approval, plausible_score
from loanstrata.functions.numbers import usable_amount
from loanstrata.functions.parsing import whole_number
from loanstrata.functions.periods import month_start
from loanstrata.operators.cleaning import TableSpec, conform, enforce_primary_key
from loanstrata.operators.frames import create_literal_df, alias_columns, union_all
from loanstrata.operators.skew import HotKeys, lookup_join
from loanstrata.sources.files import Folder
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

BOOK_FOLDER = "loan_book"
_BUILT_FROM = "built_from"


class FactColumn(NamedTuple):
    """A loan book column, defined by its silver source column and an optional transformation."""

    source: str
    refine: Callable[[Column], Column] | None = None


def _build_fact_columns(
    spec: TableSpec, **derived_columns: FactColumn
) -> dict[str, FactColumn]:
    return {name: FactColumn(name) for name in spec.columns[1:]} | derived_columns


# Column definitions for each table, excluding its primary key.
FACTS = {
    CUSTOMERS: _build_fact_columns(CUSTOMERS),
    APPLICATIONS: _build_fact_columns(
        APPLICATIONS,
        requested_amount=FactColumn("requested_amount", usable_amount),
        credit_score=FactColumn("credit_score", plausible_score),
        applied_month=FactColumn("applied_at", month_start),
        is_approved=FactColumn("status", is_approval),
        requested_term_months=FactColumn("term_months"),
        entered_score=FactColumn("credit_score"),
    ),
    DISBURSEMENTS: _build_fact_columns(
        DISBURSEMENTS,
        disbursed_amount=FactColumn("disbursed_amount", usable_amount),
        annual_interest_rate=FactColumn("annual_interest_rate", usable_amount),
    ),
    INSTALLMENTS: _build_fact_columns(
        INSTALLMENTS,
        installment_number=FactColumn("installment_number", whole_number),
        due_amount=FactColumn("due_amount", usable_amount),
        paid_amount=FactColumn("paid_amount", usable_amount),
    ),
}


def _source_columns(spec: TableSpec, columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(FACTS[spec][name].source for name in columns))


@cache
def _fact_column(spec: TableSpec, name: str) -> Column:
    source, transform = FACTS[spec][name]
    return (transform(col(source)) if transform else col(source)).alias(name)


def derive_facts(raw_df: DataFrame, spec: TableSpec, *columns: str) -> DataFrame:
    """Derive the primary key and the requested loan book columns from raw rows, without deduplicating."""
    return conform(raw_df, spec).select(
        spec.key, *[_fact_column(spec, name) for name in columns]
    )


def _split_own_and_inherited(
    spec: TableSpec, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    own_columns = [
        name for name in columns if name in FACTS[spec] and name != spec.parent.key
    ]
    return own_columns, [name for name in columns if name not in FACTS[spec]]


class LoanBook:
    """Lazy fact tables over raw tables, with skew-aware parent-child joins.

    Every method returns the table's primary key and the requested columns (see ``FACTS``). Spark cannot prune
    columns through a deduplication, so callers list them explicitly to limit the data scanned and shuffled.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables
        self._hot_parents: dict[TableSpec, HotKeys] = {}

    def facts(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Return a table deduplicated to one row per non-null primary key."""
        return derive_facts(
            enforce_primary_key(
                self._tables[spec.name], spec, _source_columns(spec, columns)
            ),
            spec,
            *columns,
        )

    def guide(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Return ``facts`` from a plain scan without deduplication, for profiling value distributions."""
        return derive_facts(self._tables[spec.name], spec, *columns)

    def customers(self, *columns: str) -> DataFrame:
        return self.facts(CUSTOMERS, *columns)

    def applications(self, *columns: str) -> DataFrame:
        return self.facts(APPLICATIONS, *columns)

    def payouts(self, *columns: str) -> DataFrame:
        """Return all disbursements with their ``application_id``, including orphans."""
        return self.facts(DISBURSEMENTS, "application_id", *columns)

    def schedule(self, *columns: str) -> DataFrame:
        """Return all installments with their ``disbursement_id``, including orphans."""
        return self.facts(INSTALLMENTS, "disbursement_id", *columns)

    def per_loan(self, columns: Sequence[str], **aggregates: Column) -> DataFrame:
        """Aggregate installment columns by ``disbursement_id``, for use as ``totals`` in ``loans``.

        Pre-aggregating to one row per loan keeps pooled loans from skewing the join.
        """
        return (
            self.schedule(*columns)
            .groupBy("disbursement_id")
            .agg(*alias_columns(**aggregates))
        )

    def loans(self, *columns: str, totals: DataFrame | None = None) -> DataFrame:
        """Inner join disbursements to their applications, with the requested columns from either table.

        ``term_months`` comes from the disbursement. ``totals`` must have at most one row per
        ``disbursement_id``; its columns are null for unmatched loans.
        """
        own_columns, inherited_columns = _split_own_and_inherited(
            DISBURSEMENTS, columns
        )
        disbursements = self.payouts(*own_columns)
        if totals is not None:
            # Both sides are still partitioned by disbursement_id, so this join needs no extra shuffle.
            disbursements = disbursements.join(totals, "disbursement_id", "left")
        return self.join_parents(
            DISBURSEMENTS, disbursements, self.applications(*inherited_columns)
        )

    def timed_loans(self, *columns: str) -> DataFrame:
        """Return ``loans`` with ``days_to_disbursement``, which is null unless the application was approved."""
        loans = self.loans(
            *dict.fromkeys([*columns, "disbursed_at", "applied_at", "is_approved"])
        )
        lag_days = when(col("is_approved"), datediff("disbursed_at", "applied_at"))
        return loans.withColumn("days_to_disbursement", lag_days)

    def installments(self, *columns: str) -> DataFrame:
        """Inner join installments to loans, with the requested installment, disbursement or application columns."""
        own_columns, inherited_columns = _split_own_and_inherited(INSTALLMENTS, columns)
        loans = self.loans(*inherited_columns).select(
            "disbursement_id", *inherited_columns
        )
        return self.join_parents(INSTALLMENTS, self.schedule(*own_columns), loans)

    def hot_parents(self, spec: TableSpec) -> HotKeys:
        """Return the hot keys in a table's foreign key column."""
        return self._hot_parents.setdefault(
            spec, HotKeys(self._tables[spec.name], spec.parent.key)
        )

    def join_parents(
        self,
        spec: TableSpec,
        child_df: DataFrame,
        parent_df: DataFrame,
        how: str = "inner",
    ) -> DataFrame:
        """Join child rows, which must include their primary key, to a DataFrame with one row per parent key."""
        return lookup_join(child_df, parent_df, self.hot_parents(spec), spec.key, how)


class StoredLoanBook(LoanBook):
    """A loan book backed by the tables from ``write_book``, so reports can skip the cleaning step."""

    def facts(self, spec: TableSpec, *columns: str) -> DataFrame:
        return self._tables[spec.name].select(spec.key, *columns)

    guide = facts


def _describe_extracts(spark: SparkSession, data_dir: str) -> str:
    """Return a manifest of the extracts in a folder and their signatures, or an empty string if there are none."""
    folder = Folder(spark, data_dir)
    file_names = [
        name for spec in EXTRACTS if folder.has(name := f"{spec.name}.parquet")
    ]
    return "\n".join(f"{name}: {folder.signature(name)}" for name in file_names)


def open_book(spark: SparkSession, data_dir: str) -> LoanBook:
    """Open the loan book stored in ``data_dir``, falling back to one built over its raw tables.

    Raises ``ValueError`` if the folder contains extracts that differ from those the stored book was built from.
    """
    if not Folder(spark, data_dir).has(BOOK_FOLDER):
        return LoanBook(RawTables(spark, data_dir))
    book_dir = f"{data_dir}/{BOOK_FOLDER}"
    current_manifest = _describe_extracts(spark, data_dir)
    if (
        current_manifest
        and current_manifest
        != read_table(spark, book_dir, _BUILT_FROM).first().extracts
    ):
        raise ValueError(
            f"{book_dir} was not built from the extracts beside it; run loan_book_build again"
        )
    return StoredLoanBook(
        {spec.name: read_table(spark, book_dir, spec.name) for spec in EXTRACTS}
    )


def write_book(spark: SparkSession, data_dir: str, output_dir: str) -> LoanBook:
    """Write the loan book for ``data_dir``, overwriting any existing one, and return the stored book.

    Child tables are range-partitioned by (foreign key, primary key). Co-locating a parent's rows lets per-parent
    aggregations combine them before the shuffle, while a pooled loan can still span many files.
    """
    book = LoanBook(RawTables(spark, data_dir))
    tables = {
        _BUILT_FROM: create_literal_df(
            spark,
            [{"extracts": _describe_extracts(spark, data_dir)}],
            "extracts STRING",
        )
    }
    for spec in EXTRACTS:
        keys = (spec.parent.key, spec.key) if spec.parent else (spec.key,)
        tables[spec.name] = (
            book.facts(spec, *FACTS[spec])
            .repartitionByRange(*keys)
            .sortWithinPartitions(*keys)
        )
    return StoredLoanBook(replace_tables(spark, tables, f"{output_dir}/{BOOK_FOLDER}"))


def loan_book_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw tables once and write a loan book that analyses can use as their ``data_dir``."""
    book = write_book(spark, data_dir, job_folder(spark, output_dir, "book"))
    return union_all(
        book.facts(spec).agg(
            lit(spec.name).alias("table_name"), count("*").alias("row_count")
        )
        for spec in EXTRACTS
    )
