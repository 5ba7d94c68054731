"""Clean a table of raw strings according to its ``TableSpec``: deduplicate, cast, then fix and flag invalid values.

Rules never drop a row because of an invalid value. A row with an unusable amount still counts as an application,
and a customer without a province is still the parent record of their loans.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from loanstrata.functions.parsing import (
    decimal_number,
    is_blank,
    iso_date,
    mixed_date,
    whole_number,
)
from loanstrata.operators.dedup import greatest_in_runs, greatest_per_key


class ColumnType(NamedTuple):
    """The target SQL type and parser for a string column."""

    sql_type: str
    parse: Callable[[Column], Column]


ISO_DATE = ColumnType("DATE", iso_date)
MIXED_DATE = ColumnType("DATE", mixed_date)
DECIMAL_NUMBER = ColumnType("DOUBLE", decimal_number)
WHOLE_NUMBER = ColumnType("INT", whole_number)


class CleaningRule(Protocol):
    """A cleaning rule for one column, applied after casting. It records its result in a non-null flag column."""

    column: str
    flag: str

    def apply(self, value: Column) -> dict[str, Column]:
        """Return the columns to replace or add, given the column's parsed value."""


@dataclass(frozen=True)
class ImputeBlank:
    """Replace null or blank strings with a default and flag the row."""

    column: str
    default: str
    flag: str

    def apply(self, value: Column) -> dict[str, Column]:
        is_missing = is_blank(value)
        return {
            self.column: when(is_missing, self.default).otherwise(value),
            self.flag: is_missing,
        }


@dataclass(frozen=True)
class NullNegative:
    """Replace negative numbers with null, and flag rows where the value is negative or missing."""

    column: str
    flag: str

    def apply(self, value: Column) -> dict[str, Column]:
        valid_value = when(value >= 0, value)
        return {self.column: valid_value, self.flag: isnull(valid_value)}


@dataclass(frozen=True)
class FlagPresent:
    """Flag rows where a column is not null."""

    column: str
    flag: str

    def apply(self, value: Column) -> dict[str, Column]:
        return {self.flag: isnotnull(value)}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema and cleaning rules of a source table. The first column is the primary key.

    A table references its ``parent`` through a foreign key with the same name as the parent's primary key. If
    ``one_row_per_key`` is false, only exact duplicates are dropped and distinct rows sharing a key are kept.
    ``ids_in_runs`` hints that rows of one parent mostly have consecutive ids; it affects only the query plan.
    """

    name: str
    columns: tuple[str, ...]
    types: Mapping[str, ColumnType] = field(default_factory=dict)
    rules: tuple[CleaningRule, ...] = ()
    parent: TableSpec | None = None
    feed: str | None = None
    one_row_per_key: bool = True
    ids_in_runs: bool = False

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{column} STRING" for column in self.columns)

    @property
    def clean_schema(self) -> str:
        """The DDL schema of the cleaned table."""
        fields = [
            f"{name} {self.types[name].sql_type if name in self.types else 'STRING'}"
            for name in self.columns
        ]
        return ", ".join(fields + [f"{rule.flag} BOOLEAN" for rule in self.rules])

    def columns_through(self, required_cols: Collection[str]) -> tuple[str, ...]:
        """Return the columns from the primary key through the last required column."""
        return self.columns[
            : 1 + max(map(self.columns.index, required_cols), default=0)
        ]


def _prune_columns(
    df: DataFrame, spec: TableSpec, required_cols: Collection[str]
) -> DataFrame:
    return df.drop(
        *[column for column in spec.columns[1:] if column not in required_cols]
    )


def deduplicate_by_id(
    df: DataFrame, spec: TableSpec, required_cols: Collection[str]
) -> DataFrame:
    """Return the key and required columns of the maximum raw row per key, comparing columns in schema order.

    Columns after the last required one could only break ties between rows with identical required values,
    so they are neither read nor shuffled.
    """
    dedup_fn = greatest_in_runs if spec.ids_in_runs else greatest_per_key
    return _prune_columns(
        dedup_fn(df.selectExpr(*spec.columns_through(required_cols)), spec.key),
        spec,
        required_cols,
    )


def enforce_primary_key(
    df: DataFrame, spec: TableSpec, required_cols: Collection[str] | None = None
) -> DataFrame:
    """Deduplicate raw rows by primary key and drop null keys. Returns all columns by default."""
    return deduplicate_by_id(
        df, spec, spec.columns if required_cols is None else required_cols
    ).filter(isnotnull(spec.key))


@cache
def typed(name: str, kind: ColumnType) -> Column:
    """Parse a string column to its type. Cached because expressions are slow to build and every batch reuses them."""
    return kind.parse(col(name))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the declared columns present in ``df`` and apply their cleaning rules. Other columns pass through."""
    input_cols = df.columns
    conformed = df.withColumns(
        {
            name: typed(name, kind)
            for name, kind in spec.types.items()
            if name in input_cols
        }
    )
    for rule in spec.rules:
        if rule.column in input_cols:
            conformed = conformed.withColumns(rule.apply(col(rule.column)))
    return conformed


def clean(
    df: DataFrame, spec: TableSpec, required_cols: Collection[str] | None = None
) -> DataFrame:
    """Deduplicate and conform the key and required columns (all by default). Foreign keys are not validated.

    Deduplication compares raw strings, so ``12`` and ``012`` are distinct even though they parse to the same value.
    """
    required_cols = spec.columns if required_cols is None else required_cols
    if spec.one_row_per_key:
        return conform(deduplicate_by_id(df, spec, required_cols), spec)
    return conform(
        _prune_columns(df.selectExpr(*spec.columns).distinct(), spec, required_cols),
        spec,
    )
