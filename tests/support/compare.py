"""Helpers for comparing Spark results with expected rows or DuckDB reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame

from loanstrata.plain_sql import plain_sql
from loanstrata.sources.raw import SCHEMAS


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]

    @classmethod
    def of(cls, df: DataFrame) -> Result:
        return cls(df.columns, collect_rows(df))

    def records(self) -> list[dict[str, object]]:
        return [dict(zip(self.columns, row)) for row in self.rows]


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_duckdb_query(query: str, data_dir: str) -> Result:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        relation = connection.sql(query)
        return Result(relation.columns, relation.fetchall())


def run_reference_sql(name: str, data_dir: str, columns: str = "*") -> Result:
    """Run the library's named reference SQL query in DuckDB against ``data_dir``."""
    return run_duckdb_query(f"SELECT {columns} FROM ({plain_sql(name)})", data_dir)


def _sort_key(row: Sequence[object]) -> tuple[list[str], list[tuple[bool, float]]]:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def assert_rows_equal(
    got: DataFrame | Iterable[tuple], wanted: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a tolerance because sums of doubles can differ in their last digits.
    """
    got = sorted(
        collect_rows(got) if isinstance(got, DataFrame) else got, key=_sort_key
    )
    wanted = sorted(wanted, key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(got, wanted)
        if a != b and not (len(a) == len(b) and all(map(_values_match, a, b)))
    ]
    assert not mismatches[:3]
    assert len(got) == len(wanted)


def assert_same_result(got: Result, wanted: Result) -> None:
    assert got.columns == wanted.columns
    assert_rows_equal(got.rows, wanted.rows)
