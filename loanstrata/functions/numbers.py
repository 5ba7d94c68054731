"""Ratios and sums that safely handle empty groups and invalid values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when


def usable_amount(amount: Column) -> Column:
    """Return the amount if it is finite and non-negative, otherwise null."""
    # Spark orders NaN above infinity, so the upper bound also excludes NaN.
    return when((amount >= 0) & (amount < math.inf), amount)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int = 4
) -> Column:
    """Return the ratio rounded half away from zero, or null if the denominator is zero."""
    return F.round(try_divide(numerator, denominator), digits)


def or_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning zero for empty or all-null input."""
    return or_zero(F.sum(value))


def sum_columns(*columns: str) -> list[Column]:
    """Return one ``sum_or_zero`` aggregate per column, aliased to the column name."""
    return [expr(f"coalesce(sum(`{column}`), 0) AS `{column}`") for column in columns]


def negate_columns(*columns: str) -> dict[str, Column]:
    """Negate the columns, for retracting rows from a stored sum."""
    return {column: -col(column) for column in columns}
