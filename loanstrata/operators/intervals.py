"""Daily totals of measures that are valid over date ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, expr, unix_date

from loanstrata.functions.numbers import sum_columns

_BLOCK_DAYS = (128, 8, 1)


def totals_per_day(
    ranges: DataFrame,
    group_columns: Sequence[str],
    start_column: str,
    end_column: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum the measures per group and ``day`` over all date ranges that include that day.

    Ranges are split at progressively finer block boundaries, and identical intervals are merged after
    each split, so the cost scales with the calendar span rather than with ranges times days. Unlike a
    running sum of start and end deltas, this never subtracts, so a very large amount leaves no
    rounding error after its range ends.
    """
    intervals = ranges.select(
        *group_columns,
        unix_date(start_column).alias("_first"),
        unix_date(end_column).alias("_last"),
        *measures,
    ).filter("_first <= _last")
    for size in _BLOCK_DAYS:
        intervals = (
            intervals.withColumn(
                "_block",
                expr(
                    f"explode(sequence(_first - pmod(_first, {size}), _last, {size}))"
                ),
            )
            .groupBy(
                *group_columns,
                expr("greatest(_first, _block)").alias("_first"),
                expr(f"least(_last, _block + {size - 1})").alias("_last"),
            )
            .agg(*sum_columns(*measures))
        )
    return intervals.select(
        *group_columns, date_from_unix_date("_first").alias("day"), *measures
    )
