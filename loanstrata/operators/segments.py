"""Report the same metrics in total and by several dimensions, in one pass over the facts.

Callers first pre-aggregate their facts to cells, one per combination of all dimensions. Only this
small set of cells is then replicated per segment type. Real null values remain distinct from the
total because every row has a ``segment_type``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loanstrata.operators.frames import explode_records, union_all

SEGMENT_KEY = ("segment_type", "segment_value")

# Labels for the grand total row.
TOTAL_TYPE, TOTAL_VALUE = "total", "ALL"


def is_total() -> Column:
    """Return a predicate that matches the grand total row of a segmented table."""
    return col("segment_type") == TOTAL_TYPE


def explode_segments(
    cells: DataFrame, dimensions: Sequence[str], with_total: bool = True
) -> DataFrame:
    """Explode each cell into one row per segment it belongs to. Segment values are cast to strings."""
    labels = [(name, col(name).cast("string")) for name in dimensions]
    if with_total:
        labels.append((TOTAL_TYPE, TOTAL_VALUE))
    value_columns = [column for column in cells.columns if column not in dimensions]
    return cells.select(
        explode_records(dict(zip(SEGMENT_KEY, label)) for label in labels),
        *value_columns,
    )


def roll_up(
    cells: DataFrame,
    dimensions: Sequence[str],
    aggregates: Sequence[Column],
    with_total: bool = True,
) -> DataFrame:
    """Aggregate cells per segment. If requested, the total row is returned even for empty input.

    The aggregates must ignore nulls, as sums and sketch unions do.
    """
    segmented = explode_segments(cells, dimensions, with_total)
    if with_total:
        total_row = explode_records([dict(zip(SEGMENT_KEY, (TOTAL_TYPE, TOTAL_VALUE)))])
        segmented = union_all(
            [segmented, cells.sparkSession.range(0, 1, 1, 1).select(total_row)]
        )
    return segmented.groupBy(*SEGMENT_KEY).agg(*aggregates)
