"""Date and timestamp arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index; subtracting two indexes gives the difference in calendar months."""
    return F.year(day) * 12 + F.month(day)


def whole_seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds elapsed between two ``TIMESTAMP_NTZ`` columns."""
    return expr(f"(`{end_col}` - `{start_col}`) div INTERVAL '1' SECOND")


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional hours elapsed between two ``TIMESTAMP_NTZ`` columns."""
    return expr(
        f"((`{end_col}` - `{start_col}`) div INTERVAL '0.000001' SECOND) / 3600e6"
    )


def time_bucket(timestamp_col: str, days: int) -> Column:
    """Return the bucket index of a ``TIMESTAMP_NTZ`` column, using fixed-width buckets of ``days`` days."""
    return expr(
        f"(`{timestamp_col}` - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL '{days}' DAY"
    )


def shift_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))
