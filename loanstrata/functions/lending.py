"""Single source of truth for the lender's business rules.

Arrears are a point-in-time snapshot, based on whether an installment was still unpaid on the cutoff date.
An installment paid late but by the cutoff is not delinquent, and amounts are ignored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, greatest, lit, when

# Default as-of date for arrears reporting.
DEFAULT_CUTOFF = date(2026, 1, 15)

# Application status values from the origination system.
APPROVED = "APPROVED"
REJECTED = "REJECTED"
PENDING = "PENDING"

# The credit bureau's score range and the width of a reporting band.
LOWEST_SCORE = 300
HIGHEST_SCORE = 950
SCORE_BAND_WIDTH = 50

# Maximum days past due (inclusive) per arrears bucket, followed by the remaining loan states.
ARREARS_BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}
WORST_BUCKET = "91+"
CLOSED = "closed"
NO_SCHEDULE = "no_schedule"
OPEN_STATES = (*ARREARS_BUCKETS, WORST_BUCKET)


def has_status(*statuses: str) -> Column:
    """Return whether ``status`` exactly matches one of ``statuses``; never null."""
    return coalesce(col("status").isin(*statuses), lit(False))


def is_approval(status: Column) -> Column:
    """Return whether ``status`` is exactly ``APPROVED``; never null."""
    return status.eqNullSafe(APPROVED)


def plausible_score(score: Column) -> Column:
    """Return the credit score if it is within the bureau's range, otherwise null."""
    return when(score.between(LOWEST_SCORE, HIGHEST_SCORE), score)


def score_band() -> Column:
    """Round ``credit_score`` down to the lower bound of its band."""
    return expr(f"credit_score - pmod(credit_score, {SCORE_BAND_WIDTH})")


def is_due(as_of: date | Column) -> Column:
    """Return whether the installment was due on or before ``as_of``; false if the due date is null."""
    return coalesce(col("due_date") <= lit(as_of), lit(False))


def is_open(as_of: date | Column) -> Column:
    """Return whether the installment was still unpaid at end of day on ``as_of``."""
    return coalesce(col("paid_at") > lit(as_of), lit(True))


def is_delinquent(as_of: date | Column) -> Column:
    """Return whether the installment was both due and unpaid on ``as_of``."""
    return is_due(as_of) & is_open(as_of)


def oldest_open_due_date(as_of: date) -> Column:
    """Return an aggregate for the earliest due date among installments still unpaid on ``as_of``."""
    return F.min(when(is_open(as_of), col("due_date")))


def days_past_due(oldest_open_due: Column, as_of: date | Column) -> Column:
    """Return the days past due of a loan's oldest unpaid installment, or 0 if none is overdue."""
    return greatest(datediff(lit(as_of), oldest_open_due), lit(0))


def arrears_state(oldest_open_due: Column, as_of: date | Column) -> Column:
    """Return the arrears bucket of a loan with a schedule, or ``closed`` if all installments are paid."""
    days_overdue = datediff(lit(as_of), oldest_open_due)
    state = when(oldest_open_due.isNull(), CLOSED)
    for bucket, max_days in ARREARS_BUCKETS.items():
        state = state.when(days_overdue <= max_days, bucket)
    return state.otherwise(WORST_BUCKET)
