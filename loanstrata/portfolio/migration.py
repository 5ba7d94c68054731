"""Monthly transitions between arrears buckets: roll rates, projections and expected credit loss."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from loanstrata.functions.lending import (
    CLOSED,
    DEFAULT_CUTOFF,
    OPEN_STATES,
    WORST_BUCKET,
    arrears_state,
    oldest_open_due_date,
)
from loanstrata.functions.numbers import sum_columns
from loanstrata.functions.periods import shift_months
from loanstrata.operators.frames import explode_records, create_literal_df
from loanstrata.plans.loan_book import LoanBook, open_book
from loanstrata.portfolio.positions import loan_positions

DEFAULT_YEAR = 2025
PROJECTED_STATES = (*OPEN_STATES, CLOSED)


def month_end_pairs(year: int) -> list[tuple[date, date]]:
    """Return a (previous month end, month end) pair for each month of the year."""
    month_ends = [shift_months(date(year - 1, 12, 31), offset) for offset in range(13)]
    return list(zip(month_ends, month_ends[1:]))


def count_transitions(
    book: LoanBook, periods: Sequence[tuple[date, date]]
) -> DataFrame:
    """Count the loans open at the start of each period by their states on ``from_day`` and ``to_day``.

    A loan's state on a given day is determined by its oldest unpaid due date. Aggregating that date
    for every period boundary covers all periods in a single pass over the installments.
    """
    oldest_due_cols = {
        day: f"oldest_{day:%Y%m%d}" for period in periods for day in period
    }
    oldest_due_df = book.per_loan(
        ["due_date", "paid_at"],
        **{name: oldest_open_due_date(day) for day, name in oldest_due_cols.items()},
    )
    exploded_periods = explode_records(
        {
            "from_day": start,
            "to_day": end,
            "from_oldest": col(oldest_due_cols[start]),
            "to_oldest": col(oldest_due_cols[end]),
        }
        for start, end in periods
    )
    return (
        book.loans("disbursed_at", totals=oldest_due_df)
        .select("disbursed_at", exploded_periods)
        .filter("disbursed_at <= from_day AND from_oldest IS NOT NULL")
        .groupBy(
            "from_day",
            "to_day",
            arrears_state(col("from_oldest"), col("from_day")).alias("from_state"),
            arrears_state(col("to_oldest"), col("to_day")).alias("to_state"),
        )
        .agg(F.count("*").alias("loan_count"))
    )


def roll_rates(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return monthly roll rates: the share of each bucket's loans in each state at the next month end.

    Covers transitions into the twelve month ends of ``year``. A loan is included if it was open at the start of
    the month. Rates are based on loan counts, not balances.
    """
    bucket_size = F.sum("loan_count").over(Window.partitionBy("to_day", "from_state"))
    return count_transitions(open_book(spark, data_dir), month_end_pairs(year)).select(
        col("to_day").alias("month_end"),
        "from_state",
        "to_state",
        "loan_count",
        (col("loan_count") / bucket_size).alias("roll_rate"),
    )


class LoanMarkovChain(NamedTuple):
    """A Markov chain over ``PROJECTED_STATES``: initial open loan counts and a monthly transition matrix."""

    loans: np.ndarray
    chances: np.ndarray

    def loans_after(self, months: int) -> np.ndarray:
        return self.loans @ np.linalg.matrix_power(self.chances, months)

    def chances_of_reaching(self, state: str, months: int) -> np.ndarray:
        """Return the probability of reaching ``state`` at least once within ``months``, for each starting state."""
        target_index = PROJECTED_STATES.index(state)
        absorbing_matrix = self.chances.copy()
        absorbing_matrix[target_index] = np.eye(len(absorbing_matrix))[target_index]
        return np.linalg.matrix_power(absorbing_matrix, months)[:, target_index]


def estimate_markov_chain(book: LoanBook, cutoff: date, year: int) -> LoanMarkovChain:
    """Fit a chain from the loans open at the cutoff and the year's pooled roll rates. Unseen states are absorbing."""
    # A zero-length period counts the loans per state at the cutoff in the same pass as the transitions.
    transitions_df = count_transitions(book, [*month_end_pairs(year), (cutoff, cutoff)])
    pooled_df = transitions_df.groupBy(
        expr("from_day < to_day"), "from_state", "to_state"
    ).sum("loan_count")

    # Safe to collect to the driver: there are at most two counts per pair of the six states.
    initial_counts, transition_counts = np.zeros(
        (2, len(PROJECTED_STATES), len(PROJECTED_STATES))
    )
    for is_transition, from_state, to_state, count in pooled_df.collect():
        (transition_counts if is_transition else initial_counts)[
            PROJECTED_STATES.index(from_state), PROJECTED_STATES.index(to_state)
        ] = count
    row_sums = transition_counts.sum(axis=1, keepdims=True)
    return LoanMarkovChain(
        initial_counts.diagonal(),
        np.divide(
            transition_counts,
            row_sums,
            out=np.eye(len(transition_counts)),
            where=row_sums > 0,
        ),
    )


def arrears_projection(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    year: int = DEFAULT_YEAR,
    months: int = 36,
) -> DataFrame:
    """Project monthly state counts for the loans open at the cutoff, using pooled roll rates as a Markov chain.

    The projection covers the next ``months`` and assumes the same borrower behaviour as in ``year`` and no new
    originations.
    """
    chain = estimate_markov_chain(open_book(spark, data_dir), cutoff, year)
    projection = [
        {
            "months_ahead": months_ahead,
            "loan_state": state,
            "expected_loans": expected_loans,
        }
        for months_ahead in range(months + 1)
        for state, expected_loans in zip(
            PROJECTED_STATES, chain.loans_after(months_ahead)
        )
    ]
    return create_literal_df(
        spark, projection, "months_ahead INT, loan_state STRING, expected_loans DOUBLE"
    )


def expected_credit_loss(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    year: int = DEFAULT_YEAR,
    months: int = 12,
    loss_share: float = 0.6,
) -> DataFrame:
    """Compute expected loss per product and arrears bucket: open balance * default probability * ``loss_share``.

    A loan defaults if it reaches the worst bucket within ``months`` under the roll rates of ``year``.
    ``loss_share`` is the caller's loss given default (LGD) assumption; see ``loan_losses`` for historical losses.
    """
    book = open_book(spark, data_dir)
    default_probs = estimate_markov_chain(book, cutoff, year).chances_of_reaching(
        WORST_BUCKET, months
    )
    default_prob_by_state = map_from_arrays(
        lit(list(PROJECTED_STATES)), lit(default_probs.tolist())
    )
    return (
        loan_positions(book, cutoff, "product")
        .filter(col("loan_state").isin(*OPEN_STATES))
        .groupBy("product", "loan_state")
        .agg(F.count("*").alias("loan_count"), *sum_columns("open_amount"))
        .withColumn("default_chance", default_prob_by_state[col("loan_state")])
        .withColumn(
            "expected_loss", col("open_amount") * col("default_chance") * loss_share
        )
    )
