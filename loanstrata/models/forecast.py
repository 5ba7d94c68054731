"""Forecast next quarter's collections on existing loans from historical collection rates.

Open installments are bucketed by months until due and by the loan's recent delinquency: the share of
the last quarter's installments that are still unpaid. For each historical quarter-end snapshot, the job
computes each bucket's collection rate (yield) in each of the next three months, then applies those
rates to the amounts open at the forecast origin. All historical quarters end on or before the origin,
so later payments cannot leak into the forecast.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    when,
)

from loanstrata.functions.lending import is_open
from loanstrata.functions.numbers import sum_or_zero, sum_columns
from loanstrata.functions.periods import month_number, shift_months
from loanstrata.operators.frames import explode_records
from loanstrata.plans.loan_book import open_book

HORIZONS = (1, 2, 3)

# Months until due are clipped to this limit in both directions.
_MAX_MONTHS_TO_DUE = 4
# Prior weight, in installments, for shrinking a small bucket's collection rate towards a coarser estimate.
_PRIOR_INSTALLMENTS = 5
# A payment above this multiple of the amount due is a data entry error and must not inflate the collection rate.
_MAX_YIELD = 2


def _aggregate_snapshots(installments: DataFrame, origin: date) -> DataFrame:
    """Aggregate the origin and historical quarter-end snapshots by product, delinquency and months until due."""
    origin_month = month_number(lit(origin))
    # An installment appears in snapshots from disbursement onwards, while it is open or due in the quarter just ended.
    end_month = greatest(
        month_number("due_date") + 2, coalesce(month_number("paid_at"), origin_month)
    )
    max_lag = floor((origin_month - month_number("disbursed_at")) / 3)
    min_lag = least(max_lag, greatest(floor((origin_month - end_month) / 3), lit(0)))
    quarter_lags = array_union(
        array(lit(0)), sequence(min_lag.cast("int"), max_lag.cast("int"))
    )
    snapshots = installments.filter(col("disbursed_at") <= lit(origin)).withColumn(
        "back", explode(quarter_lags)
    )
    months_to_due = month_number("due_date") - month_number("seen_from")
    snapshots = snapshots.withColumn(
        "seen_from", last_day(add_months(lit(origin), -3 * col("back")))
    ).withColumns(
        {
            "due_in": greatest(
                least(months_to_due, lit(_MAX_MONTHS_TO_DUE)), lit(-_MAX_MONTHS_TO_DUE)
            ),
            "paid_in": month_number("paid_at") - month_number("seen_from"),
            "is_open": is_open(col("seen_from")),
        }
    )
    agg_exprs = {
        "open_count": "count_if(is_open AND due_amount > 0)",
        "open_amount": "sum(if(is_open, due_amount, 0))",
    }
    for month in HORIZONS:
        paid_share = (
            f"least(coalesce(try_divide(paid_amount, due_amount), 0), {_MAX_YIELD})"
        )
        agg_exprs[f"yield_{month}"] = f"sum(if(paid_in = {month}, {paid_share}, 0))"
        agg_exprs[f"paid_{month}"] = f"sum(if(paid_in = {month}, paid_amount, 0))"
    agg_exprs["due_amount"] = "sum(due_amount)"

    def sum_last_quarter(column: str) -> Column:
        loan_window = Window.partitionBy("disbursement_id", "seen_from")
        return F.sum(when(col("due_in").between(-2, 0), col(column))).over(loan_window)

    # Long-settled installments do not affect the rates. Keep them at the origin so their product is still reported.
    is_origin = col("seen_from") == lit(origin)
    return (
        snapshots.filter(is_origin | expr("is_open OR due_in >= -2"))
        .groupBy("disbursement_id", "product", "seen_from", "due_in")
        .agg(
            count("*").alias("installments"),
            count_if("is_open").alias("unpaid"),
            *[expr(sql).alias(name) for name, sql in agg_exprs.items()],
        )
        .withColumn(
            "record",
            F.round(3 * sum_last_quarter("unpaid") / sum_last_quarter("installments")),
        )
        .groupBy(is_origin.alias("is_present"), "product", "record", "due_in")
        .agg(*sum_columns(*agg_exprs))
    )


def _expected_yield(month: int) -> Column:
    """Estimate the collection rate in ``month``, updating the schedule with history at two levels of granularity."""
    estimate = (col("due_in") == month).cast("double")
    for window in (
        Window.partitionBy("due_in"),
        Window.partitionBy("due_in", "record"),
    ):
        yield_sum = expr(f"sum(if(is_present, 0, yield_{month}))").over(window)
        open_count = expr("sum(if(is_present, 0, open_count))").over(window)
        estimate = (yield_sum + _PRIOR_INSTALLMENTS * estimate) / (
            open_count + _PRIOR_INSTALLMENTS
        )
    return estimate


def collections_forecast(
    spark: SparkSession, data_dir: str, origin: date = date(2025, 9, 30)
) -> DataFrame:
    """Return scheduled, actual and forecast collections by product and month for the quarter after ``origin``.

    The schedule overstates collections because some borrowers pay late or never. Actuals are included only for
    backtesting and are never an input to the forecast.
    """
    first_month = origin + timedelta(days=1)
    if first_month.day != 1:
        raise ValueError(f"the origin has to be the last day of a month, not {origin}")
    columns = (
        "product",
        "disbursed_at",
        "due_date",
        "due_amount",
        "paid_at",
        "paid_amount",
    )
    snapshot_totals = _aggregate_snapshots(
        open_book(spark, data_dir).installments(*columns), origin
    )
    estimates = snapshot_totals.withColumns(
        {f"expected_{month}": _expected_yield(month) for month in HORIZONS}
    )
    monthly_totals = explode_records(
        {
            "forecast_month": shift_months(first_month, month - 1),
            "scheduled_amount": sum_or_zero(
                when(col("due_in") == month, col("due_amount"))
            ),
            "actual_amount": F.sum(f"paid_{month}"),
            "forecast_amount": expr(f"round(sum(open_amount * expected_{month}), 2)"),
        }
        for month in HORIZONS
    )
    return estimates.filter("is_present").groupBy("product").agg(monthly_totals)
