"""Detect likely data entry errors: applications whose values are individually valid but unusual in combination.

The anomaly score is a Mahalanobis distance. It accounts for correlations, such as between amount and term
or between the amounts and scores of a customer's applications, so a typical amount can still be anomalous
in context. The covariance is estimated in two passes, the second excluding the outliers from the first,
so that extreme errors do not mask smaller ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    expr,
    get,
    greatest,
    isnull,
    lit,
    sqrt,
    struct,
)

from loanstrata.functions.numbers import or_zero
from loanstrata.operators.frames import alias_columns
from loanstrata.operators.skew import HotKeys, lookup_join
from loanstrata.operators.timeline import Timeline
from loanstrata.plans.loan_book import LoanBook, open_book
from loanstrata.sources.workspace import materialize, materialize_as_parquet
from loanstrata.tables import APPLICATIONS

DISPLAY_COLUMNS = (
    "application_id",
    "customer_id",
    "product",
    "requested_amount",
    "term_months",
    "credit_score",
)

# Per-application features. asinh is a log-like transform that also accepts zero and negative values.
MEASURES = {
    "amount": "asinh(requested_amount)",
    "term": "asinh(term_months)",
    # The raw score, clipped so that an invalid value stands out without dominating the covariance.
    "score": "CASE WHEN credit_score < 0 THEN 0 WHEN credit_score > 1300 THEN 1300 ELSE credit_score END / 100D",
    # A placeholder birth date is an error in the customer record, not in the customer's applications.
    "applicant_age": "CASE WHEN age_years BETWEEN 0 AND 100 THEN age_years / 10 END",
    "account_age": "asinh(datediff(applied_at, created_at) / 30D)",
}
# Measures that are also averaged over the customer's other applications.
HISTORY = {"customer_amounts": "amount", "customer_scores": "score"}
SIGNALS = (*MEASURES, *HISTORY)

# Prior weight, in rows, for shrinking each product's mean towards the global mean.
_PRIOR_ROWS = 10

# Clip history values so that one error does not make a customer's other applications look anomalous.
_HISTORY_CLIP = 2.0
# Squared distance exceeded by 0.1% of normally distributed rows with seven signals.
_OUTLIER_DISTANCE = 24.3
_DIGITS = 8


def _compute_measures(book: LoanBook) -> DataFrame:
    """Return ``DISPLAY_COLUMNS`` and ``MEASURES`` for each application. A measure is null if an input is missing."""
    input_cols = (
        "customer_id",
        "applied_at",
        "product",
        "requested_amount",
        "term_months",
        "entered_score",
    )
    customers = book.customers("created_at", "birth_date")
    return (
        book.join_parents(
            APPLICATIONS, book.applications(*input_cols), customers, "left"
        )
        .withColumnRenamed("entered_score", "credit_score")
        .withColumn("age_years", datediff("applied_at", "birth_date") / 365.25)
        .selectExpr(
            *DISPLAY_COLUMNS, *[f"{sql} AS {name}" for name, sql in MEASURES.items()]
        )
    )


def _center_on_product(df: DataFrame) -> DataFrame:
    """Center each measure on its product mean, or on the global mean if the product is null."""
    means = df.agg(
        *[or_zero(F.round(avg(name), _DIGITS)).alias(name) for name in MEASURES]
    ).first()
    offsets = [
        F.round(F.sum(F.col(name) - means[name]) / (count(name) + _PRIOR_ROWS), _DIGITS)
        for name in MEASURES
    ]
    product_offsets = materialize_as_parquet(
        df.groupBy("product").agg(array(*offsets).alias("shifts"))
    )
    return lookup_join(
        df, product_offsets, HotKeys(df, "product"), "application_id", "left"
    ).withColumns(
        {
            name: F.col(name) - means[name] - or_zero(get("shifts", index))
            for index, name in enumerate(MEASURES)
        }
    )


def _add_customer_history(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Add leave-one-out means over each customer's applications, shrunk towards zero for small samples."""
    clipped = {
        signal: expr(
            f"if(abs({name}) > {_HISTORY_CLIP}, sign({name}) * {_HISTORY_CLIP}, {name})"
        )
        for signal, name in HISTORY.items()
    }
    totals = df.groupBy("customer_id").agg(
        *[
            struct(F.sum(col).alias("sum"), count(col).alias("count")).alias(name)
            for name, col in clipped.items()
        ]
    )
    leave_one_out_means = {
        name: (F.col(f"{name}.sum") - or_zero(col))
        / (F.col(f"{name}.count") + isnull(col).cast("int"))
        for name, col in clipped.items()
    }
    return lookup_join(df, totals, hot, "application_id", "left").withColumns(
        leave_one_out_means
    )


def _distance_contributions(df: DataFrame) -> list[Column]:
    """Return each signal's contribution to the squared Mahalanobis distance, using the covariance of ``df``."""
    moments_sql = ", ".join(
        f"round(avg({first} * {second}), {_DIGITS})"
        for first in SIGNALS
        for second in SIGNALS
    )
    moments = np.array(df.selectExpr(f"array({moments_sql})").first()[0], dtype=float)
    covariance = np.nan_to_num(moments).reshape(len(SIGNALS), -1)
    precision = np.linalg.inv(covariance + 1e-4 * np.eye(len(SIGNALS)))
    sums = [
        " + ".join(f"{weight!r}D * {name}" for weight, name in zip(row, SIGNALS))
        for row in precision.tolist()
    ]
    return [
        expr(f"{name} * ({weighted_sum})") for name, weighted_sum in zip(SIGNALS, sums)
    ]


def application_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank applications by anomaly score, with 1 the most anomalous, and report each one's top contributing signal.

    The top results are intended for manual review against the source documents. Missing values are treated as typical.
    """
    book = open_book(spark, data_dir)
    features = _add_customer_history(
        _center_on_product(materialize(_compute_measures(book))),
        book.hot_parents(APPLICATIONS),
    )
    signals = materialize(
        features.select(*DISPLAY_COLUMNS, *SIGNALS).fillna(0.0, list(SIGNALS))
    )

    inliers = signals.filter(sum(_distance_contributions(signals)) <= _OUTLIER_DISTANCE)
    terms = _distance_contributions(inliers)
    score = F.round(sqrt(greatest(sum(terms), lit(0.0))), 6)
    top_signal = greatest(
        *[
            struct(*alias_columns(part=term, name=lit(name)))
            for term, name in zip(terms, SIGNALS)
        ]
    )
    scored = signals.select(
        *DISPLAY_COLUMNS,
        score.alias("anomaly_score"),
        top_signal["name"].alias("main_signal"),
    )

    # Rank globally using a constant partition key, which Timeline splits like any other hot key.
    rank_input = scored.withColumns(
        {"queue": lit(0), "usualness": -F.col("anomaly_score")}
    )
    ranked = Timeline(rank_input, "queue", ["usualness", "application_id"]).scan(
        rank_input, sum_before={"ahead": lit(1)}
    )
    return ranked.select((F.col("ahead") + 1).alias("anomaly_rank"), *scored.columns)
