"""Approval, early default and disbursement delay scorecards, trained on older rows and applied to newer ones.

The train/test split is by date, so the returned rows are a holdout set. Each job saves its ``scorecard``, for
``score_applications`` or ``score_loans``, and a ``quality`` report comparing holdout metrics with a baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    lit,
    ln,
    log1p,
    when,
)

from loanstrata.concurrency import run_concurrently
from loanstrata.functions import lending
from loanstrata.functions.lending import (
    APPROVED,
    DEFAULT_CUTOFF,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    REJECTED,
)
from loanstrata.models.scorecard import (
    BINOMIAL,
    Scorecard,
    fit_beyond_means,
    fit_scorecard,
)
from loanstrata.operators.frames import explode_records, alias_columns
from loanstrata.operators.separation import compute_auc_ks
from loanstrata.plans.loan_book import open_book
from loanstrata.sources.workspace import job_folder, materialize_as_parquet

# Each model's features, mapped to the prior standard deviation of their weights; see fit_scorecard.
APPROVAL_EFFECTS = {
    "credit_score": 2.0,
    "log_amount": 0.2,
    "log_term": 0.1,
    "product": 0.4,
    "channel": 0.4,
}
EARLY_DEFAULT_EFFECTS = {
    "credit_score": 2.0,
    "log_amount": 0.05,
    "log_term": 0.05,
    "log_rate": 0.05,
    "product": 0.15,
    "channel": 0.15,
}
DELAY_EFFECTS = {
    "product": 2.0,
    "channel": 0.5,
    "log_amount": 0.1,
    "log_term": 0.05,
    "credit_score": 0.05,
}

# Application columns used by the scorecards, in addition to the loan term.
REQUEST_COLUMNS = ("product", "channel", "requested_amount", "credit_score")

# A loan defaults early if an installment due in its first WATCH_DAYS is not paid within GRACE_DAYS.
WATCH_DAYS, GRACE_DAYS = 180, 30

_fit_probability = partial(fit_scorecard, family=BINOMIAL)
_fit_delay_model = partial(fit_beyond_means, group="product")


def application_features(term_col: str = "term_months") -> dict[str, Column]:
    """Return the derived application features used by the scorecards."""
    return {"log_amount": ln("requested_amount"), "log_term": ln(term_col)}


def loan_features() -> dict[str, Column]:
    """Return the derived loan features used by the early default scorecard."""
    return application_features() | {"log_rate": log1p("annual_interest_rate")}


def ranking_quality(scored: DataFrame, score_sign: int) -> DataFrame:
    """Compute calibration and AUC on labelled holdout rows, with the signed credit score as the AUC baseline."""
    credit_score = coalesce("credit_score", lit((LOWEST_SCORE + HIGHEST_SCORE) / 2))
    predictors = [
        {
            "predictor": "scorecard",
            "rank": F.round("prediction", 4),
            "probability": col("prediction"),
        },
        {
            "predictor": "credit_score",
            "rank": credit_score * score_sign,
            "probability": None,
        },
    ]
    holdout = scored.filter("NOT is_training AND label IS NOT NULL").select(
        "label", explode_records(predictors)
    )
    calibration = holdout.groupBy("predictor").agg(
        *alias_columns(
            observed_share=avg(col("label").cast("int")),
            mean_probability=avg("probability"),
        )
    )
    return compute_auc_ks(holdout, ["predictor"], col("rank"), col("label")).join(
        calibration, "predictor"
    )


def error_quality(scored: DataFrame) -> DataFrame:
    """Compute holdout RMSE for the scorecard and for a baseline that predicts each product's training mean."""
    product_stats = scored.groupBy("product").agg(
        expr("sum(label) FILTER (WHERE is_training) AS training_sum"),
        expr("count_if(is_training) AS training_count"),
        expr("count_if(NOT is_training) AS held_out_count"),
        expr("avg(label) FILTER (WHERE NOT is_training) AS mean"),
        expr("var_pop(label) FILTER (WHERE NOT is_training) AS variance"),
        expr(
            "sum(pow(label - prediction, 2)) FILTER (WHERE NOT is_training) AS squared_error"
        ),
    )
    # The unpartitioned window processes only one row per product.
    baseline = expr("""
        coalesce(CASE WHEN product IS NOT NULL THEN try_divide(training_sum, training_count) END,
                 try_divide(sum(training_sum) OVER (), sum(training_count) OVER ()))""")
    return product_stats.withColumn("guess", baseline).selectExpr(
        "coalesce(sum(held_out_count), 0) AS held_out_count",
        "sqrt(try_divide(sum(squared_error), sum(held_out_count))) AS scorecard_rmse",
        "sqrt(try_divide(sum(held_out_count * (variance + pow(mean - guess, 2))), sum(held_out_count)))"
        " AS product_mean_rmse",
    )


def _train_and_score(
    df: DataFrame,
    key: str,
    fit: Callable[..., Scorecard],
    effects: Mapping[str, float],
    evaluate: Callable[[DataFrame], DataFrame],
    model_dir: str,
) -> DataFrame:
    """Fit on the labelled ``is_training`` rows, save the model and its metrics, and return holdout predictions."""
    spark = df.sparkSession
    examples = materialize_as_parquet(df.select(key, *effects, "label", "is_training"))
    scorecard = fit(
        examples.filter("is_training AND label IS NOT NULL"),
        label="label",
        effects=effects,
    )
    scored = scorecard.score(examples)
    write_metrics = partial(
        evaluate(scored).write.json, f"{model_dir}/quality", mode="overwrite"
    )
    run_concurrently(spark, [partial(scorecard.save, spark, model_dir), write_metrics])
    return scored.filter("NOT is_training").select(key, "label", "prediction")


def approval_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict the approval probability of applications made on or after ``split``, training on earlier decisions.

    Pending applications are also scored, which gives an estimate of an open cohort's final approval rate.
    """
    applications = open_book(spark, data_dir).applications(
        *REQUEST_COLUMNS, "term_months", "applied_at", "status"
    )
    examples = applications.withColumns(
        application_features()
        | {
            "label": when(
                lending.has_status(APPROVED, REJECTED), lending.has_status(APPROVED)
            ),
            "is_training": col("applied_at") < lit(split),
        }
    )
    model_dir = job_folder(spark, output_dir, "model")
    evaluate = partial(ranking_quality, score_sign=1)
    scored = _train_and_score(
        examples,
        "application_id",
        _fit_probability,
        APPROVAL_EFFECTS,
        evaluate,
        model_dir,
    )
    return scored.withColumnRenamed("prediction", "probability")


def early_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: date = date(2024, 7, 1),
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability of default in the first six months for loans disbursed on or after ``split``.

    Payments are used only for the label, which is null if the observation window is incomplete at the cutoff.
    """
    is_missed = lending.is_open(date_add("due_date", GRACE_DAYS))
    book = open_book(spark, data_dir)
    delinquencies = book.per_loan(
        ["due_date", "paid_at"], first_missed=F.min(when(is_missed, col("due_date")))
    )
    loans = book.loans(
        *REQUEST_COLUMNS,
        "term_months",
        "annual_interest_rate",
        "disbursed_at",
        totals=delinquencies,
    )
    defaulted = coalesce(
        datediff("first_missed", "disbursed_at") <= WATCH_DAYS, lit(False)
    )
    is_observed = col("disbursed_at") <= lit(
        cutoff - timedelta(days=WATCH_DAYS + GRACE_DAYS)
    )
    examples = loans.withColumns(
        loan_features()
        | {
            "label": when(is_observed, defaulted),
            "is_training": col("disbursed_at") < lit(split),
        }
    )
    model_dir = job_folder(spark, output_dir, "model")
    evaluate = partial(ranking_quality, score_sign=-1)
    scored = _train_and_score(
        examples,
        "disbursement_id",
        _fit_probability,
        EARLY_DEFAULT_EFFECTS,
        evaluate,
        model_dir,
    )
    return scored.withColumnRenamed("prediction", "probability")


def disbursement_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict days to disbursement for loans applied for on or after ``split``, training on earlier loans.

    Only features known at application time are used, so the estimate can be quoted to the applicant. The
    prediction is the product mean, adjusted by the other features if they reduce validation error.
    """
    loans = open_book(spark, data_dir).timed_loans(
        *REQUEST_COLUMNS, "requested_term_months", "applied_month"
    )
    examples = loans.filter("days_to_disbursement >= 0").withColumns(
        application_features("requested_term_months")
        | {
            "label": col("days_to_disbursement"),
            "is_training": col("applied_month") < lit(split),
        }
    )
    model_dir = job_folder(spark, output_dir, "model")
    scored = _train_and_score(
        examples,
        "disbursement_id",
        _fit_delay_model,
        DELAY_EFFECTS,
        error_quality,
        model_dir,
    )
    return scored.withColumnsRenamed(
        {"label": "days_to_disbursement", "prediction": "predicted_days"}
    )


def score_applications(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Apply a saved approval or delay scorecard to every application."""
    df = (
        open_book(spark, data_dir)
        .applications(*REQUEST_COLUMNS, "term_months")
        .withColumns(application_features())
    )
    return (
        Scorecard.load(spark, model_dir)
        .score(df)
        .select("application_id", "prediction")
    )


def score_loans(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Apply a saved early default scorecard to every loan."""
    loans = open_book(spark, data_dir).loans(
        *REQUEST_COLUMNS, "term_months", "annual_interest_rate"
    )
    scored = Scorecard.load(spark, model_dir).score(loans.withColumns(loan_features()))
    return scored.select("disbursement_id", "prediction")
