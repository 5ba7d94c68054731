"""Credit score performance and drift monitoring. Windows run over score bands or months, never individual loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    posexplode,
    when,
)

from loanstrata.functions.lending import (
    DEFAULT_CUTOFF,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    SCORE_BAND_WIDTH,
    WORST_BUCKET,
    score_band,
)
from loanstrata.functions.numbers import rounded_ratio, sum_columns
from loanstrata.operators.frames import alias_columns
from loanstrata.operators.separation import compute_auc_ks
from loanstrata.plans.loan_book import open_book
from loanstrata.plans.metrics import arrears_per_loan
from loanstrata.portfolio.positions import loan_positions

# Added to every bin's count, so that an empty bin does not make the stability index infinite.
_BIN_SMOOTHING = 0.5


def score_band_performance(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute approval and delinquency rates per score band, and the delinquency rate at each minimum score.

    ``delinquency_rate_from_band`` is cumulative over a band and all higher bands. A credit policy has to weigh
    it against the volume that such a minimum score would reject.
    """
    book = open_book(spark, data_dir)
    arrears = (
        book.payouts()
        .join(
            arrears_per_loan(book.schedule("due_date", "paid_at"), cutoff),
            "disbursement_id",
        )
        .groupBy("application_id")
        .agg(*sum_columns("due_count", "delinquent_count"))
    )
    bands = (
        book.applications("credit_score", "is_approved")
        .join(arrears, "application_id", "left")
        .groupBy(score_band().alias("score_band"))
        .agg(
            *alias_columns(
                application_count=F.count("*"), approved_count=count_if("is_approved")
            ),
            *sum_columns("due_count", "delinquent_count"),
        )
    )
    is_scored = isnotnull("score_band")
    running_window = Window.partitionBy(is_scored).orderBy(desc("score_band"))
    cumulative_rate = rounded_ratio(
        F.sum("delinquent_count").over(running_window),
        F.sum("due_count").over(running_window),
    )
    return bands.withColumns(
        {
            "approval_rate": rounded_ratio("approved_count", "application_count"),
            "delinquency_rate": rounded_ratio("delinquent_count", "due_count"),
            "delinquency_rate_from_band": when(is_scored, cumulative_rate),
        }
    )


def score_drift(
    spark: SparkSession, data_dir: str, baseline_months: int = 12
) -> DataFrame:
    """Compute the population stability index (PSI) of each month's scores against the first ``baseline_months``.

    A rising PSI indicates that applicants have drifted from the population the policy was based on. Missing
    scores form a separate band.
    """
    bands = [*range(LOWEST_SCORE, HIGHEST_SCORE + 1, SCORE_BAND_WIDTH), None]
    bins = (
        open_book(spark, data_dir)
        .applications("applied_month", "credit_score")
        .withColumn("band", score_band())
        .groupBy("applied_month")
        .agg(
            F.count("*").alias("application_count"),
            avg("credit_score").alias("mean_score"),
            array(*[count_if(col("band").eqNullSafe(band)) for band in bands]).alias(
                "counts"
            ),
        )
        .filter("applied_month IS NOT NULL")
        .select("*", posexplode("counts").alias("bin", "count"))
    )
    bin_window = Window.partitionBy("bin")

    def compute_smoothed_proportion(count: Column, total: Column) -> Column:
        return (count + _BIN_SMOOTHING) / (total + len(bands) * _BIN_SMOOTHING)

    def sum_over_baseline(column: str) -> Column:
        return F.sum(
            when(col("applied_month") < col("baseline_end"), col(column))
        ).over(bin_window)

    return (
        bins.withColumn(
            "baseline_end",
            add_months(F.min("applied_month").over(bin_window), baseline_months),
        )
        .withColumn(
            "expected",
            compute_smoothed_proportion(
                sum_over_baseline("count"), sum_over_baseline("application_count")
            ),
        )
        .withColumn(
            "actual",
            compute_smoothed_proportion(col("count"), col("application_count")),
        )
        .groupBy("applied_month", "application_count", "mean_score")
        .agg(
            expr("sum((actual - expected) * ln(actual / expected)) AS stability_index")
        )
    )


def score_discrimination(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure how well the score separates loans more than 90 days in arrears from the rest, per product.

    An ``auc`` near 0.5 means that the score has no discriminatory power for that product. Loans with no score
    or no installments due yet are excluded.
    """
    positions = loan_positions(
        open_book(spark, data_dir), cutoff, "product", "credit_score"
    )
    loans = positions.filter("due_count > 0 AND credit_score IS NOT NULL")
    metrics = compute_auc_ks(
        loans, ["product"], col("credit_score"), col("loan_state") != WORST_BUCKET
    )
    return metrics.withColumnsRenamed(
        {"positives": "good_count", "negatives": "bad_count"}
    )
