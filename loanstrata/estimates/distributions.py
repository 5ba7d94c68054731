"""Data profiling with bounded-size summaries: approximate quantiles, hot keys and a stratified audit sample."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from loanstrata.functions.lending import DEFAULT_CUTOFF
from loanstrata.operators.frames import union_all
from loanstrata.operators.sampling import stratified_sample
from loanstrata.plans.loan_book import open_book
from loanstrata.portfolio.positions import loan_positions
from loanstrata.sources.raw import read_raw
from loanstrata.sources.workspace import materialize
from loanstrata.tables import FACT_TABLES

AMOUNT_PERCENTS = (5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate installment amount quantiles per product and due year. Each estimate is an observed amount."""
    quantiles = percentile_approx(
        "due_amount", [percent / 100 for percent in AMOUNT_PERCENTS], QUANTILE_ACCURACY
    )
    amounts_by_percentile = map_from_arrays(lit(list(AMOUNT_PERCENTS)), "amounts")
    return (
        open_book(spark, data_dir)
        .installments("product", "due_date", "due_amount")
        .groupBy("product", year("due_date").alias("due_year"))
        .agg(count("due_amount").alias("value_count"), quantiles.alias("amounts"))
        .filter("due_year IS NOT NULL AND value_count > 0")
        .select("*", explode(amounts_by_percentile).alias("percent", "amount_estimate"))
        .select("product", "due_year", "percent", "value_count", "amount_estimate")
    )


def count_heavy_hitter_candidates(keys: DataFrame, min_share: float) -> DataFrame:
    """Return exact counts for each ``key_value`` that may account for at least ``min_share`` of the rows.

    A Misra-Gries sketch finds the candidates and a second scan counts them, which avoids shuffling
    all distinct values. Non-candidates are grouped under a null key.
    """
    # The sketch holds at most 2 / min_share values, which bounds the broadcast size.
    frequent_items = keys.freqItems(["key_value"], min_share / 2)
    candidates = frequent_items.select(
        explode(frequent_items.columns[0]).alias("candidate")
    )
    joined = keys.join(
        broadcast(candidates), col("key_value") == col("candidate"), "left"
    )
    return joined.groupBy(col("candidate").alias("key_value")).agg(
        count("*").alias("row_estimate")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, least_share: float = 0.01
) -> DataFrame:
    """Find hot foreign keys in each fact extract, such as house accounts and pooled loans.

    Hot keys skew both averages and joins. Every key that accounts for at least ``least_share`` of its column's
    non-null values is reported.
    """
    counts = union_all(
        count_heavy_hitter_candidates(
            read_raw(spark, data_dir, spec.name)
            .select(col(spec.parent.key).alias("key_value"))
            .dropna(),
            least_share,
        ).withColumn("table_name", lit(spec.name))
        for spec in FACT_TABLES
    )
    return (
        counts.withColumn(
            "filled_count", F.sum("row_estimate").over(Window.partitionBy("table_name"))
        )
        .filter(
            isnotnull("key_value")
            & (col("row_estimate") / col("filled_count") >= least_share)
        )
        .select("table_name", "key_value", "filled_count", "row_estimate")
    )


def loan_audit_sample(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    one_in: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Draw a random sample of loans stratified by product and state, with sampling weights.

    Each stratum is sampled at a rate of 1 / ``one_in``, with the sample size rounded up so that small strata
    are represented. The sample is deterministic for a given ``seed``.
    """
    strata = ["product", "loan_state"]
    loans = loan_positions(open_book(spark, data_dir), cutoff, "product").select(
        "disbursement_id", *strata
    )
    return stratified_sample(
        materialize(loans), strata, "disbursement_id", one_in, seed
    )
