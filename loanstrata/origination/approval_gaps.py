"""Explain approval rate differences between channels using indirect standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, struct, try_divide

from loanstrata.functions.numbers import sum_columns
from loanstrata.operators.frames import alias_columns
from loanstrata.operators.skew import HotKeys, lookup_join
from loanstrata.plans.loan_book import open_book
from loanstrata.sources.workspace import materialize_as_parquet


def approval_gap_decomposition(
    spark: SparkSession, data_dir: str, band_width: int = 50
) -> DataFrame:
    """Decompose each channel's approval rate into applicant mix and decision strictness.

    ``expected_rate`` is the rate the channel would have if it matched the overall approval rate for each product
    and score band. A ``mix_factor`` below 1 means a weaker applicant pool, and a ``decision_factor`` below 1 means
    that comparable applications are approved less often.
    """
    applications = open_book(spark, data_dir).applications(
        "product", "channel", "credit_score", "is_approved"
    )
    # A struct join key matches even when the product or band is null.
    stratum = struct(
        "product", floor(col("credit_score") / band_width).alias("band")
    ).alias("stratum")
    counts = alias_columns(
        application_count=count("*"), approved_count=count_if("is_approved")
    )
    cells = materialize_as_parquet(
        applications.groupBy("channel", stratum).agg(*counts)
    )

    approval_rate = F.sum("approved_count") / F.sum("application_count")
    stratum_rates = cells.groupBy("stratum").agg(approval_rate.alias("stratum_rate"))
    expected_rate = F.sum(col("stratum_rate") * col("application_count")) / F.sum(
        "application_count"
    )
    rates = alias_columns(approval_rate=approval_rate, expected_rate=expected_rate)
    joined = lookup_join(cells, stratum_rates, HotKeys(cells, "stratum"), "channel")
    return (
        joined.groupBy("channel")
        .agg(*sum_columns("application_count", "approved_count"), *rates)
        .withColumns(
            {
                "mix_factor": try_divide(
                    "expected_rate", cells.agg(approval_rate).scalar()
                ),
                "decision_factor": try_divide("approval_rate", "expected_rate"),
            }
        )
    )
