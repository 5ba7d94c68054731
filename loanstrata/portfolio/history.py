"""Arrears history, computed for all dates in a single pass over the installments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from loanstrata.functions.lending import DEFAULT_CUTOFF, is_due, is_open
from loanstrata.functions.numbers import rounded_ratio, sum_columns
from loanstrata.functions.periods import month_number, month_start, shift_months
from loanstrata.operators.frames import (
    explode_records,
    create_literal_df,
    alias_columns,
    union_all,
)
from loanstrata.operators.intervals import totals_per_day
from loanstrata.operators.segments import (
    SEGMENT_KEY,
    TOTAL_TYPE,
    TOTAL_VALUE,
    explode_segments,
)
from loanstrata.operators.skew import lookup_join
from loanstrata.plans.loan_book import open_book
from loanstrata.plans.metrics import DELINQUENCY_RATE, DIMENSIONS
from loanstrata.plans.silver import Silver
from loanstrata.sources.workspace import job_folder
from loanstrata.tables import APPLICATIONS, DISBURSEMENTS, INSTALLMENTS


def _count_cutoffs_before(date_col: str, cutoffs: Sequence[date]) -> Column:
    """Count the ascending ``cutoffs`` before ``date_col`` by binary search. A null date yields ``len(cutoffs)``."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({date_col} <= DATE '{cutoffs[mid]}', {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return expr(build_search_sql(0, len(cutoffs)))


def _count_per_cell(
    silver: Silver, installments_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Count installments per product, channel, month and ``group_cols``, weighted by their application's row count.

    Most applications have one row, so their dimensions are joined directly onto their loans. For the rest,
    installments are pre-aggregated per application to avoid join fan-out. The result column is ``due_count``.
    """
    applications_df = silver.survivors(APPLICATIONS).withColumn(
        "applied_month", month_start("applied_at")
    )
    row_counts_df = applications_df.groupBy(
        "application_id", struct(*DIMENSIONS).alias("cell")
    ).agg(count("*").alias("rows"))
    dimensions_df = row_counts_df.groupBy("application_id").agg(
        when(F.sum("rows") == 1, first("cell")).alias("sole_cell")
    )
    disbursements_df = silver.survivors(DISBURSEMENTS, "application_id")
    loans_df = lookup_join(
        disbursements_df,
        dimensions_df,
        silver.hot_parents(DISBURSEMENTS),
        "disbursement_id",
    ).withColumn("application_id", when(isnull("sole_cell"), col("application_id")))
    return (
        lookup_join(
            installments_df,
            loans_df,
            silver.hot_parents(INSTALLMENTS),
            "installment_id",
        )
        .groupBy("sole_cell", "application_id", *group_cols)
        .count()
        .join(row_counts_df, "application_id", "left")
        .withColumn("cell", coalesce("sole_cell", "cell"))
        .groupBy(*[f"cell.{name}" for name in DIMENSIONS], *group_cols)
        .agg(expr("sum(count * coalesce(rows, 1)) AS due_count"))
    )


def delinquency_history(silver: Silver, cutoffs: Sequence[date]) -> DataFrame:
    """Compute the delinquency metric at each cutoff.

    Each installment reduces to two indexes: the first cutoff at which it is due and the first at which
    it is paid. Installments are pre-aggregated by these indexes, so only the counts are exploded per cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    due_index = _count_cutoffs_before("due_date", cutoffs)
    intervals_df = (
        silver.survivors(INSTALLMENTS, "due_date", "paid_at")
        .filter(is_due(cutoffs[-1]))
        .withColumns(
            {
                "due_from": due_index,
                "paid_from": greatest(
                    due_index, _count_cutoffs_before("paid_at", cutoffs)
                ),
            }
        )
    )
    due_counts_df = _count_per_cell(silver, intervals_df, "due_from", "paid_from")
    cutoff_counts_df = (
        explode_segments(due_counts_df, DIMENSIONS)
        .groupBy(*SEGMENT_KEY, "due_from", "paid_from")
        .agg(*sum_columns("due_count"))
        .withColumn("place", explode(sequence("due_from", lit(len(cutoffs) - 1))))
        .withColumn("cutoff_date", get(lit(cutoffs), "place"))
        .withColumn("delinquent_count", expr("if(place < paid_from, due_count, 0)"))
    )
    total_placeholders_df = create_literal_df(
        due_counts_df.sparkSession,
        [
            {
                "cutoff_date": cutoff,
                "segment_type": TOTAL_TYPE,
                "segment_value": TOTAL_VALUE,
            }
            for cutoff in cutoffs
        ],
        "cutoff_date DATE, segment_type STRING, segment_value STRING",
    )
    grouped_segments = union_all([cutoff_counts_df, total_placeholders_df]).groupBy(
        "cutoff_date", *SEGMENT_KEY
    )
    return DELINQUENCY_RATE.table(
        grouped_segments.agg(*sum_columns("due_count", "delinquent_count")),
        "cutoff_date",
    )


def delinquency_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    months: int = 48,
) -> DataFrame:
    """Backfill the delinquency metric for monthly cutoffs ending at ``cutoff`` and return the written rows.

    The table ``<output_dir>/delinquency_history`` is partitioned by cutoff date. Dynamic partition
    overwrite replaces only the partitions computed in this run.
    """
    cutoffs = [shift_months(cutoff, -offset) for offset in range(months)]
    history_df = delinquency_history(Silver.over(spark, data_dir), cutoffs)
    path = f"{job_folder(spark, output_dir, 'backfill')}/delinquency_history"
    writer = history_df.repartition(months, "cutoff_date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="cutoff_date")
    stored_df = spark.read.schema(history_df.schema).parquet(path)
    return stored_df.filter(col("cutoff_date").isin(cutoffs)).select(
        *history_df.columns
    )


def daily_overdue_balance(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the daily count and amount of overdue installments per product, up to the cutoff.

    An installment is overdue from its due date until the day before it is paid. Days without arrears are
    zero-filled.
    """
    last_overdue_date = least(date_sub("paid_at", 1), lit(cutoff))
    overdue_df = (
        open_book(spark, data_dir)
        .installments("product", "due_date", "due_amount", "paid_at")
        .groupBy(
            "product",
            "due_date",
            when(last_overdue_date >= col("due_date"), last_overdue_date).alias(
                "last_day"
            ),
        )
        .agg(
            *alias_columns(overdue_count=count("*"), overdue_amount=F.sum("due_amount"))
        )
    )
    # Add a zero-valued interval from each due date to the cutoff so that days without arrears still get a row.
    overdue_interval = {
        name: col(name) for name in ("last_day", "overdue_count", "overdue_amount")
    }
    zero_fill_interval = {"last_day": cutoff, "overdue_count": 0, "overdue_amount": 0.0}
    intervals_df = overdue_df.select(
        "product", "due_date", explode_records([overdue_interval, zero_fill_interval])
    )
    daily_df = totals_per_day(
        intervals_df,
        ["product"],
        "due_date",
        "last_day",
        ["overdue_count", "overdue_amount"],
    )
    return daily_df.withColumnRenamed("day", "balance_date")


def vintage_curves(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    grace_days: int = 30,
) -> DataFrame:
    """Return the share of loans that have ever been more than ``grace_days`` overdue, per cohort and age in months.

    Recent cohorts always look better in a snapshot, so cohorts are compared at the same age. The bad rate is
    cumulative (cured loans still count), and only months completed by the cutoff are reported.
    """
    book = open_book(spark, data_dir)
    default_date = date_add("due_date", grace_days + 1)
    first_default_df = book.per_loan(
        ["due_date", "paid_at"],
        went_bad=F.min(when(is_open(default_date), default_date)),
    )
    cohort_month = month_number("applied_month")
    age_at_default = greatest(month_number("went_bad") - cohort_month, lit(0))
    cohort_entry_event = {"age_months": 0, "loan_count": 1, "bad_count": 0}
    default_event = {
        "age_months": age_at_default,
        "loan_count": 0,
        "bad_count": isnotnull("went_bad").cast("int"),
    }
    increments_df = (
        book.loans("applied_month", totals=first_default_df)
        .select("applied_month", explode_records([cohort_entry_event, default_event]))
        .groupBy("applied_month", "age_months")
        .agg(*sum_columns("loan_count", "bad_count"))
    )
    cohort_window = Window.partitionBy("applied_month").orderBy("age_months")
    max_observed_age = month_number(date_add(lit(cutoff), 1)) - 1 - cohort_month
    cumulative_df = increments_df.withColumns(
        {
            "loan_count": F.sum("loan_count").over(cohort_window),
            "bad_count": F.sum("bad_count").over(cohort_window),
            "holds_until": least(
                lead("age_months").over(cohort_window) - 1, max_observed_age
            ),
        }
    )
    return cumulative_df.filter(
        "applied_month IS NOT NULL AND age_months <= holds_until"
    ).select(
        "applied_month",
        explode(sequence("age_months", "holds_until")).alias("age_months"),
        "loan_count",
        "bad_count",
        rounded_ratio("bad_count", "loan_count").alias("bad_rate"),
    )
