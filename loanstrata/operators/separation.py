"""Binary classification metrics (AUC and KS), computed from a score histogram instead of pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, try_divide

from loanstrata.operators.frames import alias_columns


def compute_auc_ks(
    df: DataFrame, group_columns: Sequence[str], score: Column, is_positive: Column
) -> DataFrame:
    """Compute ``positives``, ``negatives``, the ROC AUC and the Kolmogorov-Smirnov statistic per group.

    ``auc`` is the fraction of positive-negative pairs in which the positive row scores higher, with ties
    counting as half. Both metrics are null if either class is empty. The score should have bounded
    cardinality, since a window runs over each group's distinct scores.
    """
    histogram = df.groupBy(*group_columns, score.alias("_score")).agg(
        *alias_columns(_pos=count_if(is_positive), _neg=count_if(~is_positive))
    )
    group_window = Window.partitionBy(*group_columns)
    proportions = {}
    for label in ("_pos", "_neg"):
        class_size = F.sum(label).over(group_window)
        proportions[f"{label}_at"] = try_divide(label, class_size)
        proportions[f"{label}_up_to"] = try_divide(
            F.sum(label).over(group_window.orderBy("_score")), class_size
        )
    return (
        histogram.withColumns(proportions)
        .groupBy(*group_columns)
        .agg(
            *alias_columns(
                positives=F.sum("_pos"),
                negatives=F.sum("_neg"),
                auc=expr("sum(_pos_at * (_neg_up_to - _neg_at / 2))"),
                ks=expr("max(abs(_pos_up_to - _neg_up_to))"),
            )
        )
    )
