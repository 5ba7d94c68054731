"""Suggested fixes for data quality issues. They are reported for correction upstream and never applied by cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, desc, first, lit, trim, upper

from loanstrata.audits.profiles import count_values
from loanstrata.operators.frames import alias_columns, union_all
from loanstrata.plans.loan_book import open_book
from loanstrata.sources.raw import read_raw
from loanstrata.tables import APPLICATIONS, CUSTOMERS, FACT_TABLES

# Categorical columns used to segment reports.
LABEL_COLUMNS = {
    CUSTOMERS: ("province", "segment"),
    APPLICATIONS: ("product", "channel", "status"),
}


def suggest_parents(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return unmatched foreign keys that match exactly one parent when case and surrounding spaces are ignored.

    ``parents`` must have one row per id. A key with an exact match can never resolve to a different parent.
    """
    normalized_key = upper(trim(key)).alias("folded")
    parent_lookup = parents.groupBy(normalized_key).agg(
        *alias_columns(suggested_parent_id=F.min(key), spellings=count("*"))
    )
    matches = (
        children.select(key, normalized_key)
        .distinct()
        .join(parent_lookup.filter("spellings = 1"), "folded")
    )
    return matches.filter(col(key) != col("suggested_parent_id")).select(
        key, "suggested_parent_id"
    )


def orphan_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows orphaned only by the case or padding of their foreign key, with the suggested parent id."""
    book = open_book(spark, data_dir)
    repairs = []
    for spec in FACT_TABLES:
        key = spec.parent.key
        suggestions = suggest_parents(
            book.guide(spec, key), book.facts(spec.parent), key
        )
        id_columns = alias_columns(
            source_table=lit(spec.name), record_id=col(spec.key), parent_id=col(key)
        )
        repairs.append(
            book.join_parents(spec, book.facts(spec, key), suggestions).select(
                *id_columns, "suggested_parent_id"
            )
        )
    return union_all(repairs)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List labels that differ from a more frequent spelling only in case, padding or Unicode normalization form.

    Strings are compared exactly everywhere else, so each variant appears in the metrics as a separate small
    segment.
    """
    counts = union_all(
        count_values(read_raw(spark, data_dir, spec.name), columns)
        for spec, columns in LABEL_COLUMNS.items()
    )
    # Each window partition holds only one row per spelling of a label.
    label_window = Window.partitionBy(
        "column_name", collate(trim("text"), "UNICODE_CI")
    )
    return (
        counts.filter("trim(text) != ''")
        .withColumn(
            "usual_spelling",
            first("text").over(label_window.orderBy(desc("count"), "text")),
        )
        .filter("text != usual_spelling")
        .selectExpr(
            "column_name", "text AS spelling", "usual_spelling", "count AS row_count"
        )
    )
