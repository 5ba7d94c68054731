"""Labelled data for the classifiers: the holdout split and a size-limited training sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of all ids whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return doc_id and ``label`` for all rows outside the holdout set."""
    return labels.filter(~held_out()).select("doc_id", col(label_column).alias("label"))


def training_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample at most ``max_documents`` ids by hash, returning label, text and a pseudorandom sort key (``draw``).

    Texts are deduplicated per label so that a heavily duplicated text cannot dominate the sample. Null ids, labels
    other than 0 and 1, and ids with conflicting labels are excluded.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .dropna()
    )
    consistent_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    consistent_labels = consistent_labels.filter(col("label") == col("most")).select(
        "doc_id", "label"
    )
    sampled_labels = broadcast(
        consistent_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    return (
        texts.select("label", "text")
        .distinct()
        .withColumn("draw", xxhash64("label", "text"))
    )
