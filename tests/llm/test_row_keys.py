"""Tests for operators that join results back to their input rows when IDs are null or not unique."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, md5, spark_partition_id

from loanstrata.llm.byte_pairs import decode, encode
from loanstrata.llm.jaccard_join import drop_near_duplicates
from loanstrata.llm.mixing import cyclic_weights, plan_mix
from loanstrata.llm.queries import load_production_vocabulary
from loanstrata.llm.substring_dedup import remove_duplicate_passages
from tests.support.compare import assert_rows_equal, collect_rows

ROWS, TASKS = 12_000, 12


@pytest.fixture(scope="module")
def twins(spark):
    """Return rows with null IDs and distinct texts whose 32-bit hashes collide in pairs."""
    texts_df = spark.range(300_000).select(md5(col("id").cast("string")).alias("text"))
    collisions_df = (
        texts_df.groupBy(F.hash("text"))
        .agg(collect_list("text").alias("texts"))
        .filter(F.size("texts") > 1)
    )
    rows = [
        (None, body) for (body,) in collisions_df.select(explode("texts")).collect()
    ]
    assert rows
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING")


@pytest.fixture(scope="module")
def repeated(spark):
    """Return a skewed DataFrame in which one document accounts for a third of the rows.

    Automatic broadcast joins and AQE are disabled, so the operator must handle the skew itself.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    ids_df = session.range(0, ROWS, 1, TASKS).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "id AS line"
    )
    return ids_df.selectExpr(
        "*",
        "concat_ws(' ', md5(string(doc_id)), doc_id, -doc_id) AS text",
        "'web' AS source",
    )


def assert_balanced(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == ROWS and max(partition_sizes) < ROWS / 4


def test_dedup_keeps_distinct_texts_on_hash_collision(twins):
    assert_rows_equal(drop_near_duplicates(twins), collect_rows(twins))


def test_encoding_round_trips_on_hash_collision(twins):
    vocabulary = load_production_vocabulary()
    decoded_df = decode(
        encode(twins.withColumn("original", col("text")), vocabulary), vocabulary
    )
    assert_rows_equal(
        decoded_df.select("original", "decoded"),
        [(body, body.encode()) for _, body in collect_rows(twins)],
    )


def test_passage_dedup_cleans_all_hot_key_rows_without_skew(repeated):
    cleaned_df = remove_duplicate_passages(
        repeated, min_words=3, anchor_words=2
    ).checkpoint()
    removal_counts_df = cleaned_df.groupBy(col("doc_id") == 0, "n_removed").count()
    assert_rows_equal(
        removal_counts_df, [(True, 3, ROWS // 3), (False, 0, 2 * ROWS // 3)]
    )
    assert_balanced(cleaned_df)


def test_encoding_round_trips_all_hot_key_rows_without_skew(repeated):
    vocabulary = load_production_vocabulary()
    decoded_df = decode(
        encode(repeated.withColumn("original", col("text")), vocabulary), vocabulary
    ).checkpoint()
    assert (
        decoded_df.filter(col("decoded").cast("string") == col("original")).count()
        == ROWS
    )
    assert_balanced(decoded_df)


def test_plan_mix_handles_hot_key_without_skew(repeated):
    assert_balanced(plan_mix(repeated, cyclic_weights([1])))


def test_dedup_keeps_minimum_row_for_hot_key(repeated):
    deduplicated_df = drop_near_duplicates(repeated).select("doc_id", "line")
    assert_rows_equal(
        deduplicated_df, [(line, line) for line in range(ROWS) if line % 3 or not line]
    )
