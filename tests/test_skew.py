"""Tests that operators give correct results and balanced partitions when one hot key holds a third of the rows."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from loanstrata.catalog import find_jobs
from loanstrata.operators.dedup import greatest_in_runs, greatest_per_key
from loanstrata.operators.skew import HotKeys, filter_by_keys, lookup_join, salted_join
from loanstrata.plans.metrics import all_metrics
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.sessions import measured

ROWS, TASKS = 30_000, 16


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with auto-broadcast and AQE disabled, so only the operators under test mitigate skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    return session


@pytest.fixture(scope="module")
def skewed(session):
    """Create a DataFrame where a third of the rows have key 7, a fifth have a null key and the rest span many keys."""
    key = expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 2 THEN id % 500 END")
    return session.range(0, ROWS, 1, 4).select(
        "id", key.alias("key"), expr("nullif(id % 7, 0) AS value")
    )


@pytest.fixture(scope="module")
def parents(session):
    return session.range(400).selectExpr("id AS key", "-id AS label")


def assert_balanced(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 2.5 * sum(partition_sizes) / TASKS


def test_hot_keys_flags_only_frequent_keys_including_null(skewed):
    hot_keys = HotKeys(skewed, "key")
    assert_rows_equal(
        skewed.filter(hot_keys.is_hot).select("key").distinct(), [(7,), (None,)]
    )


def test_table_sample_is_reused_across_jobs(session, sample_dir):
    all_metrics(session, sample_dir)
    with measured(session) as metrics:
        all_metrics(session, sample_dir)
    assert metrics.rows_read == 0


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("all_metrics", ["installments", "disbursements"]),
        ("silver_installments", ["installments", "disbursements"]),
        ("loan_snapshot", ["installments", "disbursements"]),
        ("late_payment_streaks", ["installments", "disbursements"]),
        (
            "arrears_at_application",
            ["installments", "disbursements", "loan_applications"],
        ),
        ("timeline_violations", ["installments", "disbursements", "loan_applications"]),
        ("repeat_applications", ["loan_applications"]),
    ],
)
def test_job_planning_reads_each_table_at_most_once(
    session, sample_dir, tmp_path, name, tables
):
    uncached_dir = shutil.copytree(sample_dir, tmp_path / "tables")
    with measured(session) as metrics:
        find_jobs()[name](session, str(uncached_dir))
    # Allow for a timeline reading its stored 1% sample of the table twice.
    assert metrics.rows_read <= 1.03 * sum(
        pq.read_table(uncached_dir / f"{table}.parquet").num_rows for table in tables
    )


def test_id_columns_profiled_together_have_separate_hot_keys(session, skewed):
    df = skewed.selectExpr(
        "string(key) AS loan_id", "if(id % 4 = 0, 'house', string(id)) AS customer_id"
    )
    assert HotKeys(df, "loan_id").loads
    with measured(session) as metrics:
        is_hot = HotKeys(df, "customer_id").is_hot
    assert metrics.rows_read == 0
    assert_rows_equal(df.filter(is_hot).select("customer_id").distinct(), [("house",)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_balances_partitions(skewed, parents, how):
    joined_df = lookup_join(skewed, parents, HotKeys(skewed, "key"), "id", how)
    assert_rows_equal(joined_df, collect_rows(skewed.join(parents, "key", how)))
    assert_balanced(joined_df)


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed, parents):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, parents, HotKeys(skewed, "key"), "id", "full")


def test_filter_by_keys_does_not_fan_out_on_duplicate_keys(skewed):
    filtered_df = filter_by_keys(skewed, skewed.filter("key < 10").select("key"))
    assert_rows_equal(
        filtered_df.select(*skewed.columns), collect_rows(skewed.filter("key < 10"))
    )


def test_filter_by_keys_broadcasts_based_on_actual_key_set_size(spark, capsys):
    large_df = spark.range(5_000_000)
    for condition, is_broadcast in [("id < 100", True), ("id >= 100", False)]:
        filter_by_keys(large_df, large_df.filter(condition)).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_salted_join_matches_plain_join_with_hot_keys_on_both_sides(skewed):
    left_df = skewed.filter("key = 7 OR id < 3").selectExpr(
        "id", "coalesce(key, 1) AS key"
    )
    right_df = left_df.selectExpr("id AS other_id", "8 - key AS key")
    joined_df = salted_join(left_df, right_df, ["key"], "id", "other_id")
    assert_rows_equal(joined_df, collect_rows(left_df.join(right_df, "key")))
    assert_balanced(joined_df)


def test_greatest_in_runs_matches_greatest_per_key(skewed):
    df = skewed.selectExpr(
        "CASE WHEN key = 7 THEN 'x' ELSE concat('IN-', key, id % 9) END AS own",
        "value",
        "id",
    )
    assert_rows_equal(
        greatest_in_runs(df, "own"), collect_rows(greatest_per_key(df, "own"))
    )


def test_greatest_in_runs_colocates_rows_with_same_parent(session):
    df = session.range(ROWS).selectExpr(
        "concat('IN-', id + 100000) AS own", "id div 12 AS parent"
    )
    parent_partitions_df = (
        greatest_in_runs(df, "own").select("parent", spark_partition_id()).distinct()
    )
    assert parent_partitions_df.count() < 1.2 * ROWS / 12
