"""Tests for the incremental jobs' table store and scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from loanstrata.concurrency import run_concurrently
from loanstrata.sources import store as store_module
from loanstrata.sources.store import StoredTable, TableStore
from loanstrata.sources.workspace import job_folder, shared_root
from tests.support.compare import assert_rows_equal
from tests.support.folders import create_df
from tests.support.sessions import measured

KEYED = StoredTable("keyed", "id STRING, value INT", key=("id",))
APPENDED = StoredTable("appended", KEYED.schema)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def add(store, table, *rows):
    store.add(table, create_df(store.spark, rows, table.schema).coalesce(1))


def reopen_store(store):
    return TableStore(store.spark, store.folder)


def test_upsert_replaces_all_rows_per_key_including_null_key(store):
    for table in (KEYED, APPENDED):
        add(store, table, ("a", 1), ("a", 2), ("b", 3), (None, 4))
        add(store, table, ("a", 5), (None, None))
    assert_rows_equal(store.read(KEYED), [("a", 5), ("b", 3), (None, None)])
    assert store.read(APPENDED).count() == 6


def test_lookup_by_non_key_column_excludes_superseded_rows(spark, store):
    add(store, KEYED, ("a", 1), ("b", 1))
    add(store, KEYED, ("a", 2))
    matched_df = store.read(KEYED, having=create_df(spark, [(1,), (1,)], "value INT"))
    assert_rows_equal(matched_df.select("id"), [("b",)])


def test_lookup_without_broadcast_shuffles_only_lookup_keys(
    large_scale_spark, tmp_path
):
    store = TableStore(large_scale_spark, str(tmp_path))
    df = large_scale_spark.range(60_000)
    store.add(
        KEYED,
        df.selectExpr("if(id % 3 = 0, 'hot', string(id)) AS id", "int(id) AS value"),
    )
    add(store, KEYED, ("1", -1))
    keys_df = create_df(large_scale_spark, [("1",), ("2",), ("absent",)], "id STRING")
    assert (
        store.read(
            KEYED, having=create_df(large_scale_spark, [("hot",)], "id STRING")
        ).count()
        == 20_000
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("*/*/_buckets*/*.parquet")
        )
        < 12_000
    )

    with measured(large_scale_spark) as metrics:
        assert_rows_equal(store.read(KEYED, having=keys_df), [("1", -1), ("2", 2)])
    assert metrics.rows_shuffled < 1000


def test_lookup_without_broadcast_does_not_sort_stored_rows(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    store = TableStore(session, str(tmp_path))
    store.add(
        KEYED, session.range(20_000).selectExpr("string(id) AS id", "int(id) AS value")
    )
    matched_df = store.read(
        KEYED, having=session.range(0, 20_000, 20).selectExpr("string(id) AS id")
    )
    matched_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_rows_equal(matched_df, [(str(n), n) for n in range(0, 20_000, 20)])


def test_full_table_read_avoids_row_level_shuffle(large_scale_spark, tmp_path):
    store = TableStore(large_scale_spark, str(tmp_path))
    store.add(
        KEYED,
        large_scale_spark.range(20_000).selectExpr(
            "string(nullif(id, 0)) AS id", "int(id) AS value"
        ),
    )
    add(store, KEYED, ("1", -1), (None, -2))
    add(store, KEYED, ("1", -3))
    with measured(large_scale_spark) as metrics:
        assert_rows_equal(
            store.read_whole(KEYED),
            [(None, -2), ("1", -3), *((str(n), n) for n in range(2, 20_000))],
        )
    assert metrics.rows_shuffled < 2000


def test_first_lookup_buckets_table_without_row_level_shuffle(
    large_scale_spark, tmp_path
):
    store = TableStore(large_scale_spark, str(tmp_path))
    store.add(
        KEYED,
        large_scale_spark.range(20_000).selectExpr(
            "string(nullif(id, 0)) AS id", "int(id) AS value"
        ),
    )
    with measured(large_scale_spark) as metrics:
        assert_rows_equal(
            store.read(
                KEYED,
                having=create_df(large_scale_spark, [("7",), (None,)], "id STRING"),
            ),
            [("7", 7)],
        )
    assert metrics.rows_shuffled < 2000


def test_writes_and_progress_are_committed_atomically(store):
    add(store, KEYED, ("a", 1))
    store.commit(batch_no=1)
    snapshot = store.snapshot()
    add(store, KEYED, ("a", 2))
    add(store, APPENDED, ("a", 2))

    for reader in (snapshot, reopen_store(store)):
        assert_rows_equal(reader.read(KEYED).union(reader.read(APPENDED)), [("a", 1)])
    store.commit(batch_no=2)
    assert_rows_equal(reopen_store(store).read(KEYED), [("a", 2)])
    assert_rows_equal(reopen_store(store).journal("batch_no INT"), [(1,), (2,)])
    assert_rows_equal(
        TableStore(store.spark, store.folder, version=1).read(KEYED), [("a", 1)]
    )


def test_conflicting_commit_from_concurrent_writer_fails(store):
    concurrent_writer = reopen_store(store)
    store.commit(batch_no=1)
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(batch_no=7)
    assert reopen_store(store).progress == {"batch_no": 1}


def test_store_rejects_mismatched_settings(store):
    store.require(cutoff="2026-01-15")
    store.commit()
    with pytest.raises(ValueError, match="cutoff 2026-01-15"):
        reopen_store(store).require(cutoff="2026-02-15")


def test_compaction_preserves_rows_and_reports_unused_parts(store, monkeypatch):
    monkeypatch.setattr(store_module, "MOST_PARTS", 3)
    expected = {f"id{n}": n for n in range(300)}
    add(store, KEYED, *expected.items())
    for step in range(1, 8):
        updates = {f"id{n}": -step for n in range(0, 100 * step**2, step)}
        add(store, KEYED, *updates.items())
        expected |= updates
    store.commit()

    df = reopen_store(store).read(KEYED)
    assert_rows_equal(df, expected.items())
    used_parts = {Path(file).parent.name for file in df.inputFiles()}
    unused_parts = {Path(path).name for path in store.unused_parts()}
    assert len(used_parts) <= 3
    assert (
        unused_parts
        == {path.name for path in Path(store.folder, KEYED.name).iterdir()} - used_parts
    )


def test_job_folder_defaults_to_unique_dir_under_shared_root(spark):
    first_dir = job_folder(spark, None, "job")
    second_dir = job_folder(spark, None, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(shared_root(spark))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
