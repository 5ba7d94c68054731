"""Helpers for creating the test SparkSession, collecting stage metrics and running small jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from loanstrata.session import build_session

CONCURRENT_JOBS = 6


def start_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "8g",
        # Disable the C2 JIT compiler: generated classes run too briefly in tests to justify its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    return build_session("local[*]", settings)


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield metrics for all stages run inside the block. ``rows_read`` and ``rows_shuffled`` are set on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()

    def run_marker_stage() -> int:
        spark.range(0, 1, 1, 1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    yield metrics
    # Spark evicts skipped stages from the status store early, so ignore IDs it no longer tracks.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id + 1, run_marker_stage()),
    )
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)


def prefetch_results(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_job`` for the ``name`` parameter of every selected test that uses the calling fixture.

    Yields the futures keyed by name. On small tables, single-threaded query planning dominates
    the runtime, so several jobs can run concurrently.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {name: pool.submit(run_job, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)
