"""Exactly-once streaming sink for a ``TableStore``.

These jobs must never drop late data, so their state cannot be expired by a watermark. State is kept
in stored tables instead of Spark's state store, so it can be queried, hot keys can be salted, and
no executor memory is used between micro-batches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanstrata.sources.store import TableStore

log = logging.getLogger(__name__)

BatchHandler = Callable[[TableStore, DataFrame], object]


def start_stream(
    stream_df: DataFrame, store: TableStore, handler: BatchHandler, **trigger: Any
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch and commit its writes atomically with the batch ID.

    On restart, Spark replays the last micro-batch, which is skipped if already committed. A restart
    requires a newly opened ``store``. ``trigger`` is passed through to ``DataStreamWriter.trigger``.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Require the same query ID: batch IDs reset if the checkpoint is lost, so skipping by ID would drop rows.
        store.require(
            stream_id=batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
        )
        if batch_id > store.progress.get("batch_id", -1):
            handler(store, batch_df)
            store.commit(batch_id=batch_id)
            log.info("committed micro-batch %s to %s", batch_id, store.folder)

    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.folder}/_offsets"
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def drain_stream(
    stream_df: DataFrame, store: TableStore, handler: BatchHandler
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start_stream(stream_df, store, handler, availableNow=True).awaitTermination()
