"""Helpers for configuring and running streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from opinionflow.session import session_settings

# No job relies on a watermark to emit results, so no-data micro-batches would only add overhead.
QUERY_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# Keep unbounded state in RocksDB on the executors' disks, with changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, batch size and bucketing settings for a streaming job.

    By default a job processes all available data and returns; with `interval_seconds` it runs until stopped.
    `buckets` is the partition count for tables that batches look up by key. It is fixed once the table exists.
    """

    files_per_batch: int | None = None
    interval_seconds: int | None = None
    buckets: int = 16


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    settings: StreamSettings,
    *,
    output_mode: str = "append",
    growing_state: bool = False,
) -> None:
    """Call `process_batch` on each micro-batch of a stream, resuming from the checkpoint in `folder`.

    After a restart, Spark replays any uncommitted batch with the same batch ID.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    if settings.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.interval_seconds} seconds")
    # A query copies the session config when it starts, so the overrides are only needed during start().
    conf_overrides = {
        **QUERY_SETTINGS,
        **(ROCKSDB_STATE_SETTINGS if growing_state else {}),
    }
    with _query_start_lock, session_settings(stream_df.sparkSession, conf_overrides):
        query = writer.foreachBatch(process_batch).start()
    query.awaitTermination()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse and unpersist it on exit. Lost partitions are recomputed from the checkpoint."""
    batch = batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
