"""Run streaming queries with the ``availableNow`` trigger. The checkpoint persists offsets and state between runs."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gleanery.session import overridden, get_shuffle_partitions
from gleanery.sources.storage import Folder

log = logging.getLogger(__name__)

_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
# Keep state off-heap in RocksDB, with bounded memory. Each batch writes only its changelog to the checkpoint.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every state store in every partition preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # The row count is only a metric, and tracking it costs a lookup before every write and delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config at startup, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


def for_each_batch(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame], object]
) -> None:
    """Call ``handler`` on each micro-batch. It must be idempotent, because Spark replays uncommitted batches."""
    _run_available_now(
        stream.sparkSession,
        stream.writeStream.foreachBatch(lambda batch_df, _: handler(batch_df)),
        checkpoint,
        {},
    )


def append_table(stream: DataFrame, checkpoint: str, path: str) -> None:
    """Append each row of a possibly stateful stream to the Parquet table at ``path``, exactly once."""
    writer = stream.writeStream.format("parquet").option("path", path)
    _run_available_now(stream.sparkSession, writer, checkpoint, _ROCKSDB_STATE_SETTINGS)


def _run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    state_settings: Mapping[str, str],
) -> None:
    settings = {
        **state_settings,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        # No query here waits for the watermark to emit output, so state eviction can be deferred to the next run.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # Without an isolated class loader, a restarted query reuses the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    if Folder(spark, checkpoint).is_mounted:
        # Renames are already atomic on a mounted filesystem, and the default manager spawns several processes for each.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    with _QUERY_START_LOCK, overridden(spark, settings):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    late_row_count = sum(
        op.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for op in progress.stateOperators
    )
    if late_row_count:
        log.warning(
            "%d rows came too late for the stream at %s and were left out",
            late_row_count,
            checkpoint,
        )
