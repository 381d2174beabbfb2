"""Helpers for starting checkpointed streaming queries."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.scratch import scratch_scope
from tallyhouse.sources.commits import CommitLog

BatchHandler = Callable[[DataFrame, str], None]

# State never expires in these jobs, so store it on disk with RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = Lock()


def append_to_parquet(
    stream: DataFrame,
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append every row of a stateless stream to Parquet files, exactly once."""
    return _start(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", path),
        checkpoint_dir,
        trigger_interval,
    )


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch, label)`` for each micro-batch of a stream.

    A batch replayed after a restart has the same label, so durable tables can use it as an idempotency key.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch.sparkSession):
            handler(batch, f"{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(stream.sparkSession, writer, checkpoint_dir, trigger_interval)


def commit_changes(
    aggregated_stream: DataFrame,
    write_fn: BatchHandler,
    commit_log: CommitLog,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_fn(rows, label)`` with a streaming aggregation's updates, skipping batches in ``commit_log``."""

    def write_once(updates: DataFrame, label: str) -> None:
        if commit_log.has_label(label):
            # Spark commits state while evaluating a batch, so force evaluation even when the write is skipped.
            updates.write.format("noop").mode("append").save()
        else:
            write_fn(updates, label)

    return for_each_batch(
        aggregated_stream, write_once, checkpoint_dir, trigger_interval
    )


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so these settings can be unset afterwards.
    with _settings_lock:
        missing_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in missing_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            return writer.option("checkpointLocation", checkpoint_dir).start()
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
