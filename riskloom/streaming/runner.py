"""Shared infrastructure for streaming jobs: the file source, idempotent sinks and query execution."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.operators.layout import get_shuffle_partitions
from riskloom.operators.upsert import KeyedTable
from riskloom.schema import to_ddl
from riskloom.session import temporary_settings

# Cap the micro-batch size, so that a failure reprocesses one batch rather than the whole backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30

# Session config for the number of state partitions, which is fixed when a stream first starts.
STATE_PARTITIONS_CONF = "spark.riskloom.statePartitions"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONFS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A stream copies the session configs when it starts. They are overridden only during startup, one stream at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``inbox`` to tables under ``out``.

    Subclasses declare the input schema in ``types`` and implement :meth:`writer` and :meth:`result`.
    """

    spark: SparkSession
    inbox: str
    out: str

    types: ClassVar[dict[str, str]]

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer, without a checkpoint location or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval`` (e.g. ``1 minute``), or ``availableNow`` if unset."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
        )
        writer = self.writer(reader.schema(to_ddl(self.types)).parquet(self.inbox))
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _start_lock, temporary_settings(
            self.spark, _get_state_store_confs(self.spark)
        ):
            return writer.option(
                "checkpointLocation", f"{self.out}/_checkpoint"
            ).start()

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start().awaitTermination()


def _get_state_store_confs(spark: SparkSession) -> dict[str, str]:
    """Return the configs for the state store provider and the number of state partitions.

    These jobs use no watermark, so their state grows with the number of keys and is kept in RocksDB unless the
    session sets another provider. State partitions are all committed in every micro-batch and are never coalesced,
    so the shuffle partition count used for batch jobs is capped at one per core, unless dynamic allocation is on.
    """
    confs = {
        key: value
        for key, value in _ROCKSDB_STATE_CONFS.items()
        if spark.conf.get(key, None) is None
    }
    n_partitions = get_shuffle_partitions(spark)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        n_partitions = min(n_partitions, spark.sparkContext.defaultParallelism)
    return confs | {
        "spark.sql.shuffle.partitions": spark.conf.get(
            STATE_PARTITIONS_CONF, str(n_partitions)
        )
    }


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that caches each micro-batch for reuse and passes it, with its ID, to ``process_batch``."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.foreachBatch(process_cached_batch)


def upsert_updates(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the rows of a streaming aggregation updated by each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.upsert(batch_df, version=batch_id)
        else:
            # The table already has this batch, but the stream only commits its state if the batch is consumed.
            batch_df.write.format("noop").mode("overwrite").save()

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def append_batch(
    batch_df: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a Parquet table idempotently: a replay overwrites the same ``batch`` partition."""
    if not partition_by:
        # Write directly to the partition directory, so that even an empty batch leaves a readable table.
        batch_df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")
        return
    writer = batch_df.withColumn("batch", F.lit(batch_id)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=[*partition_by, "batch"])
