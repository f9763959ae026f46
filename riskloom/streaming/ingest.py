"""Streaming ingestion jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.concurrency import map_concurrently
from riskloom.functions.draws import assign_split
from riskloom.operators.joins import lookup_join
from riskloom.operators.labels import get_valid_labels
from riskloom.operators.records import (
    check_lines,
    rejected_records,
    tally_lines,
    typed_records,
)
from riskloom.operators.upsert import KeyedTable
from riskloom.schema import FEED_TYPES, LINE_TYPES, to_ddl
from riskloom.sources.tables import read_parquet
from riskloom.sources.workspace import materialize
from riskloom.streaming.runner import StreamJob, append_batch, for_each_batch

_FILE_KEY_COLUMNS = ("folder", "file_name")


class CsvIngest(StreamJob):
    """Load incoming CSV lines into the ``records`` and ``quarantine`` tables, and track line counts per file."""

    types = LINE_TYPES

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            outputs = {
                "records": typed_records(
                    batch_df, keep=["line_id", *_FILE_KEY_COLUMNS]
                ),
                "quarantine": rejected_records(batch_df),
                "tally": tally_lines(batch_df, _FILE_KEY_COLUMNS),
            }
            map_concurrently(
                self.spark,
                lambda name: append_batch(
                    outputs[name], batch_id, f"{self.out}/{name}"
                ),
                outputs,
            )

        return for_each_batch(check_lines(stream_df), write_batch)

    def result(self) -> DataFrame:
        counts = read_parquet(self.spark, f"{self.out}/tally").drop("batch")
        return counts.groupBy(*_FILE_KEY_COLUMNS).agg(
            *(
                F.sum(name).alias(name)
                for name in counts.drop(*_FILE_KEY_COLUMNS).columns
            )
        )


@dataclass(frozen=True)
class LabelSplit(StreamJob):
    """Deduplicate and label incoming statements, and write them partitioned by route: train, test or unlabelled."""

    labels_path: str

    types = FEED_TYPES

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        labels = materialize(
            get_valid_labels(read_parquet(self.spark, self.labels_path))
        )
        route = F.when(F.isnull("target"), "unlabelled").otherwise(
            assign_split("customer_id")
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            labelled_df = lookup_join(batch_df, labels, ["customer_id"], "left")
            routed_df = labelled_df.select(*FEED_TYPES, "target", route.alias("route"))
            append_batch(
                routed_df, batch_id, f"{self.out}/statements", partition_by=["route"]
            )

        return for_each_batch(stream_df.dropDuplicates(["delivery_id"]), write_batch)

    def result(self) -> DataFrame:
        schema = to_ddl(FEED_TYPES | {"target": "int", "route": "string"})
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.out}/statements")
            .drop("batch")
        )


class FeedUpsert(StreamJob):
    """Upsert the latest message for each statement, and count its distinct messages in ``n_versions``.

    The streaming state holds only the delivery IDs needed for deduplication. Payloads are stored in the target table.
    """

    types = FEED_TYPES

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.out}/statements", ["statement_id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        table = self._table

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            # This also consumes the batch, so the stream commits its state even if the table already has this batch.
            batch_keys = materialize(batch_df.select("statement_id").distinct())
            versions = batch_df.withColumn("n_versions", F.lit(1).cast("long"))
            if table.version() >= 0:
                versions = versions.unionByName(table.read_keys(batch_keys))
            latest_message = F.max_by(F.struct(*batch_df.columns), "delivery_id").alias(
                "message"
            )
            latest_df = versions.groupBy("statement_id").agg(
                latest_message, F.sum("n_versions").alias("n_versions")
            )
            table.upsert(latest_df.select("message.*", "n_versions"), version=batch_id)

        return for_each_batch(stream_df.dropDuplicates(["delivery_id"]), upsert_batch)

    def result(self) -> DataFrame:
        return self._table.read()
