"""Streaming jobs that update customer features and detect category codes unknown to the fitted transform."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.operators.history import unpivot_codes, last_codes
from riskloom.operators.joins import with_join_hint
from riskloom.operators.rollup import FEATURE_COLUMNS, build_customer_summaries
from riskloom.operators.upsert import KeyedTable
from riskloom.schema import CATEGORICAL, FEED_TYPES, STATEMENT_TYPES, ColumnRoles
from riskloom.sources.tables import read_statements
from riskloom.sources.workspace import materialize
from riskloom.streaming.runner import StreamJob, upsert_updates


class CustomerFeatures(StreamJob):
    """Incrementally update each customer's history features from incoming statements, including late data.

    The stored summaries act as the state: each micro-batch updates only the summaries of its own customers and
    never rereads earlier statements.
    """

    types = STATEMENT_TYPES

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.out}/features", ["customer_id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        roles = ColumnRoles.of(stream_df)
        table = self._table

        def upsert_summaries(batch_df: DataFrame, batch_id: int) -> None:
            existing_df = None
            if table.version() >= 0:
                existing_df = table.read_keys(
                    materialize(batch_df.select("customer_id").distinct())
                )
            summaries = build_customer_summaries(
                batch_df, roles, earlier=existing_df, shuffle=table.by_bucket
            )
            table.upsert(summaries, version=batch_id, placed=True)

        return stream_df.writeStream.foreachBatch(upsert_summaries)

    def result(self) -> DataFrame:
        return self._table.read().select(*FEATURE_COLUMNS)


@dataclass(frozen=True)
class UnseenCodes(StreamJob):
    """Count incoming category codes missing from the vocabularies fitted on the history, a signal to refit.

    The state has one row per code and customer, so counting distinct customers does not need an unbounded set.
    """

    statements_path: str

    types = FEED_TYPES

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.out}/sightings", ["column_name", "code", "customer_id"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        history = read_statements(self.spark, self.statements_path)
        known_codes = materialize(
            last_codes(history, CATEGORICAL).select("column_name", "code").distinct()
        )
        # Filter out known codes first, so only the rare unseen ones are shuffled and kept in state.
        unseen_counts = (
            unpivot_codes(
                stream_df,
                CATEGORICAL,
                keep=["delivery_id", "received_at", "customer_id"],
            )
            .where("code IS NOT NULL")
            .join(with_join_hint(known_codes), ["column_name", "code"], "left_anti")
            .dropDuplicates(["delivery_id", "column_name"])
            .groupBy(*self._table.keys)
            .agg(
                F.count("*").alias("n_deliveries"),
                F.min("received_at").alias("first_received"),
            )
        )
        return upsert_updates(unseen_counts, self._table)

    def result(self) -> DataFrame:
        by_code = self._table.read().groupBy("column_name", "code")
        return by_code.agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            F.count("customer_id").alias("n_customers"),
            F.min("first_received").alias("first_received"),
        )
