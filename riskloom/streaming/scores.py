"""Streaming jobs that score incoming feature vectors and aggregate the prediction log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.models.classifiers import VOTING_FAMILIES
from riskloom.models.store import ModelStore
from riskloom.operators.evaluation import get_logged_predictions, quality
from riskloom.operators.upsert import KeyedTable
from riskloom.operators.voting import latest_votes, votes_cast, votes_for, with_majority
from riskloom.plans.ensemble import vote
from riskloom.schema import EXAMPLE_TYPES, SCORE_LOG_TYPES
from riskloom.sources.tables import read_parquet
from riskloom.streaming.runner import StreamJob, upsert_updates


@dataclass(frozen=True)
class EnsembleScore(StreamJob):
    """Score incoming feature vectors with the five saved classifiers and append their votes to a Parquet table."""

    model_path: str

    types = EXAMPLE_TYPES

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        votes = vote(
            stream_df, ModelStore(self.spark, self.model_path).load_all(VOTING_FAMILIES)
        )
        return votes.writeStream.format("parquet").option("path", f"{self.out}/votes")

    def result(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.out}/votes")


class MajorityVote(StreamJob):
    """Upsert each customer's majority vote. The five models' predictions may arrive separately, late or duplicated."""

    types = SCORE_LOG_TYPES

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.out}/decisions", ["customer_id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        decisions = with_majority(latest_votes(stream_df)).select(
            "customer_id",
            votes_cast().alias("n_votes"),
            votes_for().alias("votes_for"),
            "last_vote_at",
            "prediction",
        )
        return upsert_updates(decisions, self._table)

    def result(self) -> DataFrame:
        return self._table.read()


class DailyMetrics(StreamJob):
    """Maintain metrics per model and UTC day. Predictions are deduplicated and grouped by event time, even if late."""

    types = SCORE_LOG_TYPES

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.out}/metrics", ["model", "score_day"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Derive the date from epoch seconds, so that it does not depend on the session time zone.
        utc_day = F.expr(
            "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400)))"
        )
        predictions = get_logged_predictions(
            stream_df.withColumn("score_day", utc_day), "score_day"
        )
        return upsert_updates(quality(predictions, self._table.keys), self._table)

    def result(self) -> DataFrame:
        return self._table.read()
