"""Queries that backfill each streaming job from the tables in a data directory and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.classifiers import VOTING_FAMILIES
from riskloom.models.store import ModelStore
from riskloom.plans.train import fit_and_save
from riskloom.queries import sql_parts as sql
from riskloom.sources.tables import read_table, table_path
from riskloom.sources.workspace import new_folder
from riskloom.streaming.features import CustomerFeatures, UnseenCodes
from riskloom.streaming.ingest import CsvIngest, FeedUpsert, LabelSplit
from riskloom.streaming.replay import replay
from riskloom.streaming.runner import StreamJob
from riskloom.streaming.scores import DailyMetrics, EnsembleScore, MajorityVote


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_cls: type[StreamJob],
    *paths: str,
) -> DataFrame:
    """Replay a table through a new instance of ``job_cls``. The table's first column must be its row ID."""
    source_df = read_table(spark, data_dir, table_name)
    job_dir = new_folder(spark, job_cls.__name__)
    return replay(
        source_df,
        source_df.columns[0],
        job_cls(spark, f"{job_dir}/inbox", f"{job_dir}/out", *paths),
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV lines into a typed table, quarantine malformed records and return row counts per file."""
    return _replay_table(spark, data_dir, "extract_lines", CsvIngest)


STREAM_CSV_INGEST_SQL = f"""
WITH {sql.CSV_RECORDS_CTE}
SELECT lines.folder, lines.file_name, count(*) AS n_lines, count(*) - count(records.line_id) AS n_skipped,
    count(loaded.line_id) AS n_loaded, n_lines - n_skipped - n_loaded AS n_rejected,
    count(*) FILTER (target = 1) AS n_positive
FROM extract_lines AS lines LEFT JOIN records USING (line_id) LEFT JOIN loaded USING (line_id)
GROUP BY lines.folder, lines.file_name
"""


def stream_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed feed statements to labels, route them to train, test or unlabelled, and return each route."""
    routed = _replay_table(
        spark,
        data_dir,
        "statement_feed",
        LabelSplit,
        table_path(data_dir, "customer_labels"),
    )
    return routed.select(
        "delivery_id", "statement_id", "customer_id", "target", "route"
    )


STREAM_LABEL_SPLIT_SQL = f"""
WITH {sql.LABELS_CTE}
SELECT DISTINCT delivery_id, statement_id, customer_id, target,
    if(target IS NULL, 'unlabelled', {sql.CUSTOMER_SPLIT_EXPR}) AS route
FROM statement_feed LEFT JOIN labels USING (customer_id)
"""


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed into a table of current statements, handling corrections, duplicates and late data."""
    current_statements = _replay_table(spark, data_dir, "statement_feed", FeedUpsert)
    return current_statements.select(
        "statement_id", "delivery_id", "received_at", "customer_id", "s_2", "n_versions"
    )


STREAM_FEED_UPSERT_SQL = f"""
WITH {sql.LATEST_MESSAGES_CTE},
versions AS (SELECT statement_id, count(DISTINCT delivery_id) AS n_versions FROM statement_feed GROUP BY ALL)
SELECT statement_id, delivery_id, received_at, customer_id, s_2, n_versions
FROM messages JOIN versions USING (statement_id)
"""


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed statements into a table of per-customer features."""
    return _replay_table(spark, data_dir, "statements", CustomerFeatures)


STREAM_CUSTOMER_FEATURES_SQL = f"""
WITH {sql.build_rollup_ctes("statements")} SELECT customer_id, n_rows, stats, last_codes FROM features
"""


def stream_unseen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and first-seen times for streamed categories missing from the mappings fitted on the history."""
    return _replay_table(
        spark,
        data_dir,
        "statement_feed",
        UnseenCodes,
        table_path(data_dir, "statements"),
    )


STREAM_UNSEEN_CODES_SQL = f"""
WITH {sql.build_rollup_ctes("statements")},
known AS (SELECT {sql.CATEGORICAL_NAMES}[i] AS column_name, last_code AS code FROM code_stats),
arrived AS (
    SELECT delivery_id, customer_id, received_at,
        unnest({sql.CATEGORICAL_NAMES}) AS column_name, unnest({sql.FILLED_CATEGORICAL_VALUES}) AS code
    FROM statement_feed
)
SELECT column_name, code, count(DISTINCT delivery_id) AS n_deliveries, count(DISTINCT customer_id) AS n_customers,
    min(received_at) AS first_received
FROM arrived ANTI JOIN known USING (column_name, code) WHERE code IS NOT NULL GROUP BY ALL
"""


def stream_ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the five base models, then score the streamed test vectors with the saved voting ensemble."""
    models_dir = new_folder(spark, "stream_ensemble_score")
    fit_and_save(
        read_table(spark, data_dir, "train_vectors"),
        VOTING_FAMILIES,
        ModelStore(spark, models_dir),
    )
    return _replay_table(
        spark, data_dir, "test_vectors", EnsembleScore, models_dir
    ).drop("customer_id", "vote_mean")


def stream_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logged predictions into a table of each customer's current majority-vote prediction."""
    return _replay_table(spark, data_dir, "model_scores", MajorityVote)


STREAM_MAJORITY_VOTE_SQL = f"""
WITH {sql.VOTES_CTE}
SELECT customer_id, count(*)::INTEGER AS n_votes, sum(vote)::INTEGER AS votes_for, max(scored_at) AS last_vote_at,
    CASE WHEN n_votes = 5 THEN (votes_for >= 3)::DOUBLE END AS prediction
FROM votes GROUP BY customer_id
"""


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logged predictions into a table of daily classification metrics per model."""
    return _replay_table(spark, data_dir, "model_scores", DailyMetrics)


STREAM_DAILY_METRICS_SQL = f"""
WITH {sql.PREDICTIONS_CTE}
SELECT model, make_timestamp(epoch_us(scored_at))::DATE AS score_day, {sql.CLASSIFICATION_METRICS}
FROM predictions GROUP BY model, score_day
"""
