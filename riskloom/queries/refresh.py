"""Queries that build a table from the statement history and incrementally refresh it from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.history import pack_feature_columns
from riskloom.plans import refresh
from riskloom.queries import sql_parts as sql
from riskloom.sources.tables import table_path
from riskloom.sources.workspace import new_folder


def _get_history_and_feed_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "statements"), table_path(data_dir, "statement_feed")


def statements_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table after upserting the feed twice. The merge is idempotent, so the rerun is a no-op."""
    statements_path, feed_path = _get_history_and_feed_paths(data_dir)
    table_dir = new_folder(spark, "statements_upsert")
    refresh.store_history(spark, statements_path, table_dir)
    refresh.merge_feed(spark, feed_path, table_dir)
    refresh.merge_feed(spark, feed_path, table_dir)
    return pack_feature_columns(
        refresh.open_history_table(spark, table_dir).read(), after=["delivery_id"]
    )


STATEMENTS_UPSERT_SQL = f"WITH {sql.MERGED_HISTORY_CTE} SELECT {sql.PACKED_STATEMENT_COLUMNS}, delivery_id FROM merged"


def features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after two refreshes, each recomputing only the customers affected by the feed."""
    statements_path, feed_path = _get_history_and_feed_paths(data_dir)
    table_dir = new_folder(spark, "features_refresh")
    refresh.store_features(spark, statements_path, table_dir)
    refresh.refresh_features(spark, statements_path, table_dir, feed_path=feed_path)
    refresh.refresh_features(spark, statements_path, table_dir, feed_path=feed_path)
    features = refresh.open_customer_table(spark, table_dir).read()
    return features.select("customer_id", "refreshed", "n_rows", "stats", "last_codes")


FEATURES_REFRESH_SQL = f"""
WITH {sql.MERGED_HISTORY_CTE}, {sql.build_rollup_ctes("merged")}, touched AS (
    SELECT customer_id FROM messages
    UNION
    SELECT customer_id FROM statements SEMI JOIN messages USING (statement_id)
)
SELECT customer_id, touched.customer_id IS NOT NULL AS refreshed, n_rows, stats, last_codes
FROM features LEFT JOIN touched USING (customer_id)
"""


def scores_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score table after the saved random forest rescores only the customers affected by the feed."""
    statements_path, feed_path = _get_history_and_feed_paths(data_dir)
    output_dir = new_folder(spark, "scores_refresh")
    refresh.store_scores(
        spark,
        statements_path,
        table_path(data_dir, "customer_labels"),
        f"{output_dir}/models",
        f"{output_dir}/scores",
    )
    refresh.refresh_scores(
        spark,
        statements_path,
        f"{output_dir}/models",
        f"{output_dir}/scores",
        feed_path=feed_path,
    )
    return refresh.open_customer_table(spark, f"{output_dir}/scores").read()
