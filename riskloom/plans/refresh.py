"""Incrementally update the stored history, features and scores from a feed of new and corrected statements.

Refreshes are idempotent, and their write volume scales with the feed rather than the stored table.
Each derived table records the history version it reflects. A refresh resumes from that version, so feeds can be
merged before or after it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.classifiers import RANDOM_FOREST, Classifier, score_with_models
from riskloom.models.store import ModelStore
from riskloom.operators.encoding import FeatureTransform
from riskloom.operators.history import (
    merge_customer_history,
    get_pending_changes,
    get_affected_customers,
)
from riskloom.operators.joins import lookup_join_without_shuffle
from riskloom.operators.labels import get_valid_labels
from riskloom.operators.layout import repartition_small_scan
from riskloom.operators.rollup import FEATURE_COLUMNS, build_customer_features
from riskloom.operators.upsert import KeyedTable
from riskloom.plans.scoring import fit_on_customers
from riskloom.schema import ColumnRoles
from riskloom.sources.tables import read_parquet, read_statements, union_all
from riskloom.sources.workspace import materialize


def open_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the history table, which holds every statement with the ``delivery_id`` that last changed it."""
    return KeyedTable(spark, path, ["statement_id"])


def open_customer_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a feature or score table with one row per customer."""
    return KeyedTable(spark, path, ["customer_id"])


def read_history(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Return the statements and version of a history table. The version is -1 for a plain Parquet table."""
    table = open_history_table(spark, path)
    version = table.version()
    return (
        table.read(version) if version >= 0 else read_statements(spark, path)
    ), version


def store_history(spark: SparkSession, statements_path: str, table_path: str) -> None:
    """Initialize the history table from a table of statements."""
    statements = repartition_small_scan(
        read_statements(spark, statements_path), "statement_id"
    )
    open_history_table(spark, table_path).overwrite(
        statements.withColumn("delivery_id", F.lit(None).cast("bigint"))
    )


def merge_feed(spark: SparkSession, feed_path: str, table_path: str) -> None:
    """Upsert a feed into the history table. A stored record is only replaced by a strictly newer one."""
    table = open_history_table(spark, table_path)
    table.upsert(
        get_pending_changes(table.read(), read_parquet(spark, feed_path)).drop(
            "received_at"
        )
    )


def store_features(spark: SparkSession, statements_path: str, table_path: str) -> None:
    """Build the feature table from the full history."""
    statements, version = read_history(spark, statements_path)
    table = open_customer_table(spark, table_path)
    features = build_customer_features(
        statements, ColumnRoles.of(statements), shuffle=table.by_bucket
    )
    table.overwrite(
        features.withColumn("refreshed", F.lit(False)),
        notes={"history_version": version},
        placed=True,
    )


class _PendingRefresh(NamedTuple):
    """The customers with stale derived rows, all their statements, and the metadata to commit with the new rows."""

    customers: DataFrame
    statements: DataFrame
    notes: dict


def _get_pending_refresh(
    derived_table: KeyedTable, statements_path: str, feed_path: str | None
) -> _PendingRefresh:
    spark = derived_table.spark
    last_metadata = derived_table.notes()
    history, version = read_history(spark, statements_path)
    last_version = last_metadata["history_version"]
    if last_version > version:
        raise ValueError(
            f"{derived_table.path} was not built from the history in {statements_path}"
        )
    if last_version == version and last_metadata.get("unmerged_feed") not in (
        None,
        feed_path,
    ):
        raise ValueError(
            f"merge {last_metadata['unmerged_feed']} into the history first: {derived_table.path} reflects it"
        )

    changed_dfs = [history.limit(0)]
    if last_version < version:
        history_table = open_history_table(spark, statements_path)
        changed_keys = materialize(history_table.keys_changed(last_version, version))
        changed_dfs += [
            history_table.read_keys(changed_keys, last_version),
            history_table.read_keys(changed_keys, version),
        ]
    customers = union_all(df.select("customer_id") for df in changed_dfs).dropna()
    metadata = {"history_version": version}
    if feed_path is None:
        customers = materialize(customers.distinct())
        return _PendingRefresh(
            customers,
            lookup_join_without_shuffle(
                history, customers, ["customer_id"], "left_semi"
            ),
            metadata,
        )

    changes = materialize(get_pending_changes(history, read_parquet(spark, feed_path)))
    customers = materialize(
        customers.union(get_affected_customers(history, changes)).distinct()
    )
    metadata["unmerged_feed"] = None if changes.isEmpty() else feed_path
    return _PendingRefresh(
        customers, merge_customer_history(customers, history, changes), metadata
    )


def refresh_features(
    spark: SparkSession,
    statements_path: str,
    table_path: str,
    *,
    feed_path: str | None = None,
) -> DataFrame:
    """Recompute the stored features for only those customers whose statements changed.

    This covers changes merged into the history since the last refresh and changes in ``feed_path``, which need not
    be merged yet. Customers with no remaining statements are deleted. Returns the affected customers with their new
    features and the ``action`` taken: insert, update or delete.
    """
    table = open_customer_table(spark, table_path)
    stale_customers, statements, metadata = _get_pending_refresh(
        table, statements_path, feed_path
    )
    before = table.read_keys(stale_customers).selectExpr(
        "customer_id", "true AS was_stored"
    )
    features = build_customer_features(
        statements, ColumnRoles.of(statements), shuffle=table.by_bucket
    )
    table.upsert(
        features.withColumn("refreshed", F.lit(True)),
        delete=stale_customers,
        notes=metadata,
        placed=True,
    )

    action = (
        F.when(F.isnull("n_rows"), "delete")
        .when(F.col("was_stored"), "update")
        .otherwise("insert")
    )
    after = table.read_keys(stale_customers)
    changed = stale_customers.join(before.hint("merge"), "customer_id", "left").join(
        after.hint("merge"), "customer_id", "left"
    )
    return changed.select(
        "customer_id", action.alias("action"), *FEATURE_COLUMNS[1:]
    ).fillna(0, "n_rows")


def _score_features(
    features: DataFrame, transform: FeatureTransform, forest: Classifier
) -> DataFrame:
    return score_with_models(transform.apply(features), [forest]).withColumnRenamed(
        forest.name, "score"
    )


def store_scores(
    spark: SparkSession,
    statements_path: str,
    labels_path: str,
    model_path: str,
    table_path: str,
) -> None:
    """Fit and save the transform and a random forest on the labelled customers, and store every customer's score."""
    statements, version = read_history(spark, statements_path)
    roles = ColumnRoles.of(statements)
    labels = get_valid_labels(read_parquet(spark, labels_path))
    features = materialize(build_customer_features(statements, roles, attach=labels))
    labelled_df = features.where("target IS NOT NULL")
    transform, (forest,) = fit_on_customers(
        labelled_df, roles, [RANDOM_FOREST], ModelStore(spark, model_path)
    )
    scores = _score_features(features, transform, forest)
    open_customer_table(spark, table_path).overwrite(
        scores.selectExpr(
            "customer_id", "n_rows", "false AS refreshed", "score AS old_score", "score"
        ),
        notes={"history_version": version},
    )


def refresh_scores(
    spark: SparkSession,
    statements_path: str,
    model_path: str,
    table_path: str,
    *,
    feed_path: str | None = None,
) -> None:
    """Rescore the customers whose statements changed, using the saved transform and forest without refitting.

    Changes are detected as in :func:`refresh_features`. ``old_score`` keeps the score from when the table was built.
    Customers with no remaining statements are deleted.
    """
    store = ModelStore(spark, model_path)
    table = open_customer_table(spark, table_path)
    transform = FeatureTransform.load(spark, store.transform_path)
    stale_customers, statements, metadata = _get_pending_refresh(
        table, statements_path, feed_path
    )
    scores = _score_features(
        build_customer_features(statements, transform.roles),
        transform,
        store.load(RANDOM_FOREST),
    )
    old_scores = (
        table.read_keys(stale_customers)
        .select("customer_id", "old_score")
        .hint("merge")
    )
    scores = scores.withColumn("refreshed", F.lit(True)).join(
        old_scores, "customer_id", "left"
    )
    table.upsert(scores, delete=stale_customers, notes=metadata)
