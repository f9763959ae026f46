"""Row-level operations on the statement history and its change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.arrays import name_at, number_array, string_array
from riskloom.operators.joins import (
    lookup_join,
    lookup_join_without_shuffle,
    with_join_hint,
)
from riskloom.schema import HISTORY_ORDER, ColumnRoles
from riskloom.sources.workspace import materialize


def fill_missing(statements: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN with 0 in the given columns if they are numeric. String columns keep their nulls."""
    return statements.fillna(0, list(columns))


def pack_feature_columns(
    statements: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
) -> DataFrame:
    """Pack the feature columns into the ``measures`` and ``codes`` arrays."""
    roles = ColumnRoles.of(statements.drop(*before, *after))
    return statements.select(
        *before,
        "statement_id",
        "customer_id",
        "s_2",
        number_array(roles.continuous).alias("measures"),
        string_array(roles.categorical).alias("codes"),
        *after,
    )


def newest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order`` descending, nulls last.

    Spark plans this as a window group limit before and after the shuffle, so each task emits one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order))
    return (
        rows.withColumn("_age", F.row_number().over(window))
        .where("_age = 1")
        .drop("_age")
    )


def get_latest_statements(statements: DataFrame) -> DataFrame:
    """Return each customer's latest statement, unchanged.

    The latest rows are identified from three narrow columns, then filtered from the scan by their fingerprint.
    Full-width rows are sorted only when a customer has several matches, such as duplicates of a statement.
    """
    fingerprint = F.xxhash64("customer_id", *HISTORY_ORDER).alias("_fingerprint")
    fingerprinted = statements.where("customer_id IS NOT NULL").select("*", fingerprint)

    def filter_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
        return lookup_join_without_shuffle(
            fingerprinted, fingerprints, ["_fingerprint"], "left_semi"
        )

    latest_keys = materialize(
        _get_latest_rows(statements.select("customer_id", *HISTORY_ORDER)).select(
            fingerprint
        )
    )
    matches = (
        filter_by_fingerprint(latest_keys)
        .groupBy("customer_id", "_fingerprint")
        .count()
    )
    matches = matches.withColumn(
        "n_matches", F.sum("count").over(Window.partitionBy("customer_id"))
    )
    ambiguous_keys = materialize(
        matches.where("n_matches > 1").select("_fingerprint").distinct()
    )
    unique_keys = materialize(
        latest_keys.join(with_join_hint(ambiguous_keys), "_fingerprint", "left_anti")
    )
    return (
        filter_by_fingerprint(unique_keys)
        .unionByName(_get_latest_rows(filter_by_fingerprint(ambiguous_keys)))
        .drop("_fingerprint")
    )


def _get_latest_rows(statements: DataFrame) -> DataFrame:
    return newest_rows(
        statements.where("customer_id IS NOT NULL"), ["customer_id"], HISTORY_ORDER
    )


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest feed message for each statement."""
    return newest_rows(feed, ["statement_id"], ["delivery_id"])


def get_pending_changes(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest feed messages, excluding those with an equal or newer ``delivery_id`` in the history."""
    messages = get_latest_messages(feed)
    if "delivery_id" not in history.columns:
        return messages
    applied = history.where("delivery_id IS NOT NULL").selectExpr(
        "statement_id", "delivery_id AS applied"
    )
    joined = messages.join(applied.hint("merge"), "statement_id", "left")
    return joined.where("applied IS NULL OR applied < delivery_id").drop("applied")


def unpivot_codes(
    statements: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot categorical columns into rows of ``column_name`` and the zero-filled ``code`` as a string."""
    return (
        fill_missing(statements.select(*keep, *columns), columns)
        .select(*keep, F.posexplode(string_array(columns)).alias("position", "code"))
        .select(*keep, name_at(columns, F.col("position")).alias("column_name"), "code")
    )


def last_codes(statements: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``customer_id, column_name, code`` from each customer's latest statement."""
    latest = _get_latest_rows(
        statements.select("customer_id", *HISTORY_ORDER, *columns)
    )
    return unpivot_codes(latest, columns, ["customer_id"])


def get_new_customer_statements(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest version of each feed statement for customers who are not in the history."""
    feed_customers, existing_customers = (
        df.select("customer_id").dropna().distinct() for df in (feed, history)
    )
    new_customers = materialize(
        feed_customers.join(
            existing_customers.hint("merge"), "customer_id", "left_anti"
        )
    )
    return lookup_join(
        get_latest_messages(feed), new_customers, ["customer_id"], "left_semi"
    )


def get_affected_customers(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the customers who own a changed statement, either before or after the change."""
    replaced = history.join(
        with_join_hint(changes.select("statement_id")), "statement_id", "left_semi"
    )
    return (
        changes.select("customer_id")
        .union(replaced.select("customer_id"))
        .dropna()
        .distinct()
    )


def merge_customer_history(
    customers: DataFrame, history: DataFrame, changes: DataFrame
) -> DataFrame:
    """Upsert ``changes`` (one row per statement) into the history of the affected ``customers``."""
    affected_history = lookup_join_without_shuffle(
        history, customers, ["customer_id"], "left_semi"
    )
    unchanged = lookup_join_without_shuffle(
        affected_history, changes.select("statement_id"), ["statement_id"], "left_anti"
    )
    return unchanged.unionByName(
        changes.drop(*set(changes.columns) - set(history.columns))
    )


def find_date_conflicts(statements: DataFrame) -> DataFrame:
    """Find customer dates with multiple statements and flag whether the tie-break affects the latest values.

    Duplicate dates are identified from three narrow columns. Only the matching rows are compared at full width.
    """
    daily_counts = (
        statements.dropna(subset=["customer_id", "s_2"])
        .groupBy("customer_id", "s_2")
        .agg(F.count("*").alias("n_rows"), F.max("statement_id").alias("winning_id"))
    )
    # Each window partition has one row per calendar day, regardless of the number of statements.
    is_last_day = F.col("s_2") == F.max("s_2").over(Window.partitionBy("customer_id"))
    duplicate_dates = materialize(
        daily_counts.withColumn("is_last_day", is_last_day).where("n_rows > 1")
    )
    versions = (
        lookup_join(
            pack_feature_columns(statements), duplicate_dates, ["customer_id", "s_2"]
        )
        .drop("statement_id")
        .distinct()
    )
    return (
        versions.groupBy(*duplicate_dates.columns)
        .agg(F.count("*").alias("n_versions"))
        .withColumn("affects_last", F.expr("n_versions > 1 AND is_last_day"))
        .select(
            "customer_id", "s_2", "n_rows", "n_versions", "winning_id", "affects_last"
        )
    )
