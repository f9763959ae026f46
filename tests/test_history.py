"""Tests for selecting each customer's latest statement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import history, joins
from riskloom.schema import HISTORY_ORDER
from riskloom.sources.tables import write_parquet
from tests.compare import assert_same_rows


@pytest.fixture
def statements(spark, tmp_path):
    """Return Parquet-backed statements with some null dates and customer IDs. Customer 7's rows are duplicated."""
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "id AS statement_id",
        "nullif(string(id % 500), '0') AS customer_id",
        "IF(id % 3 = 0, NULL, date_add(DATE '2024-01-01', int(id % 7))) AS s_2",
        "id / 8 AS p_1",
    )
    return write_parquet(
        df.union(df.where("customer_id = '7'")), str(tmp_path / "statements")
    )


def get_latest_by_sorting(statements_df):
    return history.newest_rows(
        statements_df.dropna(subset="customer_id"), ["customer_id"], HISTORY_ORDER
    )


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "4000", "-1"])
def test_only_tied_statements_are_sorted_with_all_columns(
    statements, configure, monkeypatch, broadcast_bytes
):
    configure({joins.MAX_BROADCAST_BYTES_KEY: broadcast_bytes})
    expected_df = get_latest_by_sorting(statements)
    ranked_dfs = []
    original_newest_rows = history.newest_rows

    def spy_newest_rows(df, keys, order):
        ranked_dfs.append(df)
        return original_newest_rows(df, keys, order)

    monkeypatch.setattr(history, "newest_rows", spy_newest_rows)
    assert_same_rows(history.get_latest_statements(statements), expected_df)
    assert [
        row.customer_id
        for df in ranked_dfs
        if "p_1" in df.columns
        for row in df.collect()
    ] == ["7", "7"]


def test_latest_statements_are_correct_despite_hash_collisions(statements, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) % 1000)
    assert_same_rows(
        history.get_latest_statements(statements), get_latest_by_sorting(statements)
    )
