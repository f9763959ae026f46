"""Tests for upserts and the table refresh jobs."""

from __future__ import annotations

import pytest
from riskloom.operators import upsert
from riskloom.operators.joins import MAX_BROADCAST_BYTES_KEY
from riskloom.operators.rollup import (
    FEATURE_COLUMNS,
    build_customer_features,
    build_customer_summaries,
)
from riskloom.operators.upsert import KeyedTable
from riskloom.plans import refresh
from riskloom.queries.refresh import FEATURES_REFRESH_SQL
from riskloom.schema import ColumnRoles
from riskloom.sources.tables import create_small_dataframe
from tests import samples
from tests.compare import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["key"])


@pytest.fixture
def rows(spark):
    return lambda values: create_small_dataframe(
        spark, values.items(), "key string, value int"
    )


def collect_table_contents(table):
    records = table.read().collect()
    assert len(records) == len(dict(records))
    return dict(records)


def test_upsert_updates_inserts_and_deletes_rows(table, rows):
    table.overwrite(rows({"a": 1, "b": 1, "c": 1, None: 1}))
    table.upsert(rows({"a": 2, "d": 2, None: 2}), delete=rows({"a": 0, "b": 0}))
    assert collect_table_contents(table) == {"a": 2, "c": 1, "d": 2, None: 2}
    table.upsert(rows({"b": 3}), delete=rows({"d": 0}))
    assert collect_table_contents(table) == {"a": 2, "b": 3, "c": 1, None: 2}


def test_interrupted_write_preserves_previous_version(table, rows, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    table.overwrite(rows({"a": 1}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upsert.files, "write_json", raise_interrupted)
        table.upsert(rows({"a": 2, "lost": 2}))
    assert collect_table_contents(table) == {"a": 1}
    table.upsert(rows({"a": 3}))
    assert collect_table_contents(table) == {"a": 3}


def test_upsert_ignores_replayed_versions(table, rows):
    for version, value in [(0, 1), (1, 2), (1, 99), (0, 99)]:
        table.upsert(rows({"a": value}), version=version)
    assert collect_table_contents(table) == {"a": 2}


def get_scanned_buckets(df) -> set[str]:
    return {path.split("/")[-2] for path in df.inputFiles()}


def test_single_key_read_and_upsert_touch_only_one_bucket(table, rows, tmp_path):
    table.overwrite(rows({f"c{n}": n for n in range(100)}))
    table.upsert(rows({"c7": -7}))
    result_df = table.read_keys(rows({"c7": 0}))
    assert result_df.collect() == [("c7", -7)] and table.read_keys(
        rows({"c7": 0}), version=0
    ).collect() == [("c7", 7)]
    assert len(get_scanned_buckets(table.read())) == 8
    assert get_scanned_buckets(result_df) == {
        folder.name for folder in tmp_path.glob("table/data/1-*/_bucket=*")
    }
    assert len(get_scanned_buckets(result_df)) == 1


def count_shuffles(df) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def test_bulk_upsert_and_lookup_do_not_shuffle_stored_rows(table, rows, configure):
    configure({MAX_BROADCAST_BYTES_KEY: "8000"})
    initial = {f"c{n}": n for n in range(3000)}
    changes = {f"c{n}": -n for n in range(2000, 4000)} | {None: 0}
    table.overwrite(table.by_bucket(rows(initial | {None: 1})), placed=True)
    assert len(table.read().inputFiles()) == 8
    table.upsert(
        table.by_bucket(rows(changes)), delete=rows({"c2": 0, "c2000": 0}), placed=True
    )
    expected = {key: value for key, value in (initial | changes).items() if key != "c2"}
    requested = {key: value for key, value in expected.items() if value % 2 == 0}
    result_df = table.read_keys(rows(requested | {"c2": 0}))
    assert count_shuffles(table.read()) == count_shuffles(result_df) == 0
    assert collect_table_contents(table) == expected
    assert_same_rows(result_df, rows(requested))


def test_prebucketed_summaries_are_written_as_one_file_per_bucket(spark, tmp_path):
    statements = samples.make_df(
        spark, samples.generate_narrow_dataset(200)[0], samples.NARROW_TYPES
    )
    roles = ColumnRoles.of(statements)
    table = refresh.open_customer_table(spark, str(tmp_path))
    table.upsert(
        build_customer_summaries(statements, roles, shuffle=table.by_bucket),
        placed=True,
    )
    assert len(table.read().inputFiles()) == 8
    assert_same_rows(
        table.read().select(*FEATURE_COLUMNS),
        build_customer_features(statements, roles),
    )


def test_compacts_only_buckets_at_change_limit_and_lists_superseded_folders(
    table, rows, monkeypatch
):
    monkeypatch.setattr(upsert, "_MAX_PENDING_CHANGES", 2)
    expected = {f"c{n}": n for n in range(100)}
    table.overwrite(rows(expected))
    table.upsert(rows({"c7": 1}))
    table.upsert(rows({}), delete=rows({"c7": 0}))
    file_versions = [
        path.split("/")[-3].partition("-")[0] for path in table.read().inputFiles()
    ]
    assert sorted(file_versions) == ["0"] * 7 + ["2"]

    assert len(table.superseded_folders()) == 2 and not table.superseded_folders(
        oldest_needed=1
    )
    assert not any(
        folder in path
        for folder in table.superseded_folders()
        for path in table.read().inputFiles()
    )
    table.upsert(rows({"new": 3}))
    del expected["c7"]
    assert collect_table_contents(table) == expected | {"new": 3}


def test_late_arriving_message_does_not_overwrite_newer_record(spark, tmp_path):
    types = {"statement_id": "bigint", "p_1": "double"}
    source_path = samples.write(
        tmp_path / "history", [{"statement_id": n, "p_1": 0.0} for n in (1, 2)], types
    )
    table_path = str(tmp_path / "table")
    refresh.store_history(spark, source_path, table_path)
    for delivery_id in (5, 7, 6):
        message = {
            "statement_id": 1,
            "p_1": float(delivery_id),
            "delivery_id": delivery_id,
        }
        feed_path = samples.write(
            tmp_path / f"feed{delivery_id}",
            [message],
            types | {"delivery_id": "bigint"},
        )
        refresh.merge_feed(spark, feed_path, table_path)
    assert sorted(refresh.open_history_table(spark, table_path).read().collect()) == [
        (1, 7.0, 7),
        (2, 0.0, None),
    ]


def test_selects_history_of_many_stale_customers_without_shuffle(
    spark, configure, tmp_path
):
    configure({MAX_BROADCAST_BYTES_KEY: "4000"})
    statements = samples.generate_narrow_dataset(500)[0]
    messages = [
        row | {"delivery_id": n, "p_1": 0.0}
        for n, row in enumerate(statements[:1500:2])
    ]
    feed_path = samples.write(
        tmp_path / "feed", messages, samples.NARROW_TYPES | {"delivery_id": "bigint"}
    )
    history_path = str(tmp_path / "history")
    features_path = str(tmp_path / "features")
    refresh.store_history(
        spark,
        samples.write(tmp_path / "source", statements, samples.NARROW_TYPES),
        history_path,
    )
    refresh.store_features(spark, history_path, features_path)
    refresh.merge_feed(spark, feed_path, history_path)
    stale_df = refresh._get_pending_refresh(
        refresh.open_customer_table(spark, features_path), history_path, None
    ).statements
    merged_df = refresh.open_history_table(spark, history_path).read()
    assert count_shuffles(stale_df) == 0
    assert_same_rows(
        stale_df,
        merged_df.where(
            merged_df.customer_id.isin({row["customer_id"] for row in messages})
        ),
    )


def test_refresh_raises_when_stale_customers_cannot_be_determined(spark, tmp_path):
    statements = samples.generate_narrow_dataset(3)[0]
    source_path = samples.write(tmp_path / "source", statements, samples.NARROW_TYPES)
    feed_types = samples.NARROW_TYPES | {"delivery_id": "bigint"}
    feed_path = samples.write(
        tmp_path / "feed", [statements[0] | {"delivery_id": 1}], feed_types
    )
    history_path = str(tmp_path / "history")
    features_path = str(tmp_path / "features")
    refresh.store_history(spark, source_path, history_path)
    refresh.store_features(spark, history_path, features_path)
    refresh.refresh_features(spark, history_path, features_path, feed_path=feed_path)
    with pytest.raises(ValueError, match="into the history first"):
        refresh.refresh_features(spark, history_path, features_path)
    refresh.store_history(spark, source_path, history_path)
    with pytest.raises(ValueError, match="replaced as a whole"):
        refresh.refresh_features(spark, history_path, features_path)


def test_features_are_materialized_once_for_training_and_scoring(
    spark, tmp_path, monkeypatch
):
    statements, labels = samples.generate_narrow_dataset(60)
    history_path = samples.write(tmp_path / "history", statements, samples.NARROW_TYPES)
    labels = samples.write(tmp_path / "labels", labels[10:], samples.LABEL_TYPES)
    materialized_dfs = []
    original_materialize = refresh.materialize
    monkeypatch.setattr(
        refresh,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    refresh.store_scores(
        spark, history_path, labels, str(tmp_path / "models"), str(tmp_path / "scores")
    )
    assert (
        len(materialized_dfs) == 1
        and refresh.open_customer_table(spark, str(tmp_path / "scores")).read().count()
        == 60
    )
