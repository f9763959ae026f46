"""Tests for behavior at cluster scale: skew handling, broadcast size checks, column pruning and safe retries."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.operators import joins, layout, ranking, rollup
from riskloom.operators.labels import label_customers, label_statements
from riskloom.plans import featurize
from riskloom.queries import evaluation, features, labels
from riskloom.schema import ColumnRoles
from riskloom.sources import workspace
from riskloom.sources.tables import write_parquet
from tests import samples
from tests.compare import assert_same_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df, partition_col) -> float:
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share a hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 2000) END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.fixture
def one_per_key(spark):
    return spark.range(1500).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, one_per_key, how):
    assert_same_rows(
        joins.salted_join(skewed, one_per_key, ["key"], how),
        skewed.join(one_per_key, "key", how),
    )


def test_salted_join_distributes_hot_and_null_keys(configure, skewed, one_per_key):
    configure({"spark.sql.shuffle.partitions": "16"})
    joined_df = joins.salted_join(skewed, one_per_key, ["key"], "left")
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 2 / 16


def test_lookup_join_broadcasts_only_within_size_limit(
    spark, configure, skewed, one_per_key
):
    configure({joins.MAX_BROADCAST_BYTES_KEY: "100000"})
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup_join(skewed, one_per_key, ["key"])
    )
    wide_df = one_per_key.withColumn(
        "value", F.expr("array_repeat(double(value), 100)")
    )
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup_join(skewed, wide_df, ["key"])
    )


@pytest.fixture
def stored(skewed, configure, tmp_path):
    """Write the skewed rows to Parquet and set a broadcast limit that fits their bitmaps but not their keys."""
    configure(
        {
            joins.MAX_BROADCAST_BYTES_KEY: "20000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return write_parquet(skewed.repartition(3), str(tmp_path / "stored"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_joins_stored_rows_to_large_lookup_without_shuffle(stored, one_per_key, how):
    flags_df = one_per_key.withColumn("value", F.col("value") % 2)
    joined_df = joins.lookup_join_without_shuffle(
        stored.where("id > 70"), flags_df, ["key"], how
    )
    assert not joins.can_broadcast(
        flags_df
    ) and "Exchange hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df,
        stored.where("id > 70").join(flags_df, "key", how).select(*joined_df.columns),
    )


def test_falls_back_to_shuffle_join_without_unique_row_positions(
    stored, skewed, one_per_key
):
    exploded_df = stored.selectExpr("id", "explode(array(key, 'other')) AS key")
    keys_df = one_per_key.select("key")
    for df in (exploded_df, skewed, stored.union(stored)):
        assert_same_rows(
            joins.lookup_join_without_shuffle(df, keys_df, ["key"]),
            df.join(keys_df, "key"),
        )


def test_joins_large_label_table_without_shuffling_statements(stored, one_per_key):
    statements = stored.toDF("statement_id", "customer_id")
    targets = one_per_key.selectExpr("key AS customer_id", "int(value % 2) AS target")
    labelled_df = label_statements(statements, targets)
    assert "Exchange hashpartitioning" not in get_physical_plan(labelled_df)
    assert_same_rows(
        labelled_df,
        statements.join(targets, "customer_id").select(*labelled_df.columns),
    )


@pytest.mark.parametrize(
    "wrapped",
    ["struct(text)", "array(struct(text))", "map(1, array(text))", "binary(text)"],
)
def test_broadcast_size_check_measures_nested_and_binary_values(
    spark, configure, wrapped
):
    configure({joins.MAX_BROADCAST_BYTES_KEY: "24000"})
    for length, is_broadcastable in [(1, True), (10_000, False)]:
        keys_df = (
            spark.range(100)
            .selectExpr(f"repeat('k', {length}) AS text")
            .selectExpr(f"{wrapped} AS key")
        )
        assert joins.can_broadcast(keys_df) == is_broadcastable


def test_broadcast_size_check_rejects_type_of_unknown_size(spark):
    with pytest.raises(TypeError, match="variant"):
        joins.can_broadcast(spark.range(1).selectExpr("parse_json('1')"))


def test_binned_roc_avoids_global_sort_and_categorical_rollup_avoids_python_udfs(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(evaluation.roc, "materialize", lambda df: df)
    assert "rangepartitioning" not in get_physical_plan(
        evaluation.roc_auc_binned(spark, small_dir)
    )
    assert not re.search(
        "Arrow|Python|Pandas",
        get_physical_plan(features.rollup_categorical(spark, small_dir)),
    )


@pytest.mark.usefixtures("as_at_scale")
def test_single_large_group_is_ranked_in_balanced_range_slices(spark):
    df = spark.range(20_000).selectExpr(
        "'only' AS model", "exp(id / 100) AS score", "id", "1 AS row"
    )
    sliced_df = workspace.materialize(
        ranking.assign_range_slices(df, ["model"], [F.asc("score")])
    )
    assert max_partition_fraction(sliced_df, F.col(ranking.SLICE_COL)) < 2 / 8
    totals_df = ranking.add_running_totals(
        sliced_df, ["model"], [F.asc("score")], ["row"]
    )
    assert (
        totals_df.where("row_so_far = id + 1 AND row_total = 20000").count() == 20_000
    )


@pytest.mark.usefixtures("as_at_scale")
def test_label_join_does_not_reshuffle_features(spark):
    rows, targets = samples.generate_narrow_dataset(50)
    statements = samples.make_df(spark, rows, samples.NARROW_TYPES)
    targets = samples.make_df(spark, targets[5:], samples.LABEL_TYPES)
    roles = ColumnRoles.of(statements)
    customers = featurize.build_labelled_features(statements, targets, roles)
    assert "Exchange" not in get_physical_plan(customers).partition("MapInArrow")[0]
    assert_same_rows(
        customers,
        label_customers(rollup.build_customer_features(statements, roles), targets),
    )


@pytest.mark.usefixtures("as_at_scale")
def test_rollup_partition_count_scales_with_history_size(spark, configure):
    columns = (
        "id AS statement_id",
        "string(id % 60) AS customer_id",
        "date(NULL) AS s_2",
        "id AS p_1",
    )
    statements = spark.range(0, 600, 1, 2).selectExpr(*columns)
    targets = spark.range(50).selectExpr(
        "string(id) AS customer_id", "int(id % 2) AS target"
    )
    _, expected = featurize.vectorize_customers(statements, targets, F.lit("train"))
    configure({layout.CELLS_PER_TASK_CONF: "50"})
    _, examples = featurize.vectorize_customers(statements, targets, F.lit("train"))
    assert examples.rdd.getNumPartitions() == 12
    assert_same_rows(examples, expected)


@pytest.fixture
def vectorized(spark):
    """Return labelled statements, customer vectors and column roles. One large and one small customer have mixed targets."""
    customer_expr = "IF(id % 3 = 0, 'large', string(id % 500)) AS customer_id"
    target_expr = "int(id % 9 = 0 OR id = 1) AS target"
    statements = spark.range(3000).selectExpr(
        "id AS statement_id",
        customer_expr,
        "date(NULL) AS s_2",
        "id AS p_1",
        target_expr,
    )
    transform, vectors = featurize.vectorize_splits({"train": statements})
    return statements, vectors["train"], transform.roles


def test_vectors_are_replicated_per_statement_without_shuffle_join(
    configure, vectorized
):
    configure({joins.MAX_BROADCAST_BYTES_KEY: "1000"})
    statements, vectors, _ = vectorized
    examples = featurize.build_statement_examples(*vectorized)
    assert "SortMergeJoin" not in get_physical_plan(examples)
    expected = statements.join(vectors.drop("target"), "customer_id").select(
        "customer_id", "features", "target"
    )
    assert_same_rows(examples.drop("example_id"), expected)
    assert examples.select("example_id").distinct().count() == 3000


def test_large_training_set_replicates_vectors_without_materializing_copies(
    configure, vectorized
):
    configure({layout.CELLS_PER_TASK_CONF: "2000"})
    training_set = featurize.build_statement_training_set(*vectorized)
    assert "Generate" in get_physical_plan(
        training_set.rows
    ) and "Exchange" not in get_physical_plan(training_set.rows)
    assert (
        training_set.n_rows == 3000
        and max_partition_fraction(training_set.rows, F.spark_partition_id()) < 2 / 8
    )
    training_df = training_set.rows.withColumn("features", vector_to_array("features"))
    assert_same_rows(training_df, featurize.build_statement_examples(*vectorized))


def test_latest_statement_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(features.latest_statement(spark, small_dir)),
    )


def test_latest_statement_applies_semi_join_before_sorting_full_rows(spark, small_dir):
    first_sort_subplan = get_physical_plan(
        features.latest_statement(spark, small_dir)
    ).rpartition("Sort [")[2]
    assert "LeftSemi" in first_sort_subplan


@pytest.mark.parametrize(
    "query",
    [labels.class_balance, labels.split_exact_quota, features.rollup_categorical],
)
def test_queries_prune_unused_measure_columns(spark, small_dir, query):
    assert "p_1" not in get_physical_plan(query(spark, small_dir))


def test_workspace_uses_configured_checkpoint_dir(spark):
    assert workspace.new_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
