"""Tests for fitting, tuning, saving and inspecting classifiers."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from riskloom.models import classifiers
from riskloom.models.classifiers import DECISION_TREE, LOGISTIC, RANDOM_FOREST, fit
from riskloom.models.store import ModelStore
from riskloom.models.training_set import TrainingSet
from riskloom.operators.layout import CELLS_PER_TASK_CONF, num_tasks_for_training
from riskloom.operators.profiles import VectorShape
from riskloom.schema import EXAMPLE_TYPES
from riskloom.sources.tables import read_examples
from tests import samples
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def examples(spark, vector_tables):
    return spark.read.parquet(vector_tables[0])


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet.of(examples)


def test_perceptron_layer_sizes_are_derived_from_feature_count():
    assert classifiers.perceptron_layers(918) == [918, 460, 230, 2]


def test_random_forest_is_independent_of_input_order_and_partitioning(
    examples, training
):
    reordered = TrainingSet.of(examples.orderBy(F.rand(1)).repartition(7))
    assert_same_rows(
        *(
            classifiers.score(examples, [fit(RANDOM_FOREST, training_set)])
            for training_set in (training, reordered)
        )
    )


def test_categorical_features_are_treated_as_unordered(examples):
    middle_category_df = examples.withColumn("target", F.expr("int(features[0] = 1)"))
    stump = fit(DECISION_TREE, TrainingSet.of(middle_category_df), {"depth": 1})
    assert (
        classifiers.score(middle_category_df, [stump])
        .where("prediction != target")
        .isEmpty()
    )


def test_trees_widen_bins_only_when_requested_and_handle_tiny_inputs(spark):
    rows = samples.examples(100, seed=1)
    for row in rows:
        row["features"][1] = float(row["example_id"] % 50)
    high_cardinality_set = TrainingSet.of(samples.make_df(spark, rows, EXAMPLE_TYPES))
    with pytest.raises(ValueError, match="needs 50 bins"):
        fit(DECISION_TREE, high_cardinality_set)
    assert (
        fit(DECISION_TREE, high_cardinality_set, widen_bins=True).settings["bins"] == 50
    )
    assert (
        fit(
            DECISION_TREE, high_cardinality_set.where(F.col("example_id") > 97)
        ).model.numFeatures
        == 15
    )


def test_training_partition_count_scales_with_data_size(examples, training, configure):
    assert training.rows.select(F.spark_partition_id()).distinct().count() > 1
    configure({CELLS_PER_TASK_CONF: "500"})
    original = TrainingSet.of(examples)
    doubled = TrainingSet.of(examples.union(examples))
    assert (
        original.rows.rdd.getNumPartitions(),
        doubled.rows.rdd.getNumPartitions(),
    ) == (9, 18)


def test_large_fit_task_input_exceeds_its_histogram_output(spark):
    n_nodes, n_bins, n_stats = 31, 32, 3
    assert (
        3_000_000 / num_tasks_for_training(spark, 3_000_000, 918)
        > 10 * n_nodes * n_bins * n_stats
    )
    assert num_tasks_for_training(spark, 30_000_000, 918) == pytest.approx(
        10 * num_tasks_for_training(spark, 3_000_000, 918), rel=0.02
    )


def test_large_fit_on_narrow_vectors_uses_few_tasks(spark):
    assert [
        num_tasks_for_training(spark, n_rows, 83)
        for n_rows in (10_000, 1_000_000, 10_000_000)
    ] == [4, 12, 100]


def test_duplicate_vectors_without_ids_do_not_skew_partitions(spark, tmp_path):
    df = spark.range(6_000).selectExpr(
        "array(IF(id % 3 = 0, 0D, id)) AS features", "int(id % 2) AS target"
    )
    df.write.parquet(str(tmp_path / "vectors"))
    partitioned_df = TrainingSet.of(
        read_examples(spark, str(tmp_path / "vectors"))
    ).rows
    partition_sizes = [
        n
        for _, n in partitioned_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert len(partition_sizes) > 1 and max(partition_sizes) < 1.25 * 6_000 / len(
        partition_sizes
    )


def test_examples_with_known_shape_are_computed_once(spark, examples):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    training_set = TrainingSet.of(
        examples.mapInArrow(count_rows, examples.schema), VectorShape(300, 15)
    )
    assert training_set.rows.count() == rows_computed.value == 300


def test_empty_training_set_raises(examples):
    with pytest.raises(ValueError, match="no rows"):
        TrainingSet.of(examples.limit(0))


def test_model_with_truncated_part_file_is_treated_as_missing(
    spark, saved_voters, tmp_path
):
    shutil.copytree(saved_voters.folder, tmp_path / "models")
    store = ModelStore(spark, str(tmp_path / "models"))
    assert store.has(LOGISTIC)
    next((tmp_path / "models/logistic_model/data").glob("*.parquet")).write_bytes(b"")
    assert not store.has(LOGISTIC)
    with pytest.raises(FileNotFoundError, match="logistic"):
        store.load(LOGISTIC)


def test_model_saved_as_mllib_pipeline_is_reused(spark, training, tmp_path):
    pipeline = Pipeline(stages=[DECISION_TREE.estimator(labelCol="target", maxDepth=2)])
    pipeline.fit(training.rows).save(str(tmp_path / "DecisionTreeClassifier_model"))
    store = ModelStore(spark, str(tmp_path))
    assert store.has(DECISION_TREE)
    assert store.load(DECISION_TREE).settings == {"depth": 2, "bins": 32}
    next(tmp_path.glob("*/stages/*/data/*.parquet")).write_bytes(b"")
    assert not store.has(DECISION_TREE)
