"""Tests for the NumPy-backed multilayer perceptron."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskloom.models import perceptron
from riskloom.models.classifiers import PERCEPTRON, fit, score
from riskloom.models.store import ModelStore
from riskloom.models.training_set import TrainingSet
from riskloom.schema import EXAMPLE_TYPES
from tests import samples
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory):
    """Return enough rows to give each of four tasks several tiles and a partial final block that spans two tiles."""
    path = tmp_path_factory.mktemp("perceptron") / "examples"
    return spark.read.parquet(
        samples.write(path, samples.examples(4400, seed=1), EXAMPLE_TYPES)
    )


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet.of(examples)


@pytest.fixture
def as_large(monkeypatch):
    monkeypatch.setattr(perceptron, "_LARGE_PASS", 0)


def test_full_width_network_exceeds_large_fit_threshold_at_300_rows():
    assert perceptron.is_large([918, 460, 230, 2], 300) and not perceptron.is_large(
        [73, 37, 19, 2], 300
    )


def test_large_fit_matches_mllib_and_round_trips_through_model_store(
    spark, examples, training, monkeypatch, tmp_path
):
    params = {"iterations": 8, "block_size": 300}
    store = ModelStore(spark, str(tmp_path))
    expected = fit(PERCEPTRON, training, params)
    monkeypatch.setattr(perceptron, "_LARGE_PASS", 0)
    fitted = fit(PERCEPTRON, training, params)
    assert fitted.model.weights != expected.model.weights
    assert fitted.model.weights.toArray() == pytest.approx(
        expected.model.weights.toArray(), abs=1e-3
    )
    store.save(fitted)
    loaded = store.load(PERCEPTRON)
    assert loaded.parameters() == fitted.parameters() == expected.parameters()
    assert_same_rows(score(examples, [loaded]), score(examples, [fitted]))


@pytest.mark.usefixtures("as_large")
def test_tree_aggregation_of_gradients_is_correct_and_deterministic(
    training, monkeypatch
):
    expected = fit(PERCEPTRON, training, {"iterations": 2}).model.weights
    monkeypatch.setattr(perceptron, "_FAN_IN", 3)
    first, second = (
        fit(PERCEPTRON, training, {"iterations": 2}).model.weights for _ in range(2)
    )
    assert first == second and first.toArray() == pytest.approx(
        expected.toArray(), abs=1e-6
    )


@pytest.mark.usefixtures("as_large")
@pytest.mark.parametrize(
    ("column", "value"),
    [("features", "array_repeat(double('NaN'), 15)"), ("target", "2")],
)
def test_large_fit_rejects_nan_features_and_non_binary_targets(examples, column, value):
    # Deliberately inject an invalid value into one row.
    invalid_df = examples.withColumn(
        column, F.expr(f"IF(example_id = 7, {value}, {column})")
    )
    with pytest.raises(Exception, match="finite features and targets of 0 or 1"):
        fit(PERCEPTRON, TrainingSet.of(invalid_df))
