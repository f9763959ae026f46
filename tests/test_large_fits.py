"""Tests for fitting models on tables with many partitions."""

from __future__ import annotations

from dataclasses import replace

import pytest
from riskloom.models.classifiers import LINEAR_SVM, LOGISTIC, fit
from riskloom.models.training_set import TrainingSet
from riskloom.operators import layout


@pytest.fixture
def examples(spark, vector_tables, monkeypatch):
    """Return a vector table, with settings patched so that training uses 30 partitions on a four-core cluster."""
    monkeypatch.setattr(layout, "_MAX_ROWS_PER_TASK", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    return spark.read.parquet(vector_tables[0])


def spy_on_fits(monkeypatch, family) -> list[tuple[int, int]]:
    """Return a list that records (partition count, row count) for each ``fit`` call on the family's estimator."""
    fit_calls, original_fit = [], family.estimator.fit

    def spy_fit(estimator, df):
        fit_calls.append((df.rdd.getNumPartitions(), df.count()))
        return original_fit(estimator, df)

    monkeypatch.setattr(family.estimator, "fit", spy_fit)
    return fit_calls


@pytest.mark.parametrize(
    "family", [LINEAR_SVM, LOGISTIC], ids=lambda family: family.name
)
def test_linear_fit_gives_same_coefficients_with_fewer_partitions(
    examples, monkeypatch, family
):
    training_set = TrainingSet.of(examples)
    fit_calls = spy_on_fits(monkeypatch, family)
    expected_model = family.estimator(labelCol="target", maxIter=3).fit(
        training_set.rows
    )
    coefficients = fit(family, training_set, {"iterations": 3}).model.coefficients
    assert fit_calls == [(30, 300), (12, 300)]
    assert coefficients.toArray() == pytest.approx(
        expected_model.coefficients.toArray(), abs=1e-9
    )
