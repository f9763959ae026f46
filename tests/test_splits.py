"""Tests for train/test splits, sampling and fold assignment."""

from __future__ import annotations

import math

import pytest

from riskloom.functions.draws import assign_fold, assign_sample_split, assign_split

N_KEYS = 200_000


def assert_matches_probabilities(spark, outcome_col, probabilities):
    counts = dict(spark.range(N_KEYS).groupBy(outcome_col).count().collect())
    assert counts.keys() == probabilities.keys()
    for value, prob in probabilities.items():
        assert abs(counts[value] - N_KEYS * prob) < 4 * math.sqrt(
            N_KEYS * prob * (1 - prob)
        )


def test_train_test_split_is_80_20(spark):
    assert_matches_probabilities(spark, assign_split("id"), {"train": 0.8, "test": 0.2})


def test_sample_is_one_percent_with_80_20_split(spark):
    assert_matches_probabilities(
        spark,
        assign_sample_split("id"),
        {"train_small": 0.008, "test_small": 0.002, None: 0.99},
    )


def test_folds_are_uniformly_distributed(spark):
    assert_matches_probabilities(
        spark, assign_fold("id", 3), dict.fromkeys(range(3), 1 / 3)
    )


def test_different_seeds_produce_independent_splits(spark):
    assert_matches_probabilities(
        spark,
        assign_split("id") == assign_split("id", seed=1),
        {True: 0.68, False: 0.32},
    )


@pytest.fixture
def rows(spark):
    return spark.range(1003).selectExpr("id", "int(id % 4 = 0) AS target")
