"""Tests for the population stability index (PSI), using distributions small enough to verify by hand."""

from __future__ import annotations

import math

import pytest

from riskloom.operators.stability import compute_psi
from riskloom.sources.tables import create_small_dataframe

SCHEMA = "name string, period int, value double"


def expected_psi(proportions: list[float], baseline_proportions: list[float]):
    return pytest.approx(
        sum(
            (p - q) * math.log(p / q)
            for p, q in zip(proportions, baseline_proportions, strict=True)
        )
    )


def test_psi_handles_ties_missing_values_and_values_outside_baseline_range(spark):
    values_by_group = {
        ("tied", 1): [1.0, 1.0, 1.0, 2.0],
        ("tied", 2): [0.0, 1.5, 2.0, 2.0],
        ("tied", 3): [1.0, 9.0, None, math.nan, 9.0],
        ("empty", 1): [None, None],
        ("empty", 2): [None, 3.0],
        ("late", 2): [1.0],
    }
    df = create_small_dataframe(
        spark,
        [(*key, value) for key, values in values_by_group.items() for value in values],
        SCHEMA,
    )
    psi_rows = compute_psi(
        df.where("period = 1"), df, ["name"], "period", n_bins=2
    ).collect()
    assert {row[:2]: row[2:] for row in psi_rows} == {
        ("tied", 1): (4, 0, 0),
        ("tied", 2): (4, 0, expected_psi([1 / 4, 3 / 4], [3 / 4, 1 / 4])),
        ("tied", 3): (
            5,
            2,
            expected_psi(
                [2 / 5, 1 / 5, 0.5 / 5, 2 / 5], [0.5 / 4, 3 / 4, 1 / 4, 0.5 / 4]
            ),
        ),
        ("empty", 1): (2, 2, 0),
        ("empty", 2): (2, 1, expected_psi([1 / 2, 1 / 2], [1, 0.5 / 2])),
    }


def test_psi_returns_no_rows_for_empty_input(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    assert compute_psi(empty_df, empty_df, ["name"], "period").collect() == []
