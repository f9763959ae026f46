"""Tests for customer feature checks."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators.feature_checks import correlate_features
from riskloom.schema import ColumnRoles
from riskloom.sources.tables import create_small_dataframe


def test_correlations_need_one_scan_in_addition_to_range_and_count_scans(spark):
    x, y = np.random.default_rng(1).random((2, 500))
    stats = np.column_stack(
        [x, 1e6 + (x + y) / 1000, -y, np.arange(500) > 0, np.ones(500)]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    features_df = create_small_dataframe(
        spark, [(row,) for row in stats.tolist()], "stats array<double>"
    ).repartition(3)
    *non_constant, constant = correlate_features(
        features_df.mapInArrow(count_rows, features_df.schema), ColumnRoles(("x",))
    ).collect()
    assert np.array([row.correlations[:4] for row in non_constant]) == pytest.approx(
        np.corrcoef(stats[:, :4].T), abs=1e-9
    )
    assert constant.is_constant and constant.correlations == [None] * 5
    assert rows_read.value == 3 * 500
