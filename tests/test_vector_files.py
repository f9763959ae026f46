"""Tests for the storage format of feature vector tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from riskloom.plans.featurize import featurize_by_customer
from tests import samples

SPLIT_NAMES = ("train", "test")


@pytest.fixture
def paths(tmp_path) -> list[str]:
    """Write sample history and labels, and return their paths followed by the train and test output paths."""
    statements, labels = samples.generate_narrow_dataset(40)
    return [
        samples.write(tmp_path / "history", statements, samples.NARROW_TYPES),
        samples.write(tmp_path / "labels", labels, samples.LABEL_TYPES),
        *(str(tmp_path / split) for split in SPLIT_NAMES),
    ]


def get_compression_codecs(table_dir) -> set[str]:
    footers = map(pq.read_metadata, table_dir.glob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_customer_vectors_use_zstd_compression(spark, paths, tmp_path):
    assert (
        featurize_by_customer(spark, *paths, str(tmp_path / "transform")).count() == 40
    )
    assert [get_compression_codecs(tmp_path / split) for split in SPLIT_NAMES] == [
        {"ZSTD"},
        {"ZSTD"},
    ]
