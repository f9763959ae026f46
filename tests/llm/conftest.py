"""Spark settings for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskloom.session import temporary_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Reduce shuffle partitions: the operators run many short stages, so task overhead dominates on tiny tables."""
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
