"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from riskloom.models.classifiers import MODEL_FAMILIES, Family
from riskloom.models.store import ModelStore
from riskloom.plans.train import fit_and_save
from riskloom.schema import EXAMPLE_TYPES
from riskloom.session import build_session, temporary_settings
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # Retry failed tasks once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    with build_session("riskloom tests", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def as_at_scale(configure: Callable[[dict[str, str]], None]) -> None:
    configure(samples.LARGE_SCALE_CONFS)


@pytest.fixture(scope="session")
def quick_families() -> tuple[Family, ...]:
    """Return the six model families with minimal hyperparameter grids, to test job behavior, not model quality."""
    param_grids = {
        "depth": (1, 3),
        "bins": (10,),
        "trees": (3, 20),
        "iterations": (15,),
        "reg": (0.1, 0.01),
    }
    param_grids |= {"l1_share": (0.5,), "block_size": (64, 128)}
    default_overrides = {"stages": 2, "iterations": 15}
    return tuple(
        replace(
            family,
            grid={name: param_grids[name] for name in family.grid},
            defaults={
                name: default_overrides.get(name, value)
                for name, value in family.defaults.items()
            },
        )
        for family in MODEL_FAMILIES
    )


@pytest.fixture(scope="session")
def vector_tables(tmp_path_factory: pytest.TempPathFactory) -> tuple[str, str]:
    """Write small training and test tables and return their paths. One test row has a category unseen in training."""
    folder = tmp_path_factory.mktemp("vectors")
    train = samples.examples(300, seed=1)
    test = samples.examples(100, seed=2, first_id=300)
    test[0]["features"][0] = 9.0
    return tuple(
        samples.write(folder / name, rows, EXAMPLE_TYPES)
        for name, rows in [("train", train), ("test", test)]
    )


@pytest.fixture(scope="session")
def saved_voters(spark, tmp_path_factory, vector_tables, quick_families) -> ModelStore:
    """Return a model store with the five ensemble members fitted on ``vector_tables``. Tests must not modify it."""
    store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    fit_and_save(spark.read.parquet(vector_tables[0]), quick_families[:5], store)
    return store


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_data_dir("sf0.01")
