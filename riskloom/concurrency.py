"""Helpers for running independent Spark actions concurrently, so that short jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLELISM = 8


@contextmanager
def job_pool(
    spark: SparkSession, parallelism: int = PARALLELISM
) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(action, *args)`` function that runs actions in submission order, ``parallelism`` at a time.

    The threads inherit the caller's job group and scheduler pool. On failure, pending actions are cancelled.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently and return the results in input order."""
    with job_pool(spark) as submit:
        futures = [submit(action, item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
