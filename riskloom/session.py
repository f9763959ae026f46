"""SparkSession setup for the CLI. Library functions use the session passed to them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONFS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression is slow on tables this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_CONFS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session configs, restoring the original values on exit."""
    original_confs = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_confs.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
