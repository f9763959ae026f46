"""Small-file utilities built on the Hadoop FileSystem API, so they work on any file system Spark can write to."""

from __future__ import annotations

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def is_same_file_system(spark: SparkSession, *paths: str) -> bool:
    """Return whether all paths share a file system, so files can be moved without copying them through Spark."""
    return (
        len(
            {_resolve_hadoop_path(spark, path)[0].getUri().toString() for path in paths}
        )
        == 1
    )


def move_contents(spark: SparkSession, folder: str, target: str) -> None:
    """Move the contents of ``folder`` into ``target`` on the same file system. No-op if ``folder`` does not exist."""
    for name in list_names(spark, folder):
        fs, source_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
        if not fs.rename(
            source_path, _resolve_hadoop_path(spark, f"{target}/{name}")[1]
        ):
            raise OSError(f"could not move {name} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically, by writing to a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a new JSON file atomically."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))
