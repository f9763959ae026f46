"""Helpers for running this package's Arrow kernels on executors in size-limited blocks."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources import files
from riskloom.sources.workspace import new_folder

# Kernels use tens of bytes of memory per byte of text, so this keeps them under 100 MB for any Arrow batch size.
BLOCK_BYTES = 2 * 2**20

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on current and future executors. Repeated calls are no-ops."""
    if spark.sparkContext in _shipped_contexts:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            zip_file.writestr(name, source)
    path = f"{new_folder(spark, _PACKAGE)}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def _release_unused_memory() -> None:
    """Return unused memory to the OS, since reused workers would otherwise retain earlier kernels' peak allocations."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with at most ``limit`` bytes of ``text``."""
    _release_unused_memory()
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]
    _release_unused_memory()


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def map_blocks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each block of a DataFrame with a ``text`` column. It may return any number of rows."""
    ship_package(df.sparkSession)
    sanitized_df = df.withColumn("text", sanitized_text())
    return sanitized_df.mapInArrow(
        lambda batches: map(kernel, iter_text_blocks(batches, block_bytes)), schema
    )


def with_text_measures(
    df: DataFrame, kernel: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, which ``kernel`` returns by name for each block. Only ``text`` leaves the JVM."""
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def compute_metrics(texts: pa.Array) -> pa.Array:
        results = (
            kernel(block["text"])
            for block in iter_text_blocks([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            [
                pa.record_batch(result).select(names).to_struct_array()
                for result in results
            ]
        )

    metrics = F.arrow_udf(compute_metrics, return_type)(sanitized_text())
    return df.withColumns({name: metrics[name] for name in names})
