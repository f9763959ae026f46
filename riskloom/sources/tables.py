"""Helpers to read and write Parquet tables, and to create and union DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` by name."""
    return read_parquet(spark, table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory and lowercase its column names."""
    return lowercase_column_names(spark.read.parquet(path))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, as every job expects."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of statements, adding ``statement_id`` if the column is missing."""
    return ensure_statement_ids(read_parquet(spark, path))


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression=compression,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature vector table as ``example_id, customer_id, features, target``.

    ``features`` may be stored as an array or as an ML vector. A missing ``customer_id`` is derived from a hash of
    the features, so that cross-validation still keeps duplicate vectors in the same fold. A missing ``example_id``
    also hashes the row's index within its file, so that duplicates are spread across tasks.
    """
    examples = spark.read.parquet(path)
    if "example_id" not in map(str.lower, examples.columns):
        examples = examples.withColumn(
            "example_id", F.xxhash64("features", "_metadata.row_index")
        )
    examples = lowercase_column_names(examples)
    features_field = examples.schema["features"]
    if isinstance(features_field.dataType, VectorUDT):
        examples = examples.withColumn("features", vector_to_array("features"))
        examples = examples.withMetadata("features", features_field.metadata)
    if "customer_id" not in examples.columns:
        examples = examples.withColumn(
            "customer_id", F.xxhash64("features").cast("string")
        )
    return examples.select("example_id", "customer_id", "features", "target")


def ensure_statement_ids(statements: DataFrame) -> DataFrame:
    """Add a row hash as ``statement_id`` if the column is missing, for use in sampling and tie-breaking."""
    if "statement_id" in statements.columns:
        return statements
    return statements.selectExpr("xxhash64(*) AS statement_id", "*")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Like :func:`union_all`, but add a column with the name of each row's source DataFrame."""
    return union_all(
        df.withColumn(source_column, F.lit(name)) for name, df in dfs.items()
    )
