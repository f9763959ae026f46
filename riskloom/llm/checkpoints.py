"""Checkpointing to shared storage, for plans with corpus-sized shuffles or many iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.session import temporary_settings
from riskloom.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark's default batch sizes assume small rows. Document batches take tens of megabytes on both the JVM and Python sides.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage in small batches and immediately clean up its shuffle files.

    Spark captures the shuffle cleanup setting when a query is defined, so the DataFrame is redefined with it enabled.
    """
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df_with_cleanup = df.select("*")
    with temporary_settings(df.sparkSession, _SMALL_BATCH_CONF):
        return materialize(df_with_cleanup)


def checkpoint_without_stats(df: DataFrame) -> DataFrame:
    """Run :func:`checkpoint` and discard the optimizer's size estimate, for DataFrames that are joined in a loop.

    A join's size estimate is the product of its inputs' estimates, and a checkpoint preserves it. Its number of digits
    would double with every self-join, until planning took longer than execution.
    """
    spark, jdf = df.sparkSession, checkpoint(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )
