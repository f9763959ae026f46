"""Build labelled train and test tables and a development sample from raw history and label files."""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.functions.draws import (
    SAMPLE_FRACTION,
    SEED,
    assign_sample_split,
    assign_split,
)
from riskloom.operators.joins import can_broadcast
from riskloom.operators.labels import label_statements
from riskloom.operators.splits import UNIT_KEYS
from riskloom.session import temporary_settings
from riskloom.sources import files
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.tables import (
    union_with_source,
    ensure_statement_ids,
    write_parquet,
)
from riskloom.sources.workspace import materialize, new_folder

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Concurrent file writers let a task skip sorting by split. The lock ensures one write at a time changes the setting.
_CONCURRENT_WRITER_CONFS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
_write_lock = threading.Lock()


def write_split(
    labelled_df: DataFrame,
    split_col: Column,
    train_path: str,
    test_path: str,
    *,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the train and test Parquet directories and return the written rows with a ``split`` column.

    The rows are computed and written once, partitioned by ``split_col``, and each partition's files are then moved
    to their destination. If the paths are on different file systems, each split is written in a separate pass.
    """
    spark = labelled_df.sparkSession
    paths = {"train": train_path, "test": test_path}
    if not files.is_same_file_system(spark, *paths.values()):
        written = {
            name: write_parquet(
                labelled_df.where(split_col == name), path, compression=compression
            )
            for name, path in paths.items()
        }
        return union_with_source(written, "split")

    for path in paths.values():
        labelled_df.limit(0).write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
            path, mode="overwrite"
        )
    staging_path = f"{train_path}/_staging"
    writer = labelled_df.withColumn("_side", split_col).write.options(
        **_NO_SUCCESS_MARKER_OPTIONS
    )
    with _write_lock, temporary_settings(spark, _CONCURRENT_WRITER_CONFS):
        writer.parquet(staging_path, partitionBy="_side", compression=compression)
    for name, path in paths.items():
        files.move_contents(spark, f"{staging_path}/_side={name}", path)
        files.touch(spark, f"{path}/_SUCCESS")
    return union_with_source(
        {
            name: spark.read.schema(labelled_df.schema).parquet(paths[name])
            for name in paths
        },
        "split",
    )


def write_sample(
    labelled_df: DataFrame,
    split_col: Column,
    train_small_path: str,
    test_small_path: str,
) -> DataFrame:
    """Overwrite one CSV file per split of the development sample and return its rows with ``small_split``."""
    paths = {"train_small": train_small_path, "test_small": test_small_path}
    sample = materialize(labelled_df.where(split_col.isNotNull()))
    map_concurrently(
        labelled_df.sparkSession,
        lambda name: write_csv(
            sample.where(split_col == name), paths[name], single_file=True
        ),
        paths,
    )
    return sample.withColumn("small_split", split_col)


def prepare(
    spark: SparkSession,
    history_csv: str,
    labels_csv: str,
    train_path: str,
    test_path: str,
    train_small_path: str,
    test_small_path: str,
    *,
    unit: str = "row",
    seed: int = SEED,
    sample_share: float = SAMPLE_FRACTION,
    infer_types: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Label a CSV history, split each class 80/20 into Parquet tables, and write a 1% sample of both as CSV.

    ``unit`` is the sampling unit: ``row``, or ``customer`` to keep each customer's history in one split. Statements
    of customers without exactly one 0/1 label are dropped. Returns each labelled statement's split assignments.
    """
    history = ensure_statement_ids(
        read_csv(spark, history_csv, infer_types=infer_types, multiline=multiline)
    )
    labels = read_csv(spark, labels_csv, multiline=multiline)
    if not can_broadcast(labels):
        # Stage as Parquet: it can be labelled without shuffling the rows, and is far smaller than shuffle files.
        history = write_parquet(history, new_folder(spark, "parsed_history"))
    split_key = UNIT_KEYS[unit]
    # Sample from the written output to avoid repeating the expensive CSV parsing and label join.
    written = write_split(
        label_statements(history, labels),
        assign_split(split_key, seed),
        train_path,
        test_path,
    )
    sample_split_col = assign_sample_split(split_key, seed, sample_share)
    write_sample(
        written.drop("split"), sample_split_col, train_small_path, test_small_path
    )
    return written.select(
        "statement_id",
        "customer_id",
        "target",
        "split",
        sample_split_col.alias("small_split"),
    )
