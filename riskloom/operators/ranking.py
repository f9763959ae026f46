"""Exact running totals and ranks over groups that are too large for one task.

A window partitioned by model or by class would send a large share of the table through one task. Instead, each
group is split into ordered slices. Window functions run within each slice and are offset by the totals of the
preceding slices, aggregated to one row per slice. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED, uniform
from riskloom.operators.layout import get_shuffle_partitions

SLICE_COL = "_slice"

# Slices are hash-partitioned across tasks, so using several per partition reduces skew.
_SLICES_PER_PARTITION = 4


def assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition rows into slices of roughly equal size along ``order_by`` and add the slice ID.

    Spark resamples the range boundaries in every query, so a result that is read twice must be materialized.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        SLICE_COL, F.spark_partition_id()
    )


def cumulative_slice_window(
    group_cols: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    """Return a window from the start of the slice through the current row."""
    return (
        Window.partitionBy(*group_cols, SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def sum_preceding_slices(value_col: str, group_cols: Sequence[str]) -> Column:
    """Sum ``value_col`` over the preceding slices of each group. Expects one row per group and slice."""
    return F.sum(value_col).over(
        Window.partitionBy(*group_cols).orderBy(SLICE_COL)
    ) - F.col(value_col)


def add_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total ``<column>_so_far`` and a group total ``<column>_total`` per value column."""
    offsets = (
        sliced_df.groupBy(*group_cols, SLICE_COL)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumns(
            {
                f"{name}_so_far": sum_preceding_slices(name, group_cols)
                for name in value_cols
            }
        )
        .withColumns(
            {
                f"{name}_total": F.sum(name).over(Window.partitionBy(*group_cols))
                for name in value_cols
            }
        )
        .drop(*value_cols)
    )
    window = cumulative_slice_window(group_cols, order_by)
    cumsums = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(window)
        for name in value_cols
    }
    # The join and the window share one shuffle, so nothing would be gained by broadcasting the offsets.
    return (
        sliced_df.join(offsets.hint("shuffle_hash"), [*group_cols, SLICE_COL])
        .withColumns(cumsums)
        .drop(SLICE_COL)
    )


def rank_randomly_within_class(
    df: DataFrame, key_col: str, purpose: str, seed: int = SEED
) -> DataFrame:
    """Add ``place``, a seeded random 1-based rank within each ``target`` class, and ``class_size``.

    ``key_col`` must uniquely identify a row. The random values are uniform, so equal-width binning gives balanced
    slices without sampling.
    """
    n_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sliced_df = df.withColumns(
        {"_draw": uniform(purpose, key_col, seed), "_row": F.lit(1)}
    )
    sliced_df = sliced_df.withColumn(SLICE_COL, F.floor(F.col("_draw") * n_slices))
    return (
        add_running_totals(
            sliced_df, ["target"], [F.col("_draw"), F.col(key_col)], ["_row"]
        )
        .withColumnsRenamed({"_row_so_far": "place", "_row_total": "class_size"})
        .drop("_draw", "_row")
    )
