"""Profiling for wide tables, with one result row per column or vector slot.

Columns are unpivoted to ``position, value`` rows, so a few compiled aggregates replace several hundred.
Each task emits one partial aggregate per column, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.metrics import is_number
from riskloom.schema import ColumnRoles, numeric_columns, quoted
from riskloom.sources.tables import create_small_dataframe, union_all, union_with_source

# Stays within the limits for whole-stage code generation (100 fields) and hash-based sketch aggregation (128 groups).
_COLUMNS_PER_SCAN = 48

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _melt(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Unpivot SQL expressions of the same type to ``position, value`` rows, with one pruned scan per column batch."""
    return union_all(
        df.selectExpr(
            f"posexplode(array({', '.join(expressions[start : start + _COLUMNS_PER_SCAN])}))"
        ).selectExpr(f"pos + {start} AS position", "col AS value")
        for start in range(0, len(expressions), _COLUMNS_PER_SCAN)
    )


def attach_column_names(
    stats: DataFrame, columns: Sequence[str], *, keep_position: bool = False
) -> DataFrame:
    """Map ``position`` to ``column_name``. Columns without statistics get a row of nulls."""
    column_names = create_small_dataframe(
        stats.sparkSession, enumerate(columns), "position int, column_name string"
    )
    named_stats = column_names.join(stats, "position", "left")
    return named_stats if keep_position else named_stats.drop("position")


def profile_columns(statements: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return each feature column's role, null, NaN and zero counts, range, mean, and whether it is constant."""
    numeric_cols = numeric_columns(statements, roles.columns)
    string_cols = [name for name in roles.columns if name not in numeric_cols]
    value = F.col("value")
    non_nan_value = F.when(~F.isnan(value), value)
    stats = (
        _melt(statements, [f"double({quoted(name)})" for name in numeric_cols])
        .groupBy("position")
        .agg(
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(F.isnan(value)).alias("n_nan"),
            F.count_if(value == 0).alias("n_zero"),
            F.min(non_nan_value).alias("min_value"),
            F.max(non_nan_value).alias("max_value"),
            F.avg(non_nan_value).alias("mean_value"),
            (F.min(non_nan_value) == F.max(non_nan_value)).alias("is_constant"),
        )
    )
    if string_cols:
        string_stats = (
            _melt(statements, [f"string({quoted(name)})" for name in string_cols])
            .groupBy((F.col("position") + len(numeric_cols)).alias("position"))
            .agg(
                F.count_if(value.isNull()).alias("n_null"),
                (F.min(value) == F.max(value)).alias("is_constant"),
            )
        )
        stats = stats.unionByName(string_stats, allowMissingColumns=True)
    role = F.when(
        F.col("column_name").isin(*roles.categorical), "categorical"
    ).otherwise("continuous")
    return (
        attach_column_names(stats, numeric_cols + string_cols)
        .select("column_name", role.alias("role"), *stats.drop("position").columns)
        .fillna({"n_null": 0, "n_nan": 0, "n_zero": 0, "is_constant": True})
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact ``n_values`` and a HyperLogLog ``n_distinct`` for each column, excluding null and NaN."""

    def build_hash_expr(name: str, dtype: str) -> str:
        nan_check = f" OR isnan({quoted(name)})" if dtype in ("float", "double") else ""
        return f"IF({quoted(name)} IS NULL{nan_check}, NULL, xxhash64({quoted(name)}))"

    stats = (
        _melt(df, [build_hash_expr(name, dtype) for name, dtype in df.dtypes])
        .where("value IS NOT NULL")
        .groupBy("position")
        .agg(
            F.count("*").alias("n_values"),
            F.hll_sketch_estimate(F.hll_sketch_agg("value", _HLL_PRECISION)).alias(
                "n_distinct"
            ),
        )
    )
    return attach_column_names(stats, df.columns).fillna(0)


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Return the exact ``n_values`` and a non-interpolated quantile ``estimate`` for each column and level."""
    stats = (
        _melt(df, [f"double({quoted(name)})" for name in columns])
        .where(is_number("value"))
        .groupBy("position")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", list(levels), _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    return (
        attach_column_names(stats, columns)
        .select("*", F.posexplode(F.lit(list(levels))).alias("step", "level"))
        .selectExpr(
            "column_name",
            "level",
            "zeroifnull(n_values) AS n_values",
            "estimates[step] AS estimate",
        )
    )


class VectorShape(NamedTuple):
    """The row count and vector length of a feature vector table."""

    n_rows: int
    width: int


def compute_vector_shape(examples: DataFrame) -> VectorShape:
    """Return the row count and ``features`` length. Raises if lengths differ, counting null vectors as empty."""
    length = F.zeroifnull(F.array_size("features"))
    n_rows, min_length, max_length = examples.agg(
        F.count("*"), F.min(length), F.max(length)
    ).first()
    if min_length != max_length:
        raise ValueError(
            f"vectors must all have one length, but they have from {min_length} to {max_length} slots"
        )
    return VectorShape(n_rows, max_length or 0)


def profile_vector_slots(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the range, mean and count outside the training range per split and slot. Raises on ragged vectors."""
    width = compute_vector_shape(
        train.select("features").union(test.select("features"))
    ).width
    agg_exprs = [
        F.lit(width).alias("width"),
        F.count("*").alias("n_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    ]
    slots = F.posexplode("features").alias("slot", "value")
    train_stats = (
        train.select(slots)
        .groupBy("slot")
        .agg(*agg_exprs, F.lit(0).cast("bigint").alias("n_outside"))
    )
    # Safe to collect: there is one row per slot, so the size is bounded by the vector width.
    train_stats = create_small_dataframe(
        train.sparkSession, train_stats.collect(), train_stats.schema
    )
    train_ranges = train_stats.selectExpr(
        "slot", "min_value AS low", "max_value AS high"
    )
    test_stats = (
        test.select(slots)
        .join(F.broadcast(train_ranges), "slot", "left")
        .groupBy("slot")
        .agg(*agg_exprs, F.expr("count_if(value < low OR value > high) AS n_outside"))
    )
    return union_with_source(
        {"train": train_stats, "test": test_stats}, "split"
    ).select("split", *train_stats.columns)
