"""Encode customer features as model vectors: category indexes followed by min-max scaled statistics.

The fitted state is stored as two plain tables that are easy to inspect. Unlike ``StringIndexer``, the
dictionaries support customer weights and do not need to fit in a single machine's memory.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.arrays import (
    double_array_literal,
    string_array_literal,
    name_at,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.profiles import attach_column_names
from riskloom.operators.ranking import add_running_totals, assign_range_slices
from riskloom.schema import CATEGORICAL, ColumnRoles
from riskloom.sources import files
from riskloom.sources.tables import write_parquet
from riskloom.sources.workspace import materialize

# Output range for min-max scaling. A constant statistic maps to the midpoint.
SCALED_MIN = 0.1
SCALED_MAX = 0.9

# Dictionaries with at most this many codes in total are ranked in one window and applied without a join.
MAX_INLINE_CODES = 500

# Upper limit on the number of categories, since trees and MLlib column metadata need them all collected.
MAX_LISTED_CODES = 100_000

_CATEGORICAL_SLOTS = "categorical_slots"


def categorical_slots(examples: DataFrame) -> int:
    """Return the number of leading categorical slots in ``features`` from its metadata, defaulting to 11."""
    metadata = examples.schema["features"].metadata
    attrs = metadata.get("ml_attr", {}).get("attrs")
    return metadata.get(
        _CATEGORICAL_SLOTS, len(attrs.get("nominal", [])) if attrs else len(CATEGORICAL)
    )


def fit_dictionaries(codes: DataFrame, weight: str | None = None) -> DataFrame:
    """Index each column's codes from 0 by descending frequency, breaking ties in code-point order.

    ``codes`` has one ``column_name, code`` row per customer and column. Returns those two columns plus
    ``n_customers`` (the sum of ``weight``, if given) and ``code_index``.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    counts = (
        codes.where("code IS NOT NULL")
        .groupBy("column_name", "code")
        .agg(frequency.alias("n_customers"))
    )
    counts = materialize(counts)
    order = [F.desc("n_customers"), F.asc("code")]
    if counts.count() <= MAX_INLINE_CODES:
        rank = F.row_number().over(Window.partitionBy("column_name").orderBy(*order))
        return counts.withColumn("code_index", rank - 1)
    sliced = materialize(
        assign_range_slices(
            counts.withColumn("entry", F.lit(1)), ["column_name"], order
        )
    )
    ranked = add_running_totals(sliced, ["column_name"], order, ["entry"])
    return ranked.selectExpr(*counts.columns, "int(entry_so_far - 1) AS code_index")


def index_codes(codes: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Append ``known`` and ``code_index``. Null and unseen codes get the index after the last known one."""
    entries = dictionaries.select("column_name", "code", "code_index")
    # Safe to broadcast: one row per categorical column.
    sizes = F.broadcast(
        entries.groupBy("column_name").agg(F.count("*").cast("int").alias("size"))
    )
    return (
        lookup_join(codes, entries, ["column_name", "code"], "left")
        .join(sizes, "column_name", "left")
        .selectExpr(
            *codes.columns,
            "code_index IS NOT NULL AS known",
            "coalesce(code_index, size, 0) AS code_index",
        )
    )


def fit_ranges(features: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return ``feature, slot, min_value, max_value`` per statistic. The range is null if the input is empty."""
    min_max = (
        features.select(F.posexplode("stats").alias("position", "value"))
        .groupBy("position")
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    )
    slot = F.col("position") + len(roles.categorical)
    named_ranges = attach_column_names(min_max, roles.stat_names, keep_position=True)
    return named_ranges.select(
        F.col("column_name").alias("feature"),
        slot.alias("slot"),
        "min_value",
        "max_value",
    )


def _explode_codes(
    features: DataFrame, roles: ColumnRoles, keep_columns: list[str]
) -> DataFrame:
    codes = features.select(
        *keep_columns, F.posexplode("last_codes").alias("position", "code")
    )
    return codes.withColumn(
        "column_name", name_at(roles.categorical, F.col("position"))
    )


@dataclass(frozen=True)
class FeatureTransform:
    """Category dictionaries and scaling ranges fitted on training customers and applicable to new data."""

    roles: ColumnRoles
    dictionaries: DataFrame
    ranges: DataFrame

    @classmethod
    def fit(
        cls, features: DataFrame, roles: ColumnRoles, weight: str | None = None
    ) -> FeatureTransform:
        """Fit on materialized customer features. ``weight`` names a column that weights the code frequencies."""
        codes = _explode_codes(features, roles, [weight] if weight else [])
        dictionaries, ranges = run_concurrently(
            features.sparkSession,
            lambda: fit_dictionaries(codes, weight),
            lambda: materialize(fit_ranges(features, roles)),
        )
        return cls(roles, dictionaries, ranges)

    def save(self, path: str) -> None:
        """Write both tables to ``path``, overwriting them. The roles file is written last as a completion marker."""
        write_parquet(self.ranges, f"{path}/ranges")
        write_parquet(self.dictionaries, f"{path}/dictionaries")
        files.write_json(
            self.ranges.sparkSession, f"{path}/ranges/_roles.json", asdict(self.roles)
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a completely saved transform."""
        return files.exists(spark, f"{path}/ranges/_roles.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureTransform:
        """Load a saved transform."""
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"no completely saved feature transform in {path}")
        saved_roles = files.read_json(spark, f"{path}/ranges/_roles.json")
        roles = ColumnRoles(
            tuple(saved_roles["continuous"]), tuple(saved_roles["categorical"])
        )
        return cls(
            roles,
            spark.read.parquet(f"{path}/dictionaries"),
            spark.read.parquet(f"{path}/ranges"),
        )

    def apply(self, features: DataFrame) -> DataFrame:
        """Replace ``stats`` and ``last_codes`` with ``features``. Values outside the fitted range are not clipped."""
        if self._inline_indexes is not None:
            indexed = features.withColumn("indexes", self._inline_indexes)
        else:
            indexed = self._with_joined_indexes(materialize(features))
        vector = F.concat(F.col("indexes").cast("array<double>"), self._scaled_stats)
        vector = vector.alias(
            "features", metadata={_CATEGORICAL_SLOTS: len(self.roles.categorical)}
        )
        return indexed.select("*", vector).drop("stats", "last_codes", "indexes")

    @cached_property
    def _scaled_stats(self) -> Column:
        ranges = sorted(self.ranges.fillna(0).collect(), key=lambda row: row.slot)
        min_values = double_array_literal(row.min_value for row in ranges)
        spans = double_array_literal(row.max_value - row.min_value for row in ranges)

        def scale(value: Column, i: Column) -> Column:
            normalized = F.coalesce(
                F.try_divide(value - min_values[i], spans[i]), F.lit(0.5)
            )
            return SCALED_MIN + (SCALED_MAX - SCALED_MIN) * normalized

        return F.transform("stats", scale)

    @cached_property
    def _inline_indexes(self) -> Column | None:
        """An expression that indexes ``last_codes``, or None if the dictionaries are too large to inline."""
        entries = self.dictionaries.orderBy("code_index").take(MAX_INLINE_CODES + 1)
        if len(entries) > MAX_INLINE_CODES:
            return None
        indexes = []
        for position, column in enumerate(self.roles.categorical):
            known_codes = [
                entry.code for entry in entries if entry.column_name == column
            ]
            code_position = F.array_position(
                string_array_literal(known_codes), F.col("last_codes")[position]
            )
            indexes.append(
                F.when(code_position > 0, code_position - 1).otherwise(len(known_codes))
            )
        return F.array(*indexes)

    def _with_joined_indexes(self, features: DataFrame) -> DataFrame:
        indexed = index_codes(
            _explode_codes(features, self.roles, ["customer_id"]), self.dictionaries
        )
        index_exprs = [
            F.max(F.when(F.col("position") == position, F.col("code_index")))
            for position in range(len(self.roles.categorical))
        ]
        indexes = indexed.groupBy("customer_id").agg(
            F.array(*index_exprs).alias("indexes")
        )
        return features.join(indexes.hint("merge"), "customer_id")
