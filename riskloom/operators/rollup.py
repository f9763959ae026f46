"""Aggregation of statement history into one feature row per customer.

A full-width history needs over 900 aggregates. As built-in expressions they far exceed the whole-stage code
generation limit and compilation dominates the runtime, so they are computed on Arrow matrices instead. Spark still
distributes the work: each scan task pre-aggregates long runs of same-customer rows within each window of its input,
one shuffle co-locates each customer's partial aggregates, and a final aggregation merges them. This handles skew:
even a customer with a third of all rows is shuffled as one row per window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from riskloom.functions import summaries
from riskloom.functions.arrays import name_at, number_array, string_array
from riskloom.operators.history import unpivot_codes, fill_missing, last_codes
from riskloom.operators.joins import can_broadcast
from riskloom.schema import HISTORY_ORDER, CONTINUOUS_STATS, ColumnRoles, quoted

# Serialize the aggregation kernel with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(summaries)

FEATURE_COLUMNS = ("customer_id", "n_rows", "stats", "last_codes")

# A summary is about as large as seven statements, so shorter runs are cheaper to shuffle unaggregated.
_MIN_PREAGGREGATION_RUN_LENGTH = 8

# Types that have the same sort order in Arrow and Spark.
_ORDER_PRESERVING_TYPES = (IntegralType, DateType, TimestampType, TimestampNTZType)


def _repartition_by_customer(pieces: DataFrame) -> DataFrame:
    return pieces.repartition("customer_id")


def build_customer_features(
    statements: DataFrame,
    roles: ColumnRoles,
    carry: Sequence[str] = (),
    *,
    attach: DataFrame | None = None,
    shuffle: Callable[[DataFrame], DataFrame] = _repartition_by_customer,
) -> DataFrame:
    """Return ``customer_id, n_rows, stats, last_codes`` for each customer. Missing numeric values count as 0.

    ``stats`` is ordered by ``roles.stat_names`` and ``last_codes`` by ``roles.categorical``. Columns named in
    ``carry`` are taken from the customer's latest statement. Rows with a null customer ID are dropped. ``attach`` is
    a narrow table with one row per customer, which is left-joined without shuffling the features a second time.
    ``shuffle`` must co-locate each customer's rows; override it to control how the result is partitioned.
    """
    pieces = _pieces(statements, roles, carry)
    return _aggregate_by_customer(
        pieces, [*FEATURE_COLUMNS, *carry], fill=True, attach=attach, shuffle=shuffle
    )


def build_customer_summaries(
    statements: DataFrame,
    roles: ColumnRoles,
    earlier: DataFrame | None = None,
    *,
    attach: DataFrame | None = None,
    shuffle: Callable[[DataFrame], DataFrame] = _repartition_by_customer,
) -> DataFrame:
    """Like :func:`build_customer_features`, but include the aggregation state needed for incremental updates.

    ``earlier`` holds existing summaries of other statements, which are merged with ``statements``.
    """
    pieces = _pieces(statements, roles)
    return _aggregate_by_customer(
        pieces,
        pieces.columns,
        fill=True,
        earlier=earlier,
        attach=attach,
        shuffle=shuffle,
    )


def merge_summaries(
    partial_summaries: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Merge partial summaries into customer features for the full history."""
    return _aggregate_partitions(
        partial_summaries.repartition("customer_id"),
        [*FEATURE_COLUMNS, *carry],
        fill=True,
    )


def build_cumulative_features(
    statements: DataFrame, roles: ColumnRoles, period_col: str
) -> DataFrame:
    """Return customer features as of the end of each period in which the customer has a statement.

    ``period_col`` must be non-null and non-decreasing with the statement date. Each statement is shuffled once,
    however many periods it contributes to, and customers with many statements are pre-aggregated by period first.
    """
    with_customer = statements.where("customer_id IS NOT NULL").withColumn(
        "_owner", F.col("customer_id")
    )
    keyed_by_period = with_customer.withColumn(
        "customer_id", F.concat_ws(" ", period_col, "_owner")
    )
    pieces = _preaggregate_long_runs(
        _pieces(keyed_by_period, roles, ["_owner", period_col]), fill=True
    )
    columns = ["_owner", *FEATURE_COLUMNS[1:], period_col]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cumulative_batches = summaries.aggregate_cumulative(
            batches, "_owner", fill=True
        )
        return summaries.buffer_batches(
            batch.select(columns) for batch in cumulative_batches
        )

    schema = StructType([pieces.schema[name] for name in columns]).toNullable()
    sorted_df = pieces.repartition("_owner").sortWithinPartitions(
        "_owner", *HISTORY_ORDER
    )
    return sorted_df.mapInArrow(aggregate_batches, schema).withColumnRenamed(
        "_owner", "customer_id"
    )


def _pieces(
    statements: DataFrame, roles: ColumnRoles, carry: Sequence[str] = ()
) -> DataFrame:
    # Use empty arrays, not nulls: Spark takes quadratic time to convert a column of null lists to an Arrow batch.
    initial_state = {
        name: F.array().cast(dtype)
        for name, dtype in summaries.SUMMARY_ARRAY_TYPES.items()
    }
    return (
        fill_missing(statements.where("customer_id IS NOT NULL"), roles.categorical)
        .select(
            "customer_id",
            *HISTORY_ORDER,
            *carry,
            number_array(roles.continuous).alias("measures"),
            string_array(roles.categorical).alias("last_codes"),
        )
        .withColumns(initial_state | {"n_rows": F.lit(1).cast("bigint")})
    )


def _aggregate_by_customer(
    pieces: DataFrame,
    columns: Sequence[str],
    *,
    fill: bool,
    earlier: DataFrame | None = None,
    attach: DataFrame | None = None,
    shuffle: Callable[[DataFrame], DataFrame] = _repartition_by_customer,
) -> DataFrame:
    partial_aggs = _preaggregate_long_runs(pieces, fill=fill)
    if earlier is not None:
        partial_aggs = partial_aggs.unionByName(earlier)
    shuffled = shuffle(partial_aggs)
    if attach is None:
        return _aggregate_partitions(shuffled, columns, fill=fill)
    if can_broadcast(attach):
        return _aggregate_partitions(shuffled, columns, fill=fill).join(
            F.broadcast(attach), "customer_id", "left"
        )
    # Matching the join key types avoids reshuffling the partial aggregates, and a hash join avoids sorting them.
    attach = attach.withColumn(
        "customer_id", F.col("customer_id").cast(pieces.schema["customer_id"].dataType)
    )
    shuffled = shuffled.join(attach.hint("shuffle_hash"), "customer_id", "left")
    return _aggregate_partitions(
        shuffled, [*columns, *attach.drop("customer_id").columns], fill=fill
    )


def _preaggregate_long_runs(pieces: DataFrame, *, fill: bool) -> DataFrame:
    """Pre-aggregate before the shuffle. Input splits are much larger in memory, so a full sort would spill."""
    if not all(
        isinstance(pieces.schema[name].dataType, _ORDER_PRESERVING_TYPES)
        for name in HISTORY_ORDER
    ):
        return _aggregate_partitions(
            pieces, pieces.columns, fill=fill, min_run=_MIN_PREAGGREGATION_RUN_LENGTH
        )

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return summaries.buffer_batches(
            summaries.aggregate_unsorted(
                batches, HISTORY_ORDER, fill, _MIN_PREAGGREGATION_RUN_LENGTH
            )
        )

    return pieces.mapInArrow(aggregate_batches, pieces.schema.toNullable())


def _aggregate_partitions(
    pieces: DataFrame, columns: Sequence[str], *, fill: bool, min_run: int = 1
) -> DataFrame:
    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return summaries.buffer_batches(
            batch.select(columns)
            for batch in summaries.aggregate_sorted(batches, fill, min_run)
        )

    schema = StructType([pieces.schema[name] for name in columns]).toNullable()
    return pieces.sortWithinPartitions("customer_id", *HISTORY_ORDER).mapInArrow(
        aggregate_batches, schema
    )


def compute_continuous_stats(
    statements: DataFrame, columns: Sequence[str], *, fill: bool = True
) -> DataFrame:
    """Return the five statistics and the observed and missing counts for each customer and continuous column.

    With ``fill=False``, a statistic is null when there are too few observed values to compute it.
    """
    pieces = _pieces(statements, ColumnRoles(continuous=tuple(columns)))
    aggregated = _aggregate_by_customer(
        pieces, ["customer_id", "n_rows", "stats", "n_observed"], fill=fill
    )
    position = F.col("position")
    n_observed = F.col("n_observed")
    stat_exprs = {
        f"{stat}_value": F.col("stats")[position * len(CONTINUOUS_STATS) + offset]
        for offset, stat in enumerate(CONTINUOUS_STATS)
    }
    if not fill:
        stat_exprs = {
            name: F.when(
                (n_observed >= (2 if name == "std_value" else 1)) & ~F.isnan(value),
                value,
            )
            for name, value in stat_exprs.items()
        }
    return aggregated.select(
        "customer_id",
        "n_rows",
        "stats",
        F.posexplode("n_observed").alias("position", "n_observed"),
    ).select(
        "customer_id",
        name_at(columns, position).alias("column_name"),
        n_observed,
        (F.col("n_rows") - n_observed).alias("n_missing"),
        *(value.alias(name) for name, value in stat_exprs.items()),
    )


def compute_categorical_stats(
    statements: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``n_values``, ``last_code`` and the exact ``n_unique`` for each customer and categorical column.

    These few aggregates do not need the Arrow kernel. Both aggregations run partially before their shuffles, and
    neither collects a set of codes in memory.
    """
    codes = unpivot_codes(
        statements.where("customer_id IS NOT NULL"), columns, ["customer_id"]
    )
    counts = codes.groupBy("customer_id", "column_name").agg(
        F.count("code").alias("n_values"), F.count_distinct("code").alias("n_unique")
    )
    with_last_code = counts.join(
        last_codes(statements, columns).hint("merge"), ["customer_id", "column_name"]
    )
    return with_last_code.selectExpr(
        "customer_id", "column_name", "n_values", "code AS last_code", "n_unique"
    )


def expand_feature_columns(
    features: DataFrame, roles: ColumnRoles, dtypes: Mapping[str, str]
) -> DataFrame:
    """Expand the feature arrays to one column per feature, casting last codes back to their source ``dtypes``."""
    n_continuous_stats = len(roles.continuous) * len(CONTINUOUS_STATS)
    stat_exprs = [
        f"CAST(stats[{i}] AS {'double' if i < n_continuous_stats else 'bigint'}) AS {quoted(name)}"
        for i, name in enumerate(roles.stat_names)
    ]
    code_exprs = [
        f"CAST(last_codes[{i}] AS {dtypes[column]}) AS {quoted(name)}"
        for i, (column, name) in enumerate(
            zip(roles.categorical, roles.last_code_names)
        )
    ]
    passthrough_cols = [
        quoted(name) for name in features.columns if name not in ("stats", "last_codes")
    ]
    return features.selectExpr(*passthrough_cols, *stat_exprs, *code_exprs)
