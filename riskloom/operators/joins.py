"""Join strategies for skewed keys and lookup tables that are too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DatetimeType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
)

from riskloom.operators.layout import get_shuffle_partitions
from riskloom.sources.workspace import materialize

# Session config key for the broadcast threshold, compared against a table's measured size in bytes.
MAX_BROADCAST_BYTES_KEY = "spark.riskloom.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20

_WORD_BYTES = 8
_WORD_TYPES = (IntegralType, FloatType, DoubleType, BooleanType, DatetimeType, NullType)

# Salt buckets are hash partitioned and may collide, so each is sized at a fraction of an average partition.
_SPLITS_PER_PARTITION = 8

# Number of consecutive rows in a file that share one bitmap of 64-bit words.
_BLOCK_ROWS = 1024


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark's row format: one word plus any variable-length data."""
    if isinstance(data_type, _WORD_TYPES):
        return F.lit(_WORD_BYTES)
    if isinstance(data_type, DecimalType):
        payload_bytes = F.lit(2 * _WORD_BYTES)
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(_WORD_BYTES),
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _WORD_TYPES
    ):
        payload_bytes = F.array_size(value).cast("long") * _WORD_BYTES
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        payload_bytes = _estimate_value_bytes(
            F.map_entries(value), ArrayType(entry_type)
        )
    else:
        raise TypeError(f"cannot measure values of type {data_type.simpleString()}")
    return F.zeroifnull(payload_bytes).cast("long") + _WORD_BYTES


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, including nested values, fits the broadcast limit. Unsupported types raise TypeError.

    The planner's estimate is unreliable here: it is based on compressed sizes and counts an array as one value.
    """
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    sizes = [
        _estimate_value_bytes(df[position], field.dataType)
        for position, field in enumerate(df.schema)
    ]
    row_bytes = F.aggregate(
        F.array(*sizes), F.lit(_WORD_BYTES).cast("long"), lambda acc, size: acc + size
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the right side of a join if it is small enough, otherwise a sort-merge hint."""
    return F.broadcast(df) if can_broadcast(df) else df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with one row per key. ``how`` is inner or any left join."""
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def lookup_join_without_shuffle(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, for wide rows and a lookup that only filters them or adds low-cardinality values."""
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    joined = join_without_shuffle(
        df,
        keys,
        lambda narrow_df: narrow_df.join(lookup_df.hint("merge"), list(keys), how),
    )
    return salted_join(df, lookup_df, keys, how) if joined is None else joined


def join_without_shuffle(
    df: DataFrame, columns: Sequence[str], join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Compute ``join_fn(df)`` without shuffling full rows. The join must read only ``columns`` and duplicate no rows.

    Only those columns are joined, along with a bitmap of their row positions in the source files. The result, one bit
    per row and added value, is broadcast to a second scan. Returns None if the bitmaps are too large to broadcast or
    the rows do not each have a unique position in a Parquet file.
    """
    positioned_df = _with_row_positions(df)
    if positioned_df is None:
        return None
    word_columns = [f"_word_{n}" for n in range(_BLOCK_ROWS // 64)]
    bit_masks = [
        F.expr(f"IF(_place DIV 64 = {n}, shiftleft(1L, _place % 64), 0) AS {word}")
        for n, word in enumerate(word_columns)
    ]
    narrow_df = positioned_df.select(*columns, "_block", *bit_masks)
    bitmap_aggs = [F.bit_or(word).alias(word) for word in word_columns]
    blocks = narrow_df.groupBy("_block").agg(
        F.count("*").alias("_n_rows"), *bitmap_aggs
    )
    if not blocks.where(
        F.col("_n_rows") != sum(map(F.bit_count, word_columns))
    ).isEmpty():
        return None

    joined = join_fn(narrow_df.groupBy(*columns, "_block").agg(*bitmap_aggs))
    bitmaps = joined.groupBy(
        F.col("_block").alias("_marked"), *joined.drop(*narrow_df.columns).columns
    )
    bitmaps = materialize(
        bitmaps.agg(F.array(*map(F.bit_or, word_columns)).alias("_words"))
    )
    if not can_broadcast(bitmaps):
        return None
    is_bit_set = F.expr(
        "_block = _marked AND getbit(_words[_place DIV 64], _place % 64) = 1"
    )
    return positioned_df.join(F.broadcast(bitmaps), is_bit_set).drop(
        "_block", "_place", "_marked", "_words"
    )


def _with_row_positions(df: DataFrame) -> DataFrame | None:
    """Append each row's file block id (``_block``) and offset (``_place``), or return None without a row index."""
    try:
        file_metadata = df.metadataColumn("_metadata")
        if "row_index" not in df.select(file_metadata).schema[0].dataType.names:
            return None
    except AnalysisException:
        return None
    offset = file_metadata["row_index"] % _BLOCK_ROWS
    block_id = F.xxhash64(
        file_metadata["file_path"], file_metadata["row_index"] - offset
    )
    return df.select("*", block_id.alias("_block"), offset.cast("int").alias("_place"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that splits each hot key of ``df`` into salt buckets in proportion to its row count.

    Only the hot keys' rows in ``lookup_df`` are replicated, once per bucket. The salt is a hash of a row's ids,
    codes and dates, so it is deterministic across task retries.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys = _find_hot_keys(df, keys, num_partitions * _SPLITS_PER_PARTITION)

    def with_salt_count(side: DataFrame) -> DataFrame:
        joined = side.withColumn("_key", F.struct(*keys)).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return joined.drop("_key").fillna(1, "_pieces")

    hash_columns = [
        name
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint", "string", "date")
    ]
    left = with_salt_count(df).withColumn(
        "_piece", F.pmod(F.xxhash64(*hash_columns), F.col("_pieces"))
    )
    right = with_salt_count(lookup_df).withColumn(
        "_piece", F.explode(F.expr("sequence(0L, _pieces - 1)"))
    )
    salted_keys = [*keys, "_piece"]
    left, right = (
        side.drop("_pieces").repartition(num_partitions, *salted_keys)
        for side in (left, right)
    )
    return left.join(right.hint("merge"), salted_keys, how).drop("_piece")


def _find_hot_keys(df: DataFrame, keys: Sequence[str], num_buckets: int) -> DataFrame:
    """Find keys with more than ``1 / num_buckets`` of the rows. The result has fewer than ``num_buckets`` rows."""
    counts = materialize(df.groupBy(*keys).count())
    bucket_size = max(
        1, math.ceil((counts.agg(F.sum("count")).first()[0] or 0) / num_buckets)
    )
    hot_keys = counts.where(F.col("count") > bucket_size)
    return hot_keys.select(
        F.struct(*keys).alias("_key"),
        F.ceil(F.col("count") / bucket_size).alias("_pieces"),
    )
