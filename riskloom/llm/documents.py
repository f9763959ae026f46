"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.checkpoints import checkpoint
from riskloom.operators.joins import with_join_hint
from riskloom.operators.layout import get_shuffle_partitions
from riskloom.schema import quoted

# Groups are hash-partitioned across tasks, so each partition needs several groups to balance the load.
_GROUPS_PER_PARTITION = 2


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def compute_num_groups(df: DataFrame, total_size: int, group_size: int) -> int:
    """Return enough hash groups to limit each to about ``group_size`` and keep all shuffle partitions in use."""
    return max(
        math.ceil(total_size / group_size),
        _GROUPS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )


def hash_group(n_groups: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a group ID in ``[0, n_groups)``. The result is deterministic, so task retries are safe."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_groups))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def nest_extra_columns(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, text, row``, nesting the other columns in the ``row`` struct to avoid name collisions."""
    return documents.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def unnest_extra_columns(documents: DataFrame, *added_columns: str) -> DataFrame:
    """Reverse :func:`nest_extra_columns`, keeping the current ``text`` and any ``added_columns``."""
    return documents.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).select("row.*", *added_columns)


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep one row per ``key``, choosing the maximum ``order_by`` value. All rows with a null key are kept.

    Only the keys and the duplicate rows are shuffled, so a table with unique keys costs one pass over the key column.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    duplicate_keys = checkpoint(counts.where("count > 1").select(key))
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = with_join_hint(duplicate_keys)
    max_row = F.max_by(F.struct("*"), F.struct(order_by)).alias("row")
    deduplicated = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return (
        df.join(duplicate_keys, key, "left_anti")
        .unionByName(deduplicated)
        .select(*map(quoted, df.columns))
    )
