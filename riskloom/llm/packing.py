"""Pack tokenized documents into fixed-capacity training sequences using hierarchical residual best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly full
bins are final. Underfull bins become the items of the next round, which combines bins from different groups.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import ragged
from riskloom.llm.checkpoints import checkpoint
from riskloom.llm.documents import hash_group, unique_column_name
from riskloom.llm.vocabularies import Vocabulary
from riskloom.llm.workers import map_blocks, ship_package

SEQUENCE_TOKENS = 4096


def tokenize_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    separator_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, where ``start`` is the piece's token offset in the document and
    ``ids`` holds little-endian uint32 values. A null or empty text yields only the separator. Duplicate rows are
    tokenized separately, a null ``doc_id`` is preserved, and other columns are ignored.
    """

    def tokenize_block(block: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = vocabulary.encoder().encode(block["text"])
        n_tokens = np.diff(bounds) + 1
        n_pieces = -(-n_tokens // capacity)
        rows = np.repeat(np.arange(len(block)), n_pieces)
        piece_indices = ragged.ranges(0, n_pieces)
        lengths = np.minimum(n_tokens[rows] - piece_indices * capacity, capacity)
        return pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": ragged.to_binary_array(
                    np.insert(ids, bounds[1:], separator_id),
                    ragged.lengths_to_bounds(lengths),
                ),
            }
        )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_blocks(
        texts,
        tokenize_block,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    slack: float = 0.002,
    group_size: int = 50_000,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` that is contiguous from 0 per sequence.

    A bin is final once its free fraction is at most ``slack``. That fraction quadruples each round, which guarantees
    termination even if no bins can be merged: best fit never leaves two bins of a group half empty. Each task holds
    about ``group_size`` lengths at a time. Ties are broken by row order, and duplicate rows are placed separately.
    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    ship_package(pieces.sparkSession)
    id_col = unique_column_name(pieces, "item")
    indexed = checkpoint(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    n_items, n_valid = indexed.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_items:
        raise ValueError(
            f"{n_items - n_valid} pieces do not have a length from 1 to {capacity}"
        )

    items = indexed.select(F.col(id_col).alias("item"), F.col("length").cast("long"))
    placements = _place(items, n_items, capacity, int(slack * capacity), group_size)
    placements = placements.select(
        F.col("item").alias(id_col), F.col("bin").alias("sequence_id"), "offset"
    )
    return indexed.join(placements.hint("merge"), id_col).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into ``sequence_id, ids``, with the ``doc_ids`` and ``offsets`` needed for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _place(
    items: DataFrame, n_items: int, capacity: int, max_free: int, group_size: int
) -> DataFrame:
    """Recursively pack ``item, length`` rows into ``item, bin, offset``. A bin's id is the id of its first item."""
    n_groups = max(1, math.ceil(n_items / group_size))
    groups = items.withColumn(
        "group", hash_group(n_groups, "item", F.lit(max_free))
    ).groupBy("group")
    schema = "item long, bin long, offset long, fill long"
    placed = groups.applyInArrow(
        lambda group: _best_fit_decreasing(group, capacity), schema
    )
    if n_groups == 1:
        return placed.drop("fill")

    placed = checkpoint(placed)
    is_underfull = F.col("fill") < capacity - max_free
    residual = placed.where(is_underfull & (F.col("offset") == 0)).select(
        "item", F.col("fill").alias("length")
    )
    bin_map = _place(
        residual, residual.count(), capacity, 4 * max_free + 1, group_size
    ).toDF("bin", "new_bin", "shift")
    moved = placed.where(is_underfull).join(bin_map.hint("merge"), "bin")
    moved = moved.select(
        "item",
        F.col("new_bin").alias("bin"),
        (F.col("offset") + F.col("shift")).alias("offset"),
    )
    return placed.where(~is_underfull).drop("fill").unionByName(moved)


def _best_fit_decreasing(group: pa.Table, capacity: int) -> pa.Table:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bins, offsets, fills = [], [], {}
    for item, length in zip(
        group["item"].to_pylist(), group["length"].to_pylist(), strict=True
    ):
        bin_id, free_size = item, capacity
        if (best_index := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[best_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        free_size -= length
        fills[bin_id] = capacity - free_size
        if not bins_by_free_size[free_size]:
            insort(free_sizes, free_size)
        bins_by_free_size[free_size].append(bin_id)
    return pa.table(
        {
            "item": group["item"],
            "bin": bins,
            "offset": offsets,
            "fill": [fills[b] for b in bins],
        }
    )
