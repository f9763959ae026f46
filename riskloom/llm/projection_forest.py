"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree recursively splits a label's vectors along random directions, sending vectors near a split to both children.
Exact cosine similarity is computed only within leaves, and the resulting links are unioned across all trees.

Trees are never materialized as objects: a round of splits is one aggregation and one join, so no node has to fit in a
single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import ragged
from riskloom.llm.checkpoints import checkpoint
from riskloom.llm.components import (
    find_connected_components,
    find_local_components,
    with_root,
)
from riskloom.llm.crowded_leaves import plan_block_comparisons, normalize_vectors
from riskloom.llm.documents import deduplicate_by_key
from riskloom.llm.workers import ship_package
from riskloom.operators.joins import lookup_join
from riskloom.sources.tables import union_all

_LEVELS_PER_ROUND = 6
_MAX_ROUNDS = 8

# Distances below are in units of link distance: the distance between unit vectors whose cosine equals the threshold.
# Each split is offset randomly from the node's mean by up to this much, so it rarely divides a cluster of duplicates.
_JITTER = 4.0
# A node whose vectors are on average this close cannot be split without losing links, so it becomes a leaf.
_DENSITY_THRESHOLD = 2.0

# Splits offset from the mean are unbalanced, so each level shrinks a node by less than half.
_HALVINGS_PER_LEVEL = 0.75


@dataclass(frozen=True)
class ForestConfig:
    """Spill tree settings. ``spill`` is the overlap margin on each side of a split, in units of link distance.

    With the default spill, a split separates a pair at the threshold with probability at most 3%, and closer pairs far
    less often. With eight trees, recall for such a pair is 99.99% at depth 10 and 98% at depth 30, the depth needed for
    billions of vectors with one label. Leaves with more than ``tile_rows`` vectors are compared in blocks of that size,
    skipping pairs whose result is already determined by their distances from the leaf's centre.
    """

    n_trees: int = 8
    leaf_size: int = 512
    spill: float = 0.4
    tile_rows: int = 1024
    seed: int = 2024


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.98, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Group near-duplicate ``vec_id, embedding, label`` rows, returning ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if they share a leaf, have the same label and dimension, and their double-precision cosine
    similarity is at least ``threshold``. The smallest id in each connected component is kept. Vectors that are null,
    empty, all zero, or contain a null or non-finite value are never linked, nor are rows with a null label or id. A row
    with a null id has a null component and is kept. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.struct("embedding", "label").alias("vector")
    )
    rows = deduplicate_by_key(rows, "vec_id", "vector")
    vector_groups = rows.where(_is_valid_vector()).groupBy("vector")
    points = checkpoint(
        vector_groups.agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
    )

    leaves = _build_trees(
        _project(points, forest), math.sqrt(2 - 2 * threshold), forest
    )
    links = checkpoint(
        _compare_within_leaves(points, leaves, threshold, forest.tile_rows)
    )
    link_counts = links.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    linked = with_root(
        points,
        "point",
        find_connected_components(links.select("point", "root")),
        "root",
    )
    linked = linked.join(link_counts.hint("merge"), "point", "left").where(
        "copies > 1 OR n_links > 0"
    )

    has_id = F.col("vec_id").isNotNull()
    n_links = F.zeroifnull(
        F.when(has_id, F.zeroifnull("n_links") + F.col("copies") - 1)
    )
    component_id = F.when(has_id, F.coalesce("root", "vec_id"))
    return rows.join(linked.hint("merge"), "vector", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("vector.embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector.embedding", lambda value: value != 0)
    return (
        F.col("vec_id").isNotNull()
        & F.col("vector.label").isNotNull()
        & is_finite
        & is_nonzero
    )


def _project(points: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return ``point, node, heights`` per point and tree: the root node id and one random projection per level."""
    depth = _MAX_ROUNDS * _LEVELS_PER_ROUND

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(dims == dim)
                directions = np.random.default_rng(forest.seed).standard_normal(
                    (dim, forest.n_trees * depth)
                )
                projections = (
                    (normalize_vectors(rows["embedding"]) @ directions)
                    .astype(np.float32)
                    .ravel()
                )
                bounds = np.arange(len(rows) + 1) * forest.n_trees * depth
                yield rows.drop_columns("embedding").append_column(
                    "heights", ragged.to_list_array(projections, bounds)
                )

    space_id = F.xxhash64("vector.label", F.size("vector.embedding")).alias("space")
    projected = points.select("point", space_id, "vector.embedding")
    projected = projected.mapInArrow(
        project_partition, "point long, space long, heights array<float>"
    )
    return projected.withColumn(
        "tree", F.explode(F.lit(list(range(forest.n_trees))))
    ).select(
        "point",
        F.xxhash64("space", "tree").alias("node"),
        F.slice("heights", F.col("tree") * depth + 1, depth).alias("heights"),
    )


def _build_trees(
    rows: DataFrame, link_distance: float, forest: ForestConfig
) -> DataFrame:
    """Split nodes until they are small or dense. Return ``point, leaf, n_rows`` for leaves with at least two points."""
    projections = [F.get("heights", level) for level in range(_LEVELS_PER_ROUND)]
    mean_square_distance = 2 * sum(map(F.var_pop, projections)) / _LEVELS_PER_ROUND
    can_split = (F.count("*") > forest.leaf_size) & (
        mean_square_distance > (_DENSITY_THRESHOLD * link_distance) ** 2
    )
    n_levels = F.when(
        can_split, F.ceil(F.log2(F.count("*") / forest.leaf_size) / _HALVINGS_PER_LEVEL)
    ).otherwise(0)
    split_values = [
        F.avg(projection)
        + F.xxhash64("node", F.lit(level), F.lit(forest.seed))
        / 2.0**63
        * _JITTER
        * link_distance
        for level, projection in enumerate(projections)
    ]

    leaves = []
    while True:
        rows = checkpoint(rows)
        nodes = rows.groupBy("node").agg(
            F.count("*").alias("n_rows"),
            n_levels.alias("n_levels"),
            F.array(*split_values).alias("cuts"),
        )
        nodes = checkpoint(nodes.where("n_rows > 1"))
        rows = lookup_join(rows, nodes, ["node"])
        leaves.append(
            rows.where("n_levels = 0").select(
                "point", F.col("node").alias("leaf"), "n_rows"
            )
        )
        if nodes.where("n_levels > 0").isEmpty():
            return union_all(leaves)
        rows = _route_to_children(
            rows.where("n_levels > 0"), forest.spill * link_distance
        )


def _route_to_children(rows: DataFrame, margin: float) -> DataFrame:
    """Route each row through its node's splits, replicating it to both children when within ``margin`` of a split."""
    for level in range(_LEVELS_PER_ROUND):
        offset = F.col("heights")[level] - F.col("cuts")[level]
        goes_left = (F.col("n_levels") <= level) | (offset < -margin)
        sides = (
            F.when(goes_left, F.lit([0]))
            .when(offset > margin, F.lit([1]))
            .otherwise(F.lit([0, 1]))
        )
        rows = rows.withColumn("side", F.explode(sides)).withColumn(
            "node", F.xxhash64("node", "side")
        )
    return rows.select(
        "point",
        "node",
        F.slice("heights", _LEVELS_PER_ROUND + 1, F.size("heights")).alias("heights"),
    )


def _compare_within_leaves(
    points: DataFrame, leaves: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return ``point, n_links, root`` per tile or core where a point has links. ``root`` is in the same component."""
    is_oversized = F.col("n_rows") > tile_rows
    small_leaves = leaves.where(~is_oversized).selectExpr(
        "point", "leaf", "bigint(NULL) AS core", "0L AS block"
    )
    small_leaves = small_leaves.withColumns(
        {"first": F.col("block"), "end": F.col("block") + 1}
    )
    if leaves.where(is_oversized).isEmpty():
        return _compare_blocks(points, small_leaves, threshold)
    oversized = leaves.where(is_oversized).join(
        points.select("point", "copies", "vector.embedding").hint("merge"), "point"
    )
    blocks, core_links = plan_block_comparisons(oversized, threshold, tile_rows)
    return _compare_blocks(
        points, small_leaves.unionByName(blocks), threshold
    ).unionByName(core_links)


def _compare_blocks(
    points: DataFrame, blocks: DataFrame, threshold: float
) -> DataFrame:
    """Replicate points to their tiles (block pairs) and compare each tile. A point without a core is its own core."""
    memberships = blocks.groupBy("point").agg(
        F.collect_list(F.struct("leaf", "block", "first", "end")).alias("leaves"),
        F.coalesce(F.min("core"), F.col("point")).alias("core"),
    )
    members = points.join(memberships.hint("merge"), "point").select(
        "*", F.inline("leaves")
    )
    members = members.where(F.col("first") < F.col("end")).select(
        "point",
        "copies",
        "core",
        "vector.*",
        "leaf",
        F.filter("leaves.leaf", lambda other_leaf: other_leaf < F.col("leaf")).alias(
            "earlier_leaves"
        ),
        "block",
        F.explode(F.sequence("first", F.col("end") - 1)).alias("other"),
    )
    tile_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    tiles = members.withColumns(tile_keys).groupBy("label", "leaf", *tile_keys)
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold),
        "point long, n_links long, root long",
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Find a tile's links. A pair counts only in its first shared leaf, so counts sum without deduplicating pairs."""
    tile = tile.sort_by("point")
    in_low, in_high = (
        tile["block"].to_numpy() == tile[key].to_numpy() for key in ("low", "high")
    )
    unit_vectors = normalize_vectors(tile["embedding"])
    cores = tile["core"].to_numpy()
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(in_low, in_high)] = (
        unit_vectors[in_low] @ unit_vectors[in_high].T >= threshold
    )
    adjacency = np.triu(adjacency | adjacency.T, 1) & (cores[:, None] != cores)

    earlier_leaves, bounds = ragged.from_list_array(tile["earlier_leaves"])
    row_indices = ragged.row_numbers(bounds)
    linked_entries = np.flatnonzero(
        (adjacency.any(axis=0) | adjacency.any(axis=1))[row_indices]
    )
    linked_entries = linked_entries[np.argsort(earlier_leaves[linked_entries])]
    for start, end in pairwise(ragged.run_bounds(earlier_leaves[linked_entries])):
        same_leaf_rows = row_indices[linked_entries[start:end]]
        adjacency[np.ix_(same_leaf_rows, same_leaf_rows)] = False

    left, right = np.nonzero(adjacency)
    points = tile["point"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = points[find_local_components(len(tile), left, right)]
    return pa.table(
        {"point": points, "n_links": n_links.astype(np.int64), "root": roots}
    ).filter(n_links > 0)
