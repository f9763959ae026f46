"""Link dense clusters of distinct vectors without comparing every pair.

Angular distance satisfies the triangle inequality. Vectors within half the threshold angle of a centre (the inner
zone) are all linked to each other, so they form a core whose link counts follow from its size. Vectors beyond 1.5
times the threshold angle (the far zone) cannot link to the core. Only vectors in between (the rim zone) need to be
compared with it.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import ragged
from riskloom.llm.checkpoints import checkpoint
from riskloom.llm.documents import hash_group
from riskloom.operators.joins import lookup_join

_ZONES = _FAR, _RIM, _INNER = range(3)

# Assign a vector to the rim if rounding error could change its zone, or if its squared norm could overflow or underflow.
_ROUNDING_TOLERANCE = 1e-9
_SAFE_NORM_RANGE = (1e-150, 1e150)


def normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the embeddings as a matrix of unit vectors. Max-abs scaling first prevents overflow and underflow."""
    matrix = (
        ragged.from_list_array(embeddings)[0]
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def plan_block_comparisons(
    members: DataFrame, threshold: float, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Plan the block comparisons for large leaves, given as ``point, copies, embedding, leaf, n_rows``.

    Returns two DataFrames. The first, ``point, leaf, core, block, first, end``, assigns each point to a block of the
    leaf and gives the range of blocks ``[first, end)`` it must be compared with. The second, ``point, n_links, root``,
    holds the links within cores, which must not be counted again. Each point belongs to at most one core, identified
    by its minimum point ID.
    """
    zones = _assign_zones(members, threshold, block_rows)
    core_edges = _build_core_edges(zones)
    cores = core_edges.select("point", F.col("root").alias("core")).hint("merge")
    points = checkpoint(
        zones.select("point", "leaf", "zone").join(cores, "point", "left")
    )
    return _assign_blocks(_keep_dominant_core(points), block_rows), core_edges


def _assign_zones(members: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Assign each member a zone based on its angle to the leaf's centre.

    The resulting links do not depend on the choice of centre, so it is estimated from a one-block sample.
    """
    sample = members.where(
        hash_group(F.ceil(F.col("n_rows") / block_rows), "point") == 0
    )
    centres = checkpoint(
        sample.groupBy("leaf").applyInArrow(
            _compute_centre, "leaf long, centre array<double>"
        )
    )

    norm = F.sqrt(_dot("embedding", "embedding"))
    cosine = F.when(
        F.col("length").between(*_SAFE_NORM_RANGE),
        _dot("embedding", "centre") / F.col("length"),
    )
    angle = math.acos(threshold)
    is_inner = F.col("cosine") > math.cos(angle / 2) + _ROUNDING_TOLERANCE
    is_far = F.col("cosine") < math.cos(min(1.5 * angle, math.pi)) - _ROUNDING_TOLERANCE
    zone = F.when(is_inner, _INNER).when(is_far, _FAR).otherwise(_RIM).alias("zone")
    scored = (
        lookup_join(members, centres, ["leaf"], "left")
        .withColumn("length", norm)
        .withColumn("cosine", cosine)
    )
    return checkpoint(scored.select("point", "copies", "leaf", "n_rows", zone))


def _compute_centre(block: pa.Table) -> pa.Table:
    """Return the normalized median, which is robust to outliers, or the first unit vector if the median is near zero."""
    vectors = normalize_vectors(block.sort_by("point")["embedding"])
    median = np.median(vectors, axis=0)
    norm = np.linalg.norm(median)
    return pa.table(
        {
            "leaf": block["leaf"][:1],
            "centre": [median / norm if norm > _ROUNDING_TOLERANCE else vectors[0]],
        }
    )


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _build_core_edges(zones: DataFrame) -> DataFrame:
    """Link each inner point to the root of its core and count its links within that core.

    A point is assigned to the largest leaf in which it is inner, as that leaf most likely contains its whole cluster.
    """
    largest_leaf = F.max_by("leaf", F.struct("n_rows", "leaf")).alias("home")
    assigned = checkpoint(
        zones.where(F.col("zone") == _INNER)
        .groupBy("point", "copies")
        .agg(largest_leaf)
    )
    cores = checkpoint(
        assigned.groupBy("home").agg(
            F.min("point").alias("root"), F.sum("copies").alias("n_vectors")
        )
    )
    return checkpoint(
        lookup_join(assigned, cores, ["home"]).selectExpr(
            "point", "n_vectors - copies AS n_links", "root"
        )
    )


def _keep_dominant_core(points: DataFrame) -> DataFrame:
    """Move inner points outside the leaf's most frequent core to the rim, since different cores must be compared."""
    is_inner = F.col("zone") == _INNER
    dominant_cores = checkpoint(
        points.where(is_inner)
        .groupBy("leaf")
        .agg(F.mode("core", True).alias("commonest"))
    )
    zone = F.when(is_inner & (F.col("core") != F.col("commonest")), _RIM).otherwise(
        F.col("zone")
    )
    return checkpoint(
        lookup_join(points, dominant_cores, ["leaf"], "left")
        .withColumn("zone", zone)
        .drop("commonest")
    )


def _assign_blocks(points: DataFrame, block_rows: int) -> DataFrame:
    """Assign points to blocks, numbered from the far zone inwards so each point's comparison range is contiguous."""
    zone, bounds = F.col("zone"), F.col("bounds")
    n_blocks = (F.ceil(F.count_if(zone == zone_id) / block_rows) for zone_id in _ZONES)
    zone_bounds = points.groupBy("leaf").agg(
        F.array(*accumulate(n_blocks, initial=F.lit(0))).alias("bounds")
    )
    return lookup_join(points, checkpoint(zone_bounds), ["leaf"]).select(
        "point",
        "leaf",
        "core",
        (bounds[zone] + hash_group(bounds[zone + 1] - bounds[zone], "point")).alias(
            "block"
        ),
        F.when(zone == _INNER, bounds[_RIM]).otherwise(bounds[_FAR]).alias("first"),
        F.when(zone == _RIM, bounds[_INNER + 1]).otherwise(bounds[_INNER]).alias("end"),
    )
