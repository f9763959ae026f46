"""Test the random projection forest against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.crowded_leaves import plan_block_comparisons
from riskloom.llm.projection_forest import ForestConfig, find_embedding_duplicates
from riskloom.llm.workers import ship_package
from riskloom.sources.tables import read_table
from tests.llm.corpus import find_connected_components, table, add_text_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(
    vectors: np.ndarray, labels: np.ndarray
) -> list[tuple[int, int, int, bool]]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = find_connected_components(
        len(normalized), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), component, vec_id == component)
        for vec_id, component in enumerate(components)
    ]


def search(
    spark, vectors: np.ndarray, labels: np.ndarray, config: ForestConfig
) -> list:
    df = table(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True),
        SCHEMA,
    )
    return sorted(find_embedding_duplicates(df, forest=config).collect())


def test_deep_trees_have_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    planes = np.linalg.qr(rng.normal(size=(1_500, 32, 2)))[0]
    cosines = np.where(np.arange(1_500) < 1_000, 0.98001, 0.97999)[:, None]
    neighbors = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    vectors = np.concatenate([planes[..., 0], 3 * neighbors])
    labels = np.zeros(len(vectors), int)
    actual, expected = (
        np.array([row[1] for row in rows])
        for rows in (
            search(spark, vectors, labels, ForestConfig(leaf_size=24)),
            brute_force(vectors, labels),
        )
    )
    assert expected.sum() == 2_000 and (actual <= expected).all()
    assert actual.sum() >= 0.998 * expected.sum()


def test_counts_each_link_once_for_dense_clusters_and_duplicates(spark, as_at_scale):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(2, 16))
    groups = [np.tile(centers[0], (200, 1)), rng.normal(centers[0], 0.05, (50, 16))]
    groups += [rng.normal(centers[1], 0.13, (200, 16)), rng.normal(size=(150, 16))]
    vectors = rng.permutation(np.concatenate(groups))
    labels = rng.integers(2, size=600)
    assert search(
        spark, vectors, labels, ForestConfig(leaf_size=32, tile_rows=40)
    ) == brute_force(vectors, labels)


def test_adjacent_clusters_with_border_points_outliers_and_extreme_norms_match_brute_force(
    spark,
):
    rng = np.random.default_rng(3)
    center, shift_direction = np.eye(8)[:2]
    groups = [
        rng.normal(center + shift * shift_direction, 0.015, (120, 8))
        for shift in (0, 0.1, 0.22)
    ]
    groups += [
        rng.normal(center, 0.08, (80, 8)),
        rng.normal(size=(60, 8)),
        groups[0][:30],
    ]
    vectors = rng.permutation(np.concatenate(groups))
    labels = np.zeros(len(vectors), int)
    scales = rng.choice([1, 1e200, 1e-200], (len(vectors), 1), p=[0.9, 0.05, 0.05])
    assert search(
        spark, vectors * scales, labels, ForestConfig(leaf_size=32, tile_rows=60)
    ) == brute_force(vectors, labels)


def test_counts_tight_cluster_links_without_block_comparisons(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate(
        [rng.normal(np.eye(16)[0], 0.01, (2_000, 16)), rng.normal(size=(20, 16))]
    )
    rows = [
        (point, 2, vector, 7, len(vectors))
        for point, vector in enumerate(vectors.tolist())
    ]
    members_df = table(
        spark,
        rows,
        "point long, copies long, embedding array<double>, leaf long, n_rows long",
    )
    ship_package(spark)
    blocks_df, core_links_df = plan_block_comparisons(members_df, 0.98, 50)
    assert sorted(core_links_df.collect()) == [
        (point, 3_998, 0) for point in range(2_000)
    ]
    assert blocks_df.agg(F.sum(F.col("end") - F.col("first"))).first()[0] == 20


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [(100 + n, embedding, 1) for n, embedding in enumerate(invalid_embeddings)]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    rows += [
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    actual = find_embedding_duplicates(
        add_text_columns(table(spark, rows, SCHEMA), "point", "kept", "vector")
    ).collect()
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [4, 5, 6, None, *range(100, 114)]
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    _, vectors, labels = zip(
        *read_table(spark, medium_dir, "embeddings").orderBy("vec_id").collect(),
        strict=True,
    )
    result_df = queries.embedding_components(spark, medium_dir)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(result_df.collect()) == brute_force(
        np.array(vectors), np.array(labels)
    )
