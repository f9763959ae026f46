"""Test the prefix-filtered Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import jaccard_join, queries
from riskloom.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_links,
)
from riskloom.llm.shingles import SimilarityConfig, rank_tokens
from riskloom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_documents_df,
    generate_text,
    find_connected_components,
    table,
    add_text_columns,
    words_of,
)


def brute_force(
    texts, shingle_size: int, threshold_pct: int
) -> list[tuple[int, int, int]]:
    return [
        row[:3] for row in brute_force_with_links(texts, shingle_size, threshold_pct)
    ]


def brute_force_with_links(
    texts, shingle_size: int, threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(len(shingle_sets), edges)
    return [
        (doc_id, len(shingles), components[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.85, 1.0])
@pytest.mark.parametrize("class_limits", [(), (2,), (2, 2), (4, 16, 32)])
def test_similar_sets_share_a_signature_within_size_bounds(threshold, class_limits):
    rng = random.Random(1)
    config = SimilarityConfig(1, threshold, class_limits)
    n_similar = 0
    for size in (1, 2, 3, 5, 9, 14, 27, 54):
        tokens = [rng.getrandbits(56) for _ in range(2 * size)]
        token_sets = [
            {
                token
                for n, token in enumerate(tokens)
                if (n < size) != (rng.random() < noise)
            }
            or {tokens[0]}
            for noise in [0, 0.02, 0.05, 0.1, 0.3] * 8
        ]
        counts = Counter(token for token_set in token_sets for token in token_set)
        shared = [
            np.array(
                [(t, counts[t]) for t in token_set if counts[t] > 1], np.int64
            ).reshape(-1, 2)
            for token_set in token_sets
        ]
        signatures = [
            config.signatures(sorted(rank_tokens(*s.T).tolist()), len(token_set))
            for s, token_set in zip(shared, token_sets)
        ]
        for (left, left_sigs), (right, right_sigs) in combinations(
            zip(token_sets, signatures, strict=True), 2
        ):
            if config.is_met(len(left & right), len(left), len(right)):
                n_similar += 1
                assert any(
                    left_sigs[s] >= len(right) and right_sigs[s] >= len(left)
                    for s in left_sigs.keys() & right_sigs.keys()
                )
    assert n_similar > 100


def test_indexes_frequent_tokens_in_combinations_and_rare_tokens_individually():
    tokens = np.random.default_rng(1).integers(2**56, size=1_000)
    rare, frequent = (
        sorted(rank_tokens(tokens, np.full(1_000, count)).tolist())
        for count in (3, 100)
    )
    assert list(SimilarityConfig().signatures(rare, 1_000)) == rare[:201]
    combined = SimilarityConfig().signatures(frequent, 1_000)
    assert 201 <= len(combined) < 1_000 and not combined.keys() & frequent


def test_dense_pairs_near_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_CANDIDATES_FOR_TILES", 0)
    rng = random.Random(2)
    originals = [generate_text(rng, n_words) for n_words in (12, 40, 90)]
    texts = [
        replace_random_words(rng, text, rng.randint(1, 5))
        for text in originals
        for _ in range(70)
    ]
    texts += [generate_text(rng, rng.randrange(12), 3) for _ in range(150)]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts),
        SimilarityConfig(2, 0.85, (4, 32)),
        tile_tokens=400,
    )
    assert sorted(groups_df.collect()) == brute_force(texts, 2, 85)


def test_large_groups_chains_and_edge_cases_match_brute_force(
    spark, as_at_scale, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(3)
    duplicate = generate_text(rng, 60)
    template = generate_text(rng, 150)
    footer = generate_text(rng, 15)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = (
        [duplicate] * 300
        + [duplicate.upper(), "É b", "é b", "é  B"]
        + [replace_random_words(rng, template, 1) for _ in range(300)]
    )
    texts += (
        [f"{generate_text(rng, 40)} {footer}" for _ in range(200)]
        + chain
        + [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    texts = rng.sample(texts, len(texts))
    assert sorted(
        near_duplicate_groups(make_documents_df(spark, texts)).collect()
    ) == brute_force(texts, 5, 80)


def test_threshold_is_inclusive_and_duplicate_ids_count_as_one_document(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c x"),
        (4, "same"),
        (4, "same"),
        (5, "a b c d"),
        (5, "z"),
    ]
    documents = add_text_columns(
        table(spark, [*rows, (None, "same")]), "node", "digest", "component_id", "a.b"
    )
    deduplicated_df = drop_near_duplicates(documents, SimilarityConfig(1, 0.8))
    assert deduplicated_df.columns == documents.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [*rows[::2], (None, "same")]
    )


def test_counts_each_link_once_despite_shared_signatures_and_duplicates(spark):
    rng = random.Random(4)
    texts = [
        replace_random_words(rng, text, rng.randint(1, 4))
        for text in (generate_text(rng, 30), generate_text(rng, 80))
        for _ in range(60)
    ]
    texts += (
        texts[::7] * 3
        + [generate_text(rng, rng.randrange(10), 3) for _ in range(100)]
        + [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    expected = brute_force_with_links(texts, 2, 85)
    documents = add_text_columns(
        table(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]), "n_links"
    )
    result_df = near_duplicate_links(
        documents, SimilarityConfig(2, 0.85, (4, 32)), tile_tokens=400
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [*expected, (None, expected[0][1], None, 0)]
    )
    assert len({row[3] for row in expected}) > 10


@pytest.mark.parametrize("operator", [near_duplicate_groups, near_duplicate_links])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    texts = [
        row.text
        for row in read_table(spark, medium_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert sorted(
        queries.shingle_components(spark, medium_dir).collect()
    ) == brute_force(texts, 4, 85)
