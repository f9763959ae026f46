"""Near-duplicate detection using an exact Jaccard self-join with prefix filtering on token combinations.

1. Compute the document frequency of every shingle and keep only those shared by multiple documents. Most documents
   are pruned here for having too few shared shingles. Documents with identical sets are reduced to one representative.
2. Build an inverted index on the signatures of the remaining documents' extended prefixes. Rare tokens are indexed
   individually and frequent tokens in combinations, which have much shorter posting lists.
3. Verify documents that share a signature on their full sets. Each is first compared with a single pivot, which
   resolves a cluster of near-duplicates in linear time. All candidates still in different components are then verified
   in bounded-size tiles, so no edge that affects the components is missed and the pairs are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.llm import ragged
from riskloom.llm.checkpoints import checkpoint, checkpoint_without_stats
from riskloom.llm.components import find_connected_components, with_root
from riskloom.llm.documents import compute_num_groups, hash_group, deduplicate_by_key
from riskloom.llm.postings import POSTING_BATCH_SCHEMA, Exchange
from riskloom.llm.shingles import SimilarityConfig, rank_tokens
from riskloom.llm.workers import map_blocks, slice_by_size
from riskloom.operators.joins import with_join_hint
from riskloom.schema import quoted

_POSTINGS_PER_BUCKET = 2**19

# To avoid skew, hot tokens bypass their bucket. A token is hot if its counts in blocks that meet the block threshold
# sum to at least the document threshold. At most 4 MB of hot tokens are broadcast; the rest are counted as usual.
_HOT_TOKEN_BLOCK_THRESHOLD = 4
_HOT_TOKEN_DOC_THRESHOLD = 256
_MAX_HOT_TOKENS = 2**18

# Run further pivot rounds only while the average number of candidates per signature row exceeds this threshold.
_CANDIDATES_FOR_TILES = 1000


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_tokens: int = 2**18,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, n_shingles, component_id``.

    ``component_id`` is the minimum document ID in the connected component of the similarity graph. A text without
    words has no shingles and matches nothing. Rows are deduplicated by ``doc_id``, keeping the maximum text. A row with
    a null ID matches nothing and has a null component. Other columns are ignored. Each task verifies two blocks of
    about ``tile_tokens`` tokens at a time.
    """
    return _find_duplicate_groups(
        deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text"),
        similarity,
        tile_tokens,
    )


def near_duplicate_links(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_tokens: int = 2**18,
) -> DataFrame:
    """Return :func:`near_duplicate_groups` plus ``n_links``, the number of other documents each one is similar to.

    Documents with identical sets are counted without being compared. Every other candidate pair is verified in exactly
    one tile, so large clusters of near-duplicates are far more expensive than when computing group membership alone.
    Texts without words and rows with a null ID have no links.
    """
    documents = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    doc_digests, exact_groups, sets = _deduplicate_shingle_sets(documents, similarity)
    index = _find_cross_component_signatures(
        _build_signature_index(sets, similarity),
        sets.selectExpr("node", "node AS root").limit(0),
    )
    tiles = _build_tiles(index, sets, tile_tokens)
    matches = tiles.applyInArrow(
        lambda tile: _count_tile_matches(tile, similarity),
        "node long, root long, n_others long",
    )
    matches = checkpoint(matches)

    exact_groups = exact_groups.join(
        matches.groupBy("node").agg(F.sum("n_others").alias("n_others")).hint("merge"),
        "node",
        "left",
    )
    n_links = F.when(
        F.col("doc_id").isNotNull(), F.zeroifnull("n_others") + F.col("copies") - 1
    )
    clustered = _with_components(
        doc_digests,
        exact_groups,
        find_connected_components(matches.select("node", "root")),
    )
    return clustered.select(
        "doc_id", "n_shingles", "component_id", F.zeroifnull(n_links).alias("n_links")
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_tokens: int = 2**18,
) -> DataFrame:
    """Keep the document with the minimum ID in each of the :func:`near_duplicate_groups`, plus rows with a null ID."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    duplicate_ids = checkpoint(
        _find_duplicate_groups(documents, similarity, tile_tokens)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return documents.join(with_join_hint(duplicate_ids), "doc_id", "left_anti").select(
        *map(quoted, documents.columns)
    )


def _find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig, tile_tokens: int
) -> DataFrame:
    doc_digests, exact_groups, sets = _deduplicate_shingle_sets(documents, similarity)
    clustered = _with_components(
        doc_digests, exact_groups, _cluster_similar_sets(sets, similarity, tile_tokens)
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def _with_components(
    doc_digests: DataFrame, exact_groups: DataFrame, roots: DataFrame
) -> DataFrame:
    """Join each document to its group of identical shingle sets and add its ``component_id``."""
    joined = doc_digests.join(
        with_root(exact_groups, "node", roots, "root").hint("merge"), "digest", "left"
    )
    return joined.withColumn(
        "component_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")),
    )


def _deduplicate_shingle_sets(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Group documents with identical shingle sets and prune sets that cannot match any other.

    Returns three DataFrames:

    - ``doc_id, n_shingles, digest``: one row per document.
    - ``digest, node, size, copies``: one row per group of identical sets, where ``node`` is its minimum document ID.
    - ``node, tokens, size, copies``: the sets with enough shared tokens to reach the similarity threshold.
    """

    def compute_digests(block: pa.RecordBatch) -> pa.RecordBatch:
        sets = similarity.token_sets(block["text"])
        digests = [xxhash.xxh3_128_digest(tokens) for tokens in sets]
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": list(map(len, sets)),
                "digest": digests,
            }
        )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    doc_digests = checkpoint(
        map_blocks(
            texts, compute_digests, "doc_id long, n_shingles long, digest binary"
        )
    )
    by_digest = doc_digests.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(
        "digest"
    )
    exact_groups = checkpoint(
        by_digest.agg(
            F.min("doc_id").alias("node"),
            F.max("n_shingles").alias("size"),
            F.count("*").alias("copies"),
        )
    )

    n_buckets = compute_num_groups(
        texts,
        doc_digests.agg(F.sum("n_shingles")).first()[0] or 0,
        _POSTINGS_PER_BUCKET,
    )
    shared_tokens = _find_shared_tokens(
        texts.where("doc_id IS NOT NULL"), similarity, n_buckets
    )
    n_shared = F.size("tokens").cast("long")
    sets = shared_tokens.join(exact_groups.drop("digest").hint("merge"), "node")
    return (
        doc_digests,
        exact_groups,
        checkpoint(sets.where(similarity.is_met(n_shared, F.col("size"), n_shared))),
    )


def _find_shared_tokens(
    texts: DataFrame, similarity: SimilarityConfig, n_buckets: int
) -> DataFrame:
    """Return ``node, tokens`` with each document's ranked tokens that also occur in another document, rarest first."""
    hot_lookup = texts.sparkSession.sparkContext.broadcast(
        _find_hot_tokens(texts, similarity)
    )
    by_token = Exchange(n_fields=3, n_buckets=n_buckets)
    by_document = Exchange(n_fields=2, n_buckets=n_buckets)

    def emit_postings(block: pa.RecordBatch) -> pa.RecordBatch:
        """Emit ``(token, doc_id, 0)`` postings, or ``(doc_id, doc_id, rank)`` for hot tokens, whose rank is known."""
        sets = similarity.token_sets(block["text"])
        keys = np.concatenate(sets)
        doc_ids = np.repeat(block["doc_id"].to_numpy(), list(map(len, sets)))
        hot_tokens, hot_ranks = hot_lookup.value
        is_hot, hot_indices = ragged.find(hot_tokens, keys)
        ranks = np.zeros_like(keys)
        ranks[is_hot], keys[is_hot] = hot_ranks[hot_indices], doc_ids[is_hot]
        return by_token.send(np.stack([keys, doc_ids, ranks]))

    def rank_postings(postings: np.ndarray) -> pa.RecordBatch:
        keys, _, ranks = postings
        unranked = np.flatnonzero(ranks == 0)
        unranked = unranked[np.argsort(keys[unranked])]
        frequencies = np.diff(ragged.run_bounds(keys[unranked]))
        frequencies = np.repeat(frequencies, frequencies)
        shared = unranked[frequencies > 1]
        ranks[shared] = rank_tokens(keys[shared], frequencies[frequencies > 1])
        return by_document.send(postings[1:, ranks != 0])

    def collect_tokens(postings: np.ndarray) -> pa.RecordBatch:
        doc_ids, tokens = postings[:, np.lexsort(postings[::-1])]
        bounds = ragged.run_bounds(doc_ids)
        return pa.record_batch(
            {
                "node": doc_ids[bounds[:-1]],
                "tokens": ragged.to_list_array(tokens, bounds),
            }
        )

    shared_postings = by_token.receive(
        map_blocks(texts, emit_postings, POSTING_BATCH_SCHEMA),
        rank_postings,
        POSTING_BATCH_SCHEMA,
    )
    return by_document.receive(
        shared_postings, collect_tokens, "node long, tokens array<long>"
    )


def _find_hot_tokens(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens frequent enough to skew a bucket, in sorted order, and their ranked values."""

    def count_frequent_tokens(block: pa.RecordBatch) -> pa.RecordBatch:
        tokens = np.sort(np.concatenate(similarity.token_sets(block["text"])))
        bounds = ragged.run_bounds(tokens)
        runs = np.flatnonzero(np.diff(bounds) >= _HOT_TOKEN_BLOCK_THRESHOLD)
        return pa.record_batch(
            {"token": tokens[bounds[runs]], "n": bounds[runs + 1] - bounds[runs]}
        )

    totals = (
        map_blocks(texts, count_frequent_tokens, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    hot_tokens = checkpoint(totals.where(F.col("n") >= _HOT_TOKEN_DOC_THRESHOLD))
    top_tokens = hot_tokens.orderBy(F.desc("n"), "token").limit(_MAX_HOT_TOKENS)
    tokens, frequencies = (
        column.to_numpy() for column in top_tokens.toArrow().sort_by("token").columns
    )
    return tokens, rank_tokens(tokens, frequencies)


def _cluster_similar_sets(
    sets: DataFrame, similarity: SimilarityConfig, tile_tokens: int
) -> DataFrame:
    """Cluster all similar pairs in a ``node, tokens, size`` table using :func:`find_connected_components`."""
    index = _build_signature_index(sets, similarity).withColumns(
        {"component": F.col("node"), "is_main": F.lit(False)}
    )
    roots, prev_n_candidates = None, math.inf
    for iteration in count():
        edges = _find_pivot_edges(index, sets, similarity)
        roots = find_connected_components(
            edges if roots is None else edges.union(roots)
        )
        index = _find_cross_component_signatures(index, roots)
        n_rows, n_candidates = index.agg(
            F.count("*"), F.sum(F.when(~F.col("is_main"), F.col("n_holders")))
        ).first()
        if not n_rows:
            return roots
        if (
            n_candidates <= _CANDIDATES_FOR_TILES * n_rows
            or n_candidates > 0.75 * prev_n_candidates
        ):
            break
        index = index.withColumn("oddness", F.xxhash64("node", F.lit(iteration)))
        prev_n_candidates = n_candidates
    tiles = _build_tiles(index, sets, tile_tokens)
    edges = tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, similarity), "component long, other long"
    )
    return find_connected_components(edges.union(roots))


def _build_signature_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one row per set and signature.

    Rows are pruned if no other set with that signature can pass the size filter. ``oddness`` is the fraction of a
    set's tokens that occur in no other set.
    """

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["size"].to_numpy(), _POSTINGS_PER_BUCKET // 4
            ):
                yield _build_signature_rows(batch[row_slice], similarity)

    postings = checkpoint(
        sets.mapInArrow(
            generate_signatures,
            "signature long, reach long, node long, size long, oddness double",
        )
    )
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("n_holders"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    joined = postings.join(
        checkpoint(signature_stats.where("n_holders > 1")).hint("merge"), "signature"
    )
    return checkpoint(
        joined.where("reach >= smallest AND size <= farthest").select(*postings.columns)
    )


def _build_signature_rows(
    sets: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    tokens, bounds = ragged.from_list_array(sets["tokens"])
    sizes = sets["size"].to_numpy()
    signature_maps = [
        similarity.signatures(tokens[start:end].tolist(), size)
        for (start, end), size in zip(pairwise(bounds), sizes.tolist(), strict=True)
    ]
    counts = list(map(len, signature_maps))
    return pa.record_batch(
        {
            "signature": np.array(
                [signature for mapping in signature_maps for signature in mapping],
                np.int64,
            ),
            "reach": np.array(
                [reach for mapping in signature_maps for reach in mapping.values()],
                np.int64,
            ),
            "node": np.repeat(sets["node"].to_numpy(), counts),
            "size": np.repeat(sizes, counts),
            "oddness": np.repeat(1 - np.diff(bounds) / sizes, counts),
        }
    )


def _find_pivot_edges(
    index: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each set against a single pivot and return the matching pairs.

    Each signature's pivot is its set with the lowest ``oddness``, preferring the main component. A set is compared with
    the most frequent pivot across its signatures, excluding pivots in its own component.
    """
    pivot = F.min(F.struct(~F.col("is_main"), "oddness", "node", "component")).alias(
        "pivot"
    )
    with_pivots = index.join(
        checkpoint(index.groupBy("signature").agg(pivot)).hint("merge"), "signature"
    )
    pairs = (
        with_pivots.where("pivot.component != component")
        .groupBy("node")
        .agg(F.mode("pivot.node", True).alias("other"))
    )
    pivot_sets = sets.selectExpr(
        "node AS other", "tokens AS other_tokens", "size AS other_size"
    )
    pairs = pairs.join(sets.hint("merge"), "node").join(
        pivot_sets.hint("merge"), "other"
    )
    overlap = F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
    scored_pairs = checkpoint(
        pairs.select("node", "other", "size", "other_size", overlap.alias("overlap"))
    )
    return scored_pairs.where(
        similarity.is_met(*map(F.col, ("overlap", "size", "other_size")))
    ).select("node", "other")


def _find_cross_component_signatures(index: DataFrame, roots: DataFrame) -> DataFrame:
    """Filter the index to signatures that span multiple components.

    ``is_main`` flags the component with the most sets for each signature.
    """
    postings = checkpoint(
        with_root(index.drop("is_main", "n_holders"), "node", roots, "component")
    )
    component_counts = (
        postings.groupBy("signature", "component").count().groupBy("signature")
    )
    totals = component_counts.agg(
        F.max(F.struct("count", "component")).alias("main"),
        F.sum("count").alias("n_holders"),
    )
    joined = postings.join(
        checkpoint(totals.where("main.count < n_holders")).hint("merge"), "signature"
    )
    return checkpoint_without_stats(
        joined.withColumn("is_main", F.expr("component = main.component")).drop("main")
    )


def _build_tiles(index: DataFrame, sets: DataFrame, tile_tokens: int) -> GroupedData:
    """Group sets into tiles (pairs of blocks) so that each candidate pair is compared in exactly one tile.

    A set is replicated only to blocks in which it has a candidate. Sets are assigned to blocks by their most frequent
    signature, which tends to co-locate candidates in a few blocks.
    """
    anchor = F.max_by("signature", F.struct("n_holders", "signature")).alias("anchor")
    anchored = index.groupBy("node", "size").agg(anchor)
    block_counts = checkpoint(
        anchored.groupBy("anchor").agg(
            F.ceil(F.sum("size") / tile_tokens).alias("n_blocks")
        )
    )
    block = F.xxhash64("anchor", hash_group(F.col("n_blocks"), "node")).alias("block")
    blocks = anchored.join(block_counts.hint("merge"), "anchor").select("node", block)
    index = checkpoint(index.join(blocks.hint("merge"), "node"))

    # Sets in a signature's main component are already connected, so skip comparisons between them.
    is_main_key = F.explode(
        F.array_distinct(F.array(F.lit(False), ~F.col("is_main")))
    ).alias("is_main")
    targets = index.select(
        "signature", is_main_key, F.col("block").alias("other"), "size", "reach"
    )
    targets = targets.groupBy("signature", "is_main", "other")
    targets = targets.agg(
        F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    )
    probes = index.join(targets.hint("merge"), ["signature", "is_main"]).where(
        "reach >= smallest AND size <= farthest"
    )
    entries = F.collect_list(F.struct("signature", "reach"))
    probes = probes.groupBy("node", "component", "block", "other")
    probes = probes.agg(
        entries["signature"].alias("signatures"), entries["reach"].alias("reaches")
    )
    tile_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return (
        probes.join(sets.hint("merge"), "node")
        .withColumns(tile_keys)
        .groupBy(*tile_keys)
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the edges between components in a tile, skipping pairs that are already connected."""
    edges = []
    components = tile["component"].to_numpy().copy()
    for row, matches in _iter_similar_rows(tile, similarity, components):
        for other in np.unique(components[matches]):
            edges.append((components[row], other))
            components[components == other] = components[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["component", "other"]
    )


def _count_tile_matches(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the tile-local root and the number of matching documents for each set with a match in the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = nodes.copy()
    match_counts = np.zeros(len(tile), np.int64)
    for row, matches in _iter_similar_rows(tile, similarity, nodes):
        match_counts[row] += copies[matches].sum()
        match_counts[matches] += copies[row]
        roots[np.isin(roots, roots[matches])] = roots[row]
    return pa.table({"node": nodes, "root": roots, "n_others": match_counts}).filter(
        match_counts > 0
    )


def _iter_similar_rows(
    tile: pa.Table, similarity: SimilarityConfig, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices with the indices of their similar rows in other components, reporting each pair once.

    The caller may merge ``components`` in place between iterations.
    """
    sizes = tile["size"].to_numpy()
    in_low_block, is_pending = (
        tile["block"].to_numpy() == tile[key].to_numpy() for key in ("low", "high")
    )
    tokens, token_bounds = ragged.from_list_array(tile["tokens"])
    codes = np.unique(tokens, return_inverse=True)[1]
    lengths = np.diff(token_bounds)
    (signatures, bounds), (reaches, _) = ragged.from_list_array(
        tile["signatures"]
    ), ragged.from_list_array(tile["reaches"])
    row_ids = ragged.row_numbers(bounds)
    order = np.argsort(signatures)
    starts, ends = (
        np.searchsorted(signatures[order], signatures, side)
        for side in ("left", "right")
    )

    token_mask = np.zeros(len(tokens), bool)
    for row in np.flatnonzero(in_low_block):
        is_pending[row] = False
        span = slice(bounds[row], bounds[row + 1])
        hits = order[ragged.ranges(starts[span], ends[span] - starts[span])]
        size_mask = (reaches[hits] >= sizes[row]) & (
            sizes[row_ids[hits]] <= reaches[span].repeat(ends[span] - starts[span])
        )
        is_candidate = np.bincount(row_ids[hits[size_mask]], minlength=len(tile)) > 0
        candidates = np.flatnonzero(
            is_candidate & is_pending & (components != components[row])
        )

        row_codes = codes[token_bounds[row] : token_bounds[row + 1]]
        token_mask[row_codes] = True
        is_shared = token_mask[
            codes[ragged.ranges(token_bounds[candidates], lengths[candidates])]
        ]
        token_mask[row_codes] = False
        overlaps = ragged.row_sums(
            is_shared, ragged.lengths_to_bounds(lengths[candidates])
        )
        yield row, candidates[
            similarity.is_met(overlaps, sizes[row], sizes[candidates])
        ]
