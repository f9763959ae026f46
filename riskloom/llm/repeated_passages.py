"""Passage-level deduplication across documents, using sharded Aho-Corasick automata.

1. Hash every word window to find repeated passages and an earlier source document for each.
2. Read the text of each passage from its source document.
3. Hash-partition the documents into shards. Each shard builds an automaton from the passages repeated in it and
   scans its documents for every occurrence.

Sharding by the document being scanned keeps the work linear: each document is matched against its own shard's
automaton, regardless of the shard count. Only exact matches are removed, so hash collisions never cause false removals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm import ragged
from riskloom.llm.checkpoints import checkpoint
from riskloom.llm.documents import (
    compute_num_groups,
    hash_group,
    deduplicate_by_key,
    unnest_extra_columns,
    nest_extra_columns,
    total_text_bytes,
)
from riskloom.llm.postings import POSTING_BATCH_SCHEMA, Exchange
from riskloom.llm.words import Words
from riskloom.llm.workers import BLOCK_BYTES, map_blocks, slice_by_size

# Posting field indices. _PLACE and _SOURCE_PLACE are 1-based word positions; a source position of 0 means unresolved.
# A negative position marks a window that occurs more than once in its document; it becomes a separate passage.
_KEY, _DOC, _PLACE, _SOURCE, _SOURCE_PLACE = range(5)

# Split passages at fixed window intervals in the source document. Duplicates then share the same short patterns,
# and the number of patterns that can end at any one word is bounded.
_PASSAGE_WINDOWS = 48

# A trie uses over 100 bytes per character, so shards whose patterns exceed this limit are scanned in multiple passes.
_AUTOMATON_CHARS = 2**18
_MATCH_BATCH_SIZE = 2**18


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, *, shard_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns all input columns with ``text`` cleaned, plus ``n_words`` and ``n_removed``. Words are split on ASCII
    whitespace and compared without normalization. Windows are matched against the original input, and repeats within
    a single document are ignored. Removing a word also removes its trailing whitespace; all other text is preserved,
    and null text stays null. Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a null id cannot
    be ordered relative to other documents, so they are left unchanged.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text").drop(
        "n_words", "n_removed"
    )
    n_shards = compute_num_groups(documents, total_text_bytes(documents), shard_bytes)
    doc_id = F.col("doc_id").cast("long")

    repeats = _find_repeated_passages(
        documents.select(doc_id, "text").where("doc_id IS NOT NULL"), window, n_shards
    )
    shard_ranges = checkpoint(
        repeats.withColumn("shard", hash_group(n_shards, "doc_id"))
        .drop("doc_id")
        .distinct()
    )

    shard = hash_group(n_shards, F.coalesce(doc_id, F.xxhash64("text"))).alias("shard")
    shards = nest_extra_columns(documents).select(
        shard, doc_id, F.make_valid_utf8("text").alias("text"), "row"
    )

    ranges = (
        shard_ranges.drop("shard")
        .distinct()
        .withColumn("home", hash_group(n_shards, "source"))
    )
    with_sources = ranges.groupBy("home").cogroup(shards.groupBy("shard"))
    passages = with_sources.applyInArrow(
        _read_passages, "source long, start long, length long, passage binary"
    )
    patterns = shard_ranges.join(
        passages.hint("merge"), ["source", "start", "length"]
    ).select("shard", "source", "passage")

    schema = StructType.fromDDL("text string, n_words long, n_removed long").add(
        shards.schema["row"]
    )
    cleaned = (
        patterns.groupBy("shard")
        .cogroup(shards.groupBy("shard"))
        .applyInArrow(_clean_shard, schema)
    )
    return unnest_extra_columns(cleaned, "n_words", "n_removed")


def _find_repeated_passages(texts: DataFrame, window: int, n_buckets: int) -> DataFrame:
    """Return ``doc_id, source, start, length`` for each word range repeated from an earlier document ``source``.

    Repeats are resolved within each block before the shuffle, so even a window that occurs in every document sends
    only one posting per block to its bucket. Rows are sorted so that task retries produce the same blocks.
    """
    exchange = Exchange(n_fields=5, n_buckets=n_buckets)

    def emit_postings(block: pa.RecordBatch) -> pa.RecordBatch:
        return exchange.send(_resolve_sources(_build_window_postings(block, window)))

    def resolve_bucket(postings: np.ndarray) -> pa.RecordBatch:
        postings = _resolve_sources(postings)
        return exchange.send(postings[:, postings[_SOURCE_PLACE] > 0])

    by_window = map_blocks(
        texts.sortWithinPartitions("doc_id"), emit_postings, POSTING_BATCH_SCHEMA
    )
    by_document = exchange.receive(by_window, resolve_bucket, POSTING_BATCH_SCHEMA)
    schema = "doc_id long, source long, start long, length long"
    return exchange.receive(
        by_document, lambda postings: _merge_windows(postings, window), schema
    )


def _build_window_postings(block: pa.RecordBatch, window: int) -> np.ndarray:
    words = Words(block["text"])
    window_counts = words.window_counts(window)
    postings = np.zeros((5, window_counts.sum()), np.int64)
    postings[_KEY] = words.grams(range(window))[1].view(np.int64)
    postings[_DOC] = np.repeat(block["doc_id"].to_numpy(), window_counts)
    postings[_PLACE] = ragged.ranges(1, window_counts)
    return postings


def _resolve_sources(postings: np.ndarray) -> np.ndarray:
    """Assign the earliest occurrence of each unresolved window as the source of the rest, and rekey those by doc id."""
    unresolved = np.flatnonzero(postings[_SOURCE_PLACE] == 0)
    unresolved = unresolved[np.argsort(postings[_KEY, unresolved])]
    group_sizes = np.diff(ragged.run_bounds(postings[_KEY, unresolved]))
    duplicates = unresolved[np.repeat(group_sizes > 1, group_sizes)]
    duplicates = duplicates[np.lexsort(postings[:, duplicates][[_PLACE, _DOC, _KEY]])]

    doc_bounds = ragged.run_bounds(
        postings[_KEY, duplicates], postings[_DOC, duplicates]
    )
    first_per_doc = duplicates[doc_bounds[:-1]]
    postings[_PLACE, first_per_doc[np.diff(doc_bounds) > 1]] *= -1

    key_bounds = ragged.run_bounds(postings[_KEY, first_per_doc])
    earliest = np.repeat(first_per_doc[key_bounds[:-1]], np.diff(key_bounds))
    later = first_per_doc[first_per_doc != earliest]
    earliest = earliest[first_per_doc != earliest]
    postings[_SOURCE, later] = postings[_DOC, earliest]
    postings[_SOURCE_PLACE, later] = np.abs(postings[_PLACE, earliest])
    postings[_KEY, later] = postings[_DOC, later]
    return np.delete(postings, np.delete(duplicates, doc_bounds[:-1]), axis=1)


def _merge_windows(postings: np.ndarray, window: int) -> pa.RecordBatch:
    """Merge windows that are consecutive in both the document and its source into passages."""
    _, docs, positions, sources, source_positions = postings[
        :, np.lexsort(postings[[_PLACE, _DOC]])
    ]
    indices = np.arange(len(docs))
    starts = source_positions - 1
    runs = ragged.run_bounds(
        docs,
        sources,
        np.abs(positions) - indices,
        starts - indices,
        starts // _PASSAGE_WINDOWS,
    )
    runs = ragged.sorted_distinct(
        np.concatenate([runs, np.flatnonzero(positions < 0) + 1])
    )
    first = runs[:-1]
    lengths = np.diff(runs) + window - 1
    return pa.record_batch(
        {
            "doc_id": docs[first],
            "source": sources[first],
            "start": starts[first],
            "length": lengths,
        }
    )


def _read_passages(ranges: pa.Table, shard: pa.Table) -> pa.Table:
    """Extract each word range from the shard's documents, with a single space before and after every word."""
    ranges = ranges.select(["source", "start", "length"])
    if not len(ranges):
        return ranges.append_column("passage", pa.array([], pa.binary()))
    words = Words(shard["text"].combine_chunks())
    content, space_offsets = words.spaced()
    rows = pc.index_in(ranges["source"], shard["doc_id"].combine_chunks()).to_numpy()
    first_words = words.bounds[rows] + ranges["start"].to_numpy()
    spans = zip(
        space_offsets[first_words],
        space_offsets[first_words + ranges["length"].to_numpy()] + 1,
        strict=True,
    )
    return ranges.append_column(
        "passage", pa.array([content[start:end].tobytes() for start, end in spans])
    )


def _clean_shard(patterns: pa.Table, shard: pa.Table) -> pa.Table:
    texts = shard["text"].combine_chunks()
    words = Words(texts)
    doc_ids = shard["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    is_removed = np.zeros(len(words), bool)
    for starts, ends, sources in _find_occurrences(patterns, words):
        rows = words.text_numbers[starts]
        is_valid_match = (ends <= words.bounds[rows + 1]) & (sources < doc_ids[rows])
        is_removed |= ragged.interval_mask(
            len(words), starts[is_valid_match], ends[is_valid_match]
        )

    content, text_bounds = ragged.from_binary_array(texts)
    next_starts = np.minimum(
        np.append(words.starts, len(content))[1:], text_bounds[1:][words.text_numbers]
    )
    removed_sizes = (next_starts - words.starts) * is_removed
    cleaned = np.delete(content, ragged.ranges(words.starts, removed_sizes))
    new_bounds = text_bounds - ragged.lengths_to_bounds(removed_sizes)[words.bounds]
    return pa.table(
        {
            "text": pc.if_else(
                texts.is_null(),
                texts,
                ragged.to_binary_array(cleaned, new_bounds).view(pa.string()),
            ),
            "n_words": words.counts,
            "n_removed": ragged.row_sums(is_removed, words.bounds),
            "row": shard["row"],
        }
    )


def _find_occurrences(
    patterns: pa.Table, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the start word index, exclusive end word index and earliest source of each match, in bounded batches."""
    patterns = patterns.group_by("passage", use_threads=False).aggregate(
        [("source", "min")]
    )
    sizes = pc.binary_length(patterns["passage"]).to_numpy()
    sources = patterns["source_min"].to_numpy()
    content, space_offsets = words.spaced()
    # Latin-1 maps each byte to one character, so the automaton reports byte offsets.
    text = str(content, "latin-1")
    for chunk in slice_by_size(sizes, _AUTOMATON_CHARS):
        for end_offsets, pattern_ids in _iter_automaton_matches(
            patterns["passage"][chunk].to_pylist(), text
        ):
            starts = np.searchsorted(
                space_offsets, end_offsets - sizes[chunk][pattern_ids] + 1
            )
            yield starts, np.searchsorted(space_offsets, end_offsets), sources[chunk][
                pattern_ids
            ]


def _iter_automaton_matches(passages: list[bytes], text: str) -> Iterator[np.ndarray]:
    """Build an automaton and yield batches of matches as inclusive end offsets and passage indices."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, passage in enumerate(passages):
        automaton.add_word(passage.decode("latin-1"), pattern_id)
    automaton.make_automaton()
    matches = chain.from_iterable(automaton.iter(text))
    while len(batch := np.fromiter(islice(matches, 2 * _MATCH_BATCH_SIZE), np.int64)):
        yield batch.reshape(-1, 2).T
