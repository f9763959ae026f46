"""Exact byte-level BPE encoding and decoding, with long texts distributed across tasks and merged by tree reduction.

A long text is recursively split at its midpoint until the chunks are short, so it needs no spaces or line breaks.
The chunks are encoded in parallel and merged back up the tree. Each merge re-encodes a window of tokens around the
boundary, expanding it until the tokens at both edges match the original encodings.

The result is exact for two reasons. First, a token sequence is a valid BPE encoding if every adjacent pair is, and
every pair in the result occurs in the left, right or window encoding. Second, whether the pre-tokenizer splits at a
position depends only on a few surrounding characters, fewer than the matching tokens span.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import ragged
from riskloom.llm.checkpoints import checkpoint
from riskloom.llm.vocabularies import JsonEncoder, Vocabulary
from riskloom.llm.workers import map_blocks, ship_package, sanitized_text
from riskloom.operators.layout import get_shuffle_partitions

# Number of tree levels merged per shuffle.
_LEVELS_PER_ROUND = 4

# Excluding added tokens, the pre-tokenizer inspects four characters of up to four bytes on each side of a split.
_CONTEXT_BYTES = 16

_NODE_SCHEMA = "row long, doc_id long, depth int, node long"


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    leaf_chars: int = 32_768,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id, ids`` for every row, matching the ``tokenizers`` library without added special tokens.

    Texts longer than ``leaf_chars`` characters use the tree reduction; the rest are not shuffled. ``with_decoded``
    adds the ``decoded`` column of :func:`decode` in the same pass. Null or empty text produces no ids. Duplicate rows
    and rows with a null ``doc_id`` each produce their own output row, and other columns are ignored.
    """
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )

    def build_output(doc_ids: pa.Array, ids: pa.Array) -> pa.RecordBatch:
        decoded = (
            {"decoded": _decode(vocabulary.encoder(), ids)} if with_decoded else {}
        )
        return pa.record_batch({"doc_id": doc_ids, "ids": ids} | decoded)

    def encode_short_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        return build_output(
            batch["doc_id"], _encode(vocabulary.encoder(), batch["text"])
        )

    def encode_leaves(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "ids", _encode(vocabulary.encoder(), batch["text"])
        )

    def merge_branch(nodes: pa.Table) -> pa.Table:
        parent = nodes.select(["row", "doc_id", "depth", "parent"]).rename_columns(
            {"parent": "node"}
        )[:1]
        return parent.append_column("ids", _merge_subtree(vocabulary.encoder(), nodes))

    def merge_root(nodes: pa.Table) -> pa.Table:
        return pa.table(
            build_output(
                nodes["doc_id"].combine_chunks()[:1],
                _merge_subtree(vocabulary.encoder(), nodes),
            )
        )

    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    short_encoded = map_blocks(texts.where(~is_long), encode_short_texts, schema)

    long_texts = texts.where(is_long).withColumn("row", F.monotonically_increasing_id())
    leaves = checkpoint(
        map_blocks(
            long_texts,
            lambda batch: _split_into_leaves(batch, leaf_chars),
            f"{_NODE_SCHEMA}, text string",
        )
    )
    n_rounds = F.ceil(F.col("depth") / _LEVELS_PER_ROUND)
    n_partitions = get_shuffle_partitions(documents.sparkSession)

    # Start with the deepest trees and add shallower ones later, so that all reach their roots in the last round.
    siblings = None
    for rounds_left in range(leaves.agg(F.max(n_rounds)).first()[0] or 0, 0, -1):
        repartitioned = leaves.where(n_rounds == rounds_left).repartition(
            n_partitions, "row", "node"
        )
        nodes = map_blocks(
            repartitioned, encode_leaves, f"{_NODE_SCHEMA}, ids array<int>"
        )
        if siblings is not None:
            nodes = nodes.unionByName(siblings.applyInArrow(merge_branch, nodes.schema))
        siblings = nodes.withColumn(
            "parent", F.shiftright("node", _LEVELS_PER_ROUND)
        ).groupBy("row", "parent")
    return (
        short_encoded
        if siblings is None
        else short_encoded.unionByName(siblings.applyInArrow(merge_root, schema))
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` array into a ``decoded`` text column, including special tokens.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    ship_package(encoded.sparkSession)

    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode(vocabulary.encoder(), ids)

    return encoded.withColumn("decoded", F.arrow_udf(decode_ids, "string")("ids"))


def _encode(encoder: JsonEncoder, texts: pa.Array) -> pa.ListArray:
    return ragged.to_list_array(*encoder.encode(texts))


def _decode(encoder: JsonEncoder, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = encoder.token_bytes.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(encoder.token_bytes)))
    )
    content, token_offsets = ragged.from_binary_array(tokens)
    offsets = token_offsets[
        ragged.lengths_to_bounds(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    return pa.array(
        [
            str(content[start:end], "utf-8", "replace")
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )


def _split_into_leaves(batch: pa.RecordBatch, leaf_chars: int) -> pa.RecordBatch:
    """Split long texts into leaf chunks. All leaves of a text have the same depth and are numbered left to right."""

    def iter_leaves(row: int, doc_id: int | None, text: str) -> Iterator[dict]:
        depth = ((len(text) - 1) // leaf_chars).bit_length()
        offsets = (len(text) * node >> depth for node in range(2**depth + 1))
        for node, (start, end) in enumerate(pairwise(offsets)):
            yield {
                "row": row,
                "doc_id": doc_id,
                "depth": depth,
                "node": node,
                "text": text[start:end],
            }

    fields = {
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "depth": pa.int32(),
        "node": pa.int64(),
        "text": pa.string(),
    }
    return pa.RecordBatch.from_pylist(
        [leaf for row in batch.to_pylist() for leaf in iter_leaves(**row)],
        pa.schema(fields),
    )


def _merge_subtree(encoder: JsonEncoder, siblings: pa.Table) -> pa.ListArray:
    """Merge the nodes of a complete subtree pairwise, level by level."""
    level = [ids.values.to_numpy() for ids in siblings.sort_by("node")["ids"]]
    while len(level) > 1:
        level = [
            _merge_encodings(encoder, left, right)
            for left, right in zip(level[::2], level[1::2], strict=True)
        ]
    return pa.ListArray.from_arrays([0, len(level[0])], level[0])


def _merge_encodings(
    encoder: JsonEncoder, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the encodings of two adjacent texts into the encoding of their concatenation."""
    ids = np.concatenate([left, right])
    margin = 2 * (_CONTEXT_BYTES + encoder.longest_added_token)
    left_width = right_width = 2 * margin
    while True:
        start = max(len(left) - left_width, 0)
        end = min(len(left) + right_width, len(ids))
        while start > 0 and encoder.starts_inside_character[ids[start]]:
            start -= 1
        while end < len(ids) and encoder.starts_inside_character[ids[end]]:
            end += 1
        window = ids[start:end]
        reencoded, _ = encoder.encode(
            _decode(encoder, pa.ListArray.from_arrays([0, len(window)], window))
        )
        left_matches = start == 0 or np.array_equal(reencoded[:margin], window[:margin])
        right_matches = end == len(ids) or np.array_equal(
            reencoded[-margin:], window[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], reencoded, ids[end:]])
        left_width *= 1 if left_matches else 2
        right_width *= 1 if right_matches else 2
