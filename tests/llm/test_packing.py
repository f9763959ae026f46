"""Test that packing places every token exactly once, without gaps, in a near-minimal number of sequences."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm import packing, queries
from riskloom.llm.vocabularies import WORD_BPE, Vocabulary
from riskloom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    load_reference_tokenizer,
    make_documents_df,
    generate_text,
    table,
    add_text_columns,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, WORD_BPE)


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = load_reference_tokenizer(WORD_BPE)
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def pack_lengths(spark, lengths, capacity: int, **options) -> int:
    rows = packing.pack(
        table(spark, zip(lengths), "length long"), capacity, **options
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    return count_gapless_sequences(rows, capacity)


def test_packs_edge_case_and_duplicate_rows(spark, vocabulary, as_at_scale):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (20, "a " * 63),
        (21, "a " * 64),
    ]
    pieces_df = packing.tokenize_into_pieces(
        add_text_columns(table(spark, rows), "length", "ids"), vocabulary, 64
    )
    packed_rows = packing.pack(
        add_text_columns(pieces_df, "item", "bin", "offset"), 64, group_size=80
    ).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(expected_pieces(rows, 64))
    assert {(row["item"], row["bin"]) for row in packed_rows} == {("extra", "extra")}
    count_gapless_sequences(packed_rows, 64)


def test_merges_underfilled_bins_across_groups(spark):
    assert pack_lengths(spark, [1] * 300, 1_000, group_size=8) == 1


def test_packing_is_near_optimal_with_many_groups(spark):
    rng = random.Random(1)
    lengths = [min(1_000, 1 + int(rng.lognormvariate(5, 1))) for _ in range(6_000)]
    assert (
        pack_lengths(spark, lengths, 1_000, group_size=500)
        <= 1.01 * sum(lengths) / 1_000
    )


def test_terminates_when_no_bins_can_be_merged(spark):
    assert pack_lengths(spark, [51] * 60, 100, slack=0.05, group_size=10) == 60


def test_assigns_items_to_best_fit_bin(spark):
    assert pack_lengths(spark, [14, 9, 8, 3, 2, 2, 2], 20) == 2


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_lengths(spark, [5, length], 10)


def test_assembled_sequences_round_trip_document_tokens(spark, vocabulary):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randrange(25)) for _ in range(60)]
    packed_df = packing.pack(
        packing.tokenize_into_pieces(make_documents_df(spark, texts), vocabulary, 128),
        128,
    )
    actual = {}
    for sequence in packing.assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual |= {
            doc_id: chunk.tobytes()
            for doc_id, chunk in zip(sequence.doc_ids, chunks, strict=True)
        }
    assert actual == {
        piece[0]: piece[4] for piece in expected_pieces(enumerate(texts), 128)
    }


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        packing.pack(
            packing.tokenize_into_pieces(make_documents_df(spark, []), vocabulary)
        ).collect()
        == []
    )


def test_query_packs_all_documents_near_optimally(spark, medium_dir):
    documents = (
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(documents, 4096)
    ]
    packed_df = queries.packed_pieces(spark, medium_dir)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_gapless_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )
