"""Vectorized word splitting and hashing over the UTF-8 bytes of a block of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from riskloom.llm import ragged

_SPACE, _TAB, _CARRIAGE_RETURN = 0x20, 0x09, 0x0D

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise into one order-sensitive hash per position."""
    combined = hashes[0].copy()
    for next_hashes in hashes[1:]:
        combined *= _GOLDEN
        combined += next_hashes
    return mix_hash(combined)


class Words:
    """The words in a block of texts, split on ASCII whitespace and indexed consecutively across all texts.

    ``starts`` and ``ends`` are byte offsets into ``content``, and ``bounds`` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.content, text_bounds = ragged.from_binary_array(texts)
        self.is_word_byte = (self.content != _SPACE) & (
            (self.content < _TAB) | (self.content > _CARRIAGE_RETURN)
        )
        is_inside_word = np.zeros(len(self.content) + 1, bool)
        is_inside_word[1:-1] = self.is_word_byte[:-1] & self.is_word_byte[1:]
        is_inside_word[text_bounds] = False
        self.starts = np.flatnonzero(self.is_word_byte & ~is_inside_word[:-1])
        self.ends = np.flatnonzero(self.is_word_byte & ~is_inside_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return ragged.row_numbers(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def read_chunks(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            return uint64_view[self.starts[indices] + offset] & _LOW_BYTE_MASKS.take(
                lengths[indices] - offset, mode="clip"
            )

        hashes = mix_hash(
            lengths.view(np.uint64) * _GOLDEN ^ read_chunks(slice(None), 0)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix_hash(hashes[pending] ^ read_chunks(pending, offset))
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.content[self.starts[index] : self.ends[index]]
            )
        return hashes

    def window_counts(self, size: int) -> np.ndarray:
        """Return the number of sliding windows of ``size`` words in each text."""
        return np.maximum(self.counts - size + 1, 0)

    def grams(self, offsets: tuple[int, ...] | range) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each window within a text, and a hash of the window's words at ``offsets``."""
        size = offsets[-1] + 1
        window_starts = ragged.ranges(self.bounds[:-1], self.window_counts(size))
        n_positions = max(len(self) - size + 1, 0)
        return (
            window_starts,
            combine_hashes(
                *(self.hashes[offset : offset + n_positions] for offset in offsets)
            )[window_starts],
        )

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all words joined and surrounded by single spaces, and the offsets of those spaces."""
        space_offsets = ragged.lengths_to_bounds(self.ends - self.starts + 1)
        word_mask = np.ones(space_offsets[-1] + 1, bool)
        word_mask[space_offsets] = False
        content = np.full(len(word_mask), _SPACE, np.uint8)
        content[word_mask] = self.content[self.is_word_byte]
        return content, space_offsets
