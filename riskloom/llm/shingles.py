"""Shingling, Jaccard thresholding and prefix filtering, in which similar sets share at least one signature."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from riskloom.llm import ragged
from riskloom.llm.words import Words, combine_hashes

Sizes = TypeVar("Sizes", int, np.ndarray, Column)

# A token is a 56-bit shingle hash. A ranked token stores the bit length of its document frequency in the high bits,
# so sorting by integer value puts rare tokens first.
_TOKEN_BITS = 56
_SIGNATURE_MASK = 2**63 - 1


def rank_tokens(tokens: np.ndarray, doc_frequencies: np.ndarray) -> np.ndarray:
    """Pack the bit length of each token's document frequency into the token's high bits."""
    return np.frexp(doc_frequencies)[1].astype(np.int64) << _TOKEN_BITS | tokens


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their ``shingle_words``-word shingle sets have a Jaccard index of at least ``threshold``.

    ``class_limits`` are the document frequency cutoffs (powers of two) at which tokens are indexed in pairs, triples
    and so on instead of individually. They affect performance only, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (32, 4096)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding errors do not drop pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def token_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each ASCII-lowercased text.

        A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = Words(pc.ascii_lower(texts))
        bounds = ragged.lengths_to_bounds(words.window_counts(self.shingle_words))
        shingles = np.split(words.grams(range(self.shingle_words))[1], bounds[1:-1])
        for row in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            shingles[row] = combine_hashes(
                *words.hashes[words.bounds[row] : words.bounds[row + 1], None]
            )
        return [
            ragged.sorted_distinct(hashes >> 64 - _TOKEN_BITS).view(np.int64)
            for hashes in shingles
        ]

    def is_met(
        self, overlap: Sizes, size: Sizes, other_size: Sizes
    ) -> bool | np.ndarray | Column:
        """Return whether two sets with ``overlap`` tokens in common meet the Jaccard threshold."""
        numerator, denominator = self._ratio
        return overlap * denominator >= (size + other_size - overlap) * numerator

    def signatures(self, shared_tokens: list[int], size: int) -> dict[int, int]:
        """Map each signature of a set to its reach: the largest similar set size for which it can be the first match.

        ``shared_tokens`` is the sorted list of ranked tokens that also occur in other sets. The remaining tokens come
        first in the prefix but need no signature. Frequent tokens are combined only within hash groups, and the group
        count grows with the set size to keep the number of signatures linear. Two sets are matched using the smaller
        set's group count.
        """
        numerator, denominator = self._ratio
        min_overlap = self._least_overlap(size)
        levels = range(
            self._prefix_length(min_overlap).bit_length() - 1,
            self._prefix_length(size).bit_length(),
        )
        reaches: dict[int, int] = {}
        for level in levels:
            for signature, n_missed in self._extended_prefix(
                shared_tokens, len(shared_tokens) - min_overlap + 1, 2**level
            ):
                reach = (len(shared_tokens) - n_missed) * (
                    numerator + denominator
                ) // numerator - size
                reaches[signature] = max(reach, reaches.get(signature, 0))
        return reaches

    def _least_overlap(self, size: int) -> int:
        numerator, denominator = self._ratio
        return -(-size * numerator // denominator)

    def _prefix_length(self, size: int) -> int:
        return size - self._least_overlap(size) + 1

    def _extended_prefix(
        self, tokens: list[int], miss_limit: int, n_groups: int
    ) -> Iterator[tuple[int, int]]:
        """Yield signatures until a set matching none of them would miss ``miss_limit`` tokens and so be dissimilar.

        Each signature is paired with the minimum number of tokens missed by a set that matches no earlier signature.
        To match no k-token combination from a group of n tokens, a set must miss at least n - k + 1 of them.
        """
        rank_limits = [limit.bit_length() << _TOKEN_BITS for limit in self.class_limits]
        groups: dict[int, list[int]] = defaultdict(list)
        n_missed, n_extra_tokens = 0, 0
        for token in tokens:
            if n_missed >= miss_limit:
                return
            while (
                n_extra_tokens < len(rank_limits)
                and token >= rank_limits[n_extra_tokens]
            ):
                n_extra_tokens += 1
                groups.clear()
            group = groups[token % n_groups]
            for extra_tokens in combinations(group, n_extra_tokens):
                yield sum(extra_tokens, token) & _SIGNATURE_MASK, n_missed
            n_missed += len(group) >= n_extra_tokens
            group.append(token)
        if n_missed < miss_limit:
            # Two sets that both exhaust their tokens may share no combination, so fall back to single-token signatures.
            yield from zip(tokens, range(miss_limit), strict=False)
