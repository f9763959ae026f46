"""Shared text classifier utilities: bounded training samples, hashed feature counts and the sigmoid function."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import ragged
from riskloom.llm.checkpoints import checkpoint
from riskloom.llm.workers import sanitized_text

# Cap the sample size because its ids and labels are broadcast, at 24 bytes per example.
_MAX_SAMPLE_SIZE = 2_000_000


class FeatureCounts(NamedTuple):
    """Sparse hashed feature counts for a block of texts, sorted by text index and then by feature."""

    texts: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, occurrences: Iterable[tuple[np.ndarray, np.ndarray]], n_bits: int
    ) -> FeatureCounts:
        """Count occurrences from ``(text_indices, features)`` array pairs. Features must be below ``2 ** n_bits``."""
        keys = np.concatenate(
            [
                text_indices << n_bits | features
                for text_indices, features in occurrences
            ]
        )
        keys.sort()
        runs = ragged.run_bounds(keys)
        return cls(*np.divmod(keys[runs[:-1]], 2**n_bits), np.diff(runs))


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the top ``n_bits`` bits of each hash as a feature id."""
    return (hashes >> 64 - n_bits).view(np.int64)


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set (CRC-32 of ``doc_id`` divisible by 5), which no model may train on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def sample_training_data(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text, label`` for up to ``max_examples`` labelled documents, sampled deterministically by id hash.

    ``labels`` has columns ``doc_id, label``. Null labels, labels with no matching document and documents with
    conflicting labels are ignored. Examples are deduplicated by text and label so that a large group of duplicates
    cannot dominate training.
    """
    if not 0 < max_examples <= _MAX_SAMPLE_SIZE:
        raise ValueError(f"max_examples must be from 1 to {_MAX_SAMPLE_SIZE}")
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible = label_ranges.where("label = highest").join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = eligible.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = documents.select("doc_id", sanitized_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return checkpoint(deduplicated.select("text", "label").distinct())
