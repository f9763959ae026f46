"""Document quality scoring from graded ratings, using ordinal regression with a cumulative logit link.

Each text gets one linear score over its hashed features. Ordered thresholds convert the score to tail probabilities,
``P(grade >= k) = sigmoid(score - threshold[k])``, which sum to the expected grade. All grades share the same weights,
so the probabilities are always monotonic and rare grades benefit from the training data of the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import lbfgs, ragged
from riskloom.llm.checkpoints import checkpoint
from riskloom.llm.text_models import (
    FeatureCounts,
    sigmoid,
    top_bits,
    sample_training_data,
)
from riskloom.llm.words import Words, combine_hashes
from riskloom.llm.workers import map_blocks, with_text_measures
from riskloom.sources import files

_FEATURE_BITS = 17

# Approximate second derivative of the per-example loss with respect to the score, once most examples fit well.
_CURVATURE = 0.05


def _byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("9") if character.isdigit() else byte
    )


_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class OrdinalTrainingConfig:
    """Training settings for the ordinal model.

    Training uses at most ``max_examples`` rated documents. ``l2`` is the regularisation strength relative to the mean
    loss. Each loss evaluation runs one Spark job of at most ``n_tasks`` tasks, each returning a 1 MB gradient.
    """

    l2: float = 2e-5
    tolerance: float = 0.01
    max_evaluations: int = 300
    max_examples: int = 30_000
    n_tasks: int = 6


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal model: hashed feature weights and increasing thresholds for grades 1 and above."""

    weights: np.ndarray
    thresholds: np.ndarray

    def grade(
        self, documents: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept`` columns.

        ``kept`` is true if the tail probability is at least ``min_probability``. Predictions depend only on the full
        ``text``. Null texts and texts without words get grade 0 with probability 1.
        """
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(f"min_grade must be from 1 to {len(self.thresholds)}")
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> dict[str, np.ndarray]:
            tail_probs = broadcast_model.value.tail_probabilities(texts)
            return {
                "expected_grade": tail_probs.sum(axis=0),
                "tail_probability": tail_probs[min_grade - 1],
            }

        graded = with_text_measures(
            documents, predict, "expected_grade double, tail_probability double"
        )
        return graded.withColumn("kept", F.col("tail_probability") >= min_probability)

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= k)`` with one row per grade ``k >= 1`` and one column per text."""
        bounds, features, values = _vectors(texts)
        scores = np.bincount(
            ragged.row_numbers(bounds), self.weights[features] * values, len(texts)
        )
        return sigmoid(scores - self.thresholds[:, None]) * (np.diff(bounds) > 0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.write_json(
            spark, path, {name: values.tolist() for name, values in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OrdinalModel:
        """Load a model written by :meth:`save`."""
        return cls(
            **{
                name: np.array(values)
                for name, values in files.read_json(spark, path).items()
            }
        )


def fit_ordinal(
    documents: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    config: OrdinalTrainingConfig = OrdinalTrainingConfig(),
) -> OrdinalModel:
    """Fit an ordinal model to ``ratings`` (``doc_id, grade``) by penalised maximum likelihood.

    Grades range from 0 to ``n_grades - 1``; null, out-of-range and conflicting ratings are ignored. One featureless
    pseudo-example per grade is added, so the thresholds stay finite even if some or all grades have no ratings.
    """
    if n_grades < 2:
        raise ValueError("there must be at least two grades")
    labels = ratings.select("doc_id", F.col("grade").cast("int").alias("label"))
    examples = sample_training_data(
        documents,
        labels.where(F.col("label").between(0, n_grades - 1)),
        config.max_examples,
    )
    n_examples = examples.count() + n_grades
    blocks = checkpoint(map_blocks(examples, _serialize_block, _BLOCK_SCHEMA)).coalesce(
        config.n_tasks
    )

    # Diagonal preconditioning: scale each weight so that rare words converge as fast as common word shapes.
    mean_squares = (
        _sum_over_blocks(blocks, _sum_squared_values, 2**_FEATURE_BITS) / n_examples
    )
    scales = np.sqrt(_CURVATURE / (_CURVATURE * mean_squares + config.l2))

    def build_model(params: np.ndarray) -> OrdinalModel:
        """Build a model from a parameter vector: the first threshold, log threshold gaps, then scaled weights."""
        return OrdinalModel(
            params[n_grades - 1 :] * scales,
            np.cumsum([params[0], *np.exp(params[1 : n_grades - 1])]),
        )

    def evaluate_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        empty_features = np.zeros(n_grades + 1, int), np.zeros(0, int), np.zeros(0)
        sums = _loss_and_gradient(model, np.arange(n_grades), *empty_features)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
        sums += _sum_over_blocks(
            blocks,
            lambda *block: _loss_and_gradient(broadcast_model.value, *block),
            len(sums),
        )
        broadcast_model.destroy()
        (loss,), threshold_grad, weight_grad = np.split(
            sums / n_examples, [1, n_grades]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *np.diff(model.thresholds),
        ]
        penalty = config.l2 / 2 * (model.weights @ model.weights)
        return loss + penalty, np.concatenate(
            [gap_grad, (weight_grad + config.l2 * model.weights) * scales]
        )

    initial_params = np.zeros(n_grades - 1 + 2**_FEATURE_BITS)
    return build_model(
        lbfgs.minimize(
            evaluate_objective, initial_params, config.tolerance, config.max_evaluations
        )
    )


# Each block of examples is serialized as one row of raw array buffers, so later passes read it without conversion.
_BLOCK_DTYPES = {
    "grades": np.int32,
    "bounds": np.int32,
    "features": np.int32,
    "values": np.float32,
}
_BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _BLOCK_DTYPES)


def _serialize_block(block: pa.RecordBatch) -> pa.RecordBatch:
    arrays = zip(
        _BLOCK_DTYPES.items(),
        (block["label"].to_numpy(), *_vectors(block["text"])),
        strict=True,
    )
    return pa.record_batch(
        {name: [array.astype(dtype).tobytes()] for (name, dtype), array in arrays}
    )


def _sum_over_blocks(
    blocks: DataFrame, block_fn: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Apply ``block_fn`` to each serialized block's arrays and sum the results. Each task returns one partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            for row in range(len(batch)):
                arrays = (
                    np.frombuffer(batch[name][row].as_buffer(), dtype)
                    for name, dtype in _BLOCK_DTYPES.items()
                )
                sums += block_fn(*arrays)
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = blocks.mapInArrow(sum_partition, "sums binary").collect()
    return sum((np.frombuffer(row.sums) for row in partial_sums), np.zeros(size))


def _sum_squared_values(
    grades: np.ndarray, bounds: np.ndarray, features: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.bincount(features, values**2, 2**_FEATURE_BITS)


def _loss_and_gradient(
    model: OrdinalModel,
    grades: np.ndarray,
    bounds: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood, threshold gradient and weight gradient, concatenated into one array."""
    rows = ragged.row_numbers(bounds)
    scores = np.bincount(rows, model.weights[features] * values, len(grades))
    cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    losses = (
        np.logaddexp(0, scores - upper)
        + np.logaddexp(0, lower - scores)
        - np.log(-np.expm1(lower - upper))
    )
    p_above = sigmoid(scores - upper)
    p_below = sigmoid(lower - scores)
    gap_term = 1 / np.expm1(upper - lower)
    cutpoint_grad = np.bincount(grades, p_below + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    weight_grad = np.bincount(
        features, (p_above - p_below)[rows] * values, len(model.weights)
    )
    return np.concatenate([[losses.sum()], cutpoint_grad[1:-1], weight_grad])


def _vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectorize texts into CSR ``bounds, features, values``. Each value is ``sqrt(feature count / word count)``.

    The features are unnormalized words, word shapes such as ``Aa,``, shape bigrams, and two repetition features:
    repeated word trigrams and consecutive duplicate words.
    """
    words = Words(texts)
    shapes = _to_word_shapes(texts)
    gram_starts, shape_bigrams = shapes.grams((0, 1))
    hashed_features = [
        (words.text_numbers, words.hashes),
        (words.text_numbers, combine_hashes(shapes.hashes)),
    ]
    hashed_features.append((words.text_numbers[gram_starts], shape_bigrams))
    occurrences = [
        (rows, top_bits(hashes, _FEATURE_BITS)) for rows, hashes in hashed_features
    ]

    gram_starts, trigrams = words.grams((0, 1, 2))
    trigram_keys = np.sort(
        words.text_numbers[gram_starts] << 40 | top_bits(trigrams, 40)
    )
    repeated_trigram_rows = (
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40
    )
    is_repeated_word = (np.diff(words.hashes) == 0) & (np.diff(words.text_numbers) == 0)
    for feature_id, rows in enumerate(
        (repeated_trigram_rows, words.text_numbers[1:][is_repeated_word])
    ):
        occurrences.append((rows, np.full_like(rows, feature_id)))

    rows, features, counts = FeatureCounts.of(occurrences, _FEATURE_BITS)
    return (
        np.searchsorted(rows, np.arange(len(texts) + 1)),
        features,
        np.sqrt(counts / words.counts[rows]),
    )


def _to_word_shapes(texts: pa.Array) -> Words:
    """Return word shapes, collapsing each run of lowercase, uppercase, digits or the same symbol to one character."""
    text_bytes, bounds = ragged.from_binary_array(texts)
    char_classes = _BYTE_SHAPES.take(text_bytes)
    is_run_start = np.ones(len(char_classes) + 1, bool)
    is_run_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return Words(
        ragged.to_binary_array(
            char_classes[run_starts[:-1]], np.searchsorted(run_starts, bounds)
        )
    )
