"""Toxicity scoring with FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013): per-coordinate learning
rates, with L1 regularization that keeps the model sparse enough to broadcast. Shards of the training sample are
trained in parallel, and their optimizer states are averaged after each epoch.

Toxicity often depends on a few words among hundreds. To keep the rest from diluting the signal, each feature is scaled
by its log-count ratio between the classes (Wang and Manning, "Baselines and Bigrams", 2012), with shrinkage for
features that have weak evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import ragged
from riskloom.llm.checkpoints import checkpoint
from riskloom.llm.documents import (
    compute_num_groups,
    hash_group,
    unnest_extra_columns,
    nest_extra_columns,
    total_text_bytes,
)
from riskloom.llm.postings import POSTING_BATCH_SCHEMA, Exchange
from riskloom.llm.text_models import (
    FeatureCounts,
    sigmoid,
    top_bits,
    sample_training_data,
)
from riskloom.llm.words import Words, mix_hash
from riskloom.llm.workers import BLOCK_BYTES, map_blocks, with_text_measures
from riskloom.sources import files

# Word offsets for each feature type: unigrams, bigrams and 1-skip bigrams.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
_FEATURE_BITS = 40
_FILTER_BITS = 22
_TYPICAL_WORD_COUNT = 300

_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)], np.uint8
)

# Use smaller blocks for counting, which keeps several features per word in memory.
_COUNT_BLOCK_BYTES = BLOCK_BYTES // 2


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal training hyperparameters.

    Training uses at most ``max_examples`` labelled documents. A feature is selected if the G statistic of its class
    counts is at least ``min_evidence``. Only the top ``max_features`` are kept, which bounds the broadcast size.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    passes: int = 8
    n_shards: int = 4
    min_evidence: float = 6.0
    max_features: int = 2**18
    max_examples: int = 40_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the accumulated gradients ``z`` and squared gradients ``n``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def step(
        self, z: np.ndarray, n: np.ndarray, values: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one FTRL update and return the new ``z`` and ``n`` for the example's active coordinates."""
        weights = self.weights(z, n)
        gradients = (sigmoid(weights @ values) - label) * values
        new_n = n + gradients**2
        return (
            z + gradients - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: sorted feature ids, their nonzero weights and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted``, 1 if ``score >= 0.5``.

        Only ``text`` affects the result. Null and empty texts are scored using the intercept alone.
        """
        bc_model = documents.sparkSession.sparkContext.broadcast(self)
        scored = with_text_measures(
            documents,
            lambda texts: {"score": bc_model.value.chances(texts)},
            "score double",
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, leaving all columns unchanged."""
        return unnest_extra_columns(
            self.score(nest_extra_columns(documents)).where("predicted = 0")
        )

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in a block."""
        rows, indices, values = _vectors(texts, self.features)
        return sigmoid(
            np.bincount(rows, self.weights[indices] * values, len(texts))
            + self.intercept
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.write_json(
            spark,
            path,
            {name: np.asarray(value).tolist() for name, value in vars(self).items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        saved = files.read_json(spark, path)
        return cls(
            np.array(saved["features"], np.int64),
            np.array(saved["weights"], float),
            saved["intercept"],
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train a model on ``labels`` with columns ``doc_id, toxic``. Non-binary and conflicting labels are ignored.

    Each epoch also includes one empty non-toxic example, so a model trained without labels predicts nothing as toxic.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where(
        "label IN (0, 1)"
    )
    examples = sample_training_data(documents, labels, config.max_examples)
    features, scales = _fit_feature_scales(examples, config)

    def vectorize(block: pa.RecordBatch) -> pa.RecordBatch:
        rows, indices, values = _vectors(block["text"], features)
        bounds = np.searchsorted(rows, np.arange(len(block) + 1))
        indices, values = ragged.to_list_array(indices, bounds), ragged.to_list_array(
            values * scales[indices], bounds
        )
        return pa.record_batch(
            {
                "key": block["key"],
                "label": block["label"],
                "slots": indices,
                "values": values,
            }
        )

    keyed = examples.withColumn("key", F.xxhash64("text", "label"))
    vectors = checkpoint(
        map_blocks(
            keyed,
            vectorize,
            "key long, label int, slots array<long>, values array<double>",
        )
    )
    state = np.zeros((2, len(features) + 1))
    for epoch in range(config.passes):
        state[:, -1:] = config.step(*state[:, -1:], np.ones(1), 0)
        state = _run_epoch(
            vectors.withColumn("key", F.xxhash64("key", F.lit(epoch))), state, config
        )
    weights, intercept = np.split(config.weights(*state), [-1])
    return ToxicityModel(
        features[weights != 0], (weights * scales)[weights != 0], intercept.item()
    )


def _run_epoch(vectors: DataFrame, state: np.ndarray, config: FtrlConfig) -> np.ndarray:
    """Train for one epoch in ``key`` order, then average each coordinate's state over the shards that updated it."""
    bc_state = vectors.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        z, n = bc_state.value.copy()
        shard = shard.sort_by("key")
        (indices, bounds), (values, _) = ragged.from_list_array(
            shard["slots"]
        ), ragged.from_list_array(shard["values"])
        intercept_index = len(z) - 1
        for label, start, end in zip(
            shard["label"].to_pylist(), bounds, bounds[1:], strict=False
        ):
            active = np.append(indices[start:end], intercept_index)
            z[active], n[active] = config.step(
                z[active], n[active], np.append(values[start:end], 1.0), label
            )
        updated = ragged.sorted_distinct(np.append(indices, intercept_index))
        return pa.table({"slot": updated, "z": z[updated], "n": n[updated]})

    shards = vectors.withColumn("shard", hash_group(config.n_shards, "key")).groupBy(
        "shard"
    )
    indices, *shard_states = map(
        np.asarray,
        shards.applyInArrow(train_shard, "slot long, z double, n double")
        .toArrow()
        .columns,
    )
    bc_state.destroy()
    shard_counts = np.bincount(indices, minlength=state.shape[1])
    sums = np.array(
        [np.bincount(indices, values, state.shape[1]) for values in shard_states]
    )
    return np.where(shard_counts > 0, sums / np.maximum(shard_counts, 1), state)


def _fit_feature_scales(
    examples: DataFrame, config: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select discriminative features by G statistic and return their sorted ids and scale factors."""
    total_bytes = total_text_bytes(examples)
    toxic_prior = (total_text_bytes(examples.where("label = 1")) + 1) / (
        total_bytes + 2
    )
    priors = np.array([[toxic_prior], [1 - toxic_prior]])
    exchange = Exchange(
        n_fields=3,
        n_buckets=compute_num_groups(examples, total_bytes, _COUNT_BLOCK_BYTES),
    )

    def count_block(block: pa.RecordBatch) -> pa.RecordBatch:
        feature_counts = FeatureCounts.of(
            _hash_ngrams(_normalize_words(block["text"])), _FEATURE_BITS
        )
        is_toxic = block["label"].to_numpy()[feature_counts.texts]
        return exchange.send(
            _sum_class_counts(
                np.stack([feature_counts.features, is_toxic, 1 - is_toxic])
            )
        )

    def score_features(postings: np.ndarray) -> pa.RecordBatch:
        (features,), counts = np.split(_sum_class_counts(postings), [1])
        g_statistic = 2 * (
            counts * np.log(np.maximum(counts, 1) / (counts.sum(axis=0) * priors))
        ).sum(axis=0)
        log_ratios = np.subtract(*np.log1p(counts / priors))
        scales = (
            np.abs(log_ratios)
            * (g_statistic / (g_statistic + config.min_evidence)) ** 2
        )
        feature_stats = pa.record_batch(
            {"feature": features, "evidence": g_statistic, "scale": scales}
        )
        return feature_stats.filter(g_statistic >= config.min_evidence)

    class_counts = map_blocks(
        examples, count_block, POSTING_BATCH_SCHEMA, _COUNT_BLOCK_BYTES
    )
    scored = exchange.receive(
        class_counts, score_features, "feature long, evidence double, scale double"
    )
    top_features = (
        scored.orderBy(F.desc("evidence"), "feature")
        .limit(config.max_features)
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["scale"].to_numpy()


def _sum_class_counts(postings: np.ndarray) -> np.ndarray:
    """Group postings by feature and sum their class counts."""
    postings = postings.take(np.argsort(postings[0]), axis=1)
    runs = ragged.run_bounds(postings[0])
    return np.stack(
        [
            postings[0, runs[:-1]],
            *(ragged.row_sums(counts, runs) for counts in postings[1:]),
        ]
    )


def _normalize_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them into words on ASCII whitespace and punctuation."""
    content, bounds = ragged.from_binary_array(pc.utf8_lower(texts))
    return Words(ragged.to_binary_array(_PUNCTUATION_TO_SPACE.take(content), bounds))


def _hash_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for ngram_type, offsets in enumerate(_NGRAM_OFFSETS):
        first_words, hashes = words.grams(offsets)
        yield words.text_numbers[first_words], top_bits(
            mix_hash(hashes + np.uint64(ngram_type)), _FEATURE_BITS
        )


def _vectors(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectorize a block of texts in sparse COO format: row indices, indices into ``features`` and values.

    Values are square roots of counts, normalized by text length because an isolated occurrence is weaker evidence in
    a long text.
    """
    words = _normalize_words(texts)
    shift = _FEATURE_BITS - _FILTER_BITS
    prefix_bitmap = np.zeros(2**_FILTER_BITS, bool)
    prefix_bitmap[features >> shift] = True

    def prefilter(
        rows: np.ndarray, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(prefix_bitmap[ngrams >> shift])
        return rows[candidates], ngrams[candidates]

    feature_counts = FeatureCounts.of(
        (prefilter(*occurrences) for occurrences in _hash_ngrams(words)), _FEATURE_BITS
    )
    is_known, indices = ragged.find(features, feature_counts.features)
    rows = feature_counts.texts[is_known]
    return (
        rows,
        indices,
        np.sqrt(
            feature_counts.counts[is_known]
            / (1 + words.counts[rows] / _TYPICAL_WORD_COUNT)
        ),
    )
