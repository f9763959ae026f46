"""Document quality rules based on tokenizer fertility.

Public tokenizer vocabularies are trained on ordinary prose, so they encode it with few, diverse tokens. Markup,
all-caps text, mojibake and lists need more tokens per character, trigger byte fallback, or repeat a small set of
tokens. Typical values vary by language, so each language gets its own bands (accepted ranges), fitted on the corpus
itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import ragged
from riskloom.llm.checkpoints import checkpoint
from riskloom.llm.vocabularies import Encoder, Vocabulary
from riskloom.llm.words import Words
from riskloom.llm.workers import BLOCK_BYTES, map_blocks
from riskloom.operators.joins import lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_REPEAT_WINDOW = 8
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Unicode scripts to detect. Letters from any other script are classified as "Other".
_SCRIPTS = (
    *(
        "Latin",
        "Greek",
        "Cyrillic",
        "Armenian",
        "Hebrew",
        "Arabic",
        "Devanagari",
        "Bengali",
        "Tamil",
        "Telugu",
    ),
    *("Thai", "Georgian", "Hangul", "Ethiopic", "Hiragana", "Katakana", "Han"),
)

# Entropy is averaged over chunks of at least this many tokens so that it does not grow with text length.
_ENTROPY_TOKENS = 64

# Measure name -> (minimum deviation, whether low values fail, whether high values fail).
# The minimum deviation applies even if a language has almost no variance.
_MEASURES = {
    "chars_per_token": (0.05, True, True),
    "byte_fallback_share": (0.01, False, True),
    "token_entropy": (0.01, True, False),
}

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class BandRules:
    """Outlier thresholds for the fertility measures.

    A document fails if any measure is more than ``width`` robust standard deviations from its group's median. The
    group is the document's language, or its script if the language has fewer than ``min_documents`` documents. If both
    groups are too small, only the base rules apply. Texts shorter than ``steady_words`` words have noisier measures,
    so their bands are widened accordingly.
    """

    width: float = 4.5
    min_documents: int = 15
    steady_words: int = 100


def apply_quality_rules(
    documents: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: BandRules = BandRules(),
) -> DataFrame:
    """Run :func:`measure`, :func:`fit_bands` and :func:`apply_bands` on the whole corpus."""
    metrics = checkpoint(measure(documents, vocabularies))
    return apply_bands(metrics, checkpoint(fit_bands(metrics, rules)), rules)


def measure(documents: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Compute text statistics and fertility measures for each row of ``doc_id, text`` and optional ``lang``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts the words covered by 8-grams that occur more than once in the text. ``base_failed`` flags
    texts with fewer than 20 words or more than 30% repeated words. Each fertility measure is an array with one value
    per vocabulary, which is 0 for a text without tokens. Entropy is normalized by its maximum possible value. A null
    text has no words, duplicate rows and rows with null IDs are measured individually, and other columns are ignored.
    """

    def measure_block(block: pa.RecordBatch) -> pa.RecordBatch:
        texts = block["text"]
        counts = _compute_base_counts(texts)
        values = np.array(
            [
                _compute_fertility(vocab.encoder(), texts, counts["word_chars"])
                for vocab in vocabularies
            ]
        )
        bounds = np.arange(len(texts) + 1) * len(vocabularies)
        measures = {
            name: ragged.to_list_array(values[:, i].T.ravel(), bounds)
            for i, name in enumerate(_MEASURES)
        }
        keys = {
            "doc_id": block["doc_id"],
            "lang": block["lang"],
            "script": _detect_dominant_scripts(texts),
        }
        return pa.record_batch(keys | counts | measures)

    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    texts = documents.select(
        F.col("doc_id").cast("long"), lang.cast("string").alias("lang"), "text"
    )
    schema = "doc_id long, lang string, script string, n_words long, word_chars long, n_symbols long, n_dup_lines long"
    schema += ", n_repeat_words long" + "".join(
        f", {name} array<double>" for name in _MEASURES
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics = map_blocks(texts, measure_block, schema, BLOCK_BYTES // 2)
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def fit_bands(metrics: DataFrame, rules: BandRules = BandRules()) -> DataFrame:
    """Return ``group, bands`` with each measure's median and robust standard deviation.

    Only rows that pass the base rules are used. Values are first binned in steps of 0.001, so each group reduces to a
    bounded-size histogram regardless of its row count.
    """
    df = metrics.where("NOT base_failed").select(
        F.explode(F.array(*_group_keys())).alias("group"), *_MEASURES
    )
    values = df.where(F.col("group").isNotNull()).select(
        "group", F.posexplode(_named_measure_values())
    )
    histograms = values.groupBy(
        "group", "pos", "col.measure", F.round("col.value", 3).alias("value")
    ).count()
    quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("count"))
    summaries = histograms.groupBy("group", "pos", "measure").agg(
        F.sum("count").alias("n_documents"),
        quartiles[1].alias("median"),
        ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("deviation"),
    )
    bands = F.array_sort(
        F.collect_list(F.struct("pos", "measure", "median", "deviation"))
    ).alias("bands")
    return (
        summaries.where(F.col("n_documents") >= rules.min_documents)
        .groupBy("group")
        .agg(bands)
    )


def apply_bands(
    metrics: DataFrame, bands: DataFrame, rules: BandRules = BandRules()
) -> DataFrame:
    """Add ``outside_bands`` (the names of the failing measures) and the ``kept`` flag. Band limits are inclusive."""
    df = metrics
    for group, name in zip(
        _group_keys(), ("language_bands", "script_bands"), strict=True
    ):
        df = lookup_join(
            df.withColumn("group", group), bands.toDF("group", name), ["group"], "left"
        )
    width = rules.width * F.sqrt(
        F.greatest(F.lit(1.0), F.try_divide(F.lit(rules.steady_words), "n_words"))
    )

    def flag_outlier(metric: Column, band: Column) -> Column:
        z_score = (metric["value"] - band["median"]) / F.greatest(
            band["deviation"], metric["least_deviation"]
        )
        is_outlier = metric["fails_low"] & (z_score < -width) | metric["fails_high"] & (
            z_score > width
        )
        return F.when(is_outlier, metric["measure"])

    failed = F.zip_with(
        _named_measure_values(),
        F.coalesce("language_bands", "script_bands", F.array()),
        flag_outlier,
    )
    df = df.select(
        *metrics.columns,
        F.array_distinct(F.array_compact(failed)).alias("outside_bands"),
    )
    return df.withColumn("kept", ~F.col("base_failed") & (F.size("outside_bands") == 0))


def _group_keys() -> tuple[Column, Column]:
    return F.concat(F.lit("language "), "lang"), F.concat(F.lit("script "), "script")


def _named_measure_values() -> Column:
    """Return an array with one struct per measure and vocabulary, holding the value, measure name and rule."""

    def to_structs(name: str) -> Column:
        fields = zip(
            ("measure", "least_deviation", "fails_low", "fails_high"),
            (name, *_MEASURES[name]),
            strict=True,
        )
        rule_columns = [F.lit(setting).alias(field) for field, setting in fields]
        return F.transform(
            name, lambda value: F.struct(value.alias("value"), *rule_columns)
        )

    return F.concat(*map(to_structs, _MEASURES))


def _compute_base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    text_bytes, text_bounds = ragged.from_binary_array(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), text_bounds))

    ngram_starts, ngram_hashes = words.grams(range(_REPEAT_WINDOW))
    ngram_hashes += words.text_numbers[ngram_starts].view(np.uint64)
    sorted_hashes = np.sort(ngram_hashes)
    repeats = ngram_starts[
        ragged.find(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], ngram_hashes
        )[0]
    ]
    lines_per_text = (
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy()
        - count_bytes(~words.is_word_byte),
        "n_symbols": count_bytes(_IS_SYMBOL.take(text_bytes)),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": ragged.row_sums(
            ragged.interval_mask(len(words), repeats, repeats + _REPEAT_WINDOW),
            words.bounds,
        ),
    }


def _compute_fertility(
    encoder: Encoder, texts: pa.Array, word_chars: np.ndarray
) -> list[np.ndarray]:
    token_ids, bounds = encoder.encode(texts)
    n_tokens = np.maximum(np.diff(bounds), 1)
    n_fallbacks = np.diff(
        np.searchsorted(np.flatnonzero(encoder.is_byte_fallback[token_ids]), bounds)
    )
    return [
        word_chars / n_tokens,
        n_fallbacks / n_tokens,
        _compute_entropies(token_ids, np.diff(bounds)),
    ]


def _compute_entropies(token_ids: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Split each text into evenly sized chunks and return their mean normalized token entropy."""
    n_chunks = np.maximum(n_tokens // _ENTROPY_TOKENS, 1)
    text_indices = np.repeat(np.arange(len(n_tokens)), n_chunks)
    chunk_sizes = (n_tokens[text_indices] + ragged.ranges(0, n_chunks)) // n_chunks[
        text_indices
    ]
    keys = np.repeat(np.arange(len(chunk_sizes)) << 32, chunk_sizes)
    keys |= token_ids
    keys.sort()
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    run_bounds = ragged.run_bounds(duplicate_keys)
    counts = np.diff(run_bounds) + 1
    redundancy = np.bincount(
        duplicate_keys[run_bounds[:-1]] >> 32, counts * np.log(counts), len(chunk_sizes)
    )
    max_entropy = chunk_sizes * np.log(np.maximum(chunk_sizes, 1))
    return (
        np.bincount(
            text_indices, (max_entropy - redundancy) / np.maximum(max_entropy, 1)
        )
        / n_chunks
    )


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's most frequent script, or null if it has no letters. Ties follow ``_SCRIPTS`` order."""
    names, scripts = [*_SCRIPTS, "Other"], []
    for text in texts.to_pylist():
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        counts = np.bincount(_build_script_lookup().take(code_points, mode="clip"))[
            : len(names)
        ]
        scripts.append(names[counts.argmax()] if counts.any() else None)
    return pa.array(scripts, pa.string())


@cache
def _build_script_lookup() -> np.ndarray:
    """Build a lookup table from code point to script index. Non-letters get an index past all scripts."""
    characters = (
        np.arange(0x32400, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    lookup = np.full(len(characters), len(_SCRIPTS), np.uint8)
    patterns = dict(enumerate(rf"\p{{Script={name}}}+" for name in _SCRIPTS)) | {
        len(_SCRIPTS) + 1: r"\P{L}+"
    }
    for script_index, pattern in patterns.items():
        for match in regex.finditer(pattern, characters):
            lookup[match.start() : match.end()] = script_index
    return lookup
