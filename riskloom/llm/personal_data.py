"""Detect and redact personal data (PII) by bootstrapping from identifiers with known formats.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Seeds and all other identifier-like
strings are linked to their surrounding lexical patterns in a bipartite pattern-instance graph. Scores are propagated
iteratively: a pattern's confidence comes from its instances, high-confidence patterns score the instances that match
no known format, and those instances in turn raise the confidence of their other patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.checkpoints import checkpoint
from riskloom.llm.documents import unnest_extra_columns, nest_extra_columns
from riskloom.llm.identifiers import (
    DISCOVERED_KIND,
    SEED_KINDS,
    find_candidate_spans,
    extract_lexical_patterns,
    find_seed_spans,
)
from riskloom.llm.workers import map_blocks, ship_package, sanitized_text
from riskloom.operators.joins import with_join_hint

# Keep blocks small: mentions are held as Python objects during the scan, and a text may consist entirely of mentions.
_BLOCK_BYTES = 2**19


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating scores from the seeds.

    A pattern's confidence is the total score of its distinct instances divided by their count plus ``prior``, so
    reaching ``min_confidence`` takes several high-scoring instances. Seeds score 1. Other instances score ``decay``
    times the probability that at least one of their accepted patterns is correct, so scores decay with each hop.
    """

    min_confidence: float = 0.7
    prior: float = 1.5
    decay: float = 0.9
    max_rounds: int = 3


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``, an array of ``start, end, kind`` with code point offsets, sorted by start and then by kind.

    The kinds are ``email, ip, card, phone``, plus ``identifier`` for spans discovered through patterns. Discovered
    spans never overlap other spans. A null or empty text has no spans. Spans are joined to rows by text regardless of
    id, and duplicate texts count only once in the graph.
    """
    mentions = find_mentions(documents)
    _, instances = score_graph(mentions, config)
    is_seed = F.col("kind") != DISCOVERED_KIND
    discovered = mentions.where(~is_seed).join(
        instances.hint("merge"), "instance", "left_semi"
    )
    kind_order = F.array_position(
        F.lit([*SEED_KINDS, DISCOVERED_KIND]), F.col("kind")
    ).alias("kind_order")
    sorted_spans = F.array_sort(
        F.collect_list(F.struct("start", kind_order, "end", "kind"))
    )
    spans = mentions.where(is_seed).unionByName(discovered).groupBy("digest")
    spans = checkpoint(
        spans.agg(
            F.transform(sorted_spans, lambda span: span.dropFields("kind_order")).alias(
                "spans"
            )
        )
    )

    joined = (
        nest_extra_columns(documents.drop("spans"))
        .select("*", _text_digest())
        .join(with_join_hint(spans), "digest", "left")
    )
    return unnest_extra_columns(
        joined.withColumn("spans", F.coalesce("spans", F.array())), "spans"
    )


def redact(documents: DataFrame) -> DataFrame:
    """Replace spans in ``text`` with tags such as ``[EMAIL]`` and drop ``spans``. Overlapping spans share one tag."""
    ship_package(documents.sparkSession)

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists, strict=True)
        return pa.array(
            (_redact_text(text.as_py(), spans.as_py()) for text, spans in pairs),
            pa.string(),
        )

    has_spans = F.size("spans") > 0
    redacted = F.arrow_udf(redact_batch, "string")(
        F.when(has_spans, sanitized_text()).otherwise(""), "spans"
    )
    return documents.withColumn(
        "text", F.when(has_spans, redacted).otherwise(F.col("text"))
    ).drop("spans")


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return ``digest, start, end, kind, instance, patterns`` for the seeds and candidates in each distinct text."""
    field_types = [
        pa.binary(),
        pa.int64(),
        pa.int64(),
        pa.string(),
        pa.string(),
        pa.list_(pa.string()),
    ]
    mention_type = pa.struct(
        zip(
            ["digest", "start", "end", "kind", "instance", "patterns"],
            field_types,
            strict=True,
        )
    )

    def extract_mentions(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for digest, text in zip(
            block["digest"].to_pylist(), block["text"].to_pylist(), strict=True
        ):
            seeds = find_seed_spans(text)
            for span in seeds + find_candidate_spans(text, seeds):
                rows.append(
                    (
                        digest,
                        *span,
                        text[span.start : span.end],
                        extract_lexical_patterns(text, span),
                    )
                )
        return pa.RecordBatch.from_struct_array(pa.array(rows, mention_type))

    texts = documents.where(F.col("text").rlike("[0-9@]")).select(
        _text_digest(), "text"
    )
    schema = "digest binary, start long, end long, kind string, instance string, patterns array<string>"
    return checkpoint(
        map_blocks(texts, extract_mentions, schema, _BLOCK_BYTES).distinct()
    )


def score_graph(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns (``pattern, confidence``) and the discovered instances (``instance, score``).

    Skewed patterns and instances are safe: they are only used as keys in partial aggregations or in joins against
    unique keys, where adaptive query execution splits the skewed partitions.
    """
    edges = checkpoint(
        mentions.select(
            "instance", "kind", F.explode("patterns").alias("pattern")
        ).distinct()
    )
    counts = edges.groupBy("pattern").agg(
        F.count_if(F.col("kind") != DISCOVERED_KIND).alias("n_seeds"),
        F.count("*").alias("n_instances"),
    )
    max_confidence = F.col("n_instances") / (F.col("n_instances") + config.prior)
    counts = checkpoint(counts.where(max_confidence >= config.min_confidence))
    candidate_edges = edges.where(F.col("kind") == DISCOVERED_KIND)

    # Round so that floating-point summation order cannot change the result for values exactly at the threshold.
    confidence = F.round(
        (F.col("n_seeds") + F.zeroifnull("support"))
        / (F.col("n_instances") + config.prior),
        9,
    )
    score = F.round(config.decay * (1 - F.product(1 - F.col("confidence"))), 9).alias(
        "score"
    )
    pattern_stats = counts.withColumn("support", F.lit(0.0))
    for _ in range(max(config.max_rounds, 1)):
        patterns = pattern_stats.select("pattern", confidence.alias("confidence"))
        patterns = checkpoint(
            patterns.where(F.col("confidence") >= config.min_confidence)
        )
        instances = checkpoint(
            candidate_edges.join(patterns.hint("merge"), "pattern")
            .groupBy("instance")
            .agg(score)
        )
        if instances.isEmpty():
            break
        scored_edges = candidate_edges.join(instances.hint("merge"), "instance")
        support = scored_edges.groupBy("pattern").agg(F.sum("score").alias("support"))
        pattern_stats = counts.join(support.hint("merge"), "pattern", "left")
    return patterns, instances


def _text_digest() -> Column:
    return F.unhex(F.md5("text")).alias("digest")


def _redact_text(text: str, spans: list[dict] | None) -> str:
    parts, position = [], 0
    for span in spans or ():
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
