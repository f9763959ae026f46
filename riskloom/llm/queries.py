"""Queries that run the corpus operators with their standard settings, as functions of ``(spark, data_dir)``.

Texts and token ids are reported as digests, so runs can be compared without storing another copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, packing
from riskloom.llm.fertility import apply_quality_rules
from riskloom.llm.identifiers import DISCOVERED_KIND, SEED_KINDS
from riskloom.llm.jaccard_join import near_duplicate_groups
from riskloom.llm.ordinal_quality import fit_ordinal
from riskloom.llm.personal_data import find_personal_data
from riskloom.llm.projection_forest import find_embedding_duplicates
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.shingles import SimilarityConfig
from riskloom.llm.text_models import is_held_out
from riskloom.llm.toxicity import fit_toxicity
from riskloom.llm.vocabularies import BYTE_BPE, PIECE_BPE, WORD_BPE, Vocabulary
from riskloom.operators.layout import repartition_small_scan
from riskloom.sources.tables import read_table

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_into_pieces(
        _read_documents(spark, data_dir), Vocabulary.load(spark, WORD_BPE)
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    encoded = bpe.encode(
        _read_documents(spark, data_dir),
        Vocabulary.load(spark, BYTE_BPE),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places
),
judged AS (SELECT *, len(words) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY words) AS is_repeat FROM windows),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document span counts by kind, a digest of the seed spans, and all spans as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, SEED_KINDS),
        F.sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and its language's fertility bands for two public vocabularies."""
    vocabularies = [Vocabulary.load(spark, name) for name in (PIECE_BPE, BYTE_BPE)]
    results = apply_quality_rules(_read_documents(spark, data_dir), vocabularies)
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *base_cols, *(name for name in results.columns if name not in base_cols)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and ``P(grade >= 1)``, which determines whether it is kept.

    The labels map to three grades: 0 for low quality, 1 for good quality but toxic, and 2 for good and non-toxic.
    """
    documents = _read_documents(spark, data_dir)
    grade = (
        F.when(F.col("quality") == 0, 0)
        .when(F.col("quality") == 1, 2 - F.col("toxic"))
        .alias("grade")
    )
    ratings = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", grade)
    )
    graded = fit_ordinal(documents, ratings, n_grades=3).grade(documents)
    return graded.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without the held-out labels."""
    documents = _read_documents(spark, data_dir)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return model.score(documents).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on 4-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group within its label, using a cosine threshold of 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
