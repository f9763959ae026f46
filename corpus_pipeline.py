"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: a session, the previous stage's output, and the data directory. Stage output
is checkpointed to Parquet and read back, so losing an executor only requires recomputing the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.documents import unnest_extra_columns, nest_extra_columns
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.packing import pack, tokenize_into_pieces
from riskloom.llm.personal_data import find_personal_data, redact
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.text_models import is_held_out
from riskloom.llm.toxicity import fit_toxicity
from riskloom.llm.vocabularies import WORD_BPE, Vocabulary
from riskloom.operators.layout import repartition_small_scan
from riskloom.session import build_session
from riskloom.sources import files
from riskloom.sources.tables import read_table, write_parquet
from riskloom.sources.workspace import new_folder

# Shorter repeats are mostly single boilerplate sentences; removing them would fragment good text for little gain.
MIN_PASSAGE_WORDS = 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``sf_dir``'s labels, excluding the held-out set."""
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return fit_toxicity(
        read_table(spark, sf_dir, "documents"), train_labels
    ).drop_toxic(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become empty as a result."""
    deduplicated = remove_repeated_passages(nest_extra_columns(docs), MIN_PASSAGE_WORDS)
    return _update_char_counts(
        unnest_extra_columns(deduplicated.where("n_removed = 0 OR n_removed < n_words"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII by replacing it with placeholders such as ``[EMAIL]``."""
    return _update_char_counts(
        unnest_extra_columns(redact(find_personal_data(nest_extra_columns(docs))))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 4,096-token sequences, returning each piece's token IDs, checksum and position."""
    return pack(tokenize_into_pieces(docs, Vocabulary.load(spark, WORD_BPE))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a folder's ``documents``. Their results go to a new folder in ``spark.checkpoint.dir``."""
    return run_pipeline(spark, sf_dir, new_folder(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, work_path: str) -> DataFrame:
    """Run each stage into its own subdirectory of ``work_path``. Reruns resume from the first incomplete stage."""
    docs = read_table(spark, sf_dir, "documents")
    is_resuming = True
    for stage_name, stage in STAGES:
        stage_path = f"{work_path}/{stage_name}"
        is_resuming = is_resuming and files.exists(spark, f"{stage_path}/_SUCCESS")
        if is_resuming:
            docs = spark.read.parquet(stage_path)
        else:
            docs = write_parquet(
                stage(spark, repartition_small_scan(docs, "doc_id"), sf_dir), stage_path
            )
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the modified text, if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "sf_dir",
        metavar="data_dir",
        help="a folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("work_path", help="where each stage's result is written")
    arguments = parser.parse_args()
    with build_session("corpus pipeline") as session:
        run_pipeline(session, **vars(arguments))
