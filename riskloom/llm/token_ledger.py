"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Each batch is converted to delta entries: positive entries for its counts, and negative entries that reverse the stored
counts of the documents it updates or deletes. New totals are the previous totals plus these deltas, so text is never
retokenized and a delete only requires the document id.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import ragged
from riskloom.llm.checkpoints import checkpoint
from riskloom.llm.vocabularies import Vocabulary
from riskloom.llm.workers import map_blocks
from riskloom.operators.joins import with_join_hint
from riskloom.sources import files
from riskloom.sources.tables import create_small_dataframe, union_all

_DIMENSIONS = ("source", "lang", "tokenizer")
_COUNT_COLUMNS = ("n_documents", "n_bytes", "n_tokens")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_bytes long, n_tokens long"
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(documents: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return ``doc_id, source, lang, tokenizer, n_bytes, n_tokens`` for each input row and vocabulary.

    Null text counts as zero bytes and zero tokens. Other nulls are preserved, and extra columns are ignored.
    """

    def count_block(block: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.array(
            [
                np.diff(vocab.encoder().encode(block["text"])[1])
                for vocab in vocabularies
            ]
        )
        bounds = np.arange(len(block) + 1) * len(vocabularies)
        return block.drop_columns("text").append_column(
            "counts", ragged.to_list_array(counts.T.ravel(), bounds)
        )

    keys = [
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
    ]
    texts = documents.select(
        *keys,
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "text",
    )
    counted = map_blocks(
        texts,
        count_block,
        "doc_id long, source string, lang string, n_bytes long, counts array<long>",
    )
    counts_by_version = F.map_from_arrays(
        F.lit([vocab.version for vocab in vocabularies]), "counts"
    )
    counted = counted.select(
        "*", F.explode(counts_by_version).alias("tokenizer", "n_tokens")
    )
    return counted.select("doc_id", *_DIMENSIONS, "n_bytes", "n_tokens")


@dataclass(frozen=True)
class TokenLedger:
    """An append-only directory of committed batches. Concurrent writers are not supported.

    Each batch writes its entries and the new totals to its own directory, followed by a small commit file. Readers
    use the latest commit, so a partially written batch has no effect and is safe to retry. Entries are compacted into
    one directory when they span more than ``max_entry_folders`` directories. Old files are never deleted.
    """

    spark: SparkSession
    path: str
    max_entry_folders: int = 32

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return ``True`` if applied, or ``False`` if ``batch_id`` was already committed.

        Documents whose ``doc_id`` is in ``deleted`` are removed for all tokenizers; unknown ids are ignored. Then
        ``counts``, the output of :func:`count_tokens`, is upserted by document and tokenizer, even if the source or
        language has changed. Rows with duplicate ids in a batch are all counted and later replaced together. Rows with
        a null id are counted but can never be updated or deleted. In ``foreachBatch``, pass the micro-batch id.
        """
        commits = self._commits()
        suffix = f"{hashlib.sha256(str(batch_id).encode()).hexdigest()}.json"
        if any(name.endswith(suffix) for name in commits):
            return False

        state = self._state(commits)
        existing = self._read(state["entries"], _ENTRIES_SCHEMA)
        batch_dir = f"batches/{uuid.uuid4().hex}"
        deltas = self._write_entries(
            _build_delta_entries(existing, counts, deleted), f"{batch_dir}/entries"
        )
        totals = self._read(state["totals"], _TOTALS_SCHEMA).unionByName(
            deltas.drop("doc_id")
        )
        _sum_deltas(totals, _DIMENSIONS).write.parquet(
            f"{self.path}/{batch_dir}/totals"
        )

        entry_dirs = [*state["entries"], f"{batch_dir}/entries"]
        if len(entry_dirs) > self.max_entry_folders:
            entry_dirs = [f"{batch_dir}/netted"]
            self._write_entries(existing.unionByName(deltas), *entry_dirs)
        state = {
            "batch_id": str(batch_id),
            "entries": entry_dirs,
            "totals": [f"{batch_dir}/totals"],
        }
        files.write_json(
            self.spark, f"{self.path}/commits/{len(commits):010}-{suffix}", state
        )
        return True

    def totals(self) -> DataFrame:
        """Return ``source, lang, tokenizer, n_documents, n_bytes, n_tokens`` as of the latest commit.

        A null source or language forms its own group. Groups with no remaining documents are omitted.
        """
        return self._read(self._state(self._commits())["totals"], _TOTALS_SCHEMA)

    def _commits(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, f"{self.path}/commits")
            if name.endswith(".json")
        ]

    def _state(self, commits: list[str]) -> dict:
        if not commits:
            return {"entries": [], "totals": []}
        return files.read_json(self.spark, f"{self.path}/commits/{commits[-1]}")

    def _read(self, subdirs: list[str], schema: str) -> DataFrame:
        if not subdirs:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{subdir}" for subdir in subdirs)
        )

    def _write_entries(self, entries: DataFrame, subdir: str) -> DataFrame:
        """Write aggregated entries and read them back. Sorting by id lets id range filters skip Parquet row groups."""
        _sum_deltas(entries, ("doc_id", *_DIMENSIONS)).orderBy("doc_id").write.parquet(
            f"{self.path}/{subdir}"
        )
        return self._read([subdir], _ENTRIES_SCHEMA)


def _build_delta_entries(
    existing: DataFrame, counts: DataFrame | None, deleted: DataFrame | None
) -> DataFrame:
    empty = existing.limit(0)
    upserts = (
        empty
        if counts is None
        else checkpoint(counts.withColumn("n_documents", F.lit(1)).to(existing.schema))
    )
    deleted = empty if deleted is None else deleted
    # Deletes get a null tokenizer, which matches all tokenizers.
    affected = upserts.select("doc_id", "tokenizer").unionByName(
        deleted.select("doc_id"), allowMissingColumns=True
    )
    affected = checkpoint(
        affected.where("doc_id IS NOT NULL")
        .distinct()
        .toDF("touched_id", "touched_tokenizer")
    )
    in_id_range = F.col("doc_id").between(
        *affected.agg(F.min("touched_id"), F.max("touched_id")).first()
    )
    join_condition = F.expr(
        "doc_id = touched_id AND (touched_tokenizer IS NULL OR touched_tokenizer = tokenizer)"
    )
    superseded = existing.where(in_id_range).join(
        with_join_hint(affected), join_condition, "left_semi"
    )
    return union_all(
        [
            upserts,
            superseded.withColumns({name: -F.col(name) for name in _COUNT_COLUMNS}),
        ]
    )


def _sum_deltas(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    )
    return sums.where(" OR ".join(f"{name} != 0" for name in _COUNT_COLUMNS))
