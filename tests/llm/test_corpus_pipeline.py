"""End-to-end pipeline tests on a corpus with injected test cases. The toxic word and the PII are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from riskloom.llm.vocabularies import WORD_BPE
from riskloom.sources.tables import table_path
from tests.compare import modification_times
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    load_reference_tokenizer,
    generate_text,
    table,
    add_text_columns,
)

CONFLICTING_COLUMN_NAMES = (
    "score",
    "predicted",
    "row",
    "n_words",
    "n_removed",
    "spans",
    "digest",
    "offset",
    "a.b",
)


def run_corpus_pipeline(spark, data_dir: Path, rows, labels) -> dict[str, list]:
    """Run the pipeline on the given documents and labels and return the output rows of each stage."""
    documents = add_text_columns(table(spark, rows), *CONFLICTING_COLUMN_NAMES)
    documents = documents.selectExpr("*", "bigint(length(text)) AS n_chars")
    documents.write.parquet(table_path(str(data_dir), "documents"))
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        table_path(str(data_dir), "labels")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "new_folder", lambda *_: str(data_dir / "stages")
        )
        packed_df = corpus_pipeline.run(spark, str(data_dir))
    stage_dfs = {
        name: spark.read.parquet(str(data_dir / "stages" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(df.dtypes == documents.dtypes for df in stage_dfs.values())
    return {
        name: df.collect() for name, df in (stage_dfs | {"packing": packed_df}).items()
    }


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: generate_text(rng, 100) for doc_id in range(150)}
    toxic = {
        doc_id: f"{generate_text(rng, 40)} grobnak {generate_text(rng, 40)} grobnak"
        for doc_id in range(150, 200)
    }
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(50, 190)]
    unique_text = generate_text(rng, 60)
    passage = " ".join(clean[5].split()[20:80])
    injected = [
        (300, clean[1]),
        (301, replace_random_words(rng, clean[2], 1)),
        (302, f"{passage}\n{unique_text}"),
        (303, passage),
    ]
    injected += [
        (304, "Write to ann@example.com today."),
        (7, clean[7]),
        (None, "no id"),
    ]
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 400))
    results = run_corpus_pipeline(
        spark,
        tmp_path,
        [*clean.items(), *toxic.items(), *injected, *edge_cases.items()],
        labels,
    )

    def get_stage_texts(stage: str) -> dict:
        assert all(
            row[name] == "extra"
            for row in results[stage]
            for name in CONFLICTING_COLUMN_NAMES
        )
        assert all(
            row.n_chars == len(row.text)
            for row in results[stage]
            if row.text is not None
        )
        return {row.doc_id: row.text for row in results[stage]}

    expected = clean | dict(injected) | edge_cases
    assert get_stage_texts("toxicity") == expected
    del expected[300], expected[301]
    assert get_stage_texts("near_duplicates") == expected and len(
        results["near_duplicates"]
    ) == len(expected)
    del expected[303]
    assert get_stage_texts("repeated_passages") == (
        expected := expected | {302: unique_text}
    )
    assert get_stage_texts("personal_data") == (
        expected := expected | {304: "Write to [EMAIL] today."}
    )

    token_ids = {doc_id: [] for doc_id in expected}
    tokenizer = load_reference_tokenizer(WORD_BPE)
    for row in sorted(results["packing"], key=lambda row: row.piece):
        token_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in expected.items()
    }


def test_handles_empty_corpus_and_resumes_from_first_incomplete_stage(spark, tmp_path):
    assert not any(run_corpus_pipeline(spark, tmp_path, [], []).values())
    mtimes_before = modification_times(tmp_path / "stages")
    (tmp_path / "stages/personal_data/_SUCCESS").unlink()
    corpus_pipeline.run_pipeline(spark, str(tmp_path), str(tmp_path / "stages"))
    rewritten = modification_times(tmp_path / "stages").items() - mtimes_before.items()
    assert {path.parent.name for path, _ in rewritten} == {"personal_data", "packing"}
