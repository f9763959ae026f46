"""Incremental token totals match a full recount, including after replayed or failed commits."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm.token_ledger import TokenLedger, count_tokens
from riskloom.llm.vocabularies import BYTE_BPE, WORD_BPE, Vocabulary
from riskloom.sources import files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    load_reference_tokenizer,
    table,
    add_text_columns,
)

COUNTS_SCHEMA = "doc_id long, tokenizer string, source string, lang string, n_bytes long, n_tokens long"
DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, text string"


def compute_expected_totals(counts) -> Counter:
    totals = defaultdict(int)
    for _, tokenizer, source, lang, n_bytes, n_tokens in counts:
        totals[source, lang, tokenizer] += np.array([1, n_bytes, n_tokens])
    return Counter((*key, *sums) for key, sums in totals.items())


def collect_ledger_totals(ledger: TokenLedger) -> Counter:
    return Counter(map(tuple, ledger.totals().collect()))


def test_upserts_and_deletes_match_full_recount(spark, tmp_path, as_at_scale):
    rng, ledger, expected_state = (
        random.Random(1),
        TokenLedger(spark, str(tmp_path), max_entry_folders=2),
        {},
    )
    for batch_id in range(4):
        deleted_ids = rng.choices(range(40), k=8)
        counts = {
            (rng.randrange(30), rng.choice(["v1", "v2"])): (
                rng.choice(["web", None]),
                rng.choice("ab"),
                9,
                batch_id,
            )
            for _ in range(25)
        }
        expected_state = {
            key: value
            for key, value in expected_state.items()
            if key[0] not in deleted_ids
        } | counts
        upserts_df = table(
            spark, (key + value for key, value in counts.items()), COUNTS_SCHEMA
        )
        assert ledger.commit(
            batch_id, upserts_df, table(spark, zip(deleted_ids), "doc_id long")
        )
        assert collect_ledger_totals(ledger) == compute_expected_totals(
            key + value for key, value in expected_state.items()
        )
    ledger.commit("clear", deleted=spark.range(40).toDF("doc_id"))
    assert not collect_ledger_totals(ledger)


def test_commit_is_idempotent_and_can_be_retried_after_failure(
    spark, tmp_path, monkeypatch
):
    first_batch = [(1, "v1", "web", "en", 9, 3)]
    second_batch = [(1, "v1", "books", "en", 9, 4)]
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit("first", table(spark, first_batch, COUNTS_SCHEMA))

    def fail_write(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "write_json", fail_write)
        ledger.commit("second", table(spark, second_batch, COUNTS_SCHEMA))
    assert collect_ledger_totals(ledger) == compute_expected_totals(first_batch)
    assert ledger.commit("second", table(spark, second_batch, COUNTS_SCHEMA))
    assert not TokenLedger(spark, str(tmp_path)).commit(
        "first", table(spark, first_batch, COUNTS_SCHEMA)
    )
    assert collect_ledger_totals(ledger) == compute_expected_totals(second_batch)


def test_edge_case_and_duplicate_documents_match_reference_tokenizer(spark, tmp_path):
    vocabularies = {name: Vocabulary.load(spark, name) for name in (BYTE_BPE, WORD_BPE)}
    rows = [
        (n, "web", "en" if n % 2 else None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[3], (None, None, "en", "no id")]
    documents_df = add_text_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "tokenizer", "n_tokens", "counts"
    )
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(
        0,
        add_text_columns(
            count_tokens(documents_df, list(vocabularies.values())), "n_documents"
        ),
    )
    expected = []
    for name, vocabulary in vocabularies.items():
        reference_tokenizer = load_reference_tokenizer(name)
        for doc_id, source, lang, text in rows:
            n_tokens = len(
                reference_tokenizer.encode(text or "", add_special_tokens=False)
            )
            expected.append(
                (
                    doc_id,
                    vocabulary.version,
                    source,
                    lang,
                    len((text or "").encode()),
                    n_tokens,
                )
            )
    assert collect_ledger_totals(ledger) == compute_expected_totals(expected)


def test_empty_ledger_and_empty_batch_have_no_totals(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert not collect_ledger_totals(ledger)
    assert ledger.commit(
        0,
        count_tokens(
            table(spark, [], DOCUMENTS_SCHEMA), [Vocabulary.load(spark, BYTE_BPE)]
        ),
    )
    assert not collect_ledger_totals(ledger)
