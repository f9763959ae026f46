"""Test repeated passage removal against a brute-force comparison of all word n-grams."""

from __future__ import annotations

import random

import pytest

from riskloom.llm import queries
from riskloom.llm.repeated_passages import remove_repeated_passages
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_documents_df,
    generate_text,
    table,
    add_text_columns,
    words_of,
)


def brute_force(texts, window: int) -> list[tuple[int, int, list[str]]]:
    seen_ngrams, results = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for n in range(window)
        }
        results.append(
            (
                len(words),
                len(removed),
                [word for n, word in enumerate(words) if n not in removed],
            )
        )
        seen_ngrams.update(ngrams)
    return results


def assert_equals_brute_force(spark, texts, window: int, **options) -> None:
    shuffled = random.Random(0).sample(list(enumerate(texts)), len(texts))
    rows = sorted(
        remove_repeated_passages(table(spark, shuffled), window, **options).collect()
    )
    assert [
        (row.n_words, row.n_removed, words_of(row.text)) for row in rows
    ] == brute_force(texts, window)


@pytest.mark.parametrize(("window", "n_distinct"), [(1, 400), (3, 9), (5, 4), (13, 2)])
def test_frequent_random_repeats_match_brute_force(spark, window, n_distinct):
    rng = random.Random(window)
    texts = [generate_text(rng, rng.randrange(150), n_distinct) for _ in range(60)]
    assert_equals_brute_force(spark, texts, window, shard_bytes=300)


def test_skewed_duplicates_and_shared_passages_match_brute_force(spark, as_at_scale):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    texts = [original] * 50 + [
        replace_random_words(rng, original, 4) for _ in range(40)
    ]
    texts += [
        f"{generate_text(rng, 20)}\n{passage}\n{generate_text(rng, 20)} {passage}"
        for _ in range(20)
    ]
    texts += [generate_text(rng, 80) for _ in range(24)] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    assert_equals_brute_force(
        spark, rng.sample(texts, len(texts)), 13, shard_bytes=5_000
    )


def test_handles_near_duplicate_too_long_for_one_automaton(spark):
    rng = random.Random(2)
    original = generate_text(rng, 130_000)
    assert_equals_brute_force(
        spark, [original, replace_random_words(rng, original, 50)], 13
    )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " Keep\n\nthis a\tb  c\nand this "),
        (3, "A b c"),
        (4, None),
        (5, "x a b c"),
    ]
    documents = add_text_columns(
        table(spark, rows), "shard", "row", "source", "a.b", "n_words"
    )
    cleaned_df = remove_repeated_passages(documents, 3)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "shard",
        "row",
        "source",
        "a.b",
        "n_words",
        "n_removed",
    ]
    results = sorted(cleaned_df.collect())
    assert [row.text for row in results] == [
        "a b c",
        " Keep\n\nthis and this ",
        "A b c",
        None,
        "x ",
    ]
    assert {row[2:6] for row in results} == {("extra",) * 4}


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c d"),
        (2, "a b c e"),
        (None, "a b c"),
        (None, "x y z"),
        (3, "x y z"),
    ]
    cleaned_df = (
        remove_repeated_passages(table(spark, rows), 3)
        .select("doc_id", "text")
        .orderBy("doc_id", "text")
    )
    assert cleaned_df.collect() == [
        (None, "a b c"),
        (None, "x y z"),
        (1, "a b c"),
        (2, "e"),
        (3, "x y z"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql_on_sample_and_edge_case_texts(
    spark, medium_dir, tmp_path
):
    make_documents_df(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (medium_dir, str(tmp_path)):
        expected = run_sql(
            queries.REPEATED_PASSAGES_SQL, data_dir, tables=["documents"]
        )
        assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
