"""Test the ordinal regression model on held-out data and on cases with a known optimum."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.ordinal_quality import (
    OrdinalTrainingConfig,
    OrdinalModel,
    fit_ordinal,
)
from riskloom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    add_text_columns,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_rated_texts(seed: int, n_texts: int) -> tuple[list[str], list[int]]:
    """Generate texts graded 0 to 3. Lower grades have more uppercase words ending in "!!"."""
    rng = random.Random(seed)
    grades = rng.choices(range(4), k=n_texts)
    uppercase_words = [
        [generate_text(rng, 1).upper() + "!!" for _ in range((60, 25, 7, 0)[grade])]
        for grade in grades
    ]
    return [
        " ".join(rng.sample(words + generate_text(rng, 80 - len(words)).split(), 80))
        for words in uppercase_words
    ], grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = generate_rated_texts(1, 600)
    ratings = table(
        spark, [*enumerate(grades), (0, None), (1, 7), (None, 2)], RATINGS_SCHEMA
    )
    return fit_ordinal(make_documents_df(spark, texts), ratings, n_grades=4)


def test_predicts_held_out_grades_with_monotonic_tail_probabilities(model):
    texts, grades = generate_rated_texts(2, 300)
    tail_probs = model.tail_probabilities(pa.array(texts))
    assert (np.diff(model.thresholds) > 0).all() and (
        np.diff(tail_probs, axis=0) <= 0
    ).all()
    assert np.mean(np.round(tail_probs.sum(axis=0)) == grades) > 0.95


def test_strongly_regularized_model_predicts_grade_distribution(spark):
    grades = [0] * 9 + [1] * 29 + [2] * 59
    documents = make_documents_df(spark, map(str, range(len(grades))))
    ratings = table(spark, enumerate(grades), RATINGS_SCHEMA)
    regularized_model = fit_ordinal(
        documents, ratings, 3, OrdinalTrainingConfig(l2=10, tolerance=1e-7)
    )
    np.testing.assert_allclose(
        regularized_model.tail_probabilities(pa.array(["text"])).ravel(),
        [0.9, 0.6],
        atol=0.01,
    )


def test_grades_edge_case_and_duplicate_rows(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded_model = OrdinalModel.load(spark, str(tmp_path / "model.json"))
    high_quality_text = generate_text(random.Random(3), 80)
    documents = add_text_columns(
        table(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (None, high_quality_text),
                (None, high_quality_text),
            ],
        ),
        "kept",
    )
    rows = loaded_model.grade(documents, min_grade=3).orderBy("doc_id").collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.expected_grade <= 3 for row in rows
    )
    assert [(round(row.expected_grade), row.kept) for row in rows[:5]] == [
        (3, True)
    ] * 2 + [(0, False)] * 3


def test_predicts_uniform_distribution_without_ratings(spark):
    untrained_model = fit_ordinal(
        make_documents_df(spark, []), table(spark, [], RATINGS_SCHEMA), 3
    )
    np.testing.assert_allclose(
        untrained_model.tail_probabilities(pa.array(["text"])).ravel(),
        [2 / 3, 1 / 3],
        atol=0.02,
    )
    assert untrained_model.grade(make_documents_df(spark, [])).collect() == []


def test_query_separates_held_out_documents_by_quality(spark, medium_dir):
    graded_df = queries.quality_grades(spark, medium_dir)
    assert graded_df.count() == read_table(spark, medium_dir, "documents").count()
    held_out = (
        graded_df.where("held_out")
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
    )
    retention_rates = held_out.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.15
