"""Test cluster requirements: balanced buckets under skew (one text is a third of the corpus) and safe task retries."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from riskloom.llm.jaccard_join import near_duplicate_groups
from riskloom.llm.postings import Exchange
from riskloom.llm.repeated_passages import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.corpus import replace_random_words, make_documents_df, generate_text


class BucketSizesMeasured(Exception):
    """Raised to abort an operator once the bucket sizes of its first exchange have been measured."""


@pytest.mark.parametrize(
    ("operator", "n_words"),
    [(near_duplicate_groups, 5), (remove_repeated_passages, 13)],
)
def test_hot_key_does_not_skew_bucket_sizes(spark, monkeypatch, operator, n_words):
    rng = random.Random(1)
    original_receive = Exchange.receive
    texts = [generate_text(rng, n_words)] * 2_000 + [
        generate_text(rng, n_words) for _ in range(4_000)
    ]

    def measure_bucket_sizes(exchange, batches_df, *_):
        sizes_df = original_receive(
            exchange,
            batches_df,
            lambda postings: pa.record_batch({"n": [postings.shape[1]]}),
            "n long",
        )
        raise BucketSizesMeasured(*(row.n for row in sizes_df.collect()))

    monkeypatch.setattr(Exchange, "receive", measure_bucket_sizes)
    with pytest.raises(BucketSizesMeasured) as exc_info:
        operator(make_documents_df(spark, rng.sample(texts, len(texts))))
    sizes = np.array(exc_info.value.args)
    assert (
        len(sizes) > 3
        and sizes.sum() == len(texts)
        and sizes.max() < 1.2 * sizes.mean()
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeated_passages])
def test_results_are_unchanged_by_task_retries(spark, operator):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a failure made up for the test")

    rng = random.Random(2)
    texts = [generate_text(rng, 100) for _ in range(20)]
    documents = make_documents_df(
        spark, texts + [replace_random_words(rng, text, 1) for text in texts[:10]]
    )
    assert_same_rows(
        operator(documents.mapInArrow(fail_on_first_attempt, documents.schema)),
        operator(documents),
    )
