"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no break space \x1c\x85 nul\x00byte",
    "Ünïcödé É İ ΣΑΣ 中文字 🙂🙂 é",
    "x" * 70_000,
    "a " * 3_000,
)


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 3_000) -> str:
    """Generate a text of random lowercase words with two to four syllables each."""
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def _make_word(word_id: int) -> str:
    syllables = ("ba", "ter", "on", "mi", "sul", "re", "an", "po", "ing", "del")
    return "".join(syllables[int(digit)] for digit in f"{word_id:02}")


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).coalesce(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def add_text_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant string columns to test for name collisions with an operator's own columns."""
    return df.withColumns({name: F.lit("extra") for name in names})


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return each node's component ID, which is the smallest node ID in its connected component."""
    components = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((components[left], components[right]))
        if low != high:
            components = [
                low if component == high else component for component in components
            ]
    return components
