"""Test seed PII detection against reference regexes, and pattern bootstrapping. All PII here is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.identifiers import SEED_KINDS, find_candidate_spans, find_seed_spans
from riskloom.llm.personal_data import BootstrapConfig, find_personal_data, redact
from riskloom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    add_text_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(extract_digits(str(digit * (1 + n % 2))))
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 10 <= len(extract_digits(m)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..++-- ()a_é🙂\n1",
    "0000",
    "255",
    "256",
    "1.2.3",
    "x.org",
    "a@b.c",
    "4111 1111 1111 1111",
    "+1 555",
]


def find_reference_spans(text: str) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@settings(max_examples=1_500, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seed_spans_match_reference_implementation(text):
    assert sorted(find_seed_spans(text)) == sorted(find_reference_spans(text))


def test_scans_long_repetitive_input_in_linear_time():
    start = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "a@", "+1(", "a.", "1-", "(1", "0"):
        for suffix in ("", "x", "@b.c", ".1.1.1"):
            text = fragment * 60_000 + suffix
            find_candidate_spans(text, find_seed_spans(text))
    assert time.process_time() - start < 10


def test_bootstrapping_discovers_new_formats_each_round(spark, as_at_scale):
    rng = random.Random(1)
    seeds = [
        f"please ring +1 555 010 {1000 + n} {generate_text(rng, 3)}" for n in range(200)
    ]
    first_round = [f"please ring 555-{1000 + n} after lunch" for n in range(30)]
    second_round = ["try ext77421 after lunch"]
    non_pii = [f"part number {rng.randrange(10**9)} in stock" for _ in range(50)] + [
        "please ring twice after lunch"
    ]
    documents = make_documents_df(spark, seeds + first_round + second_round + non_pii)

    def get_redacted_texts(config: BootstrapConfig) -> list[str]:
        return [
            row.text
            for row in sorted(redact(find_personal_data(documents, config)).collect())[
                len(seeds) :
            ]
        ]

    first_round_redacted = ["please ring [IDENTIFIER] after lunch"] * 30
    assert (
        get_redacted_texts(BootstrapConfig(max_rounds=1))
        == first_round_redacted + second_round + non_pii
    )
    assert (
        get_redacted_texts(BootstrapConfig())
        == first_round_redacted + ["try [IDENTIFIER] after lunch"] + non_pii
    )


def test_does_not_learn_pattern_from_duplicates_of_one_seed(spark):
    spans_df = find_personal_data(
        make_documents_df(spark, ["see ref12345"] + ["see ann@example.com"] * 100)
    )
    assert [len(row.spans) for row in sorted(spans_df.collect())] == [0] + [1] * 100


def test_handles_edge_cases_overlapping_spans_and_extra_columns(spark):
    mixed_text = "🙂 10.0.0.1@example.com, +49 30 000000 0003 or 4111-1111-1111-1111."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, mixed_text),
        (20, mixed_text),
        (None, "x" * 70_000 + " 10.0.0.2"),
    ]
    documents = add_text_columns(table(spark, rows), "digest", "row", "a.b")
    spans_df = find_personal_data(add_text_columns(documents, "spans"))
    assert [
        tuple(span) for span in spans_df.where("doc_id = 20").first().spans
    ] == find_reference_spans(mixed_text)
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "🙂 [EMAIL], [PHONE] or [CARD].")] * 2,
        (None, "x" * 70_000 + " [IP]"),
    ]
    assert Counter(map(tuple, redact(spans_df).collect())) == Counter(
        (*row, *["extra"] * 3) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert redact(find_personal_data(make_documents_df(spark, []))).collect() == []


def test_query_counts_and_hashes_seed_spans(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.personal_data_spans(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert [row[f"n_{kind}"] for kind in SEED_KINDS] == [
            sum(s[2] == kind for s in spans) for kind in PII_FORMATS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(SEED_KINDS)
        ] == serialized_spans
