"""Detect personal identifiers (PII) in known formats, and other candidate identifiers, in text.

Every search runs in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# Patterns for the seed kinds. Emails are matched from the @ sign, then extended backwards over the local part.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_HOST = re.compile(r"@(?<=[A-Za-z0-9._%+-]@)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Prefilter covering all numeric formats, so their patterns do not have to scan the whole text.
_NUMERIC = re.compile(r"[+0-9][+ ().0-9-]*")

# Alphanumeric runs joined by single separators, with optional leading digit groups, e.g. (555) 010 4477.
_TOKEN = re.compile(r"(?:\(\d++\) ?(?=\d))?(?:\d++ (?=\d))*+\w++(?:[.@:/+-]\w++)*+")
_DIGIT_OR_AT = re.compile(r"[0-9@]")
_MIN_IDENTIFIER_CHARS = 7

_CONTEXT_CHARS = 48
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"[0-9]+")


class Span(NamedTuple):
    """A text span ``[start, end)``, with offsets in code points."""

    start: int
    end: int
    kind: str


def find_seed_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each format that pass validation. Different kinds may overlap."""
    spans = list(_find_emails(text))
    formats = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for numeric_run in _NUMERIC.finditer(text):
        for kind, pattern, is_valid in formats:
            matches = pattern.finditer(text, *numeric_run.span())
            spans += [
                Span(*match.span(), kind) for match in matches if is_valid(match[0])
            ]
    return spans


def find_candidate_spans(text: str, seeds: list[Span]) -> list[Span]:
    """Return tokens that contain a digit or @ sign, meet the minimum identifier length and overlap no seed span."""
    seed_mask = bytearray(len(text))
    for start, end, _ in seeds:
        seed_mask[start:end] = b"\1" * (end - start)
    return [
        Span(*token.span(), DISCOVERED_KIND)
        for token in _TOKEN.finditer(text)
        if len(token[0]) >= _MIN_IDENTIFIER_CHARS
        and _DIGIT_OR_AT.search(token[0])
        and seed_mask.find(1, *token.span()) < 0
    ]


def extract_lexical_patterns(text: str, span: Span) -> list[str]:
    """Return a span's context patterns, such as ``call me _``, and its token shape."""
    before = _CONTEXT_WORD.findall(
        text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    )[-2:]
    after = _CONTEXT_WORD.findall(text[span.end : span.end + _CONTEXT_CHARS].lower())[
        :2
    ]
    contexts = [(before[-1:], []), (before, []), (before[-1:], after[:1]), ([], after)]
    shape = _DIGITS.sub(
        lambda digits: f"9{{{len(digits[0])}}}",
        _CONTEXT_WORD.sub("a", text[span.start : span.end]),
    )
    return sorted(
        {" ".join([*left, "_", *right]) for left, right in contexts if left or right}
        | {f"<{shape}>"}
    )


def _find_emails(text: str) -> Iterator[Span]:
    prev_end = 0
    for host in _EMAIL_HOST.finditer(text):
        if host.start() > prev_end:
            yield Span(
                prev_end
                + len(text[prev_end : host.start()].rstrip(_EMAIL_LOCAL_CHARS)),
                host.end(),
                "email",
            )
            prev_end = host.end()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and a valid Luhn checksum."""
    digits = "".join(_DIGITS.findall(match))[::-1]
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (
        14 <= len(digits) <= 19
        and (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(len, _DIGITS.findall(match))) <= 15
