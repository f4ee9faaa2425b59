"""Detect and redact personally identifiable information (PII).

Candidate spans are matched by regular expressions, validated with checks such as the Luhn and
mod-97 checksums, and scored up or down based on context words. Every pattern runs in linear time on
any input.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from meterlink.llm.tasks import with_python_columns

MIN_SCORE = 0.5

_CONTEXT_BEFORE = 48
_CONTEXT_AFTER = 24
_CONTEXT_WEIGHT = 0.3
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
# Context words that indicate a non-personal identifier.
_NON_PII_CONTEXT_WORDS = (
    "build invoice isbn order release serial sku tracking version".split()
)
_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_IP_CONTEXT_WORDS = "address adresse client dirección host ip ipv login"
_PHONE_CONTEXT_WORDS = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)


class Span(NamedTuple):
    """A detected PII span, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one type of PII.

    Attributes:
        pattern: Regex for candidate spans, matched left to right without overlaps.
        hint: Simple prefilter regex. Must match every text that ``pattern`` does; others are skipped.
        score: Base confidence of a valid match, before context adjustment.
        context: Space-separated lower-case words that boost the score of a nearby match.
        is_valid: Validates a match. Invalid matches are dropped without retrying their substrings.
        always: Report valid matches regardless of score or overlap with other spans.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: str
    is_valid: Callable[[str], bool] = bool
    always: bool = False


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN (ISO 13616)."""
    rotated = iban[4:] + iban[:4]
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def _is_card(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        return ipaddress.IPv6Address(match) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_iban(match: str) -> bool:
    iban = match.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# The lookbehinds in the first two patterns do not affect the results. They prevent a search that
# failed at the start of a long run from being retried at every character in it.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        hint="@",
        score=0.9,
        context="contact correo courriel email kontakt mail",
        always=True,
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]+\.",
        score=0.6,
        context=_IP_CONTEXT_WORDS,
        is_valid=_is_ipv4,
        always=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}",
        hint=r"[0-9]([ -]?[0-9]){12}",
        score=0.7,
        context=_CARD_CONTEXT_WORDS,
        is_valid=_is_card,
        always=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
        is_valid=_is_phone,
        always=True,
    ),
)
RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z]?[0-9]{1,3})?)\b",
        hint="[A-Z]{2}[0-9]{2}",
        score=0.8,
        context="account bank banque compte cuenta iban konto",
        is_valid=_is_iban,
    ),
    # Catches card numbers adjacent to other numbers, where the full digit run fails validation.
    Recogniser(
        "listed_card",
        r"(?<![0-9])[2-6][0-9]{3}(?:[0-9]{11,12}|(?:-[0-9]{4}){3})(?![0-9])",
        hint=r"[0-9](-?[0-9]){14}",
        score=0.5,
        context=_CARD_CONTEXT_WORDS,
        is_valid=_is_card,
    ),
    Recogniser(
        "us_phone",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
        hint=r"\([0-9]{3}\)",
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "local_phone",
        r"\b(?:[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}|0[1-9](?:[ /.-]?[0-9]){7,11})\b",
        hint=r"[0-9]([ /.-]?[0-9]){8}",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        hint="-[0-9]{2}-",
        score=0.4,
        context="security social ssn taxpayer",
        is_valid=_is_ssn,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[23][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        hint=":[0-9A-Fa-f]*:",
        score=0.6,
        context=_IP_CONTEXT_WORDS,
        is_valid=_is_ipv6,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Detect PII in ``text``, adding ``pii_spans`` and ``redacted_text``.

    Spans have the fields of :class:`Span` and are ordered by recogniser, then by start. Unless its
    recogniser sets ``always``, a span must reach ``min_score`` and not be fully covered by earlier
    spans. Redaction replaces each span with a placeholder for its kind, such as ``[EMAIL]``.
    Overlapping spans are merged and take the kind of the first, with ties broken by recogniser order.

    Null text is treated as empty. Rows are scanned independently and in full, so duplicates and
    null ids are preserved, and empty input gives empty output. Other columns pass through, except
    that any with the same name as an output column are overwritten.
    """

    def scan_batch(texts: pa.Array) -> tuple:
        recognisers_by_row: dict[int, list[Recogniser]] = {}
        for recogniser in recognisers:
            row_indices = pc.indices_nonzero(
                pc.match_substring_regex(texts, recogniser.hint)
            )
            for row_idx in row_indices.to_pylist():
                recognisers_by_row.setdefault(row_idx, []).append(recogniser)
        spans = [[] for _ in range(len(texts))]
        redacted = texts.to_pylist()
        for row_idx, row_recognisers in recognisers_by_row.items():
            spans[row_idx] = find_spans(redacted[row_idx], row_recognisers, min_score)
            redacted[row_idx] = redact(redacted[row_idx], spans[row_idx])
        return spans, redacted

    span_type = "struct<kind: string, start: int, end: int, score: double>"
    return with_python_columns(
        docs, scan_batch, f"pii_spans array<{span_type}>, redacted_text string"
    )


def find_spans(
    text: str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the PII spans detected in a single text."""
    spans, covered = [], bytearray(len(text))
    for recogniser in recognisers:
        for span in _find_valid_spans(text, recogniser):
            if (
                recogniser.always
                or span.score >= min_score
                and 0 in covered[span.start : span.end]
            ):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span, or group of overlapping spans, with a placeholder."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _find_valid_spans(text: str, recogniser: Recogniser) -> Iterator[Span]:
    for match in regex.finditer(recogniser.pattern, text):
        if recogniser.is_valid(match.group()):
            start, end = match.span()
            before = text[max(0, start - _CONTEXT_BEFORE) : start]
            after = text[end : end + _CONTEXT_AFTER]
            context_words = set(
                _CONTEXT_WORD_PATTERN.findall(f"{before} {after}".lower())
            )
            has_pii_context = not context_words.isdisjoint(recogniser.context.split())
            has_non_pii_context = not context_words.isdisjoint(_NON_PII_CONTEXT_WORDS)
            score = recogniser.score + _CONTEXT_WEIGHT * (
                has_pii_context - has_non_pii_context
            )
            yield Span(recogniser.kind, start, end, round(min(1.0, max(0.0, score)), 2))
