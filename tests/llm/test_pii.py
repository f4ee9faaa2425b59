"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlink.llm.pii import BASE_RECOGNISERS, detect_pii, find_spans, redact
from tests.llm import brute_force
from tests.support.compare import assert_rows
from tests.support.frames import make_df

TEXT_FRAGMENTS = [*"a_@.-+ (0é", "1.", "25", "256", "0000", "b.c", "4111111111111111"]
REDACTION_CASES = [
    ("😀 to a.b+c@mail.example.org.", "😀 to [EMAIL]."),
    ("a@b.c_d@e.f", "[EMAIL][EMAIL]"),
    ("10.0.0.255 and 10.0.0.256", "[IP] and 10.0.0.256"),
    ("4111 1111 1111 1111, 4111 1111 1111 1112", "[CARD], 4111 1111 1111 1112"),
    ("4111111111111111 5500000000000004", "[LISTED_CARD] [LISTED_CARD]"),
    ("+49 (30) 123-4567 or +1 23", "[PHONE] or +1 23"),
    ("+1 (555) 555-0100 192.168.100.200", "[US_PHONE] [IP]"),
    ("DE89 3704 0044 0532 0130 00, GB82WEST12345698765432", "[IBAN], [IBAN]"),
    ("DE88370400440532013000", "DE88370400440532013000"),
    ("SSN 123-45-6789", "SSN [SSN]"),
    ("part 123-45-6789", "part 123-45-6789"),
    ("Telefon: 030/1234567", "Telefon: [LOCAL_PHONE]"),
    ("call about order 555-555-0100", "call about order 555-555-0100"),
    ("from 2001:db8::1 at 2024:12:31", "from [IPV6] at 2024:12:31"),
    ("root@10.0.0.1", "[EMAIL]"),
    ("Licensed under version 4.0 in 1999.", "Licensed under version 4.0 in 1999."),
]


def test_redacts_pii_without_false_positives(spark):
    result_df = detect_pii(make_df(spark, "text string", [*REDACTION_CASES, (None,)]))
    assert_rows(
        result_df.select("text", "redacted_text"), [*REDACTION_CASES, (None, "")]
    )


def test_context_adjusts_score_without_dropping_base_pii_types():
    scores = [
        find_spans(f"{word} 1.2.3.4")[0].score for word in ("version", "see", "host")
    ]
    assert scores == [0.3, 0.6, 0.9]


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30))
def test_optimised_patterns_match_reference_patterns(fragments):
    text = "".join(fragments)
    actual = [span[:3] for span in find_spans(text, BASE_RECOGNISERS)]
    assert actual == list(brute_force.find_base_pii_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "a.", "a@", "1 ", "+1", "("])
def test_long_repetitive_input_takes_linear_time(unit):
    text = f"@ +1{unit * 300_000}.1.1.1"
    start_time = time.process_time()
    assert redact(text, find_spans(text))
    assert time.process_time() - start_time < 10
