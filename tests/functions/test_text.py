"""Test whitespace stripping and record hashing against pure-Python reference implementations."""

from hypothesis import given, settings
from hypothesis import strategies as st

from meterlink.functions.text import (
    WHITE_SPACE,
    WHITE_SPACE_CLASS,
    first_non_empty,
    is_not_blank,
    record_hash,
    strip,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df
from tests.support.plain_loads import content_hash

TEXTS = st.none() | st.text(
    WHITE_SPACE + "\0!a~\x7fàß😀\N{ZERO WIDTH SPACE}", max_size=4
)


def test_strip_matches_python_whitespace_handling(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    df = make_df(spark, "text string", [(f"{c}a{c}a{c}",) for c in characters])
    actual = df.select(strip("text"), df.text.rlike(f"[{WHITE_SPACE_CLASS}]"))
    assert_rows(actual, [(f"{c}a{c}a{c}".strip(), c.isspace()) for c in characters])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(st.tuples(TEXTS, TEXTS, TEXTS), min_size=30, max_size=60))
def test_record_hash_matches_reference(spark, rows):
    hashes = make_df(spark, "a string, b string, `c.d` string", rows).select(
        record_hash(["a", "b", "c.d"])
    )
    assert_rows(hashes, [(content_hash(row),) for row in rows])


def test_record_hash_stays_compatible_with_stored_hashes(spark):
    rows = [("SAN1", "SEL1", "M1"), ("SAN5", None, "M4")]
    df = make_df(spark, "a string, b string, c string", rows)
    assert collect_rows(df.select(record_hash(df.columns))) == [
        ("21e528309c33a64ecf9468e76d342d197dab539630fe28d6f281c34f4899cbdd",),
        ("331547d8713d074293ab8cbebc94b5ca6782b34901b87d0c5353ba5dc7df5370",),
    ]


def test_blank_check_trims_only_spaces_and_fallback_skips_only_null_or_empty(spark):
    df = make_df(
        spark, "a string, b string", [(None, "x"), ("", ""), ("  ", "x"), ("\t", "x")]
    )
    assert collect_rows(df.select(is_not_blank("a"), first_non_empty(["a", "b"]))) == [
        (False, "x"),
        (False, None),
        (False, "  "),
        (True, "\t"),
    ]
