"""Tests for the edit distance join (at most two edits) against an all-pairs reference."""

from functools import cache
from random import Random

import pytest

from meterlink.operators.similarity import (
    EVEN_SEGMENTS,
    SERIAL_SEGMENTS,
    edit_distance_join,
)
from tests.support.compare import assert_rows
from tests.support.frames import make_df

ALPHABET = "01ä😀"


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@cache
def texts_and_pairs():
    """Return probes, targets and the expected pairs within edit distance 2.

    Targets are short strings of length 0 to 11 and codes that share a long prefix.
    """
    rng = Random(3)

    def make_random_string(length):
        return "".join(rng.choices(ALPHABET, k=length))

    def apply_random_edit(text):
        pos = rng.randint(0, len(text))
        return (
            text[:pos]
            + make_random_string(rng.randint(0, 1))
            + text[pos + rng.randint(0, 1) :]
        )

    targets = {make_random_string(n % 12) for n in range(90)} | {
        f"DE00011100000000{make_random_string(4)}" for _ in range(90)
    }
    probes = {
        apply_random_edit(apply_random_edit(target)) for target in sorted(targets)
    }
    pairs = [
        (p, t, d)
        for p in probes
        for t in targets
        if (d := reference_edit_distance(p, t)) <= 2
    ]
    return probes, targets, pairs


@pytest.mark.parametrize(
    ("segments", "crowd_size"), [(SERIAL_SEGMENTS, 1000), (EVEN_SEGMENTS, 2)]
)
def test_join_finds_all_pairs_regardless_of_bucketing(spark, segments, crowd_size):
    probes, targets, expected = texts_and_pairs()
    result_df = edit_distance_join(
        make_df(spark, "probe string", zip(probes)),
        make_df(spark, "target string", zip(targets)),
        segments=segments,
        crowd_size=crowd_size,
    )
    assert_rows(result_df, expected)


def test_join_only_matches_rows_with_same_blocking_key(spark):
    probes_df = make_df(
        spark, "area int, probe string", [(1, "wiesental"), (2, "wiesental")]
    )
    targets_df = make_df(
        spark, "area int, target string", [(1, "wisental"), (3, "wiesental")]
    )
    assert_rows(
        edit_distance_join(probes_df, targets_df, ["area"]),
        [(1, "wiesental", "wisental", 1)],
    )
