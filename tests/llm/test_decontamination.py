"""Tests for Wu-Manber search and benchmark decontamination against a brute-force reference."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlink.llm.decontamination import WuManber, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import BENCHMARK, DOCS_SCHEMA, make_edge_case_documents
from tests.support.compare import assert_rows
from tests.support.frames import fail_first_attempt, make_df, get_physical_plan


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(0, 999), length=st.integers(1, 10), size=st.integers(0, 600))
def test_wu_manber_finds_all_occurrences(seed, length, size):
    rng = np.random.default_rng(seed)
    source = rng.integers(0, 2 + seed % 9, 700)
    patterns = np.unique(
        [source[pos : pos + length] for pos in rng.integers(0, 690, 5)], axis=0
    )
    text = source[:size]
    matches = [
        pair
        for batch in WuManber(patterns).search(text)
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(matches) == [
        (start, pattern_id)
        for start, window in enumerate(
            brute_force.sliding_windows(text.tolist(), length)
        )
        for pattern_id, pattern in enumerate(patterns.tolist())
        if window == pattern
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_matches_are_independent_of_benchmark_partitioning(spark, part_bytes):
    rng = Random(1)
    items = [(f"q{n}", " ".join(rng.choices("abcdE", k=n % 8 + 2))) for n in range(20)]
    docs = [(n, ",".join(rng.choices("aBcdef", k=n))) for n in range(60)]
    benchmark_df = make_df(spark, "item_id string, text string", items)
    result_df = find_contamination(
        make_df(spark, DOCS_SCHEMA, docs), benchmark_df, 4, part_bytes
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows(
        result_df.drop("text", "contaminated"),
        brute_force.benchmark_hits(docs, items, 4),
    )


def test_empty_benchmark_has_no_matches(spark):
    benchmark_df = make_df(spark, "item_id long, text string", [])
    result_df = find_contamination(
        make_df(spark, DOCS_SCHEMA, [(1, "a b")]), benchmark_df
    )
    assert_rows(result_df, [(1, "a b", 2, [], [], False)])


def test_large_benchmark_is_not_collected_and_corpus_is_materialised_once(
    spark, monkeypatch, tmp_path
):
    docs_df = make_df(spark, DOCS_SCHEMA, make_edge_case_documents())
    benchmark_df = make_df(
        spark, "item_id long, text string", [*BENCHMARK, (14, "ab " * 12), (15, "a")]
    )
    expected = find_contamination(docs_df, benchmark_df).collect()
    assert sum(row.contaminated for row in expected) >= 4

    monkeypatch.setattr(
        type(docs_df), "toArrow", lambda _: pytest.fail("the benchmark was collected")
    )
    monkeypatch.setattr("meterlink.runtime._scratch_root", lambda _: str(tmp_path))
    result_df = find_contamination(
        fail_first_attempt(docs_df), benchmark_df, part_bytes=100
    )
    assert sorted(map(repr, result_df.collect())) == sorted(map(repr, expected))
    stored_columns = [
        spark.read.parquet(str(path)).columns for path in tmp_path.iterdir()
    ]
    assert sum("row" in columns for columns in stored_columns) == 1


def test_large_benchmark_without_words_has_no_matches(spark):
    benchmark_df = make_df(spark, "item_id long, text string", [(1, "?!"), (2, None)])
    result_df = find_contamination(
        make_df(spark, DOCS_SCHEMA, [(1, "a b")]), benchmark_df, part_bytes=1
    )
    assert_rows(result_df, [(1, "a b", 2, [], [], False)])
