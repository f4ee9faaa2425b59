"""Tests for both substring deduplication indexes and their sharding, against brute force."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlink.llm import anchors
from meterlink.llm.arrays import RaggedArray, lengths_to_offsets
from meterlink.llm.fm_index import WaveletTree
from meterlink.llm.repeats import ShardingConfig
from meterlink.llm.substring_dedup import (
    ShardIndex,
    WordSequence,
    remove_repeated_words,
)
from meterlink.llm.suffix_dedup import (
    ByteSequence,
    TieredSuffixIndex,
    remove_repeated_bytes,
)
from meterlink.llm.tasks import ddl_to_arrow_schema, build_record_batch
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, prose
from tests.support.compare import assert_rows
from tests.support.frames import (
    fail_first_attempt,
    make_df,
    get_physical_plan,
    get_shuffled_columns,
)

TINY_SHARDING = ShardingConfig(block_bytes=3_000, shard_fragments=12, batch_bytes=400)
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.mark.parametrize(
    ("index", "read", "spelling"),
    [
        (TieredSuffixIndex, ByteSequence, (b"\0", b"a", b"\xff")),
        (ShardIndex, WordSequence, (b"a ", b"aa ", b"b ")),
    ],
)
@hypothesis_settings
@given(data=st.data(), window=st.integers(1, 6))
def test_index_flags_windows_seen_in_earlier_documents(
    index, read, spelling, data, window
):
    symbols = st.lists(st.integers(0, 2), min_size=window, max_size=40).map(tuple)
    fragments = sorted(
        data.draw(st.lists(st.tuples(st.integers(-2, 4), symbols), min_size=1))
    )
    boundaries = sorted(
        {0, len(fragments), *data.draw(st.lists(st.integers(0, len(fragments))))}
    )

    shard, actual = index(window), []
    for start, end in pairwise(boundaries):
        doc_ids, batch = zip(*fragments[start:end], strict=True)
        texts = RaggedArray.from_bytes(
            [b"".join(spelling[symbol] for symbol in fragment) for fragment in batch]
        )
        actual += shard.repeated_windows(read(texts), np.array(doc_ids)).tolist()
    first_doc_ids = {}
    assert actual == [
        first_doc_ids.setdefault(ngram, doc_id) < doc_id
        for doc_id, fragment in fragments
        for ngram in brute_force.sliding_windows(fragment, window)
    ]


def test_suffix_index_merges_same_tier_levels_and_stores_duplicates_once():
    index = TieredSuffixIndex(4)
    for doc_id in range(11):
        index.repeated_windows(
            ByteSequence(RaggedArray.from_bytes([b"abcdefgh"])), np.array([doc_id])
        )
    assert [(level.batches, len(level.text)) for level in index.levels] == [
        (8, 8),
        (2, 0),
        (1, 0),
    ]


def test_wavelet_tree_rank_and_compression_ratio():
    rng = np.random.default_rng(1)
    _, sequence = np.unique(rng.zipf(1.5, 4_096), return_inverse=True)
    tree = WaveletTree(sequence, lengths_to_offsets(np.bincount(sequence)))
    symbols = rng.choice(sequence, 300)
    lengths = np.append(rng.integers(0, 4_096, 299), 4_096)
    expected = [
        (sequence[:end] == symbol).sum()
        for symbol, end in zip(symbols, lengths, strict=True)
    ]
    assert tree.rank(symbols, lengths)[0].tolist() == expected
    assert tree.bit_count < 0.6 * len(sequence) * np.log2(sequence.max())


@hypothesis_settings
@given(
    st.lists(st.text("ab", max_size=60).map(str.encode), min_size=1), st.integers(1, 5)
)
def test_anchor_runs_cover_each_window_once_with_consistent_keys(texts, anchor_length):
    rows = RaggedArray.from_bytes(texts)
    key_by_window = {}
    windows = []
    runs = anchors.find_anchor_runs(rows.values, rows.offsets, 5, anchor_length, 3)
    for row, start, count, key in zip(*runs, strict=True):
        assert 1 <= count <= 5
        for window in brute_force.sliding_windows(
            rows.values[start : start + count + 4].tobytes(), 5
        ):
            assert key_by_window.setdefault(window, key) == key
            windows.append((row, window))
    windows_by_row = (brute_force.sliding_windows(text, 5) for text in texts)
    assert windows == [
        (row, window)
        for row, row_windows in enumerate(windows_by_row)
        for window in row_windows
    ]


def test_hot_anchor_is_salted_evenly_across_batches(spark):
    def make_packet_batch(block):
        keys = np.array([7, 100 + block, 8][: 3 if block in (0, 29) else 2])
        runs = anchors.AnchorRuns(np.zeros_like(keys), keys, keys, keys)
        schema = ddl_to_arrow_schema(anchors.PACKET_SCHEMA)
        return build_record_batch(anchors.build_count_packets(block, runs), schema)

    assignments = anchors._aggregate_anchor_counts(
        map(make_packet_batch, range(30)), crowd=10
    )
    blocks, tags, salts = map(np.concatenate, zip(*assignments, strict=True))
    assert sorted(blocks[tags == 7]) == list(range(30))
    assert np.bincount(salts[tags == 7]).tolist() == [0, 10, 10, 10]
    assert (tags[tags != 7].tolist(), salts[tags != 7].tolist()) == ([8, 8], [0, 0])


@pytest.fixture(scope="module")
def crowded():
    """Return a skewed corpus with random document IDs.

    About a third of the texts are exact duplicates and another third share one passage.
    The rest are ordinary prose or periodic text.
    """
    texts = [prose(0, 40)] * 40
    texts += [f"{prose(n, 9)} {prose(1, 20)} {prose(n % 7, 9)}" for n in range(40)]
    texts += [prose(n, 30) for n in range(30)] + ["na " * (10 * n) for n in range(15)]
    return list(zip(Random(1).choices(range(110), k=len(texts)), texts, strict=True))


def test_byte_dedup_with_salted_shards_matches_brute_force(spark, crowded):
    deduped_df = remove_repeated_bytes(
        fail_first_attempt(make_df(spark, DOCS_SCHEMA, crowded)), sharding=TINY_SHARDING
    )
    columns = (
        "doc_id",
        "n_bytes",
        "n_removed",
        "size(removed_spans)",
        "sha2(kept_bytes, 256)",
    )
    assert_rows(deduped_df.selectExpr(*columns), brute_force.repeated_bytes(crowded))


def test_word_dedup_with_salted_shards_matches_brute_force(spark, crowded):
    deduped_df = remove_repeated_words(
        fail_first_attempt(make_df(spark, DOCS_SCHEMA, crowded)), sharding=TINY_SHARDING
    )
    columns = ("doc_id", "n_words", "n_removed", "sha2(kept_text, 256)")
    assert_rows(deduped_df.selectExpr(*columns), brute_force.repeated_words(crowded))


def test_returns_removed_spans_and_remaining_text(spark):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(2, "x a b\tc d y  b c d"), (1, "a b c d"), (3, "d x a")]
    )
    deduped_df = remove_repeated_words(docs_df, 3)
    assert_rows(
        deduped_df.select(
            "doc_id", "removed_spans.start", "removed_spans.end", "kept_text"
        ),
        [(1, [], [], "a b c d"), (2, [1, 6], [5, 9], "x y"), (3, [], [], "d x a")],
    )


def test_bucketed_corpus_is_read_without_shuffle(spark):
    tables_before = spark.catalog.listTables()
    docs_df = make_df(spark, DOCS_SCHEMA, [(n, prose(n % 10)) for n in range(20)])
    deduped_df = remove_repeated_words(docs_df, sharding=TINY_SHARDING)
    block_files = [path for path in deduped_df.inputFiles() if "/blocks-" in path]
    assert block_files and spark.read.parquet(*block_files).count() == 20
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(deduped_df)
    assert get_shuffled_columns(deduped_df, "/blocks-") == []
    assert_rows(
        deduped_df.filter("kept_text = ''").select("doc_id"),
        [(n,) for n in range(10, 20)],
    )
    assert spark.catalog.listTables() == tables_before
