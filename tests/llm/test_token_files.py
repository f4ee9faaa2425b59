"""Tests for Simple-8b encoding and for reading and writing token files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32

from meterlink.llm import simple8b
from meterlink.llm.arrays import RaggedArray
from meterlink.llm.inputs import WORD_TOKENIZER, tokenizer_path
from meterlink.llm.piece_cache import PieceCache
from meterlink.llm.token_files import _Encoder, read_token_files, write_token_files
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, prose
from tests.support.compare import assert_rows
from tests.support.frames import make_df

values_of_any_width = st.integers(0, 64).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)
runs_of_values = st.lists(
    st.tuples(values_of_any_width, st.integers(1, 700)), max_size=12
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(runs=runs_of_values, cuts=st.tuples(st.floats(0, 1), st.floats(0, 1)))
def test_simple8b_round_trips_arbitrary_ranges(runs, cuts):
    values = np.array([value for value, count in runs for _ in range(count)], np.uint64)
    packed = simple8b.pack(values)
    for start, end in (
        (0, len(values)),
        sorted(int(fraction * len(values)) for fraction in cuts),
    ):
        assert (
            simple8b.unpack(packed, start, end).tolist() == values[start:end].tolist()
        )


@pytest.mark.parametrize(
    ("value", "count", "escapes"),
    [(0, 240, 0), (1, 60, 0), (255, 7, 0), (2**15, 3, 0), (2**60, 1, 1)],
)
def test_simple8b_packs_words_to_capacity(value, count, escapes):
    packed = simple8b.pack(np.full(count, value, np.uint64))
    assert (len(packed.words), len(packed.escapes)) == (1, escapes)
    assert len(simple8b.pack(np.full(count + 1, value, np.uint64)).words) == 2


def test_simple8b_round_trips_large_mixed_width_array():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 2_200_000, np.uint64)
    values >>= rng.integers(0, 64, len(values), np.uint64)
    assert np.array_equal(
        simple8b.unpack(simple8b.pack(values), 0, len(values)), values
    )


def test_full_cache_returns_same_token_ids():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces)
        return [brute_force.packed(list(piece)) for piece in pieces]

    cache = PieceCache(encode, max_bytes=200)
    pieces = RaggedArray.from_bytes([b"ab", b"c", b"ab", b""])
    for _ in range(2):
        assert cache.token_ids(pieces).to_lists().to_pylist() == [
            [97, 98],
            [99],
            [97, 98],
            [],
        ]
    assert cache_misses == [b"ab", b"c", b"", b"c", b""]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(tokenizer_path(WORD_TOKENIZER)).read_text("utf-8")
    return [_Encoder(tokenizer_json, by_word) for by_word in (True, False)]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text("aJsßÉµª'.,1 \n\x1c\xa0\u0301\u030cΣ😀") | st.text(), min_size=1
    )
)
def test_encoding_by_word_matches_full_text_encoding(encoders, texts):
    by_word_ids, full_text_ids = (
        encoder.encode(pa.array(texts)).to_lists().to_pylist() for encoder in encoders
    )
    assert by_word_ids == full_text_ids


def test_document_order_is_preserved_across_files(spark, tmp_path):
    rows = [(n * 37 % 101, prose(n, 20_000 if n < 12 else n)) for n in range(101)]
    output_dir = str(tmp_path / "tokens")
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        make_df(spark, DOCS_SCHEMA, rows),
        output_dir,
        tokenizer,
        2,
        True,
        tokens_per_file=1_000,
    )
    assert len(files := sorted(Path(output_dir).glob("*.s8b"))) > 1

    (Path(output_dir) / "left-by-a-lost-task.s8b").write_bytes(b"made-up debris")
    tokens_df = read_token_files(spark, output_dir).withColumn(
        "token_ids", crc32("token_ids")
    )
    assert_rows(tokens_df, brute_force.stored_tokens(rows))

    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, DOCS_SCHEMA, rows), output_dir, tokenizer, 2)
    files[0].write_bytes(files[0].read_bytes()[:-8])
    with pytest.raises(Exception, match="incomplete"):
        read_token_files(spark, output_dir).count()


def test_encoding_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            make_df(spark, DOCS_SCHEMA, []),
            str(tmp_path / "t"),
            tokenizer,
            2,
            by_word=True,
        )
