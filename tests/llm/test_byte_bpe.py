"""Tests for pre-tokenisation and byte-level BPE, using regex and tiktoken as references."""

import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, sha2

from meterlink.llm import byte_bpe
from meterlink.llm.arrays import RaggedArray
from meterlink.llm.inputs import BYTE_RANKS, tokenizer_path
from meterlink.llm.pretokenizer import Pretokenizer
from tests.llm import brute_force
from tests.support.compare import assert_rows
from tests.support.frames import make_df


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text("''stmdrevlS  \n\xa0\x1c1²!é字😀", max_size=16), max_size=4)
)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(
        RaggedArray.from_bytes([text.encode() for text in texts])
    )
    actual = pa.ListArray.from_arrays(
        offsets, pieces.to_binary().cast(pa.string())
    ).to_pylist()
    assert actual == [regex.findall(brute_force.SPLIT_PATTERN, text) for text in texts]


def test_encode_matches_tiktoken_for_unicode_and_long_pieces(spark):
    code_points = [*range(0x20000), *range(0x20000, sys.maxunicode + 1, 97)]
    unicode_text = "".join(
        f"{chr(cp)}'s" for cp in code_points if not 0xD800 <= cp < 0xE000
    )
    texts = [unicode_text, "ab" * 20_000, " " * 5_000 + "x", "7" * 9_000]
    encoded_df = byte_bpe.encode(
        make_df(spark, "text string", zip(texts)), tokenizer_path(BYTE_RANKS)
    )
    expected = map(
        brute_force.packed,
        brute_force.build_byte_encoding().encode_ordinary_batch(texts),
    )
    assert_rows(
        encoded_df.select(sha2("token_ids", 256)),
        zip(map(brute_force.sha256, expected)),
    )


def test_decode_range_selects_tokens_by_byte_offset(spark):
    ranks_path = tokenizer_path(BYTE_RANKS)
    cases = [
        ("one two three", 3, 7, b" two"),
        ("one two", None, 3, b"one"),
        (None, 0, 9, b""),
    ]
    encoded_df = byte_bpe.encode(
        make_df(spark, "text string, start int, end int", cases), ranks_path
    )
    decoded_df = byte_bpe.decode_range(encoded_df, ranks_path, col("start"), col("end"))
    assert_rows(decoded_df.select("text", "start", "end", "decoded"), cases)


def test_null_and_unknown_ids_decode_to_null(spark):
    cases = [
        (None, None),
        (brute_force.packed([0, 99_999]), None),
        (brute_force.packed([0]), b"!"),
    ]
    tokens_df = make_df(spark, "token_ids binary", cases)
    assert_rows(byte_bpe.decode(tokens_df, tokenizer_path(BYTE_RANKS)), cases)
