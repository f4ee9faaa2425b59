"""Vectorised word and character operations on batches of UTF-8 text."""

from __future__ import annotations

import sys
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterlink.llm.arrays import RaggedArray

SPACE = 0x20
ASCII_WHITE_SPACE = b" \t\n\x0b\x0c\r"
# The characters with the Unicode property White_Space.
UNICODE_WHITE_SPACE = (
    *ASCII_WHITE_SPACE,
    *(
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ),
)

OTHER, LETTER, NUMBER, WHITE_SPACE = range(4)


class TokenizedTexts(NamedTuple):
    """The space-terminated words of a batch of texts, and the word offset of each text."""

    spelled: RaggedArray
    offsets: np.ndarray


def build_translation_table(
    separators: Iterable[int] = ASCII_WHITE_SPACE, lower_case: bool = False
) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    separators = set(separators)
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


def split_words(
    texts: RaggedArray, table: bytes = build_translation_table()
) -> TokenizedTexts:
    """Apply a table from :func:`build_translation_table` to the texts and split them on spaces."""
    terminated = texts.terminated(SPACE)
    data = np.frombuffer(terminated.values.tobytes().translate(table), np.uint8)
    is_word_byte = data != SPACE
    is_word_end = np.zeros_like(is_word_byte)
    is_word_end[1:] = is_word_byte[:-1] & ~is_word_byte[1:]
    word_bytes = data[is_word_byte | is_word_end]
    word_offsets = np.append(0, np.flatnonzero(word_bytes == SPACE) + 1)
    text_offsets = np.searchsorted(np.flatnonzero(is_word_end), terminated.offsets)
    return TokenizedTexts(RaggedArray(word_bytes, word_offsets), text_offsets)


def hash_words(words: RaggedArray) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    distinct_words, indices = words.distinct()
    hashes = map(
        xxhash.xxh3_64_intdigest, distinct_words.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(distinct_words))[indices]


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 data."""
    return np.flatnonzero((data & 0xC0) != 0x80)


def decode_code_points(texts: RaggedArray) -> RaggedArray:
    """Decode UTF-8 texts into rows of code points."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    continuation_offsets = np.flatnonzero((texts.values & 0xC0) == 0x80)
    return RaggedArray(
        code_points,
        texts.offsets - np.searchsorted(continuation_offsets, texts.offsets),
    )


def all_characters() -> pa.Array:
    """Return one string per code point, in order, with surrogates replaced by U+0000."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    return (
        RaggedArray(data, np.append(character_starts(data), len(data)))
        .to_binary()
        .cast(pa.string())
    )


def character_classes() -> np.ndarray:
    """Classify every code point as ``LETTER``, ``NUMBER``, ``WHITE_SPACE`` or ``OTHER``.

    Letters and numbers are categories L and N in the Unicode version bundled with Arrow.
    """
    characters = all_characters()
    classes = np.full(len(characters), OTHER, np.uint8)
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    classes[list(UNICODE_WHITE_SPACE)] = WHITE_SPACE
    return classes
