"""Separate content and metadata feature views of each document, used for co-training."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

from meterlink.llm.arrays import (
    RaggedArray,
    run_start_mask,
    offsets_to_row_indices,
    splitmix64,
)
from meterlink.llm.columns import sanitized_text
from meterlink.llm.tasks import with_python_columns
from meterlink.llm.text import split_words, hash_words

VIEWS = ("content", "metadata")

_FEATURE_DTYPE = np.dtype("<f2")
_WORD_BUCKETS = 128
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 8
# Byte classes whose bigrams capture writing style. Unlisted bytes share one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)


def with_feature_views(docs: DataFrame) -> DataFrame:
    """Add the ``content`` and ``metadata`` feature vectors as binary columns.

    The content view covers the words, character style and lexical diversity of ``text``. The
    metadata view has no word features: it uses only ``source``, ``lang``, ``n_chars`` and the page
    size and layout. Missing metadata columns are treated as null, which is a valid feature value.
    """

    def column_or_null(name: str) -> Column:
        return col(name) if name in docs.columns else lit(None)

    def hash_bucket(name: str, num_buckets: int) -> Column:
        return pmod(xxhash64(column_or_null(name).cast("string")), lit(num_buckets))

    inputs = [
        sanitized_text(),
        hash_bucket("source", _SOURCE_BUCKETS),
        hash_bucket("lang", _LANGUAGE_BUCKETS),
        greatest(column_or_null("n_chars").try_cast("long"), lit(0)),
    ]
    return with_python_columns(
        docs, _compute_views, "content binary, metadata binary", inputs
    )


def to_feature_matrix(view: pa.Array) -> np.ndarray:
    """Decode a view into a matrix with one feature vector per row. The view must not be empty."""
    return (
        RaggedArray.from_arrow(view, _FEATURE_DTYPE)
        .values.reshape(len(view), -1)
        .astype(np.float32)
    )


def _compute_views(
    texts: pa.Array, sources: pa.Array, languages: pa.Array, sizes: pa.Array
) -> list:
    pages = texts.cast(pa.large_binary()).to_pylist()
    compressor = zstandard.ZstdCompressor(level=1)
    metadata = [
        np.eye(_SOURCE_BUCKETS)[sources.to_numpy()],
        np.eye(_LANGUAGE_BUCKETS)[languages.to_numpy()],
        np.log1p(sizes.to_numpy()),
        np.array([_layout(page, compressor) for page in pages]),
    ]
    return [
        _pack_features(_extract_content_features(RaggedArray.from_arrow(texts))),
        _pack_features(metadata),
    ]


def _pack_features(columns: list[np.ndarray]) -> pa.Array:
    matrix = np.column_stack(columns).astype(_FEATURE_DTYPE)
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def _extract_content_features(texts: RaggedArray) -> list[np.ndarray]:
    words, offsets = split_words(texts)
    hashes = hash_words(words)
    rows = offsets_to_row_indices(offsets)
    word_counts = np.maximum(np.diff(offsets), 1)
    prev_hashes = np.where(run_start_mask(rows), 0, np.roll(hashes, 1))

    def distinct_ratio(ngram_hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(rows << 40 | (ngram_hashes >> 24).astype(np.int64))
        return (
            np.bincount(keys[run_start_mask(keys)] >> 40, minlength=len(texts))
            / word_counts
        )

    # Every word ends in a space, so no byte bigram depends on the preceding document.
    byte_classes = np.frombuffer(
        words.values.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    bigrams = np.roll(byte_classes, 1) * _NUM_BYTE_CLASSES + byte_classes
    return [
        _sqrt_bucket_frequencies(
            rows, (hashes % _WORD_BUCKETS).astype(int), len(texts), _WORD_BUCKETS
        ),
        _sqrt_bucket_frequencies(
            words.regroup(offsets).owners, bigrams, len(texts), _NUM_BYTE_CLASSES**2
        ),
        distinct_ratio(hashes),
        distinct_ratio(hashes ^ splitmix64(prev_hashes)),
        np.bincount(rows[hashes == prev_hashes], minlength=len(texts)) / word_counts,
        word_counts**-0.5,
    ]


def _sqrt_bucket_frequencies(
    rows: np.ndarray, buckets: np.ndarray, num_rows: int, num_buckets: int
) -> np.ndarray:
    """Return the square roots of relative bucket frequencies, so non-empty rows have unit L2 norm."""
    counts = np.bincount(
        rows * num_buckets + buckets, minlength=num_rows * num_buckets
    ).reshape(-1, num_buckets)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _layout(page: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, ...]:
    lines, size = page.split(b"\n"), len(page) + 1
    compression_ratio = min(1.0, len(compressor.compress(page)) / size)
    return (
        np.log(size),
        size**-0.5,
        np.log(len(lines)),
        np.log1p(max(map(len, lines))),
        len(set(lines)) / len(lines),
        sum(line.endswith(b".") for line in lines) / len(lines),
        page.count(b" ") / size,
        page.count(b"|") / size,
        compression_ratio,
        np.log(compression_ratio),
    )
