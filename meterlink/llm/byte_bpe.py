"""Byte-level BPE encoding and decoding using a merge ranks file.

Texts are split by :mod:`meterlink.llm.pretokenizer`, and the merge result for each distinct piece
is cached per worker. Token ids and offsets are binary columns of little-endian unsigned 32-bit
integers, the format that training code memory-maps. No shuffle is required.

All functions process rows independently, so duplicate rows and null ids are preserved, and empty
input produces empty output. Other columns pass through unless an output column of the same name
replaces them. Each line of the ranks file holds a base64-encoded token and its id; the file is only
needed on the driver.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

from meterlink.llm.arrays import RaggedArray, lengths_to_offsets, row_sums
from meterlink.llm.piece_cache import TOKEN_ID_DTYPE, PieceCache
from meterlink.llm.pretokenizer import Pretokenizer
from meterlink.llm.tasks import with_python_columns, cache_per_worker

_CACHE_BYTES = 64 << 20
_ENCODED_SCHEMA = "n_tokens long, token_ids binary, token_offsets binary"


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize ``text``, adding the ``n_tokens``, ``token_ids`` and ``token_offsets`` columns.

    Each offset is the byte position where a token starts in the text. Null text is treated as
    empty, and there are no special tokens. Texts and pieces are never truncated, and ties between
    pairs are broken by merging the leftmost first.
    """
    get_codec = _broadcast_codec(docs, ranks_path)
    return with_python_columns(
        docs, lambda texts: get_codec().encode(texts), _ENCODED_SCHEMA
    )


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null input or unknown ids give null."""
    get_codec = _broadcast_codec(tokens, ranks_path)
    return with_python_columns(
        tokens,
        lambda ids: [get_codec().decode(ids)],
        "decoded binary",
        [col("token_ids")],
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    get_codec = _broadcast_codec(docs, ranks_path)

    def encode_and_decode(texts: pa.Array) -> tuple:
        counts, ids, offsets = get_codec().encode(texts)
        return counts, ids, offsets, get_codec().decode(ids)

    return with_python_columns(
        docs, encode_and_decode, f"{_ENCODED_SCHEMA}, decoded binary"
    )


def decode_range(
    tokens: DataFrame, ranks_path: str, start: Column, end: Column
) -> DataFrame:
    """Like :func:`decode`, but only for tokens whose ``token_offsets`` are in ``[start, end)``.

    A null bound leaves that side of the range unbounded.
    """
    get_codec = _broadcast_codec(tokens, ranks_path)

    def decode_batch(
        ids: pa.Array, offsets: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> list:
        positions = RaggedArray.from_arrow(offsets, TOKEN_ID_DTYPE)
        low, high = (
            np.repeat(bound.to_numpy(), positions.lengths) for bound in (starts, ends)
        )
        in_range = (low <= positions.values) & (positions.values < high)
        counts = row_sums(in_range, positions.offsets)
        selected_ids = RaggedArray(
            RaggedArray.from_arrow(ids, TOKEN_ID_DTYPE).values[in_range],
            lengths_to_offsets(counts),
        )
        return [
            get_codec().decode(
                pc.if_else(ids.is_valid(), selected_ids.to_binary(), None)
            )
        ]

    lengths_match = length("token_ids") == length("token_offsets")
    input_cols = [
        when(lengths_match, col("token_ids")),
        when(lengths_match, col("token_offsets")),
        coalesce(start.cast("long"), lit(0)),
        coalesce(end.cast("long"), lit(2**32)),
    ]
    return with_python_columns(tokens, decode_batch, "decoded binary", input_cols)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a ranks file. Tokens with lower ids are merged first."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair until no merges remain, and return the token ids."""
    if (piece_rank := ranks.get(piece)) is not None:
        return [piece_rank]
    size, get_rank = len(piece), ranks.get
    # Segments form a linked list indexed by start byte. An end of 0 marks a removed segment.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start : ends[start]]] for start in range(size) if ends[start]]


class _ByteBPECodec:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._pretokenizer = Pretokenizer()
        self._cache = PieceCache(self._merge_all, _CACHE_BYTES)
        # A sentinel row past the end of the vocabulary represents all out-of-range ids.
        ids = range(max(ranks.values()) + 2)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = RaggedArray.from_bytes(
            [id_to_token.get(token_id, b"") for token_id in ids]
        )
        self._unknown = np.array([token_id not in id_to_token for token_id in ids])

    def encode(self, texts: pa.Array) -> tuple:
        text_bytes = RaggedArray.from_arrow(texts)
        pieces, row_offsets = self._pretokenizer.split(text_bytes)
        ids = self._cache.token_ids(pieces).regroup(row_offsets)
        starts = lengths_to_offsets(self._tokens.lengths[ids.values])[:-1]
        starts -= np.repeat(text_bytes.offsets[:-1], ids.lengths)
        offsets = RaggedArray(starts.astype(TOKEN_ID_DTYPE), ids.offsets)
        return ids.lengths, ids.to_binary(), offsets.to_binary()

    def decode(self, token_ids: pa.Array) -> pa.Array:
        rows = RaggedArray.from_arrow(token_ids, TOKEN_ID_DTYPE)
        ids = np.minimum(rows.values, len(self._tokens) - 1)
        is_valid = pc.and_(
            token_ids.is_valid(), row_sums(self._unknown[ids], rows.offsets) == 0
        )
        return pc.if_else(
            is_valid, self._tokens.take(ids).regroup(rows.offsets).to_binary(), None
        )

    def _merge_all(self, pieces: list[bytes]) -> list[bytes]:
        merged_ids = (merge_pairs(piece, self._ranks) for piece in pieces)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in merged_ids]


def _broadcast_codec(df: DataFrame, ranks_path: str) -> Callable[[], _ByteBPECodec]:
    return cache_per_worker(df.sparkSession, _ByteBPECodec, read_ranks(ranks_path))
