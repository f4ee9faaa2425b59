"""Cache token ids so each distinct word is tokenised once, since most words are repeats."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from meterlink.llm.arrays import RaggedArray

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 128 << 20

# Per-entry memory overhead: two bytes objects and a dict slot, excluding the payload.
_ENTRY_BYTES = 120


class PieceCache:
    """Memory-bounded cache mapping text pieces to token ids.

    ``encode`` takes a list of pieces and returns the ids of each, packed as ``TOKEN_ID_DTYPE``.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], list[bytes]], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode = encode
        self._free_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}

    def token_ids(self, pieces: RaggedArray) -> RaggedArray:
        """Return one row of token ids per piece."""
        unique_pieces, indices = pieces.distinct()
        keys = unique_pieces.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, keys))
        miss_indices = [idx for idx, ids in enumerate(packed_ids) if ids is None]
        for idx, ids in zip(
            miss_indices, self._encode([keys[i] for i in miss_indices]), strict=True
        ):
            packed_ids[idx] = ids
            # No eviction: frequent pieces appear early, so skipping inserts when full costs little.
            if (
                entry_size := len(keys[idx]) + len(ids) + _ENTRY_BYTES
            ) <= self._free_bytes:
                self._known[keys[idx]] = ids
                self._free_bytes -= entry_size
        return RaggedArray.from_bytes(packed_ids, TOKEN_ID_DTYPE).take(indices)
