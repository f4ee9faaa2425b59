"""Remove duplicate byte sequences using size-tiered suffix arrays in each shard.

A shard receives text in batches, in document order. For each batch it builds a suffix array,
merge-scans it against the existing levels to find long matches, and adds it as a new level.
Levels of equal size are merged, like carries in a binary counter, so ``n`` batches need at most
``log2(n) + 1`` levels. :mod:`meterlink.llm.repeats` partitions the text across shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from meterlink.llm.arrays import (
    RaggedArray,
    run_start_mask,
    intervals_to_mask,
    concat_ranges,
)
from meterlink.llm.repeats import RepeatSearch, ShardingConfig, remove_repeats

MATCH_BYTES = 50
DEFAULT_SHARDING = ShardingConfig(batch_bytes=1 << 18)


def remove_repeated_bytes(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    sharding: ShardingConfig = DEFAULT_SHARDING,
) -> DataFrame:
    """Remove every sequence of ``match_bytes`` bytes in ``text`` that occurs in a lower ``doc_id``.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal byte ranges, zero-based and end-exclusive) and ``kept_bytes`` (binary, because a
    removal may split a character). Matches are computed on the original input and never cross
    document boundaries.

    Null text is treated as empty, and long texts are not truncated. Rows that share an id, such as
    duplicate rows, are not deduplicated against each other. Rows with a null id have no ordering,
    so nothing is removed from them. Empty input returns no rows. Other columns are ignored.
    """
    search = RepeatSearch(
        ByteSequence, match_bytes, -(-match_bytes // 2), TieredSuffixIndex, sharding
    )
    column_mapping = {"size": "n_bytes", "kept": "kept_bytes"}
    return remove_repeats(docs, search).withColumnsRenamed(column_mapping)


class ByteSequence:
    """A batch of texts represented as sequences of bytes."""

    def __init__(self, texts: RaggedArray) -> None:
        self._data = texts.values
        self.offsets = texts.offsets

    def codes(self) -> np.ndarray:
        return self._data

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        return RaggedArray.cut(self._data, starts, ends)


@dataclass(frozen=True)
class SuffixArray:
    """Suffix offsets into a text, sorted by the first ``depth`` bytes of each suffix.

    Any longer match is a chain of ``depth``-byte matches, so a full sort is unnecessary. Suffixes
    with the same prefix are stored once, along with the earliest document containing that prefix.
    """

    text: np.ndarray
    suffixes: np.ndarray
    first_docs: np.ndarray
    depth: int
    batches: int = 1

    def prefixes(self) -> np.ndarray:
        return _extract_prefixes(self.text, self.suffixes, self.depth)

    def merge_scan(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in this level and in the sorted, distinct ``prefixes``."""
        combined, order = _merge_sorted(self.prefixes(), prefixes)
        is_left = order < len(self.suffixes)
        boundaries = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        left_indices = order[boundaries]
        right_indices = order[boundaries + 1]
        is_match = combined[left_indices] == combined[right_indices]
        return left_indices[is_match], right_indices[is_match] - len(self.suffixes)

    def merged(self, other: SuffixArray) -> SuffixArray:
        """Merge this level and ``other`` into a new level. Their prefixes must be disjoint."""
        _, order = _merge_sorted(self.prefixes(), other.prefixes())
        return SuffixArray(
            np.append(self.text, other.text),
            np.append(self.suffixes, other.suffixes + len(self.text))[order],
            np.append(self.first_docs, other.first_docs)[order],
            self.depth,
            self.batches + other.batches,
        )

    def compacted(self) -> SuffixArray:
        """Return a copy of this level that retains only the bytes covered by its prefixes."""
        is_covered = intervals_to_mask(
            self.suffixes, self.suffixes + self.depth, len(self.text)
        )
        new_offsets = np.cumsum(is_covered)[self.suffixes] - 1
        return SuffixArray(
            self.text[is_covered],
            new_offsets,
            self.first_docs,
            self.depth,
            self.batches,
        )


class TieredSuffixIndex:
    """A shard's suffix array levels, largest first. Duplicate text does not grow the index."""

    def __init__(self, depth: int) -> None:
        self._depth = depth
        self.levels: list[SuffixArray] = []

    def repeated_windows(
        self, fragments: ByteSequence, doc_ids: np.ndarray
    ) -> np.ndarray:
        text = fragments.codes()
        window_counts = np.diff(fragments.offsets) - self._depth + 1
        starts = concat_ranges(fragments.offsets[:-1], window_counts)
        window_docs = np.repeat(doc_ids, window_counts)

        # A stable sort puts the earliest document first among equal prefixes.
        prefixes = _extract_prefixes(text, starts, self._depth)
        order = np.argsort(prefixes, kind="stable")
        is_first = run_start_mask(prefixes[order])
        first_indices = order[is_first]

        first_docs = window_docs[first_indices]
        is_new = np.ones(len(first_indices), bool)
        prefixes = prefixes[first_indices]
        for level in self.levels:
            level_indices, batch_indices = level.merge_scan(prefixes)
            first_docs[batch_indices], is_new[batch_indices] = (
                level.first_docs[level_indices],
                False,
            )
        new_level = SuffixArray(
            text, starts[first_indices[is_new]], first_docs[is_new], self._depth
        )
        self._add(new_level.compacted())

        is_duplicate = np.empty(len(starts), bool)
        is_duplicate[order] = first_docs[np.cumsum(is_first) - 1] < window_docs[order]
        return is_duplicate

    def _add(self, level: SuffixArray) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            level = self.levels.pop().merged(level)
        self.levels.append(level)


def _extract_prefixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return ``depth`` bytes from each start, as fixed-length strings NumPy can sort and compare."""
    windows = np.ndarray(max(0, len(text) - depth + 1), f"S{depth}", text, strides=(1,))
    return windows[starts]


def _merge_sorted(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenation of two sorted arrays and its sort order, ``left`` first on ties."""
    combined = np.append(left, right)
    # The stable sort is a timsort, which finds the two runs and merges them in one linear pass.
    return combined, np.argsort(combined, kind="stable")
