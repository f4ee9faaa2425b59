"""An FM-index over integer symbols with vectorized multi-pattern search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from meterlink.llm.arrays import RaggedArray, run_start_mask, lengths_to_offsets

SEPARATOR = 0

_LEAF = -1


class BitVector:
    """Packed bit vector with a prefix popcount per 64-bit word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._words = np.append(self._words, np.uint64(0))
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        prefix_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & prefix_mask
        )


class _WaveletLevel(NamedTuple):
    """One level of a wavelet tree, with the bits of all its nodes concatenated."""

    bits: BitVector
    splits: np.ndarray
    starts: np.ndarray
    ones_before: np.ndarray
    children: np.ndarray


class WaveletTree:
    """Wavelet tree for rank queries over a sequence, storing one bit per symbol per level.

    Each node splits its symbol range at the frequency-weighted median. This keeps frequent symbols
    near the root, so the number of bits per symbol is close to the sequence's entropy.
    ``cum_counts[s]`` is the number of symbols less than ``s``, for ``s`` up to the alphabet size.
    """

    def __init__(self, sequence: np.ndarray, cum_counts: np.ndarray) -> None:
        self._levels: list[_WaveletLevel] = []
        self.bit_count = 0
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        while len(low) and high[0] - low[0] > 1:
            sizes = cum_counts[high] - cum_counts[low]
            splits = np.searchsorted(cum_counts, cum_counts[low] + sizes // 2).clip(
                low + 1, high - 1
            )
            goes_right = sequence >= np.repeat(splits, sizes)
            bits = BitVector(goes_right)
            starts = lengths_to_offsets(sizes)[:-1]
            self.bit_count += len(sequence)

            # The next level stores all left children, then all right children, excluding leaves.
            low = np.append(low, splits)
            high = np.append(splits, high)
            is_internal = high - low > 1
            children = np.where(is_internal, np.cumsum(is_internal) - 1, _LEAF)
            self._levels.append(
                _WaveletLevel(bits, splits, starts, bits.rank(starts), children)
            )
            sequence = np.append(sequence[~goes_right], sequence[goes_right])
            sequence = sequence[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]

    def rank(
        self, symbols: np.ndarray, *prefix_lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Count each symbol's occurrences in its prefix, for every array of prefix lengths."""
        ranks = [lengths.copy() for lengths in prefix_lengths]
        query_ids = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        for level in self._levels:
            if not len(query_ids):
                break
            goes_right = symbols >= level.splits[nodes]
            starts, ones_before = level.starts[nodes], level.ones_before[nodes]
            ones = [
                level.bits.rank(starts + lengths) - ones_before
                for lengths in prefix_lengths
            ]
            counts = zip(ones, prefix_lengths, strict=True)
            prefix_lengths = [
                np.where(goes_right, right, total - right) for right, total in counts
            ]
            nodes = level.children[nodes + goes_right * len(level.splits)]

            if len(done := np.flatnonzero(nodes == _LEAF)):
                for rank, lengths in zip(ranks, prefix_lengths, strict=True):
                    rank[query_ids[done]] = lengths[done]
                active = np.flatnonzero(nodes != _LEAF)
                state = (query_ids, nodes, symbols, *prefix_lengths)
                query_ids, nodes, symbols, *prefix_lengths = (
                    values[active] for values in state
                )
        return ranks


class RangeMinimumTree:
    """Checks whether ranges of an array contain a value below a given bound."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        found = np.zeros(len(starts), bool)
        query_ids = np.arange(len(starts))
        for values in self._levels:
            active = np.flatnonzero((starts < ends) & ~found[query_ids])
            if not len(active):
                break
            query_ids = query_ids[active]
            starts = starts[active]
            ends = ends[active]
            found[query_ids] = (
                np.minimum(values[starts], values[ends - 1]) < bounds[query_ids]
            )
            starts, ends = (starts + 1) >> 1, ends >> 1
        return found


class FMIndex:
    """Stores the Burrows-Wheeler transform of the input texts and the document id of each suffix.

    Symbols must be consecutive integers starting at 1. The original texts are not stored.
    """

    def __init__(self, texts: RaggedArray, doc_ids: np.ndarray) -> None:
        corpus = texts.terminated(SEPARATOR)
        suffix_array = _sort_suffixes(corpus.values, int(texts.lengths.max()))
        self._smaller = lengths_to_offsets(np.bincount(corpus.values))
        self._preceding = WaveletTree(corpus.values[suffix_array - 1], self._smaller)
        self._documents = RangeMinimumTree(
            np.repeat(doc_ids, corpus.lengths)[suffix_array]
        )

    def long_matches(
        self, queries: RaggedArray, doc_ids: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and ends in ``queries.values`` of spans shared with a lower-id document.

        Backward search from a position gives its matching statistic: the length of the longest
        substring that ends there and occurs in an earlier document. Matches of ``min_length`` or
        more symbols are reported. The search then resumes at the last position whose match could be
        long enough without being contained in the previous one, so every maximal match that meets
        the minimum length is reported.
        """
        rows = np.flatnonzero(queries.lengths >= min_length)
        row_starts = queries.offsets[rows]
        ends = queries.offsets[rows + 1]
        bounds = doc_ids[rows]
        starts = ends.copy()
        low = np.zeros_like(ends)
        high = np.full_like(ends, self._smaller[-1])
        match_starts = [starts[:0]]
        match_ends = [ends[:0]]
        while len(ends):
            symbols = queries.values[starts - 1]
            ranks = self._preceding.rank(symbols, low, high)
            low, high = (self._smaller[symbols] + rank for rank in ranks)
            can_extend = self._documents.any_below(low, high, bounds)
            starts -= can_extend

            stopped = np.flatnonzero(~can_extend | (starts == row_starts))
            matched = stopped[ends[stopped] - starts[stopped] >= min_length]
            match_starts.append(starts[matched])
            match_ends.append(ends[matched])
            resume_positions = (
                np.minimum(ends[stopped], starts[stopped] + min_length) - 1
            )
            starts[stopped] = ends[stopped] = resume_positions
            low[stopped], high[stopped] = 0, self._smaller[-1]

            active = np.flatnonzero(ends - row_starts >= min_length)
            state = (row_starts, starts, ends, low, high, bounds)
            row_starts, starts, ends, low, high, bounds = (
                values[active] for values in state
            )
        return np.concatenate(match_starts), np.concatenate(match_ends)


def _sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``depth`` symbols, enough for patterns of that length.
    Each pass packs as many ranks from the previous pass as fit into a 63-bit sort key.
    """
    ranks, sorted_depth = text.astype(np.int64), 1
    while True:
        rank_bits = int(ranks.max() + 1).bit_length()
        padded = np.append(
            ranks + 1, np.zeros(63 // rank_bits * sorted_depth, np.int64)
        )
        sort_keys = np.zeros(len(text), np.int64)
        for i in range(63 // rank_bits):
            sort_keys <<= rank_bits
            sort_keys |= padded[i * sorted_depth :][: len(text)]
        order = np.argsort(sort_keys)
        sorted_depth *= 63 // rank_bits
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(sort_keys[order])) - 1
