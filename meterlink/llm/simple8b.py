"""Simple-8b encoding of unsigned integers, vectorised over independent blocks.

A 64-bit word holds a 4-bit selector and a 60-bit payload. The selector determines the number and
bit width of the values in the payload. A value too wide for any payload is escaped: its word holds
an index into a separate array of such values. Words never span blocks, and each block's word offset
is recorded, so any range of values can be decoded without reading the preceding blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterlink.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024
# Values per word and bits per value for each selector, following Anh and Moffat (2010). Their
# second zero-run selector is dropped to make room for the escape selector, which comes last.
COUNTS = np.array([240, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE_SELECTOR = 15

_PAYLOAD_BITS = 60
_BLOCKS_PER_BATCH = 1024


@dataclass(frozen=True)
class PackedValues:
    """Encoded values. ``block_offsets`` holds each block's word offset, then the total word count."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray


def pack(values: np.ndarray) -> PackedValues:
    """Encode unsigned integers of up to 64 bits, greedily packing as many as fit into each word."""
    batch_size = BLOCK_VALUES * _BLOCKS_PER_BATCH
    batches = [
        _pack_blocks(values[start : start + batch_size])
        for start in range(0, len(values), batch_size)
    ]
    words = np.concatenate([np.empty(0, np.uint64), *batches])
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    value_offsets = lengths_to_offsets(COUNTS[selectors])

    escape_indices = np.flatnonzero(selectors == ESCAPE_SELECTOR)
    words[escape_indices] |= np.arange(len(escape_indices), dtype=np.uint64)
    block_starts = np.append(np.arange(0, len(values), BLOCK_VALUES), len(values))
    escapes = values[value_offsets[escape_indices]].astype(np.uint64)
    return PackedValues(words, np.searchsorted(value_offsets, block_starts), escapes)


def unpack(packed: PackedValues, start: int, end: int) -> np.ndarray:
    """Decode the values in the range ``[start, end)``, reading only the blocks that contain them."""
    first_block = start // BLOCK_VALUES
    end_block = -(-end // BLOCK_VALUES)
    words = packed.words[
        packed.block_offsets[first_block] : packed.block_offsets[end_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    value_offsets = lengths_to_offsets(COUNTS[selectors])

    values = np.zeros(value_offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        payloads = words[word_indices]
        positions = value_offsets[word_indices]
        for slot in range(COUNTS[selector] if width else 0):
            fields = (payloads >> (slot * width)) & ((1 << width) - 1)
            values[positions + slot] = (
                packed.escapes[fields] if selector == ESCAPE_SELECTOR else fields
            )
    base_offset = first_block * BLOCK_VALUES
    return values[start - base_offset : end - base_offset]


def _pack_blocks(values: np.ndarray) -> np.ndarray:
    """Encode a batch of whole blocks into words, leaving the payloads of escape words empty."""
    best_selectors = _choose_selectors(values)
    value_offsets = _find_word_starts(best_selectors)
    selectors = best_selectors[value_offsets]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)[:ESCAPE_SELECTOR]):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        packed_words = words[word_indices]
        positions = value_offsets[word_indices]
        for slot in range(COUNTS[selector] if width else 0):
            packed_words |= values[positions + slot].astype(np.uint64) << (slot * width)
        words[word_indices] = packed_words
    return words


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values within its block."""
    num_blocks = -(-len(values) // BLOCK_VALUES)
    selectors = np.full((num_blocks, BLOCK_VALUES), ESCAPE_SELECTOR, np.uint8)
    for selector in reversed(range(ESCAPE_SELECTOR)):
        fits = np.zeros(selectors.shape, bool)
        fits.ravel()[: len(values)] = values < (1 << int(WIDTHS[selector]))
        run_length = 1
        while run_length < COUNTS[selector]:
            shift = min(run_length, COUNTS[selector] - run_length)
            fits = fits[:, :-shift] & fits[:, shift:]
            run_length += shift
        if not fits.any():
            break
        # If a selector fits, every less dense one also fits, so each fit decrements the selector by one.
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of the first value in each word, scanning all blocks at once."""
    is_word_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_VALUES > 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_word_start)
