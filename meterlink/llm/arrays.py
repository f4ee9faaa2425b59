"""Vectorized NumPy utilities for processing variable-length rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """View an Arrow string or binary column as numeric rows. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_bytes(
        cls, rows: Sequence[bytes], dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        values = np.frombuffer(b"".join(rows), dtype)
        byte_lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(values, lengths_to_offsets(byte_lengths // values.itemsize))

    @classmethod
    def cut(
        cls, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> RaggedArray:
        """Copy slices of ``values``, which may overlap, into rows."""
        return cls(
            values[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    @classmethod
    def stack(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return offsets_to_row_indices(self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.cut(
            self.values, self.offsets[indices], self.offsets[indices + 1]
        )

    def regroup(self, group_offsets: np.ndarray) -> RaggedArray:
        """Merge adjacent rows. ``group_offsets`` gives the group boundaries as row indices."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def terminated(self, terminator: int) -> RaggedArray:
        """Return a copy with ``terminator`` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], terminator)
        return RaggedArray(values, self.offsets + np.arange(len(self.offsets)))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct rows as bytes in first-seen order, and each row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows."""
    is_non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][is_non_empty])
    sums = np.zeros(len(is_non_empty), non_empty_sums.dtype)
    sums[is_non_empty] = non_empty_sums
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def intervals_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask marking the positions covered by any interval."""
    deltas = np.bincount(starts, minlength=size + 1)
    deltas -= np.bincount(ends, minlength=size + 1)
    return np.cumsum(deltas, out=deltas)[:-1] > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of True, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
