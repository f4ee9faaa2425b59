"""Compute anchors (hashes shared by identical text windows) and find those that recur.

A window's anchor is its minimizer: the minimum hash over its shorter, fixed-length substrings.
Adjacent windows usually share a minimizer, so a text has far fewer anchors than windows. A window
whose anchor occurs in only one document cannot be duplicated in another, so it can be pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterlink.llm.arrays import (
    RaggedArray,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    splitmix64,
)
from meterlink.llm.tasks import map_batches, rebatch_by_size, iter_sorted_groups

# Anchors are shuffled between blocks and buckets in packets. An anchor's key is its bucket plus a
# 32-bit tag. `numbers` contains document counts in requests to buckets and salts in responses.
PACKET_SCHEMA = "bucket long, block long, tags binary, numbers binary"

_TEXT_BYTES_PER_BUCKET = 8 << 20
_TAG_BYTES_PER_BATCH = 4 << 20
_WINDOWS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_NO_BLOCK = -1


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a document that share an anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray


def estimate_bucket_count(text_bytes: int) -> int:
    """Estimate the bucket count needed to bound the number of distinct anchors per bucket."""
    return max(1, math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET))


def find_anchor_runs(
    codes: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    anchor_size: int,
    num_buckets: int,
) -> AnchorRuns:
    """Group the windows of each text into anchor runs of at most ``window_size`` windows."""
    num_windows = max(0, len(codes) - window_size + 1)
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = True

    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
        minimizers = _compute_minimizers(
            codes[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            window_size,
            anchor_size,
        )
        is_run_start = (
            run_start_mask(minimizers)
            | is_boundary[batch_start : batch_start + len(minimizers)]
        )
        starts.append(batch_start + np.flatnonzero(is_run_start))
        anchors.append(minimizers[is_run_start])
    starts = np.concatenate(starts)
    hashes = splitmix64(np.concatenate(anchors))
    keys = ((hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF).astype(np.int64)
    rows = np.searchsorted(offsets, starts, "right") - 1
    lengths = np.diff(starts, append=num_windows)

    # Drop windows that span two texts, and split the long runs produced by periodic text.
    chunk_counts = np.where(starts < start_limits[rows], -(-lengths // window_size), 0)
    run_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window_size
    )
    window_counts = np.minimum(lengths[run_ids] - chunk_offsets, window_size)
    return AnchorRuns(
        rows[run_ids], starts[run_ids] + chunk_offsets, window_counts, keys[run_ids]
    )


def build_count_packets(block_id: int, runs: AnchorRuns) -> tuple:
    """Build a block's packets, listing each distinct anchor with its in-block document count."""
    order = np.argsort(runs.keys, kind="stable")
    keys = runs.keys[order]
    group_offsets = run_offsets(runs.keys[order])
    doc_counts = row_sums(
        run_start_mask(keys) | run_start_mask(runs.rows[order]), group_offsets
    )
    keys = keys[group_offsets[:-1]]
    buckets, tags, counts = _build_packets(keys >> 32, keys, doc_counts)
    return buckets, np.full(len(buckets), block_id), tags, counts


def find_recurring_anchors(packets_df: DataFrame, crowd: int) -> DataFrame:
    """Return response packets listing each block's anchors that occur in at least two documents.

    Each anchor gets a salt, which is 0 if it occurs in at most ``crowd`` documents. Otherwise it is
    a hot key, and salts starting at 1 split its documents into groups of roughly that size.
    """

    def build_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for bucket, group in iter_sorted_groups(batches, "bucket"):
            for blocks, tags, salts in _aggregate_anchor_counts(
                rebatch_by_size(group, "tags", _TAG_BYTES_PER_BATCH), crowd
            ):
                order = np.argsort(blocks)
                blocks, tags, salts = _build_packets(
                    blocks[order], tags[order], salts[order]
                )
                yield np.full(len(blocks), bucket), blocks, tags, salts

    partitioned_df = packets_df.repartition("bucket").sortWithinPartitions(
        "bucket", "block"
    )
    return map_batches(partitioned_df, build_responses, PACKET_SCHEMA)


def count_anchors(packets_df: DataFrame) -> int:
    """Count the anchors across all packets."""
    return packets_df.selectExpr("sum(length(tags)) DIV 4").first()[0] or 0


def lookup_salts(keys: np.ndarray, responses: pa.RecordBatch) -> np.ndarray:
    """Look up each anchor's salt in the response packets, returning -1 if it does not recur."""
    buckets, tags, salts = _unpack_packets(responses, "bucket")
    indices = pc.index_in(keys, pa.array(buckets << 32 | tags)).fill_null(len(salts))
    return np.append(salts, -1)[indices.to_numpy()]


def _compute_minimizers(
    codes: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left >> 29
        mixed ^= left
        mixed *= _HASH_MULTIPLIER
        mixed += right
        return mixed

    hashes = (
        _sliding_reduce(codes.astype(np.uint64) + 1, anchor_size, combine_hashes)
        * _HASH_MULTIPLIER
    )
    return _sliding_reduce(hashes, window_size - anchor_size + 1, np.minimum)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The final halves may overlap."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:])
        current_width += shift
    return values


def _aggregate_anchor_counts(
    batches: Iterable[pa.RecordBatch], crowd: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the blocks, tags and salts of one bucket's recurring anchors.

    Hot anchors (in more than ``crowd`` documents) are emitted immediately and only their running
    total is retained, so memory stays bounded even if an anchor occurs in every block.
    """
    blocks = tags = counts = totals = np.empty(0, np.int64)
    for batch in batches:
        column_pairs = zip(
            (blocks, tags, counts), _unpack_packets(batch, "block"), strict=True
        )
        blocks, tags, counts = map(np.concatenate, column_pairs)
        order = np.argsort(tags << 1 | (blocks != _NO_BLOCK))
        blocks = blocks[order]
        tags = tags[order]
        counts = counts[order]

        group_offsets = run_offsets(tags)
        prefix_sums = lengths_to_offsets(counts)
        totals = np.repeat(np.diff(prefix_sums[group_offsets]), np.diff(group_offsets))
        prior_counts = prefix_sums[:-1] - np.repeat(
            prefix_sums[group_offsets[:-1]], np.diff(group_offsets)
        )
        is_hot = totals > crowd
        emit_mask = is_hot & (blocks != _NO_BLOCK)
        yield blocks[emit_mask], tags[emit_mask], 1 + prior_counts[emit_mask] // crowd

        blocks[is_hot], counts[is_hot] = _NO_BLOCK, totals[is_hot]
        keep_mask = ~is_hot | run_start_mask(tags)
        blocks = blocks[keep_mask]
        tags = tags[keep_mask]
        counts = counts[keep_mask]
        totals = totals[keep_mask]
    emit_mask = (totals > 1) & (blocks != _NO_BLOCK)
    yield blocks[emit_mask], tags[emit_mask], np.zeros(emit_mask.sum(), np.int64)


def _build_packets(routing_keys: np.ndarray, *columns: np.ndarray) -> tuple:
    """Build one row per run of equal routing keys, packing each column's low 32 bits as binary."""
    offsets = run_offsets(routing_keys)
    packed = [
        RaggedArray(column.astype("<u4"), offsets).to_binary() for column in columns
    ]
    return routing_keys[offsets[:-1]], *packed


def _unpack_packets(packets: pa.RecordBatch, key_column: str) -> tuple[np.ndarray, ...]:
    tags, payloads = (
        RaggedArray.from_arrow(packets[name], "<u4") for name in ("tags", "numbers")
    )
    routing_keys = np.repeat(packets[key_column].to_numpy(), tags.lengths)
    return routing_keys, tags.values.astype(np.int64), payloads.values.astype(np.int64)
