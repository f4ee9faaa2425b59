"""Distributed search for duplicate passages across independently indexed shards.

Text is sharded by content rather than by document, so identical windows land in the same shard and
no cross-shard comparison is needed. The work scales linearly with corpus size:

1. Store the corpus in blocks and count the :mod:`~meterlink.llm.anchors` of its windows.
2. Extract each run of windows with a recurring anchor as a *fragment* for that anchor's shard.
3. Stream each shard's fragments in document order through an exact index of the windows seen in
   earlier documents. Hashes are used only for routing, never to determine a match.
4. Salt the fragments of skewed anchors across multiple shards. The few first occurrences in each
   shard are then repartitioned as individual windows, by content, and searched in a second pass.
5. Shuffle the duplicate spans back to their blocks and remove them from the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from meterlink.llm import anchors
from meterlink.llm.arrays import (
    RaggedArray,
    intervals_to_mask,
    lengths_to_offsets,
    row_sums,
    splitmix64,
    find_true_runs,
)
from meterlink.llm.blocks import DocumentBlocks, store_blocks
from meterlink.llm.tasks import (
    BATCH_BYTES,
    map_batches,
    rebatch_by_size,
    iter_sorted_groups,
)
from meterlink.runtime import materialize

_FRAGMENT_SCHEMA = (
    "shard long, doc_id long, block long, start int, salted boolean, content binary"
)
_MATCH_SCHEMA = "block long, start int, length int, doc_id long, content binary"
_RESULT_SCHEMA = (
    "doc_id long, size long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>, kept binary"
)


class SymbolSequence(Protocol):
    """A batch of texts as one sequence of bytes or words, with text boundaries in ``offsets``."""

    offsets: np.ndarray

    def codes(self) -> np.ndarray:
        """Return an integer code per symbol. Equal symbols get the same code in every task."""

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """Serialise the given spans to bytes that parse back to the same symbols."""


class WindowIndex(Protocol):
    """A stateful index of the windows seen in one shard."""

    def repeated_windows(
        self, fragments: SymbolSequence, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows that also occur in a fragment with a smaller document id.

        Ids must be in ascending order, both within and across calls.
        """


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits that bound per-task memory. They do not affect results.

    Attributes:
        block_bytes: Bytes of text processed at a time when finding anchors or removing spans.
        shard_fragments: Average number of fragments per shard, and the maximum number of documents
            that can share an anchor before it is salted.
        batch_bytes: Bytes of fragment text passed to an index per batch.
    """

    block_bytes: int = BATCH_BYTES
    shard_fragments: int = 1 << 15
    batch_bytes: int = BATCH_BYTES


@dataclass(frozen=True)
class RepeatSearch:
    """A search for windows of ``window`` symbols, anchored by substrings of ``anchor`` symbols."""

    read: Callable[[RaggedArray], SymbolSequence]
    window: int
    anchor: int
    new_index: Callable[[int], WindowIndex]
    sharding: ShardingConfig

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "a window needs at least one symbol, and no fewer than its anchor"
            )

    def shard_count(self, num_fragments: int) -> int:
        return max(1, math.ceil(num_fragments / self.sharding.shard_fragments))


def remove_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Remove passages duplicated from earlier documents.

    Each output row has ``doc_id``, ``size``, ``n_removed``, ``removed_spans`` and the ``kept`` bytes.
    """
    blocks = store_blocks(docs, search.sharding.block_bytes)
    matches = materialize(
        _search_shards(search, _extract_fragments(search, blocks)), "repeats"
    )

    unresolved = matches.filter("content IS NOT NULL")
    shard = pmod(xxhash64("content"), lit(search.shard_count(unresolved.count())))
    resharded = unresolved.withColumns({"shard": shard, "salted": lit(False)})
    repeats = matches.filter("content IS NULL").unionByName(
        _search_shards(search, resharded)
    )
    spans = repeats.select("block", "start", "length")
    return blocks.visit(
        lambda _, docs, block_spans: _remove_spans(search, docs, block_spans),
        _RESULT_SCHEMA,
        spans,
    )


def _extract_fragments(search: RepeatSearch, blocks: DocumentBlocks) -> DataFrame:
    num_buckets = anchors.estimate_bucket_count(blocks.text_bytes)

    def find_anchors(docs: pa.RecordBatch) -> tuple[SymbolSequence, anchors.AnchorRuns]:
        symbols = search.read(RaggedArray.from_arrow(docs["text"]))
        codes, offsets = symbols.codes(), symbols.offsets
        runs = anchors.find_anchor_runs(
            codes, offsets, search.window, search.anchor, num_buckets
        )
        has_doc_id = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)[runs.rows]
        return symbols, anchors.AnchorRuns(*(column[has_doc_id] for column in runs))

    def count_block_anchors(block_id: int, docs: pa.RecordBatch) -> tuple:
        return anchors.build_count_packets(block_id, find_anchors(docs)[1])

    packets = blocks.visit(count_block_anchors, anchors.PACKET_SCHEMA)
    recurring_anchors = anchors.find_recurring_anchors(
        packets, search.sharding.shard_fragments
    )
    recurring_anchors = materialize(recurring_anchors, "anchors")
    num_shards = search.shard_count(anchors.count_anchors(recurring_anchors))

    def extract_block_fragments(
        block_id: int, docs: pa.RecordBatch, block_anchors: pa.RecordBatch
    ) -> tuple:
        symbols, runs = find_anchors(docs)
        salts = anchors.lookup_salts(runs.keys, block_anchors)
        rows, starts, window_counts, keys, salts = (
            column[salts >= 0] for column in (*runs, salts)
        )
        return (
            splitmix64(splitmix64(salts) ^ keys.astype(np.uint64)) % num_shards,
            docs["doc_id"].take(rows),
            np.full(len(rows), block_id),
            starts,
            salts > 0,
            symbols.spell(
                starts, starts + window_counts + search.window - 1
            ).to_binary(),
        )

    return blocks.visit(extract_block_fragments, _FRAGMENT_SCHEMA, recurring_anchors)


def _search_shards(search: RepeatSearch, fragments: DataFrame) -> DataFrame:
    """Return duplicate spans, plus salted windows that need a second pass, with their ``content``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, shard in iter_sorted_groups(batches, "shard"):
            index = search.new_index(search.window)
            for batch in rebatch_by_size(shard, "content", search.sharding.batch_bytes):
                yield from _find_matches(search, batch, index)

    sorted_fragments = fragments.repartition("shard").sortWithinPartitions(
        "shard", "doc_id"
    )
    return map_batches(sorted_fragments, search_partition, _MATCH_SCHEMA)


def _find_matches(
    search: RepeatSearch, batch: pa.RecordBatch, index: WindowIndex
) -> Iterator[tuple]:
    fragments = search.read(RaggedArray.from_arrow(batch["content"]))
    doc_ids, block_ids, starts = (
        batch[name].to_numpy() for name in ("doc_id", "block", "start")
    )
    is_repeated = index.repeated_windows(fragments, doc_ids)
    window_offsets = lengths_to_offsets(np.diff(fragments.offsets) - search.window + 1)

    def locate_windows(window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.searchsorted(window_offsets, window_indices, "right") - 1
        return rows, window_indices - window_offsets[rows]

    run_starts, run_ends = find_true_runs(is_repeated, window_offsets)
    rows, local_offsets = locate_windows(run_starts)
    lengths = run_ends - run_starts + search.window - 1
    nulls = pa.nulls(len(rows))
    yield block_ids[rows], starts[rows] + local_offsets, lengths, nulls, nulls

    is_salted = np.repeat(
        batch["salted"].to_numpy(zero_copy_only=False), np.diff(window_offsets)
    )
    rows, local_offsets = locate_windows(np.flatnonzero(is_salted & ~is_repeated))
    if len(rows):
        positions = fragments.offsets[rows] + local_offsets
        content = fragments.spell(positions, positions + search.window).to_binary()
        yield block_ids[rows], starts[rows] + local_offsets, pa.nulls(
            len(rows)
        ), doc_ids[rows], content


def _remove_spans(
    search: RepeatSearch, docs: pa.RecordBatch, spans: pa.RecordBatch
) -> tuple:
    symbols = search.read(RaggedArray.from_arrow(docs["text"]))
    offsets = symbols.offsets
    starts = spans["start"].to_numpy()
    is_removed = intervals_to_mask(
        starts, starts + spans["length"].to_numpy(), offsets[-1]
    )

    starts, ends = find_true_runs(~is_removed, offsets)
    retained_bytes = symbols.spell(starts, ends).regroup(
        np.searchsorted(starts, offsets)
    )

    starts, ends = find_true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return (
        docs["doc_id"],
        np.diff(offsets),
        row_sums(ends - starts, span_offsets),
        pa.LargeListArray.from_arrays(span_offsets, removed_spans),
        retained_bytes.to_binary(),
    )
