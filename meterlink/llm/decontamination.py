"""Detect benchmark contamination in a corpus using word-level Wu-Manber search.

Benchmark windows (word n-grams) are encoded as patterns of word ids. A shift table gives the skip
distance for each block of words, and patterns ending in a block are compared with the text only
where the shift is zero. The corpus is scanned once, and its rows are never shuffled.

A benchmark too large to broadcast is kept as a DataFrame of windows. Only its fixed-size shift
table and Bloom filter are broadcast, and candidates that pass both are joined to that DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    collect_set,
    expr,
    flatten,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    sort_array,
    struct,
)

from meterlink.llm.arrays import (
    RaggedArray,
    slice_by_size,
    intervals_to_mask,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from meterlink.llm.blocks import choose_bucket_count, store_bucketed
from meterlink.llm.columns import sanitized_text
from meterlink.llm.tasks import (
    ROW_BYTES,
    BATCH_BYTES,
    with_python_columns,
    map_batches,
    cache_per_worker,
    rebatch_by_size,
    iter_sorted_groups,
)
from meterlink.llm.text import split_words, hash_words, build_translation_table
from meterlink.runtime import materialize, ensure_min_parallelism

WINDOW_WORDS = 10
# Broadcast threshold for the benchmark. Larger benchmarks use a join, with identical results.
PART_BYTES = 8 << 20

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 128
_COMPARISONS_PER_BATCH = 1 << 20
# Large benchmarks use a 16 MiB shift table and a 32 MiB Bloom filter, both merged in shards.
_SHIFT_SLOTS = 1 << 24
_BLOOM_FILTER_SLOTS = 1 << 22
_PIECES = 256
_MAX_SHIFT = 255
_CHUNK_BITS = 12
_ALPHANUMERIC_TRANSLATION = build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate documents with their ``text`` overlap against a benchmark (``item_id``, ``text``).

    Adds ``n_words``, ``hit_words`` (zero-based positions of the words covered by a matching
    window), ``item_ids`` (the items with a matching window) and ``contaminated``. Both arrays are
    sorted. Words are split on non-alphanumeric ASCII characters, and A-Z is lowercased. A window is
    ``window`` consecutive words of an item, or the entire item if it is shorter.

    Null text is treated as empty in both inputs. All items sharing a matching window are reported,
    and identical items are deduplicated. An item with a null id contributes to ``hit_words`` but
    not to ``item_ids``. Each document is searched independently and in full, so duplicate rows and
    null ids are preserved. Either input may be empty. Other columns pass through unless an output
    column of the same name replaces them.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    id_list = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    benchmark_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    rows = docs.drop("n_words", "hit_words", "item_ids", "contaminated").select(
        struct("*").alias("row"), "text"
    )
    search = _search_by_broadcast if benchmark_bytes <= part_bytes else _search_by_join
    return search(rows, items, window, id_list).selectExpr(
        "row.*",
        "n_words",
        "hit_words",
        "sort_array(array_distinct(array_compact(item_ids))) AS item_ids",
        "size(hit_words) > 0 AS contaminated",
    )


class WuManber:
    """Multi-pattern matcher for equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = _words_per_block(self.length)
        self._table_bits = max(10, (4 * len(patterns)).bit_length())

        max_shift = self.length - self._block + 1
        self._shifts = np.full(1 << self._table_bits, max_shift, np.int32)
        ends = np.arange(1, len(patterns) + 1) * self.length
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(patterns.ravel(), ends - shift)] = shift

        suffix_slots = self._slots(patterns.ravel(), ends)
        self._by_suffix = np.argsort(suffix_slots)
        self._suffixes = suffix_slots[self._by_suffix]

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matches as arrays of start positions and pattern ids."""
        ends = _find_zero_shifts(
            len(text), self.length, lambda pos: self._shifts[self._slots(text, pos)]
        )
        slots = self._slots(text, ends)
        low, high = (
            np.searchsorted(self._suffixes, slots, side) for side in ("left", "right")
        )
        for batch in slice_by_size(high - low, _COMPARISONS_PER_BATCH):
            bucket = RaggedArray.cut(self._by_suffix, low[batch], high[batch])
            starts = np.repeat(ends[batch] - self.length, bucket.lengths)
            pattern_ids = bucket.values
            for position in range(self.length):
                is_match = (
                    text[starts + position] == self._patterns[pattern_ids, position]
                )
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            yield starts, pattern_ids

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the shift table slot for the block preceding each end position."""
        packed = np.zeros(len(ends), np.int64)
        for lag in range(1, self._block + 1):
            packed = (packed << 21) ^ symbols[ends - lag]
        return (splitmix64(packed) >> (64 - self._table_bits)).astype(np.int64)


class _BenchmarkIndex:
    """Benchmark vocabulary, plus a matcher and pattern-to-item mapping for each window length."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self._item_ids = items["item_id"].combine_chunks()
        texts = RaggedArray.from_arrow(items["text"].combine_chunks())
        words, offsets = split_words(texts, _ALPHANUMERIC_TRANSLATION)
        self._vocabulary, symbols = words.distinct()

        # The shortest pattern caps the shift distance, so short items use separate matchers.
        self._searches: list[tuple[WuManber, RaggedArray]] = []
        lengths = np.minimum(np.diff(offsets), window)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            counts = np.diff(offsets)[item_indices] - length + 1
            starts = concat_ranges(offsets[item_indices], counts)
            patterns, pattern_ids = RaggedArray.cut(
                symbols, starts, starts + length
            ).distinct()
            matrix = RaggedArray.from_arrow(patterns, symbols.dtype).values.reshape(
                -1, length
            )
            items_by_pattern = _group_distinct_values(
                pattern_ids, np.repeat(item_indices, counts), len(matrix)
            )
            self._searches.append((WuManber(matrix), items_by_pattern))

    def scan(self, texts: pa.Array) -> tuple:
        """Return each text's word count, matched word positions and matched item ids."""
        words, offsets = split_words(
            RaggedArray.from_arrow(texts), _ALPHANUMERIC_TRANSLATION
        )
        word_ids = pc.index_in(words.to_binary(), self._vocabulary)
        symbols = word_ids.fill_null(len(self._vocabulary)).to_numpy()

        hit_mask = np.zeros(len(symbols), bool)
        row_indices = [offsets[:0]]
        item_indices = [offsets[:0]]
        for matcher, items_by_pattern in self._searches:
            for starts, pattern_ids in matcher.search(symbols):
                match_rows = np.searchsorted(offsets, starts, "right") - 1
                in_bounds = starts + matcher.length <= offsets[match_rows + 1]
                hit_mask |= intervals_to_mask(
                    starts[in_bounds], starts[in_bounds] + matcher.length, len(hit_mask)
                )
                patterns_by_row = _group_distinct_values(
                    match_rows[in_bounds], pattern_ids[in_bounds], len(texts)
                )
                matched_items = items_by_pattern.take(patterns_by_row.values)
                row_indices.append(
                    np.repeat(patterns_by_row.owners, matched_items.lengths)
                )
                item_indices.append(matched_items.values)

        positions = np.flatnonzero(hit_mask)
        hits = RaggedArray(positions, np.searchsorted(positions, offsets))
        items_by_row = _group_distinct_values(
            np.concatenate(row_indices), np.concatenate(item_indices), len(texts)
        )
        return (
            np.diff(offsets),
            RaggedArray(positions - offsets[hits.owners], hits.offsets).to_lists(),
            pa.LargeListArray.from_arrays(
                items_by_row.offsets, self._item_ids.take(items_by_row.values)
            ),
        )


class _BenchmarkPrefilter:
    """Finds candidate benchmark matches using a fixed-size shift table and Bloom filter of windows.

    Hash collisions can only shorten a shift or cause a false positive, so there are no false
    negatives.
    """

    def __init__(
        self, lengths: list[int], shifts: np.ndarray, bloom_filter: np.ndarray
    ) -> None:
        self._lengths = lengths
        self._shifts = shifts
        self._marks = bloom_filter

    def scan(self, texts: pa.Array) -> tuple:
        """Return each text's word count and the start positions and bytes of candidate windows."""
        words, offsets = split_words(
            RaggedArray.from_arrow(texts), _ALPHANUMERIC_TRANSLATION
        )
        hashes = hash_words(words)
        spans = [self._spans(hashes, offsets, length) for length in self._lengths]
        spans = np.hstack([np.empty((2, 0), np.int64), *spans])
        starts, ends = spans[:, np.argsort(spans[0])]
        candidates = RaggedArray(starts, np.searchsorted(starts, offsets))
        return (
            np.diff(offsets),
            RaggedArray(
                starts - offsets[candidates.owners], candidates.offsets
            ).to_lists(),
            pa.LargeListArray.from_arrays(
                candidates.offsets, _extract_word_spans(words, starts, ends)
            ),
        )

    def _spans(
        self, hashes: np.ndarray, offsets: np.ndarray, length: int
    ) -> np.ndarray:
        def get_shifts(ends: np.ndarray) -> np.ndarray:
            shifts = self._shifts[_block_slots(hashes, ends, length)].astype(np.int64)
            return np.minimum(shifts, length - _words_per_block(length) + 1)

        ends = _find_zero_shifts(len(hashes), length, get_shifts)
        slots, masks = _bloom_slots_and_masks(hashes, ends, length)
        in_bounds = ends <= offsets[np.searchsorted(offsets, ends - length, "right")]
        ends = ends[in_bounds & (self._marks[slots] & masks == masks)]
        return np.array([ends - length, ends])


def _words_per_block(length: int) -> int:
    return min(_BLOCK_WORDS, (length + 1) // 2)


def _find_zero_shifts(num_words: int, length: int, get_shifts: Callable) -> np.ndarray:
    """Return positions with a zero shift, advancing one cursor per text segment in lockstep."""
    cursors = np.arange(length, num_words + 1, _WORDS_PER_CURSOR)
    limits = np.minimum(cursors + _WORDS_PER_CURSOR, num_words + 1)
    candidate_ends = [cursors[:0]]
    while len(cursors):
        shifts = get_shifts(cursors)
        candidate_ends.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        cursors, limits = cursors[cursors < limits], limits[cursors < limits]
    return np.concatenate(candidate_ends)


def _hash_ngrams(
    hashes: np.ndarray, ends: np.ndarray, ngram_size: int, seed: int
) -> np.ndarray:
    """Return a combined hash of the ``ngram_size`` words preceding each end position."""
    ngram_hashes = np.full(len(ends), seed, np.uint64)
    for lag in range(1, ngram_size + 1):
        ngram_hashes = splitmix64(ngram_hashes ^ hashes[ends - lag])
    return ngram_hashes


def _block_slots(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hash the block preceding each end position to a shift table slot, seeded by window length."""
    block_hashes = _hash_ngrams(hashes, ends, _words_per_block(length), length)
    return (block_hashes % _SHIFT_SLOTS).astype(np.int32)


def _bloom_slots_and_masks(hashes: np.ndarray, ends: np.ndarray, length: int) -> tuple:
    """Return the Bloom filter slot and bitmask for the window preceding each end position."""
    window_hashes = _hash_ngrams(hashes, ends, length, length)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (window_hashes >> bit & 63) for bit in (46, 52, 58)]
    )
    return (window_hashes % _BLOOM_FILTER_SLOTS).astype(np.int32), masks.view(np.int64)


def _extract_word_spans(
    words: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return RaggedArray.cut(
        words.values, words.offsets[starts], words.offsets[ends]
    ).to_binary()


def _build_item_windows(
    texts: pa.Array, window: int
) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
    """Return the items' words, the window start indices grouped by item, and the window lengths."""
    words, offsets = split_words(
        RaggedArray.from_arrow(texts), _ALPHANUMERIC_TRANSLATION
    )
    lengths = np.minimum(np.diff(offsets), window)
    counts = np.diff(offsets) - lengths + (lengths > 0)
    starts = RaggedArray(
        concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)
    )
    return words, starts, np.repeat(lengths, counts)


def _group_distinct_values(
    rows: np.ndarray, values: np.ndarray, row_count: int
) -> RaggedArray:
    """The different values of each row, from pairs of non-negative 32-bit numbers."""
    pairs = np.unique(rows.astype(np.int64) << 32 | values)
    return RaggedArray(
        pairs & 0xFFFFFFFF,
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=row_count)),
    )


def _search_by_broadcast(
    rows: DataFrame, items: DataFrame, window: int, id_list: str
) -> DataFrame:
    """Broadcast the full benchmark and search the corpus with an index built on each worker."""
    get_index = cache_per_worker(
        rows.sparkSession, _BenchmarkIndex, items.toArrow(), window
    )
    schema = f"n_words long, hit_words array<int>, item_ids {id_list}"
    return with_python_columns(rows, lambda texts: get_index().scan(texts), schema)


def _search_by_join(
    rows: DataFrame, items: DataFrame, window: int, id_list: str
) -> DataFrame:
    """Prefilter the corpus in one pass, then join the candidates to the benchmark windows."""
    items = ensure_min_parallelism(materialize(items, "benchmark"))
    get_prefilter = cache_per_worker(
        rows.sparkSession, _BenchmarkPrefilter, *_build_prefilter_tables(items, window)
    )
    schema = "n_words long, starts array<int>, spellings array<binary>"
    prefiltered = with_python_columns(
        rows, lambda texts: get_prefilter().scan(texts), schema
    ).drop("text")
    # Co-bucket hits with their source rows. Adjacent rows share a bucket to limit the file count.
    num_buckets = choose_bucket_count(rows)
    bucket_key = shiftright("number", _CHUNK_BITS)
    with_row_ids = prefiltered.withColumn("number", monotonically_increasing_id())
    bucketed = store_bucketed(
        with_row_ids.withColumn("chunk", bucket_key), "chunk", num_buckets, "sieved"
    )

    candidates = bucketed.selectExpr(
        "number", "inline(arrays_zip(starts, spellings)) AS (start, words)"
    )
    matches = candidates.join(_build_window_table(items, window), "words")
    hits = matches.groupBy("number").agg(
        flatten(collect_list(expr("sequence(start, start + length - 1)"))).alias(
            "hit_words"
        ),
        flatten(collect_set("item_ids")).alias("item_ids"),
    )
    hits = hits.withColumn("hit_words", sort_array(array_distinct("hit_words")))
    hits = hits.withColumn("chunk", bucket_key).repartition(num_buckets, "chunk")
    hits = store_bucketed(hits, "chunk", num_buckets, "hits").hint("merge")
    # Compare row ids by subtraction: a second equi-join key would make Spark shuffle both tables.
    join_condition = (bucketed["chunk"] == hits["chunk"]) & (
        bucketed["number"] - hits["number"] == 0
    )
    return bucketed.join(hits, join_condition, "left").select(
        "row",
        "n_words",
        coalesce("hit_words", array().cast("array<int>")).alias("hit_words"),
        coalesce("item_ids", array().cast(id_list)).alias("item_ids"),
    )


def _build_window_table(items: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct window, with its ``words``, ``length`` and source ``item_ids``."""

    def extract_windows(texts: pa.Array) -> tuple:
        words, starts, lengths = _build_item_windows(texts, window)
        window_texts = _extract_word_spans(
            words, starts.values, starts.values + lengths
        )
        return (
            pa.LargeListArray.from_arrays(starts.offsets, window_texts),
            RaggedArray(lengths, starts.offsets).to_lists(),
        )

    schema = "spellings array<binary>, lengths array<int>"
    windows = with_python_columns(
        items, extract_windows, schema, step_bytes=BATCH_BYTES // window
    ).selectExpr("item_id", "inline(arrays_zip(spellings, lengths)) AS (words, length)")
    grouped = windows.groupBy("words", "length").agg(
        collect_set("item_id").alias("item_ids")
    )
    return grouped.withColumn("item_ids", sort_array("item_ids"))


def _build_prefilter_tables(
    items: DataFrame, window: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the window lengths, shift table and Bloom filter, merged from per-task results."""

    def build_partial_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        shifts = np.full(_SHIFT_SLOTS, _MAX_SHIFT, np.uint8)
        seen_lengths = set()
        bloom_filter = np.zeros(_BLOOM_FILTER_SLOTS, np.int64)
        for batch in rebatch_by_size(batches, "text", BATCH_BYTES, ROW_BYTES):
            words, starts, lengths = _build_item_windows(batch["text"], window)
            hashes = hash_words(words)
            for length in np.unique(lengths).tolist():
                seen_lengths.add(length)
                ends = starts.values[lengths == length] + length
                np.bitwise_or.at(
                    bloom_filter, *_bloom_slots_and_masks(hashes, ends, length)
                )
                for shift in range(
                    min(length - _words_per_block(length) + 1, _MAX_SHIFT)
                ):
                    slots = _block_slots(hashes, ends - shift, length)
                    shifts[slots] = np.minimum(shifts[slots], shift)
        if seen_lengths:
            shards = zip(
                np.split(shifts, _PIECES), np.split(bloom_filter, _PIECES), strict=True
            )
            for shard_id, (shift_shard, bloom_shard) in enumerate(shards):
                yield [shard_id], [sorted(seen_lengths)], [shift_shard.tobytes()], [
                    bloom_shard.tobytes()
                ]

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard_id, group in iter_sorted_groups(batches, "piece"):
            seen_lengths = set()
            shifts = _MAX_SHIFT
            bloom_filter = 0
            for row in (row for batch in group for row in batch.to_pylist()):
                seen_lengths.update(row["lengths"])
                shifts = np.minimum(shifts, np.frombuffer(row["shifts"], np.uint8))
                bloom_filter = bloom_filter | np.frombuffer(row["marks"], np.int64)
            yield [shard_id], [sorted(seen_lengths)], [shifts.tobytes()], [
                bloom_filter.tobytes()
            ]

    schema = "piece int, lengths array<int>, shifts binary, marks binary"
    partial_tables = map_batches(items.select("text"), build_partial_tables, schema)
    partitioned = partial_tables.repartition("piece").sortWithinPartitions("piece")
    shards = sorted(map_batches(partitioned, merge_shards, schema).collect())
    return (
        shards[0].lengths if shards else [],
        np.frombuffer(b"".join(shard.shifts for shard in shards), np.uint8),
        np.frombuffer(b"".join(shard.marks for shard in shards), np.int64),
    )
