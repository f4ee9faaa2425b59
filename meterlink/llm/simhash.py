"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints are split into segments. Two fingerprints that differ in few bits must be close in at
least one segment, so probing a small Hamming ball around each segment value finds every matching
pair. Candidates are then verified by their full Hamming distance. The search shuffles only
fingerprints and processes each distinct fingerprint once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    md5,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    unhex,
)

from meterlink.llm.arrays import (
    RaggedArray,
    slice_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from meterlink.llm.tasks import with_python_columns, map_batches
from meterlink.llm.text import split_words, build_translation_table
from meterlink.operators.graph import connected_components, local_connected_components
from meterlink.operators.joins import skew_aware_join
from meterlink.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Large hash table buckets are split into chunks of this many fingerprints.
CHUNK_SIZE = 512

_FINGERPRINT_BITS = 64
_SEED = 42
_COMPARISONS_PER_BATCH = 1 << 20
_LOWER_CASE_TRANSLATION = build_translation_table(lower_case=True)
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit SimHash of each ``text`` as the long column ``fingerprint``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, so a tie gives 0. A text shorter than one shingle is
    treated as a single shingle. Null or blank text has fingerprint 0.
    """
    return with_python_columns(
        docs, lambda texts: [_compute_simhash(texts, shingle_words)], "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected
    component is a group. All null and blank texts belong to one group. Text is never truncated.
    Duplicate rows are preserved, sharing an id does not connect rows, and a group with only null
    ids has a null ``component_id``. Empty input produces empty output. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    keyed_docs = docs.select(col("doc_id").alias("key"), "text")
    groups = _assign_group_min_key(keyed_docs, shingle_words, max_distance)
    return groups.selectExpr(
        "key AS doc_id", "fingerprint", "least_key AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by the
    smallest full-row digest, and identical rows are deduplicated.
    """
    row_struct = struct("*")
    key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        unhex(md5(to_json(row_struct))).alias("digest"),
    )
    keyed_docs = docs.select(key.alias("key"), "text", row_struct.alias("row"))
    groups = _assign_group_min_key(
        keyed_docs.select("key", "text"), shingle_words, max_distance
    )
    canonical_keys = groups.filter("key = least_key").distinct()
    # Cast to the stored key's exact type so the join can reuse the deduplication shuffle.
    keyed_docs = keyed_docs.withColumn(
        "key", keyed_docs.key.cast(canonical_keys.schema["key"].dataType)
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = keyed_docs.select("key", "row", row_number.alias("copy")).filter(
        "copy = 1"
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 3,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return ``src``, ``dst`` edges spanning each near-duplicate group of distinct fingerprints.

    Each batch emits a spanning forest of its verified matches, which preserves connectivity
    without returning every pair in a dense cluster.
    """
    if (
        not 0 <= max_distance < _FINGERPRINT_BITS
        or not 2 <= segments <= _FINGERPRINT_BITS
    ):
        raise ValueError("max_distance must be from 0 to 63, and segments from 2 to 64")
    layout = _plan_segments(segments, max_distance)
    table = materialize(
        _build_hash_table(fingerprints, layout, chunk_size), "simhash-table"
    )
    candidates = _find_candidate_chunk_pairs(table, layout, max_distance)

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            left_chunks = batch["left"]
            right_chunks = batch["right"]
            pair_counts = (
                left_chunks.value_lengths().to_numpy()
                * right_chunks.value_lengths().to_numpy()
            )
            for row_slice in slice_by_size(pair_counts, _COMPARISONS_PER_BATCH):
                yield _find_spanning_edges(
                    left_chunks[row_slice], right_chunks[row_slice], max_distance
                )

    repartitioned = candidates.repartition(col("left")[0], col("right")[0])
    return map_batches(
        repartitioned, verify_candidates, "src long, dst long"
    ).distinct()


def _compute_simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(RaggedArray.from_arrow(texts), _LOWER_CASE_TRANSLATION)
    widths = np.minimum(np.diff(offsets), shingle_words)
    shingle_counts = np.where(widths > 0, np.diff(offsets) - widths + 1, 0)
    first_words = concat_ranges(offsets[:-1], shingle_counts)
    rows = offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + widths[rows]] - 1

    data = words.values.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(memoryview(starts), memoryview(ends), strict=True)
    hashes = np.fromiter(
        (digest(data[start:end], _SEED) for start, end in spans), np.uint64, len(starts)
    )

    # Counting the values of each byte takes an eighth of the work of counting each bit.
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view(
        np.int64
    )


def _assign_group_min_key(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Map ``key``, ``text`` rows to ``key``, ``fingerprint`` and the group minimum ``least_key``."""
    fingerprints = materialize(
        with_fingerprints(keyed_docs, shingle_words).drop("text"), "fingerprints"
    )
    unique_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("least_key")
    )
    unique_fingerprints = materialize(unique_fingerprints, "fingerprint-classes")
    # Longer segments need larger Hamming balls, which pays off only once shorter ones' buckets fill up.
    num_segments = 2 if unique_fingerprints.count() > 2**32 else 3
    edges = find_near_duplicate_edges(
        unique_fingerprints.select("fingerprint"), max_distance, num_segments
    )

    components = connected_components(edges).toDF("fingerprint", "component")
    min_keys = (
        components.join(unique_fingerprints, "fingerprint")
        .groupBy("component")
        .agg(F.min("least_key").alias("least_linked"))
    )
    labels = unique_fingerprints.join(
        skew_aware_join(components, min_keys, "component"), "fingerprint", "left"
    ).select("fingerprint", coalesce("least_linked", "least_key").alias("least_key"))
    return skew_aware_join(fingerprints, labels, "fingerprint")


@dataclass(frozen=True)
class _Segment:
    """A contiguous range of fingerprint bits and the Hamming radius used to probe it."""

    shift: int
    width: int
    radius: int

    def value(self, fingerprint: Column) -> Column:
        return shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            (1 << self.width) - 1
        )

    def ball(self) -> Column:
        """Return all XOR masks that flip up to ``radius`` of the segment's bits."""
        masks = [
            sum(1 << bit for bit in bits)
            for distance in range(self.radius + 1)
            for bits in combinations(range(self.width), distance)
        ]
        return lit(np.array(masks, np.int64))


def _plan_segments(num_segments: int, max_distance: int) -> list[_Segment]:
    """Choose segments with minimal radii such that every near-duplicate pair matches in at least one."""
    boundaries = [
        _FINGERPRINT_BITS * i // num_segments for i in range(num_segments, -1, -1)
    ]
    return [
        _Segment(low, high - low, (max_distance - i) // num_segments)
        for i, (high, low) in enumerate(pairwise(boundaries))
        if i <= max_distance
    ]


def _build_hash_table(
    fingerprints: DataFrame, layout: list[_Segment], chunk_size: int
) -> DataFrame:
    """Group fingerprints by segment, bucket and chunk, with each chunk's bitwise AND and OR."""
    segment_values = array(*[segment.value(col("fingerprint")) for segment in layout])
    sort_keys = ["segment", "bucket", "fingerprint"]
    return (
        fingerprints.select(
            "fingerprint", posexplode(segment_values).alias("segment", "bucket")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("chunk", expr(f"monotonically_increasing_id() DIV {chunk_size:d}"))
        .groupBy("segment", "bucket", "chunk")
        .agg(
            sort_array(collect_list("fingerprint")).alias("members"),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
        )
    )


def _find_candidate_chunk_pairs(
    table: DataFrame, layout: list[_Segment], max_distance: int
) -> DataFrame:
    """Return each candidate chunk pair within the probe radius once, as ``left`` and ``right`` arrays."""
    hamming_balls = array(*[segment.ball() for segment in layout])
    probes = (
        table.withColumn("flip", explode(hamming_balls[col("segment")]))
        .withColumn("target", expr("bucket ^ flip"))
        .filter("target <= bucket")
    )
    # Bits set in all of one chunk and none of the other give a lower bound on the Hamming distance.
    join_condition = f"""
        probe.segment = entry.segment AND probe.target = entry.bucket
        AND (probe.flip <> 0 OR probe.chunk < entry.chunk
             OR probe.chunk = entry.chunk AND probe.in_all <> probe.in_any)
        AND bit_count((probe.in_all & ~entry.in_any) | (entry.in_all & ~probe.in_any))
            <= {max_distance:d}
    """
    pairs = probes.alias("probe").join(table.alias("entry"), expr(join_condition))
    return pairs.select(
        col("probe.members").alias("left"), col("entry.members").alias("right")
    )


def _find_spanning_edges(
    left_chunks: pa.Array, right_chunks: pa.Array, max_distance: int
) -> tuple:
    """Compare paired chunks and return edges from each component's root to its other fingerprints."""
    right_offsets = lengths_to_offsets(right_chunks.value_lengths().to_numpy())
    right_members = RaggedArray(right_chunks.flatten().to_numpy(), right_offsets)
    candidates = right_members.take(
        offsets_to_row_indices(
            lengths_to_offsets(left_chunks.value_lengths().to_numpy())
        )
    )
    left = np.repeat(left_chunks.flatten().to_numpy(), candidates.lengths)
    right = candidates.values
    is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance

    nodes, endpoints = np.unique(
        np.append(left[is_match], right[is_match]), return_inverse=True
    )
    roots = nodes[local_connected_components(*np.split(endpoints, 2), len(nodes))]
    return roots[roots != nodes], nodes[roots != nodes]
