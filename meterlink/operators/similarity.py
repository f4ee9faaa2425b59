"""Exact similarity join for strings within an edit distance of two.

Each target is split into four segments. Two edits affect at most two of them, so a matching probe
contains the other two unchanged. Each choice of two excluded segments yields a blocking key
(bucket), and only strings in the same bucket are compared. Buckets that are hot on both sides are
split again on the excluded segments until no hot buckets remain. No match is ever missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, levenshtein, lit, xxhash64

from meterlink.operators.joins import skew_aware_join, union_all
from meterlink.runtime import run_concurrently, materialize, ensure_min_parallelism

MAX_EDITS = 2
# A bucket is compared pairwise once its smaller side has at most this many strings.
HOT_BUCKET_THRESHOLD = 32

# Segment boundaries, as percentages of the string length.
EVEN_SEGMENTS = (0, 25, 50, 75, 100)
# For identifiers with a long common prefix and a trailing serial number, such as meter IDs.
SERIAL_SEGMENTS = (0, 67, 79, 88, 100)


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    within: Sequence[str] = (),
    segments: Sequence[int] = EVEN_SEGMENTS,
    crowd_size: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all ``probe``/``target`` pairs with an edit ``distance`` of at most 2 code points.

    Args:
        probes: Distinct strings in a ``probe`` column. This should be the smaller side.
        targets: Distinct strings in a ``target`` column.
        within: Additional equi-join keys present on both sides.
        segments: Segment boundaries for the first split. Only affects performance.
        crowd_size: Hot bucket threshold. Only affects performance.
    """
    initial_bucket = xxhash64(lit(0), *within).alias("bucket")
    # Each probe is split once for every target length it could match.
    sizes_sql = f"explode(sequence(greatest(len(probe) - {MAX_EDITS}, 0), len(probe) + {MAX_EDITS}))"
    left, right = _materialize_both(
        probes.select(*within, "probe", initial_bucket).selectExpr(
            "*", "probe AS rest", f"{sizes_sql} AS size"
        ),
        targets.select(*within, "target", initial_bucket).selectExpr(
            "*", "target AS rest", "length(target) AS size"
        ),
    )

    candidates = []
    while True:
        left = _refine_buckets(left, _probe_splits_sql(segments))
        right = _refine_buckets(
            right, _segment_splits_sql(segments, growth=0, shifts=[0])
        )
        shared_buckets = materialize(
            _find_shared_buckets(left, right, crowd_size), "buckets"
        )
        cold_buckets, hot_buckets = (
            shared_buckets.filter(c).select("bucket")
            for c in ("NOT crowded", "crowded")
        )
        join_inputs = (
            _filter_by_buckets(left, cold_buckets),
            _filter_by_buckets(right, cold_buckets),
        )
        pairs = skew_aware_join(*join_inputs, ["bucket", *within], "inner")
        candidates.append(pairs.select(*within, "probe", "target"))
        if hot_buckets.isEmpty():
            break
        left, right = _materialize_both(
            _filter_by_buckets(left, hot_buckets),
            _filter_by_buckets(right, hot_buckets),
        )
        segments = EVEN_SEGMENTS

    distance = levenshtein("probe", "target", MAX_EDITS)
    return (
        union_all(candidates)
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _materialize_both(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    write_tasks = [
        lambda: materialize(left, "probes"),
        lambda: materialize(right, "targets"),
    ]
    return run_concurrently(left.sparkSession, write_tasks)


def _segment_splits_sql(
    segments: Sequence[int], growth: int, shifts: Sequence[int]
) -> str:
    """Build a SQL array of all ways to exclude two segments from a string.

    The string is ``growth`` characters longer than its target. The excluded segments span ``a`` to
    ``b`` and ``c`` to ``d``. ``shift`` is the length change of the first one, which offsets the
    text between them. Adjacent segments have no text between them, so a single shift is enough.
    """
    valid_shifts = [shift for shift in shifts if abs(growth - shift) <= 1]
    splits = [
        f"named_struct('a', {a}, 'b', {b}, 'c', {c}, 'd', {d}, 'shift', {shift})"
        for (a, b), (c, d) in combinations(pairwise(segments), 2)
        for shift in (valid_shifts[:1] if b == c else valid_shifts)
    ]
    return f"array({', '.join(splits)})"


def _probe_splits_sql(segments: Sequence[int]) -> str:
    length_diffs = range(-MAX_EDITS, MAX_EDITS + 1)
    cases = (
        f"WHEN {diff} THEN {_segment_splits_sql(segments, diff, [0, -1, 1])}"
        for diff in length_diffs
    )
    return f"CASE length(rest) - size {' '.join(cases)} END"


def _refine_buckets(df: DataFrame, splits_sql: str) -> DataFrame:
    """Emit a row per split, hashing retained segments into ``bucket``; the others form ``rest``."""
    passthrough_columns = [
        column for column in df.columns if column not in ("bucket", "rest", "size")
    ]
    exploded = (
        ensure_min_parallelism(df)
        .selectExpr("*", "length(rest) - size AS growth", f"inline({splits_sql})")
        .withColumns(
            {bound: expr(f"int(bigint({bound}) * size DIV 100)") for bound in "abcd"}
        )
    )
    return exploded.selectExpr(
        *passthrough_columns,
        "xxhash64(bucket, size, a, b, c, d, substring(rest, 1, a),"
        " substring(rest, b + shift + 1, c - b), substring(rest, d + growth + 1)) AS bucket",
        "overlay(substring(rest, a + 1, d + growth - a), '', b + shift - a + 1, c - b) AS rest",
        "b - a + d - c AS size",
    )


def _find_shared_buckets(
    left: DataFrame, right: DataFrame, crowd_size: int
) -> DataFrame:
    """Return the buckets present on both sides, flagging the hot ones.

    A bucket is never flagged if its excluded segments are too short to split further.
    """
    return (
        left.selectExpr("bucket", "size", "true AS is_probe")
        .union(right.selectExpr("bucket", "size", "false"))
        .groupBy("bucket")
        .agg(
            expr("least(count_if(is_probe), count_if(NOT is_probe)) AS smaller_side"),
            F.min("size").alias("size"),
        )
        .filter("smaller_side > 0")
        .selectExpr(
            "bucket", f"smaller_side > {crowd_size} AND size > {MAX_EDITS} AS crowded"
        )
    )


def _filter_by_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
    return skew_aware_join(df, buckets, "bucket", "left_semi")
