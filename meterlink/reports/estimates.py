"""Approximate statistics for staged runs. Only fixed-size sketches are shuffled, never raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from meterlink.datasets import SAN, SEL, Dataset
from meterlink.functions.text import null_if_blank, is_not_blank
from meterlink.operators.joins import union_all
from meterlink.operators.merge import get_merge_candidates
from meterlink.runtime import materialize

# HyperLogLog sketches use 2^14 buckets, for a standard error below 1%.
_SKETCH_SIZE = 14
# Number of bins in each run's MinHash signature, for a standard error below 1%.
_MINHASH_BINS = 4096
# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_ids(stage: DataFrame) -> DataFrame:
    """Estimate distinct connection points, locations and meters per run, plus cumulative meters."""
    id_columns = {"sans": SAN, "sels": SEL, "meters": "melo"}
    sketches = stage.groupBy("run_id").agg(
        count("*").alias("staged_rows"),
        *[
            hll_sketch_agg(null_if_blank(c), _SKETCH_SIZE).alias(name)
            for name, c in id_columns.items()
        ],
    )
    # The unpartitioned window processes only one row per run.
    cumulative_sketch = hll_union_agg("meters").over(Window.orderBy("run_id"))
    return sketches.select(
        "run_id",
        "staged_rows",
        *[hll_sketch_estimate(name).alias(name) for name in id_columns],
        hll_sketch_estimate(cumulative_sketch).alias("meters_so_far"),
    )


def estimate_capacity_quantiles(
    units: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of ``kw`` per kind and run. Each result is an observed value."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        units.withColumn("kw", col("kw").cast("double"))
        .groupBy("kind", "run_id")
        .agg(
            count("kw").alias("value_count"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("kw", quantiles, _QUANTILE_ACCURACY).alias("kw"),
        )
        .select("kind", "run_id", "value_count", inline(arrays_zip("percentile", "kw")))
        .select("kind", "run_id", "percentile", "value_count", "kw")
    )


def find_frequent_values(
    df: DataFrame, column: str, inverse_support: int = 500
) -> DataFrame:
    """Return the values found in at least ``1 / inverse_support`` of non-blank rows, with counts.

    The first pass uses a fixed number of counters to find candidates, with no false negatives.
    The second pass counts only those candidates.
    """
    values = df.filter(is_not_blank(column)).select(col(column).alias("value"))
    candidates = values.freqItems(["value"], 0.5 / inverse_support).select(
        explode("value_freqItems").alias("candidate")
    )
    # Safe to broadcast: at most 2 * inverse_support candidates. All other values form one group.
    counts = (
        values.join(broadcast(candidates), expr("value = candidate"), "left")
        .groupBy(col("candidate").alias("value"))
        .agg(count("*").alias("estimated_rows"))
    )
    return counts.withColumn("total_rows", expr("sum(estimated_rows) OVER ()")).filter(
        f"value IS NOT NULL AND estimated_rows * {inverse_support:d} >= total_rows"
    )


def estimate_run_overlap(stage: DataFrame, dataset: Dataset) -> DataFrame:
    """Estimate the Jaccard similarity of the distinct records in each pair of runs.

    A run's signature is the minimum and maximum hash in each bin. The extremes across two runs
    are a uniform sample of their union, and a sampled record is in the intersection if both
    signatures contain it. Signatures are joined by bin to distribute run pairs across all tasks.
    """
    hashed = get_merge_candidates(stage, dataset, through="record_hash").selectExpr(
        "run_id", "xxhash64(record_hash) AS hash", f"pmod(hash, {_MINHASH_BINS}) AS bin"
    )
    hash_bounds = F.min("hash").alias("low"), F.max("hash").alias("high")
    bins = hashed.groupBy("run_id", "bin").agg(*hash_bounds)
    bins = materialize(
        bins.withColumn("samples", expr("if(low = high, 1, 2)")), "signatures"
    )
    # Store each run's sample count in sentinel bin -1 so the self-join yields every pair of runs.
    sample_counts = bins.groupBy("run_id").agg(
        lit(-1).alias("bin"), F.sum("samples").alias("samples")
    )
    signatures = union_all([bins, sample_counts])

    is_single_hash = "least(a.low, b.low) = greatest(a.high, b.high)"
    intersection_size = (
        f"if({is_single_hash}, 1, int(a.low = b.low) + int(a.high = b.high))"
    )
    combined_samples = "(a.samples + b.samples)"
    union_size = f"if(a.bin < 0, {combined_samples}, if({is_single_hash}, 1, 2) - {combined_samples})"
    return (
        signatures.repartition("bin")
        .alias("a")
        .join(signatures.alias("b"), expr("a.bin = b.bin AND a.run_id < b.run_id"))
        .groupBy(col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b"))
        .agg(
            expr(
                f"coalesce(sum({intersection_size}), 0) / sum({union_size}) AS similarity"
            )
        )
    )
