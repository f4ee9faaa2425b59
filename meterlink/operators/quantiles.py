"""Exact order statistics per group, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

# Values are sorted within log-scale bins: about this many per factor of e, a few thousand at most.
_BINS_PER_LOG_UNIT = 32


def rank_values(df: DataFrame, group_keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct numeric value, with its cumulative count in the group.

    ``occurrences`` counts the value's rows, ``rows_through`` the group's rows up to and
    including it, and ``group_rows`` all rows of the group.
    """
    bin_index = expr(
        f"floor(signum({column}) * log1p(abs({column})) * {_BINS_PER_LOG_UNIT})"
    )
    histogram = (
        df.groupBy(*group_keys, column)
        .agg(count("*").alias("occurrences"))
        .withColumn("band", bin_index)
    )
    group_window = Window.partitionBy(*group_keys)
    bin_offsets = (
        histogram.groupBy(*group_keys, "band")
        .agg(F.sum("occurrences").alias("band_rows"))
        .select(
            *group_keys,
            "band",
            (
                F.sum("band_rows").over(group_window.orderBy("band")) - col("band_rows")
            ).alias("below"),
            F.sum("band_rows").over(group_window).alias("group_rows"),
        )
    )
    bin_running_count = F.sum("occurrences").over(
        Window.partitionBy(*group_keys, "band").orderBy(column)
    )
    return histogram.join(bin_offsets, [*group_keys, "band"]).select(
        *group_keys,
        column,
        "occurrences",
        (col("below") + bin_running_count).alias("rows_through"),
        "group_rows",
    )


def percentile(column: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over :func:`rank_values` output."""
    return expr(
        f"min({column}) FILTER (WHERE rows_through * 100 >= group_rows * {percent})"
    )


def doubled_median(column: str) -> Column:
    """Sum the two middle values of :func:`rank_values` output; not halving keeps the result exact."""
    upper_median = expr(f"min({column}) FILTER (WHERE rows_through * 2 > group_rows)")
    return percentile(column, 50) + upper_median
