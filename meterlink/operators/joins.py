"""Join and union helpers that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from meterlink.functions.text import quoted

# Maximum row count at which a narrow table of known size may be broadcast.
BROADCAST_ROWS = 100_000


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on possibly skewed keys so that adaptive query execution can split skewed partitions.

    Spark splits a skewed join partition only if both sides come straight from a shuffle and no
    later step relies on the join's partitioning. Grouping on the same key just before or after
    therefore silently leaves the hot key in one task. Wrapping the join keys in an identity
    expression, before and after the join, hides their equivalence from the planner. A table under
    the session's broadcast threshold is still broadcast, which avoids the shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {
        key: expr(f"greatest({quoted(key)}, {quoted(key)})") for key in keys
    }
    joined = df.withColumns(wrapped_keys).join(
        lookup_df.withColumns(wrapped_keys), keys, how
    )
    return joined.withColumns(wrapped_keys)


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``num_rows`` is at most ``BROADCAST_ROWS``."""
    return broadcast(df) if num_rows <= BROADCAST_ROWS else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
