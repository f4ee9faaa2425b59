"""Exact value counts across many string columns, aggregated in fixed-size partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, posexplode

from meterlink.operators.joins import union_all

# Target number of cells per task, small enough to fit in memory even if all are distinct.
CELLS_PER_TASK = 2_000_000


def value_counts(tables: Sequence[DataFrame]) -> DataFrame:
    """Count ``rows`` per ``field``, ``run_id`` and ``value``, including nulls.

    Each table has ``run_id`` followed by string columns. ``field`` is the zero-based index of a
    string column across all tables.

    With a plain ``groupBy``, one task holds all distinct values of an input split, and then of one
    of a fixed number of shuffle partitions. Here the partition count scales with the number of
    cells. Each partition is pre-aggregated so that frequent values do not cause skew.
    """
    partial_counts = []
    field_offset = 0
    total_partitions = 0
    group_keys = ("field", "run_id", "value")
    for table in tables:
        columns = table.columns[1:]
        parallelism = table.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(len(columns) * table.count() / CELLS_PER_TASK)
        )
        partition_id = pmod(F.hash(*table.columns), lit(num_partitions)).alias("share")
        cells = (
            table.select(partition_id, "run_id", array(*columns).alias("cells"))
            .repartitionById(num_partitions, col("share"))
            .select("share", "run_id", posexplode("cells"))
            .selectExpr(
                "share", f"pos + {field_offset} AS field", "run_id", "col AS value"
            )
        )
        partial_counts.append(cells.groupBy("share", *group_keys).count().drop("share"))
        field_offset = field_offset + len(columns)
        total_partitions = total_partitions + num_partitions
    counts = union_all(partial_counts).repartition(total_partitions, *group_keys)
    return counts.groupBy(*group_keys).agg(F.sum("count").alias("rows"))
