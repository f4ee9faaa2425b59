"""Process several datasets together using their common columns: key, hash and lineage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from meterlink.datasets import Dataset
from meterlink.operators.joins import union_all
from meterlink.operators.merge import (
    get_merge_candidates,
    get_max_row_per_key,
    build_merge_log,
)

Tables = Mapping[Dataset, DataFrame]

# The key comes first because sorts compare a prefix of their first column before anything else.
RECORD_KEY_COLUMNS = ["record_key", "dataset"]


def union_datasets(tables: Tables, *columns: Column | str) -> DataFrame:
    """Union one table per dataset into ``dataset``, ``record_key`` and the given columns."""
    return union_all(
        table.select(
            lit(dataset.name).alias("dataset"),
            col(dataset.key).alias("record_key"),
            *columns,
        )
        for dataset, table in tables.items()
    )


def get_staged_fingerprints(staging_tables: Tables) -> DataFrame:
    """Return the hash and lineage columns, in precedence order, of every staged row with a key."""
    candidates = {
        dataset: get_merge_candidates(staged, dataset)
        for dataset, staged in staging_tables.items()
    }
    return union_datasets(
        candidates, "run_id", "source_file", "record_hash", "export_date"
    )


def plan_merge_writes(current_tables: Tables, staging_tables: Tables) -> DataFrame:
    """Build the merge log for all datasets. The key is the only business column shuffled."""
    deduplicated = get_max_row_per_key(
        get_staged_fingerprints(staging_tables), [*RECORD_KEY_COLUMNS, "run_id"]
    )
    stored = union_datasets(current_tables, "record_hash", "export_date")
    return build_merge_log(stored, deduplicated, RECORD_KEY_COLUMNS)
