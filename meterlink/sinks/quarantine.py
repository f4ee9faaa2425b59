"""Quarantine table for archives and shards rejected during a load, with their errors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterlink.operators.joins import union_all
from meterlink.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_files"
_SCHEMA = (
    "run_id string, problem string, archive_id bigint, shard_id bigint, path string, "
    "member_index int, member_path string, error string"
)


def ensure_quarantine(warehouse: Warehouse) -> None:
    warehouse.ensure(QUARANTINE_TABLE, _SCHEMA)


def quarantine(
    warehouse: Warehouse,
    shards: DataFrame | None = None,
    archives: DataFrame | None = None,
) -> int:
    """Record scanned shards that are malformed and inspected archives that are invalid.

    Existing entries are skipped, so the write is idempotent when a load is replayed. Returns the
    number of new entries.
    """
    ensure_quarantine(warehouse)
    existing = warehouse.read(QUARANTINE_TABLE)
    rejected = []
    if shards is not None:
        malformed = shards.filter("state = 'malformed'")
        rejected.append(malformed.withColumn("problem", lit("malformed_shard")))
    if archives is not None:
        invalid = archives.filter("NOT is_valid")
        rejected.append(invalid.withColumn("problem", lit("invalid_archive")))
    entries = union_all([existing.limit(0), *rejected]).select(*existing.columns)
    added_count = warehouse.append(QUARANTINE_TABLE, entries.subtract(existing))
    if added_count:
        log.warning(
            "%d files were refused; see %s",
            added_count,
            warehouse.name(QUARANTINE_TABLE),
        )
    return added_count
