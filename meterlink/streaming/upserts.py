"""Streaming upserts into the current tables.

The stored tables are the only state. A streamed row replaces a stored row only if it has higher
precedence, so arrival order, batch boundaries and replays after a crash do not affect the result.
Each batch is visible in the table and its views as soon as it completes. No-op batches skip the
write.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from meterlink.datasets import DATASETS, Dataset
from meterlink.functions.text import quoted
from meterlink.operators.merge import get_latest_records, get_precedence_columns, upsert
from meterlink.plans.backfill import assign_run_per_archive
from meterlink.plans.staging import ParsedShards, account_for_files, parse_shards
from meterlink.runtime import run_concurrently, scratch_scope
from meterlink.sinks.quarantine import ensure_quarantine, quarantine
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.archives import (
    archives_in_folder,
    inspect_archives,
    land_archives,
)
from meterlink.streaming.replay import catch_up

# Flags rows written by a stream. Streamed rows always take precedence over non-streamed rows.
STREAMED = "streamed"


def outranks_stored(columns: Sequence[str]) -> Column:
    """Return whether ``incoming`` takes precedence over ``stored``, comparing columns in order."""
    incoming, stored = (
        ", ".join(f"{alias}.{quoted(column)}" for column in columns)
        for alias in ("incoming", "stored")
    )
    return expr(f"stored.{STREAMED} IS NULL OR struct({incoming}) > struct({stored})")


def upsert_records(
    records: DataFrame,
    warehouse: Warehouse,
    dataset: Dataset,
    clock: datetime | None = None,
) -> DataStreamWriter:
    """Upsert a stream of staged records, keeping each key's top-ranked record from its latest run.

    Rows are timestamped with ``clock``, which defaults to the time they reach the current table.
    """
    _ensure_current_table(warehouse, dataset)
    return records.writeStream.foreachBatch(
        lambda batch, _: _upsert_batch(warehouse, dataset, batch, clock)
    )


def ingest_archives(
    archives: DataFrame,
    warehouse: Warehouse,
    datasets: Sequence[Dataset] = DATASETS,
    clock: datetime | None = None,
) -> DataStreamWriter:
    """Ingest each streamed archive as a run, keeping the most recently fetched record per key.

    Invalid archives and malformed shards are quarantined and do not stop the stream.
    """

    def upsert_dataset(parsed: ParsedShards, dataset: Dataset) -> None:
        if (staged := parsed.stage(dataset)) is not None:
            _upsert_batch(warehouse, dataset, staged, clock)

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(warehouse.spark):
            manifest = assign_run_per_archive(land_archives(batch))
            inspection = inspect_archives(
                manifest, datasets, checksums=False, read_shards=False
            )
            parsed = parse_shards(inspection.shards, datasets)
            upsert_tasks = [
                partial(upsert_dataset, parsed, dataset) for dataset in datasets
            ]
            archive_statuses = inspection.archives_after(parsed.scan)
            audit_task = partial(
                account_for_files, warehouse, parsed.scan, archive_statuses
            )
            run_concurrently(warehouse.spark, [*upsert_tasks, audit_task])

    ensure_quarantine(warehouse)
    for dataset in datasets:
        _ensure_current_table(warehouse, dataset)
    return archives.writeStream.foreachBatch(process_batch)


def ingest_folder(warehouse: Warehouse, folder: str, checkpoint: str) -> None:
    """Ingest the archives that have landed in a folder since the checkpoint, then stop."""
    spark = warehouse.spark
    catch_up(
        ingest_archives(archives_in_folder(spark, folder, stream=True), warehouse),
        checkpoint,
    )
    # The streaming file source skips empty files, so quarantine them here as failed downloads.
    with scratch_scope(spark):
        empty_archives = archives_in_folder(spark, folder).filter("size_bytes = 0")
        quarantine(warehouse, archives=inspect_archives(empty_archives).archives)


def _ensure_current_table(warehouse: Warehouse, dataset: Dataset) -> None:
    schema = dataset.current_schema.add(STREAMED, "boolean")
    warehouse.ensure(dataset.current_table, schema, dataset.key)


def _upsert_batch(
    warehouse: Warehouse, dataset: Dataset, batch: DataFrame, clock: datetime | None
) -> None:
    table = dataset.current_table
    timestamp = clock or datetime.now(UTC)
    current = warehouse.read(table)
    is_bucketed = warehouse.is_bucketed(table)
    incoming = get_latest_records(batch, dataset).withColumn(STREAMED, lit(True))
    update_condition = outranks_stored(get_precedence_columns(dataset))
    with scratch_scope(warehouse.spark):
        merged = upsert(
            current, incoming, dataset.key, timestamp, update_condition, is_bucketed
        )
        if merged is not current:
            warehouse.replace(table, merged)
