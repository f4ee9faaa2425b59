"""Backfill many runs in one batch, with the same result as loading them sequentially.

All runs share one scan of the archives and one merge per dataset, so the number of Spark jobs
does not grow with the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from meterlink.datasets import DATASETS, Dataset
from meterlink.functions.exports import export_date
from meterlink.operators.fingerprints import Tables, plan_merge_writes
from meterlink.operators.joins import skew_aware_join
from meterlink.plans.staging import (
    account_for_files,
    current_table,
    parse_shards,
    prepare_merge,
)
from meterlink.runtime import run_concurrently, materialize
from meterlink.sinks.ledger import (
    build_archive_start_events,
    ensure_ledger,
    log_ends,
    log_starts,
    run_id_from_timestamp,
)
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.archives import (
    ArchiveInspection,
    inspect_archives,
    land_archives,
)
from meterlink.sources.records import stage_rows
from meterlink.sources.shards import ShardScan, validate_loads

WRITE_ACTIONS = ["inserted", "updated"]

# Flipping the sign bit makes the hex encoding of an ID preserve its numeric sort order.
_SIGN_BIT = "shiftleft(1L, 63)"


@dataclass(frozen=True)
class BackfillResult:
    """The outcome of a backfill.

    Attributes:
        archives: Every inspected archive with its ``run_id``.
        failures: The failed runs with their ``failed_dataset`` and ``error_message``.
        writes: One row per dataset, key and run that ``inserted`` or ``updated`` it.
    """

    archives: DataFrame
    failures: DataFrame
    writes: DataFrame

    def outcome_per_archive(self) -> DataFrame:
        """Return each archive's ``status`` and the number of keys its run inserted and updated."""
        status = (
            when(~col("is_valid"), "REJECTED")
            .when(isnotnull("failed_dataset"), "FAILED")
            .otherwise("SUCCESS")
        )
        return (
            self.archives.join(self.failures, "run_id", "left")
            .transform(with_write_counts, self.writes)
            .select(
                "archive_id", status.alias("status"), "failed_dataset", *WRITE_ACTIONS
            )
        )

    def writes_per_key(self) -> DataFrame:
        """Return the latest write, first export date and write count for each written key."""
        latest_write = F.max(
            struct("run_id", "record_hash", "export_date", "source_file")
        )
        return self.writes.groupBy("dataset", "record_key").agg(
            *[
                latest_write[c].alias(c)
                for c in ("record_hash", "export_date", "source_file")
            ],
            min_by("export_date", "run_id").alias("first_export_date"),
            count("*").alias("writes"),
        )


def with_write_counts(runs: DataFrame, writes: DataFrame) -> DataFrame:
    """Add the ``inserted`` and ``updated`` key counts for each ``run_id``."""
    counts = [
        count_if(col("action") == action).alias(action) for action in WRITE_ACTIONS
    ]
    counts_per_run = writes.groupBy("run_id").agg(*counts)
    return runs.join(counts_per_run, "run_id", "left").fillna(0, WRITE_ACTIONS)


def assign_run_per_archive(manifest: DataFrame) -> DataFrame:
    """Assign each archive its own run ID, sortable by fetch time and then by archive ID."""
    tiebreaker = expr(f"lpad(lower(hex(archive_id ^ {_SIGN_BIT})), 16, '0')")
    return manifest.withColumns(
        {
            "run_id": run_id_from_timestamp("fetched_at", tiebreaker),
            "export_date": export_date("download_url"),
        }
    )


def archive_id_from_run_id() -> Column:
    """Extract the archive ID from a ``run_id`` generated by :func:`assign_run_per_archive`."""
    return expr(f"bigint(conv(right(run_id, 16), 16, -10)) ^ {_SIGN_BIT}")


def backfill_exports(
    warehouse: Warehouse,
    archives: DataFrame,
    clock: datetime,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    strict: bool = False,
) -> BackfillResult:
    """Load each export as one run, ordered by the fetch time of its first valid archive."""
    manifest = land_archives(archives).withColumn(
        "export_date", export_date("download_url")
    )
    raw_inspection = inspect_archives(manifest, datasets)
    runs = (
        raw_inspection.archives.filter("is_valid")
        .groupBy("export_date")
        .agg(F.min("fetched_at").alias("first_fetch"))
        .select(
            "export_date",
            run_id_from_timestamp("first_fetch", col("export_date")).alias("run_id"),
        )
    )
    runs = materialize(runs, "runs")
    inspection = ArchiveInspection(
        skew_aware_join(raw_inspection.archives, runs, "export_date"),
        skew_aware_join(raw_inspection.shards, runs, "export_date"),
    )
    return _load_runs(warehouse, inspection, clock, datasets, strict)


def backfill_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    clock: datetime,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    strict: bool = False,
) -> BackfillResult:
    """Load each valid archive as a separate run, in fetch order.

    A ``strict`` run fails at its first dataset with malformed XML. Its earlier datasets are still
    merged, and later runs continue.
    """
    inspection = inspect_archives(
        assign_run_per_archive(land_archives(archives)), datasets
    )
    return _load_runs(warehouse, inspection, clock, datasets, strict)


def _load_runs(
    warehouse: Warehouse,
    inspection: ArchiveInspection,
    clock: datetime,
    datasets: Sequence[Dataset],
    strict: bool,
) -> BackfillResult:
    ensure_ledger(warehouse)
    start_events = build_archive_start_events(inspection.archives)
    runs = start_events.select("run_id").distinct()
    log_start_task = partial(log_starts, warehouse, start_events, clock)
    parse_task = partial(parse_shards, inspection.shards, datasets)
    try:
        _, parsed = run_concurrently(warehouse.spark, [log_start_task, parse_task])
        scan, failures = _exclude_failed_datasets(parsed.scan, datasets, strict)
        merge_task = partial(
            merge_all, warehouse, {d: stage_rows(scan, d) for d in datasets}, clock
        )
        audit_task = partial(
            account_for_files, warehouse, parsed.scan, inspection.archives
        )
        writes, _ = run_concurrently(warehouse.spark, [merge_task, audit_task])
    except Exception as error:
        log_ends(warehouse, runs.withColumn("error_message", lit(str(error))))
        raise
    log_ends(warehouse, runs.join(failures, "run_id", "left"))
    return BackfillResult(inspection.archives, failures.drop("failed_step"), writes)


def _exclude_failed_datasets(
    scan: ShardScan, datasets: Sequence[Dataset], strict: bool
) -> tuple[ShardScan, DataFrame]:
    """In strict mode, drop each run's datasets from its first failure on and list failed runs."""
    dataset_position = array_position(
        lit([dataset.name for dataset in datasets]), col("dataset")
    )
    first_failure = F.min(
        struct(dataset_position.alias("failed_step"), "dataset", "error")
    )
    failures = (
        validate_loads(scan.shards)
        .filter("verdict <> 'OK'")
        .groupBy("run_id")
        .agg(first_failure.alias("fault"))
        .select("run_id", "fault.*")
        .withColumnsRenamed({"dataset": "failed_dataset", "error": "error_message"})
    )
    if not strict:
        return scan, failures.limit(0)
    failures = materialize(failures, "failures")
    shards = skew_aware_join(
        scan.shards, failures.select("run_id", "failed_step"), "run_id"
    )
    loadable_shards = shards.filter(
        isnull("failed_step") | (dataset_position < col("failed_step"))
    )
    return replace(scan, shards=materialize(loadable_shards, "shards")), failures


def merge_all(warehouse: Warehouse, stages: Tables, clock: datetime) -> DataFrame:
    """Merge the staged rows and return the resulting inserts and updates."""
    current_tables = {dataset: current_table(warehouse, dataset) for dataset in stages}

    def merge_dataset(dataset: Dataset) -> None:
        if snapshot := prepare_merge(warehouse, dataset, stages[dataset], clock):
            warehouse.commit(snapshot)

    def materialize_writes() -> DataFrame:
        merge_plan = plan_merge_writes(current_tables, stages)
        return materialize(
            merge_plan.filter(col("action").isin(WRITE_ACTIONS)), "writes"
        )

    return run_concurrently(
        warehouse.spark,
        [materialize_writes, *(partial(merge_dataset, d) for d in stages)],
    )[0]
