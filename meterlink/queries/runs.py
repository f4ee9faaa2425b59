"""End-to-end pipeline runs from downloaded archives to warehouse tables, tracked in a ledger."""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from meterlink.datasets import AUDIT_COLUMNS, DATASETS, LOCATIONS, Dataset
from meterlink.operators.fingerprints import union_datasets
from meterlink.plans.backfill import backfill_archives, backfill_exports
from meterlink.plans.downloads import check_downloads
from meterlink.plans.refresh import RefreshOptions, refresh
from meterlink.plans.schedule import run_daily_refreshes
from meterlink.plans.summary import MATCH_VIEW
from meterlink.queries.workspace import CLOCK, RUN, create_scratch_warehouse
from meterlink.registry import Registry
from meterlink.sinks import ledger
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.tables import CUSTOMERS_TABLE, read_table

SECOND_RUN = ledger.Run("20250701_010000_000002", CLOCK + timedelta(hours=1))


def registry_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest published export, rebuild the summary and return all customer matches.

    This is the daily job. Invalid archives and malformed shards are quarantined without failing
    the run. The result has the same rows and columns as ``customer_match``.
    """
    warehouse = create_scratch_warehouse(spark, folder, DATASETS, CUSTOMERS_TABLE)
    refresh(
        warehouse,
        read_table(spark, folder, "export_archives"),
        read_table(spark, folder, "download_pages"),
        RefreshOptions(customer_table=warehouse.name(CUSTOMERS_TABLE)),
        RUN,
    )
    return warehouse.read(MATCH_VIEW)


def refresh_load_only(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest downloaded export with "last seen" lineage and return every row's lineage.

    Retains the staging tables and skips the summary rebuild.
    """
    warehouse = create_scratch_warehouse(spark, folder, DATASETS)
    options = RefreshOptions(touch_unchanged=True, keep_stage=True, skip_summary=True)
    refresh(
        warehouse,
        read_table(spark, folder, "export_archives"),
        options=options,
        run=RUN,
    )
    return _read_lineage(warehouse)


def refresh_file_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Smoke-test an export on its first three files per dataset and return the keys written.

    Files are sorted lexicographically by name across all of the export's archives. Each key's
    ``action`` is either inserted or updated.
    """
    warehouse = create_scratch_warehouse(spark, folder, DATASETS)
    options = RefreshOptions(file_limit=3, skip_summary=True)
    run = refresh(
        warehouse, read_table(spark, folder, "export_archives"), options=options
    ).run
    action = when(col("created_at_utc") == lit(run.clock), "inserted").otherwise(
        "updated"
    )
    upserted_rows = _read_lineage(warehouse).filter(col("run_id") == run.run_id)
    return upserted_rows.select(
        "dataset", "record_key", action.alias("action"), "record_hash", "source_file"
    )


def refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure after a run's second merge, rerun it and return every row's lineage.

    Rows in the first two datasets keep the failed run's ID, because its merges are already
    committed and the second run detects no changes in them.
    """

    def inject_failure(dataset: Dataset) -> None:
        if dataset is LOCATIONS:
            raise InterruptedError(f"stopped on purpose after merging {dataset.name}")

    warehouse = create_scratch_warehouse(spark, folder, DATASETS)
    archives = read_table(spark, folder, "export_archives")
    with suppress(InterruptedError):
        refresh(warehouse, archives, run=RUN, after_merge=inject_failure)
    refresh(warehouse, archives, run=SECOND_RUN)
    return _read_lineage(warehouse)


def refresh_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load each archive in a separate run that fails on malformed XML, and report the outcomes.

    Returns one row per archive: ``REJECTED`` if it is invalid, otherwise ``SUCCESS`` or ``FAILED``,
    with the number of keys inserted and updated by its completed merges.
    """
    warehouse = create_scratch_warehouse(spark, folder, DATASETS)
    archives = read_table(spark, folder, "export_archives")
    return backfill_archives(
        warehouse, archives, CLOCK, strict=True
    ).outcome_per_archive()


def export_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill empty current tables from all exports and return write statistics per key.

    Exports are loaded in fetch order, not by export date. Returns one row per dataset and key,
    with its last write, the export it came from and its write count.
    """
    archives = read_table(spark, folder, "export_archives")
    return backfill_exports(Warehouse.scratch(spark), archives, CLOCK).writes_per_key()


def scheduled_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refresh for each fetch date, aborting runs that have no valid input.

    Returns one row per UTC day, with its ``outcome``, inserted and updated key counts, and the
    export that the summary reflects afterwards. An aborted run keeps the last good export in place.
    """
    warehouse = create_scratch_warehouse(spark, folder, DATASETS)
    archives, pages = (
        read_table(spark, folder, t) for t in ("export_archives", "download_pages")
    )
    return run_daily_refreshes(warehouse, archives, pages, CLOCK)


def download_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each archive of the latest export has a valid download.

    Returns one row per linked URL, with a ``state`` of valid, invalid or missing. Size and checksum
    come from the latest valid download.
    """
    return check_downloads(
        Warehouse.scratch(spark),
        read_table(spark, folder, "export_archives"),
        read_table(spark, folder, "download_pages"),
    )


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate status events into one stored row per run, with its archive and outcome.

    Uses each run's first start event and last end event. Runs without an end event remain
    ``STARTED``; end events without a start event are ignored.
    """
    runs = ledger.run_ledger(read_table(spark, folder, ledger.RUN_EVENTS_TABLE))
    return Warehouse.scratch(spark).replace(ledger.RUN_LEDGER_VIEW, runs)


def _read_lineage(warehouse: Warehouse) -> DataFrame:
    return union_datasets(Registry(warehouse.read).currents(DATASETS), *AUDIT_COLUMNS)
