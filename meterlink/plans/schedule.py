"""Catch up on daily runs: each loads the export on that day's download page or fails with a reason.

Like a backfill, this parses every export once and merges all days in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, max_by, nullif, struct

from meterlink.datasets import DATASETS, Dataset
from meterlink.functions.exports import export_date
from meterlink.operators.joins import skew_aware_join
from meterlink.plans.backfill import WRITE_ACTIONS, merge_all, with_write_counts
from meterlink.plans.staging import account_for_files, parse_shards
from meterlink.plans.summary import rebuild_summary
from meterlink.runtime import run_concurrently, materialize
from meterlink.sinks.ledger import (
    ensure_ledger,
    log_ends,
    log_starts,
    run_id_from_timestamp,
)
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.archives import (
    ArchiveInspection,
    find_failed_downloads,
    inspect_archives,
    land_archives,
)
from meterlink.sources.pages import latest_export_per_fetch
from meterlink.sources.records import stage_rows

_MICROS_PER_DAY = 86_400_000_000
_IS_LOADED = "outcome = 'loaded'"


def run_daily_refreshes(
    warehouse: Warehouse,
    archives: DataFrame,
    pages: DataFrame,
    clock: datetime,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Run one refresh per UTC fetch date, using that day's last fetch, and return a row per run.

    A run's ``outcome`` is ``loaded``, or the reason it aborted before any merge: ``fetch_failed``,
    ``no_link``, or ``bad_download`` if the link or another URL of its export has no valid archive.
    An aborted run is logged as FAILED, and later days continue. The final summary reflects the
    last successful run.
    """
    daily_fetches = materialize(_get_last_fetch_per_day(pages), "offers")
    dated_archives = archives.withColumn("export_date", export_date("download_url"))
    required_archives = dated_archives.join(
        daily_fetches.select("export_date"), "export_date", "left_semi"
    )
    inspection = inspect_archives(land_archives(required_archives), datasets)
    runs = materialize(_with_outcomes(daily_fetches, inspection.archives), "runs")

    ensure_ledger(warehouse)
    log_starts(warehouse, _build_start_events(runs, inspection.archives), clock)
    failure_reason = nullif("outcome", lit("loaded"))
    try:
        writes = _merge_changed_exports(
            warehouse, runs.filter("is_new_export"), inspection, clock, datasets
        )
        (last_export_date,) = runs.agg(max_by("summary_export_date", "run_day")).first()
        if last_export_date is not None:
            rebuild_summary(warehouse, clock, last_export_date)
    except Exception as error:
        log_ends(
            warehouse,
            runs.withColumn("error_message", coalesce(failure_reason, lit(str(error)))),
        )
        raise
    log_ends(warehouse, runs.withColumn("error_message", failure_reason))
    return with_write_counts(runs, writes).select(
        "run_day",
        "fetch_id",
        "outcome",
        "export_date",
        *WRITE_ACTIONS,
        "summary_export_date",
    )


def _get_last_fetch_per_day(pages: DataFrame) -> DataFrame:
    """Return each day's last fetch with its selected export link and a run ID."""
    micros_sql = "unix_micros(fetched_at)"
    midnight_sql = f"{micros_sql} - pmod({micros_sql}, {_MICROS_PER_DAY})"
    run_day = expr(
        f"date_from_unix_date(int(({midnight_sql}) DIV {_MICROS_PER_DAY})) AS run_day"
    )
    return (
        pages.groupBy(run_day)
        .agg(F.max(struct("fetched_at", "fetch_id", "page_url")).alias("last"))
        .select("run_day", "last.*")
        .join(latest_export_per_fetch(pages), "fetch_id")
        .withColumn(
            "run_id",
            run_id_from_timestamp("fetched_at", col("fetch_id").cast("string")),
        )
    )


def _with_outcomes(daily_fetches: DataFrame, archives: DataFrame) -> DataFrame:
    """Add each run's outcome, the last loaded export as of that run, and whether it changed."""
    valid_downloads = archives.filter("is_valid").selectExpr(
        "download_url AS url", "true AS is_at_hand"
    )
    incomplete_exports = find_failed_downloads(archives).selectExpr(
        "export_date", "true AS has_gap"
    )
    outcome = expr(
        "CASE WHEN outcome <> 'ok' THEN outcome"
        " WHEN is_at_hand AND has_gap IS NULL THEN 'loaded' ELSE 'bad_download' END"
    )
    # An unpartitioned window is safe here because there is only one row per day.
    day_window = Window.orderBy("run_day")
    last_loaded_date = expr(f"last(if({_IS_LOADED}, export_date, NULL), true)").over(
        day_window
    )
    previous_loaded_date = lag("summary_export_date").over(day_window)
    return (
        daily_fetches.join(valid_downloads.distinct(), "url", "left")
        .join(incomplete_exports.distinct(), "export_date", "left")
        .withColumn("outcome", outcome)
        .withColumn("summary_export_date", last_loaded_date)
        .withColumn(
            "is_new_export",
            ~col("summary_export_date").eqNullSafe(previous_loaded_date),
        )
    )


def _build_start_events(runs: DataFrame, archives: DataFrame) -> DataFrame:
    """Build each run's start events with the size and checksum of its link's valid downloads."""
    links = runs.selectExpr(
        "run_id", "page_url AS download_page_url", "url AS download_url", "export_date"
    )
    download_columns = ("download_url", "local_filename", "file_size_bytes", "sha256")
    return links.join(
        archives.filter("is_valid").select(*download_columns), "download_url", "left"
    )


def _merge_changed_exports(
    warehouse: Warehouse,
    runs: DataFrame,
    inspection: ArchiveInspection,
    clock: datetime,
    datasets: Sequence[Dataset],
) -> DataFrame:
    """Merge the runs whose export changed; reloading the previous export would be a no-op."""
    runs = runs.select("export_date", "run_id")
    first_runs = runs.groupBy("export_date").agg(F.min("run_id").alias("run_id"))
    scan = parse_shards(
        skew_aware_join(inspection.shards, first_runs, "export_date", "inner"), datasets
    ).scan
    stages = {
        dataset: skew_aware_join(
            stage_rows(scan, dataset).drop("run_id"), runs, "export_date", "inner"
        )
        for dataset in datasets
    }
    archives = skew_aware_join(inspection.archives, first_runs, "export_date")
    merge_task = partial(merge_all, warehouse, stages, clock)
    audit_task = partial(account_for_files, warehouse, scan, archives)
    return run_concurrently(warehouse.spark, [merge_task, audit_task])[0]
