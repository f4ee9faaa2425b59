"""Main job: load one export into the warehouse and refresh the customer match."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterlink.datasets import DATASETS, Dataset
from meterlink.functions.exports import UNKNOWN_DATE, url_date
from meterlink.operators.rollup import DEFAULT_RULE, CapacityRule
from meterlink.plans.staging import (
    ParsedShards,
    StageReport,
    account_for_files,
    current_table,
    parse_shards,
    prepare_merge,
)
from meterlink.plans.summary import publish_views, rebuild_summary
from meterlink.runtime import (
    run_concurrently_as_futures,
    run_concurrently,
    scratch_scope,
)
from meterlink.sinks import ledger
from meterlink.sinks.ledger import Run
from meterlink.sinks.quarantine import quarantine
from meterlink.sinks.warehouse import Snapshot, Warehouse
from meterlink.sources.archives import (
    ArchiveInspection,
    find_failed_downloads,
    inspect_archives,
    land_archives,
)
from meterlink.sources.pages import find_latest_export
from meterlink.sources.shards import validate_loads
from meterlink.sources.tables import CUSTOMER_COLUMNS

log = logging.getLogger(__name__)


class ExportValidationError(RuntimeError):
    """Raised when a required download is missing or a strict run cannot fully load a dataset."""


@dataclass(frozen=True)
class RefreshOptions:
    """Options that control how a run loads its export.

    Attributes:
        export_url: Load the export this URL belongs to instead of the latest one.
        file_limit: Maximum file names to load per dataset, in lexicographic order; 0 loads all.
        touch_unchanged: Rewrite unchanged rows too, so that lineage means "last seen".
        keep_stage: Retain the run's rows in the staging tables.
        skip_summary: Skip rebuilding the summary and the views.
        strict: Fail at the first dataset with malformed XML instead of skipping the file, and
            fail if the export has no valid archive.
        require_downloads: Fail before any merge if no export is listed or downloaded, or if one of
            its URLs has no valid download.
        customer_table: The catalog table to publish the customer match for.
        customer_columns: The columns of that table to include in the match.
        capacity_rule: How the summary aggregates capacity.
        with_lists: Whether the summary and the match store each meter's units as arrays. If false,
            units are written to a separate table, which supports locations of any size.
        datasets: The datasets to load, in merge order.
    """

    export_url: str | None = None
    file_limit: int = 0
    touch_unchanged: bool = False
    keep_stage: bool = False
    skip_summary: bool = False
    strict: bool = False
    require_downloads: bool = False
    customer_table: str | None = None
    customer_columns: Sequence[str] = CUSTOMER_COLUMNS
    capacity_rule: CapacityRule = DEFAULT_RULE
    with_lists: bool = True
    datasets: Sequence[Dataset] = DATASETS


@dataclass(frozen=True)
class RunReport:
    """A run's load metrics by dataset name, and its number of quarantined files."""

    run: Run
    export_date: str
    datasets: dict[str, StageReport]
    quarantined_files: int


@dataclass(frozen=True)
class Export:
    """The archives of one export and the download page that listed it, if any."""

    archives: DataFrame
    export_date: str
    page_url: str | None = None


def find_export(
    archives: DataFrame, pages: DataFrame | None = None, export_url: str | None = None
) -> Export:
    """Select the export for ``export_url``, else the latest in ``pages``, else in ``archives``.

    A dated export includes all archives with that date. An undated URL is matched exactly.
    """
    page_url = None
    if export_url is not None:
        (export_date,) = (
            archives.sparkSession.range(1).select(url_date(lit(export_url))).first()
        )
    elif pages is not None:
        export_date, page_url = find_latest_export(pages)
    else:
        (export_date,) = archives.agg(F.max(url_date("download_url"))).first()
    if export_date is None:
        return Export(
            archives.filter(col("download_url") == lit(export_url)), UNKNOWN_DATE
        )
    return Export(
        archives.filter(url_date("download_url") == export_date), export_date, page_url
    )


def refresh(
    warehouse: Warehouse,
    archives: DataFrame,
    pages: DataFrame | None = None,
    options: RefreshOptions | None = None,
    run: Run | None = None,
    after_merge: Callable[[Dataset], None] | None = None,
) -> RunReport:
    """Validate, stage and merge one export, rebuild the summary and record the run.

    Each merge is committed independently. Committed merges survive a failure, and a rerun produces
    the same state as an uninterrupted run. A run without a valid archive is logged as FAILED even
    if the options let it continue; the summary then keeps the date of the last loaded export.

    Args:
        warehouse: The target warehouse; missing tables and columns are created.
        archives: An archive manifest, or a table of downloads with their ``content``.
        pages: Fetched download pages, used to find the latest export.
        options: See :class:`RefreshOptions`.
        run: The run ID and timestamp; defaults to a new run.
        after_merge: Called after each dataset's merge is committed. An exception fails the run.
    """
    options = options or RefreshOptions()
    run = run or Run.now()
    export = find_export(archives, pages, options.export_url)
    log.info("run %s loads export %s", run.run_id, export.export_date)
    lineage = {"run_id": lit(run.run_id), "export_date": lit(export.export_date)}
    with scratch_scope(warehouse.spark):
        manifest = land_archives(export.archives).withColumns(lineage)
        # Parsing also validates the shards, unless a file limit leaves some of them unread.
        has_file_limit = options.file_limit > 0
        inspection = inspect_archives(
            manifest, options.datasets, read_shards=has_file_limit
        )
        log_start_task = partial(_log_start, warehouse, run, export, inspection)
        parse_task = partial(
            parse_shards, inspection.shards, options.datasets, options.file_limit
        )
        try:
            initial_valid_count, parsed = run_concurrently(
                warehouse.spark, [log_start_task, parse_task]
            )
            checked_archives = inspection.archives_after(parsed.scan)
            valid_count = (
                initial_valid_count
                if parsed.scan.damage is None
                else checked_archives.filter("is_valid").count()
            )
            validation_error = (
                None
                if valid_count
                else f"export {export.export_date} has no valid archive"
            )
            if options.require_downloads:
                validation_error = validation_error or _get_missing_download_error(
                    checked_archives
                )
            audit_task = partial(
                account_for_files, warehouse, parsed.scan, checked_archives
            )
            if validation_error and (options.strict or options.require_downloads):
                quarantine(warehouse, parsed.scan.shards, checked_archives)
                raise ExportValidationError(validation_error)
            merge_task = partial(
                _merge_datasets, warehouse, parsed, options, run, after_merge
            )
            _, quarantined_count = run_concurrently(
                warehouse.spark, [merge_task, audit_task]
            )
            if not options.skip_summary:
                _publish_summary(
                    warehouse,
                    options,
                    run,
                    None if validation_error else export.export_date,
                )
        except Exception as error:
            _log_end(warehouse, run, str(error))
            raise
    _log_end(warehouse, run, validation_error)
    return RunReport(run, export.export_date, parsed.reports, quarantined_count)


def _get_missing_download_error(archives: DataFrame) -> str | None:
    (url,) = find_failed_downloads(archives).agg(F.min("download_url")).first()
    return url and f"no valid download of {url}"


def _publish_summary(
    warehouse: Warehouse, options: RefreshOptions, run: Run, export_date: str | None
) -> None:
    rebuild_summary(
        warehouse, run.clock, export_date, options.capacity_rule, options.with_lists
    )
    publish_views(
        warehouse, options.customer_table, options.customer_columns, options.with_lists
    )


def _log_start(
    warehouse: Warehouse, run: Run, export: Export, inspection: ArchiveInspection
) -> int:
    """Log a start event per valid archive and return the number of valid archives.

    If there are none, log a single start event without archive details.
    """
    ledger.ensure_ledger(warehouse)
    start_events = ledger.build_archive_start_events(inspection.archives)
    start_events = start_events.withColumn("download_page_url", lit(export.page_url))
    valid_count = ledger.log_starts(warehouse, start_events, run.clock)
    if not valid_count:
        log.warning("export %s has no valid archive", export.export_date)
        details = {
            "download_page_url": export.page_url,
            "export_date": export.export_date,
        }
        ledger.log_starts(
            warehouse, ledger.create_run_df(warehouse.spark, run, **details), run.clock
        )
    return valid_count


def _log_end(warehouse: Warehouse, run: Run, error: str | None) -> None:
    ledger.log_ends(
        warehouse, ledger.create_run_df(warehouse.spark, run, error_message=error)
    )


def _merge_datasets(
    warehouse: Warehouse,
    parsed: ParsedShards,
    options: RefreshOptions,
    run: Run,
    after_merge: Callable[[Dataset], None] | None,
) -> None:
    """Prepare the merges concurrently, then commit them sequentially in dataset order."""
    loadable_datasets, validation_error = list(options.datasets), None
    if options.strict:
        loadable_datasets, validation_error = _get_loadable_datasets(
            parsed.scan.shards, loadable_datasets
        )

    def prepare_snapshot(dataset: Dataset) -> Snapshot | None:
        staged_rows = parsed.stage(dataset)
        warehouse.ensure(dataset.stage_table, dataset.stage_schema)
        warehouse.clear(dataset.stage_table)
        if staged_rows is None or dataset not in loadable_datasets:
            current_table(warehouse, dataset)
            return None
        if options.keep_stage:
            staged_rows = warehouse.replace(dataset.stage_table, staged_rows)
        merge_options = {"touch_unchanged": options.touch_unchanged, "one_run": True}
        return prepare_merge(
            warehouse, dataset, staged_rows, run.clock, **merge_options
        )

    futures = run_concurrently_as_futures(
        warehouse.spark, [partial(prepare_snapshot, d) for d in options.datasets]
    )
    for dataset, future in zip(loadable_datasets, futures, strict=False):
        if (snapshot := future.result()) is not None:
            warehouse.commit(snapshot)
        if after_merge is not None:
            after_merge(dataset)
    if validation_error is not None:
        raise ExportValidationError(validation_error)


def _get_loadable_datasets(
    shards: DataFrame, datasets: list[Dataset]
) -> tuple[list[Dataset], str | None]:
    """Return the datasets before the first validation failure, and its error message, if any."""
    failures = validate_loads(shards).filter("verdict <> 'OK'")
    errors = {row.dataset: row.error for row in failures.collect()}
    for position, dataset in enumerate(datasets):
        if dataset.name in errors:
            return datasets[:position], errors[dataset.name]
    return datasets, None
