"""Parse shards into staged rows, log file metrics, and merge the rows into the current tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from meterlink.datasets import Dataset
from meterlink.operators.joins import union_all
from meterlink.operators.merge import merge_runs
from meterlink.runtime import run_concurrently, materialize, scratch_scope
from meterlink.sinks.ledger import log_files
from meterlink.sinks.quarantine import quarantine
from meterlink.sinks.warehouse import Snapshot, Warehouse
from meterlink.sources.files import land_files
from meterlink.sources.records import keyed_record_extractor, stage_rows
from meterlink.sources.shards import (
    ShardScan,
    limit_files,
    classify_shards,
    scan_shards,
    get_shard_id_columns,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageReport:
    """File and record counts from staging one dataset."""

    files_available: int = 0
    files_used: int = 0
    malformed_files: int = 0
    loaded_rows: int = 0
    skipped_missing_key: int = 0


@dataclass(frozen=True)
class ParsedShards:
    """The scanned shards of several datasets, with reports keyed by dataset name."""

    scan: ShardScan
    reports: dict[str, StageReport]

    def stage(self, dataset: Dataset) -> DataFrame | None:
        """Return the dataset's staged rows, or ``None`` if it has none."""
        return (
            stage_rows(self.scan, dataset)
            if self.reports[dataset.name].loaded_rows
            else None
        )


def parse_shards(
    shards: DataFrame, datasets: Sequence[Dataset], file_limit: int = 0
) -> ParsedShards:
    """Parse the shards in a manifest, using a single job for all datasets."""
    scan = _scan_keyed_records(limit_files(shards, file_limit), datasets)
    available = shards if file_limit > 0 else scan.shards
    return ParsedShards(scan, _build_stage_reports(available, scan.shards, datasets))


def account_for_files(
    warehouse: Warehouse, scan: ShardScan, archives: DataFrame
) -> int:
    """Log counts per archive member, quarantine invalid files and return the quarantined count."""
    quarantine_task = partial(quarantine, warehouse, scan.shards, archives)
    return run_concurrently(
        warehouse.spark, [quarantine_task, partial(log_files, warehouse, scan.shards)]
    )[0]


def stage_xml_files(
    warehouse: Warehouse, manifest: DataFrame, dataset: Dataset
) -> StageReport:
    """Overwrite a dataset's staging table with the keyed records from extracted shards.

    Malformed shards are quarantined. If there are no shards, the staging table is emptied so that
    rows from an earlier run are never merged again.
    """
    with scratch_scope(warehouse.spark):
        files = classify_shards(manifest, [dataset]).filter("dataset IS NOT NULL")
        if "content" in files.columns:
            files = land_files(files, ["shard_id"], ".xml")
        scan = _scan_keyed_records(files, [dataset])
        reports, *_ = run_concurrently(
            warehouse.spark,
            [
                partial(_build_stage_reports, scan.shards, scan.shards, [dataset]),
                partial(
                    warehouse.replace, dataset.stage_table, stage_rows(scan, dataset)
                ),
                partial(quarantine, warehouse, scan.shards),
            ],
        )
    return reports[dataset.name]


def current_table(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Read a dataset's current table, first creating it or adding missing columns if needed."""
    warehouse.ensure(dataset.current_table, dataset.current_schema, dataset.key)
    return warehouse.read(dataset.current_table)


def prepare_merge(
    warehouse: Warehouse,
    dataset: Dataset,
    staged_rows: DataFrame,
    clock: datetime,
    **options: bool,
) -> Snapshot | None:
    """Write the :func:`merge_runs` result as an uncommitted snapshot, unless nothing changed."""
    current_df = current_table(warehouse, dataset)
    table_name = dataset.current_table
    is_bucketed = warehouse.is_bucketed(table_name)
    with scratch_scope(warehouse.spark):
        merged_df = merge_runs(
            current_df, staged_rows, dataset, clock, bucketed=is_bucketed, **options
        )
        return (
            None
            if merged_df is current_df
            else warehouse.prepare(table_name, merged_df)
        )


def merge_stage(
    warehouse: Warehouse,
    dataset: Dataset,
    clock: datetime,
    *,
    touch_unchanged: bool = False,
    keep_stage: bool = False,
) -> DataFrame:
    """Merge all staged runs into the dataset's current table and return the updated table."""
    staged_rows = warehouse.read(dataset.stage_table)
    if snapshot := prepare_merge(
        warehouse, dataset, staged_rows, clock, touch_unchanged=touch_unchanged
    ):
        warehouse.commit(snapshot)
    if not keep_stage:
        warehouse.clear(dataset.stage_table)
    return warehouse.read(dataset.current_table)


def _scan_keyed_records(shards: DataFrame, datasets: Sequence[Dataset]) -> ShardScan:
    """Scan for keyed records, recounting those with computed keys that the parser cannot check."""
    scan = scan_shards(shards, keyed_record_extractor(datasets))
    id_columns = get_shard_id_columns(shards)
    computed_key_datasets = [
        dataset for dataset in datasets if dataset.key in dataset.computed_columns
    ]
    if not computed_key_datasets:
        return scan
    keyed_counts = (
        union_all(
            stage_rows(scan, dataset, *id_columns) for dataset in computed_key_datasets
        )
        .groupBy(*id_columns)
        .count()
    )
    has_computed_key = col("dataset").isin(
        [dataset.name for dataset in computed_key_datasets]
    )
    row_count = when(has_computed_key, coalesce("count", lit(0))).otherwise(
        col("extracted_rows")
    )
    recounted_shards = scan.shards.join(keyed_counts, id_columns, "left").withColumn(
        "extracted_rows", row_count
    )
    return replace(scan, shards=materialize(recounted_shards.drop("count"), "shards"))


def _build_stage_reports(
    available: DataFrame, scanned: DataFrame, datasets: Sequence[Dataset]
) -> dict[str, StageReport]:
    metrics = (
        union_all([available.select("dataset"), scanned])
        .groupBy("dataset")
        .agg(
            expr("count_if(state IS NULL)"),
            expr("count(state)"),
            expr("count(error)"),
            expr("sum(extracted_rows)"),
            expr("sum(records - extracted_rows)"),
        )
    )
    reports = {dataset.name: StageReport() for dataset in datasets}
    reports |= {name: StageReport(*counts) for name, *counts in metrics.collect()}
    for name, report in reports.items():
        log.info("%s: %s", name, report)
    return reports
