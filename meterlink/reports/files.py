"""Pre-merge reports on archives and XML shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    row_number,
    struct,
    try_element_at,
    when,
)

from meterlink.datasets import DATASETS, Dataset
from meterlink.functions.exports import export_date
from meterlink.operators.joins import skew_aware_join
from meterlink.sources.shards import (
    LOAD_KEY_COLUMNS,
    validate_loads,
    get_shard_id_columns,
    with_row_counts,
)

_COUNT_COLUMNS = ("loaded_rows", "skipped_missing_key")


def archive_audit(archives: DataFrame) -> DataFrame:
    """Report each inspected archive's size, checksum, validity and first byte-identical archive."""
    first_by_checksum = archives.groupBy("sha256").agg(
        F.min("archive_id").alias("same_as")
    )
    return skew_aware_join(archives, first_by_checksum, "sha256").select(
        "archive_id",
        export_date("download_url").alias("export_date"),
        "file_size_bytes",
        "sha256",
        "is_valid",
        "same_as",
    )


def archive_members(shards: DataFrame) -> DataFrame:
    """List shards with their load order within each archive and dataset."""
    return shards.select(
        "archive_id",
        "dataset",
        _load_order(),
        "member_path",
        "source_file",
        "size_bytes",
    )


def _load_order() -> Column:
    member_window = Window.partitionBy("archive_id", "dataset")
    ordered_window = member_window.orderBy("source_file", "member_path", "member_index")
    return row_number().over(ordered_window).alias("load_order")


def download_states(links: DataFrame, archives: DataFrame) -> DataFrame:
    """Return each link's download state and the metadata of its latest valid download."""
    metadata = struct("fetched_at", "archive_id", "file_size_bytes", "sha256")
    downloads = archives.groupBy(col("download_url").alias("url")).agg(
        count("*").alias("downloads"),
        F.max(when(col("is_valid"), metadata)).alias("latest"),
    )
    return links.join(downloads, "url", "left").selectExpr(
        "url",
        "export_date",
        "coalesce(downloads, 0) AS downloads",
        "CASE WHEN latest IS NOT NULL THEN 'valid' WHEN downloads > 0 THEN 'invalid'"
        " ELSE 'missing' END AS state",
        "latest.archive_id",
        "latest.file_size_bytes",
        "latest.sha256",
    )


def load_counts(shards: DataFrame) -> DataFrame:
    """Count loaded and skipped rows per scanned shard, with totals per run and dataset."""
    shard_counts = with_row_counts(shards)
    return _with_load_totals(
        shard_counts.select(
            *get_shard_id_columns(shards),
            *LOAD_KEY_COLUMNS,
            "source_file",
            *_COUNT_COLUMNS,
        )
    )


def member_counts(run_files: DataFrame) -> DataFrame:
    """Return the stored row counts per archive member, with totals per run and dataset."""
    report_columns = ("export_date", "source_file", "malformed", *_COUNT_COLUMNS)
    per_member = run_files.select(
        "archive_id", *LOAD_KEY_COLUMNS, _load_order(), *report_columns
    )
    return _with_load_totals(per_member).drop("run_id")


def _with_load_totals(per_shard: DataFrame) -> DataFrame:
    totals = per_shard.groupBy(*LOAD_KEY_COLUMNS).agg(
        count("*").alias("dataset_files"),
        F.sum("loaded_rows").alias("dataset_loaded_rows"),
        F.sum("skipped_missing_key").alias("dataset_skipped_rows"),
    )
    return skew_aware_join(per_shard, totals, LOAD_KEY_COLUMNS).select(
        *per_shard.columns, *totals.columns[2:]
    )


def load_validation(
    runs: DataFrame, shards: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Validate each run and dataset, and report whether a strict load of the run would fail."""
    expected_loads = runs.withColumn(
        "dataset", explode(lit([d.name for d in datasets]))
    )
    has_failure = F.max(col("verdict").isin("MALFORMED", "NO_RECORD_TAG"))
    return (
        expected_loads.join(
            validate_loads(shards).drop("error"), LOAD_KEY_COLUMNS, "left"
        )
        .fillna(
            {
                "shards": 0,
                "malformed_shards": 0,
                "silent_shards": 0,
                "verdict": "NO_FILES",
            }
        )
        .withColumn(
            "run_status",
            when(has_failure.over(Window.partitionBy("run_id")), "FAILED").otherwise(
                "SUCCESS"
            ),
        )
    )


def tag_drift(
    tag_usage: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Report schema drift per run, dataset and XML tag: usage, target column and whether it is new."""
    tag_to_column = {
        f"{dataset.name}/{tag}": column
        for dataset in datasets
        for column, tags in dataset.fields.items()
        for tag in tags
    }
    column_lookup = map_from_arrays(
        lit(list(tag_to_column)), lit(list(tag_to_column.values()))
    )
    first_run = F.min("run_id").over(Window.partitionBy("dataset", "tag"))
    return (
        tag_usage.groupBy(*LOAD_KEY_COLUMNS, "tag")
        .agg(
            F.sum("records").alias("records"),
            expr("sum(if(is_repeated, records, 0)) AS repeated_records"),
            expr("sum(if(is_filled, records, 0)) AS filled_records"),
        )
        .withColumns(
            {
                "target_column": try_element_at(
                    column_lookup, concat_ws("/", "dataset", "tag")
                ),
                "is_new": col("run_id") == first_run,
            }
        )
    )
