"""Merge previews and data quality reports for staged runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lag,
    lead,
    length,
    lit,
    max_by,
    row_number,
    when,
)

from meterlink.datasets import CONNECTIONS, SAN, SEL, Dataset
from meterlink.functions.exports import file_number_sort_key, has_export_date
from meterlink.functions.text import null_if_blank, is_not_blank, empty_if_null, strip
from meterlink.operators.fingerprints import (
    RECORD_KEY_COLUMNS,
    Tables,
    plan_merge_writes,
    union_datasets,
    get_staged_fingerprints,
)
from meterlink.operators.joins import skew_aware_join, union_all
from meterlink.operators.merge import get_latest_records, deduplicate_per_run
from meterlink.operators.value_counts import value_counts
from meterlink.runtime import materialize


def merge_outcomes(current_tables: Tables, stage_tables: Tables) -> DataFrame:
    """Count each run's staged rows by merge outcome: dropped, inserted, updated or unchanged."""
    blank_key_rows = union_datasets(stage_tables, "run_id").filter(
        ~is_not_blank("record_key")
    )
    outcomes = union_all(
        [
            plan_merge_writes(current_tables, stage_tables).filter(
                "action <> 'stored'"
            ),
            blank_key_rows.selectExpr(
                "dataset", "run_id", "'dropped' AS action", "1L AS staged_rows"
            ),
        ]
    )
    return outcomes.groupBy("dataset", "run_id").agg(
        F.sum("staged_rows").alias("staged_rows"),
        expr("count_if(action = 'dropped') AS blank_key_rows"),
        expr("sum(staged_rows - 1) AS duplicate_rows"),
        *[
            expr(f"count_if(action = '{a}') AS {a}")
            for a in ("inserted", "updated", "unchanged")
        ],
    )


def late_export_overwrites(current_tables: Tables, stage_tables: Tables) -> DataFrame:
    """Find updates in which an older export overwrites data from a newer one."""
    run_window = Window.partitionBy(*RECORD_KEY_COLUMNS).orderBy("run_id")
    return (
        plan_merge_writes(current_tables, stage_tables)
        .filter("action <> 'unchanged'")
        .select(
            "dataset",
            "record_key",
            "run_id",
            "export_date",
            "record_hash",
            lag("export_date").over(run_window).alias("replaced_export_date"),
            lag("record_hash").over(run_window).alias("replaced_hash"),
        )
        .filter(
            has_export_date("export_date") & has_export_date("replaced_export_date")
        )
        .filter("export_date < replaced_export_date")
    )


def stage_conflicts(stage_tables: Tables) -> DataFrame:
    """Find keys with conflicting records within a run and report how each conflict is resolved.

    Duplicate keys are found from the key columns alone, so only their rows need to be hashed.
    """
    key_columns = [*RECORD_KEY_COLUMNS, "run_id"]
    duplicate_keys = (
        union_datasets(stage_tables, "run_id")
        .groupBy(*key_columns)
        .count()
        .filter("count > 1")
    )
    duplicate_keys = materialize(duplicate_keys.select(*key_columns), "repeated")
    versions = (
        skew_aware_join(
            get_staged_fingerprints(stage_tables),
            duplicate_keys,
            key_columns,
            "left_semi",
        )
        .groupBy(*key_columns, "record_hash")
        .agg(
            count("*").alias("rows"),
            F.max("source_file").alias("last_file"),
            F.max(file_number_sort_key("source_file")).alias("highest"),
        )
    )
    conflicts = (
        versions.groupBy(*key_columns, "last_file")
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("versions"),
            F.max("highest").alias("highest"),
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("rows").alias("staged_rows"),
            F.sum("versions").alias("versions"),
            F.max("last_file").alias("winner_file"),
            (max_by("versions", "last_file") > 1).alias("tied"),
            F.max("highest")["name"].alias("highest_file"),
        )
    )
    detail_columns = conflicts.columns[len(key_columns) :]
    return conflicts.filter("versions > 1").select(
        "dataset", "run_id", "record_key", *detail_columns
    )


def vanished_records(current_tables: Tables, stage_tables: Tables) -> DataFrame:
    """Find current records missing from the latest staged export, and when they were last seen."""
    dated_records = union_datasets(stage_tables, "export_date").filter(
        has_export_date("export_date")
    )
    latest_exports = dated_records.groupBy("dataset").agg(
        expr("max(int(export_date)) AS newest")
    )
    last_seen = dated_records.groupBy(*RECORD_KEY_COLUMNS).agg(
        expr("max(int(export_date)) AS last_seen")
    )
    return (
        union_datasets(current_tables, "export_date")
        # Safe to broadcast: one row per dataset.
        .join(broadcast(latest_exports), "dataset")
        .join(last_seen, RECORD_KEY_COLUMNS, "left")
        .filter("NOT last_seen <=> newest")
        .selectExpr(
            "dataset",
            "record_key",
            "lpad(string(last_seen), 8, '0') AS last_seen_export",
            "export_date AS stored_export_date",
        )
    )


def export_diff(stage: DataFrame, dataset: Dataset) -> DataFrame:
    """Return records added, removed or changed between a stage table's two latest dated exports.

    If an export was loaded more than once, its latest run is used.
    """
    latest_exports = (
        stage.groupBy("export_date", "run_id")
        .count()
        .filter(has_export_date("export_date"))
        .groupBy("export_date")
        .agg(F.max("run_id"))
        .orderBy(desc("export_date"))
        .take(2)
    )

    def get_snapshot(
        prefix: str, export_date: str | None, run_id: str | None
    ) -> DataFrame:
        export_rows = stage.filter(
            (col("export_date") == export_date) & (col("run_id") == run_id)
        )
        values = array(*[empty_if_null(strip(column)) for column in dataset.columns])
        return get_latest_records(export_rows, dataset).select(
            col(dataset.key).alias("record_key"),
            col("record_hash").alias(f"{prefix}_hash"),
            values.alias(f"{prefix}_values"),
        )

    new_export, old_export = (
        latest_exports if len(latest_exports) == 2 else [(None, None)] * 2
    )
    changed_columns = F.filter(
        lit(dataset.columns), lambda _, i: col("old_values")[i] != col("new_values")[i]
    )
    return (
        get_snapshot("old", *old_export)
        .join(get_snapshot("new", *new_export), "record_key", "full")
        .filter("NOT old_hash <=> new_hash")
        .select(
            "record_key",
            when(isnull("old_hash"), "added")
            .when(isnull("new_hash"), "removed")
            .otherwise("changed")
            .alias("change"),
            "old_hash",
            "new_hash",
            changed_columns.alias("changed_columns"),
        )
    )


def record_history(stage: DataFrame, dataset: Dataset) -> DataFrame:
    """Build an SCD Type 2 history of each staged key, with validity intervals given as run IDs.

    Reverting to earlier values creates a new version. A run that omits a key does not close it.
    """
    key_window = Window.partitionBy(dataset.key)
    run_window = key_window.orderBy("run_id")
    version_starts = (
        deduplicate_per_run(stage, dataset)
        .withColumns(
            {
                "earlier_hash": lag("record_hash").over(run_window),
                "position": row_number().over(run_window),
                "end_position": count("*").over(key_window) + 1,
            }
        )
        .filter("NOT earlier_hash <=> record_hash")
    )
    next_position = coalesce(lead("position").over(run_window), "end_position")
    return version_starts.select(
        dataset.key,
        row_number().over(run_window).alias("version"),
        *dataset.columns[1:],
        col("run_id").alias("valid_from_run"),
        lead("run_id").over(run_window).alias("valid_to_run"),
        (next_position - col("position")).alias("runs_seen"),
    )


def connection_history(stage: DataFrame) -> DataFrame:
    """Return each connection point's meter and location history, with validity intervals by run."""
    return record_history(stage, CONNECTIONS).withColumnsRenamed(
        {SAN: "san", SEL: "sel"}
    )


def field_profile(stage_tables: Tables) -> DataFrame:
    """Profile business columns per run: nulls, blanks, exact distinct count, range and max length."""
    # Columns are identified by index; their names are looked up after aggregation.
    field_names = [
        [dataset.name, column] for dataset in stage_tables for column in dataset.columns
    ]
    counts = value_counts(
        [
            stage.select("run_id", *dataset.columns)
            for dataset, stage in stage_tables.items()
        ]
    )
    profile = (
        counts.withColumn("text", null_if_blank("value"))
        .groupBy("field", "run_id")
        .agg(
            F.sum("rows").alias("staged_rows"),
            expr("sum(if(value IS NULL, rows, 0)) AS null_rows"),
            expr("sum(if(trim(value) = '', rows, 0)) AS blank_rows"),
            count("text").alias("distinct_values"),
            F.min("text").alias("min_value"),
            F.max("text").alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )
    field_name = lit(field_names)[col("field")]
    label_columns = (
        field_name[0].alias("dataset"),
        "run_id",
        field_name[1].alias("column_name"),
    )
    return profile.select(*label_columns, *profile.columns[2:])
