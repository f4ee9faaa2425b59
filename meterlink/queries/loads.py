"""Queries on staged runs that have not been merged yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterlink.datasets import (
    CONNECTIONS,
    MATCH_DATASETS,
    SEL,
    SOLAR_UNITS,
    STORAGE_UNITS,
)
from meterlink.operators.joins import union_all
from meterlink.registry import Registry, union_units, with_parsed_columns
from meterlink.reports import estimates, loads
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.tables import read_table


def merge_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged rows that a merge drops, inserts, updates or leaves unchanged, per run.

    Returns one row per dataset and run. Each run is compared with the table state after all
    earlier runs. The five counts sum to ``staged_rows``.
    """
    registry = Registry.in_folder(spark, folder)
    return loads.merge_outcomes(
        registry.currents(MATCH_DATASETS), registry.stages(MATCH_DATASETS)
    )


def late_export_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Find updates in which a late-arriving export would overwrite newer data.

    Merges compare hashes, not dates. Returns one row per such update, with the incoming and
    overwritten export and hash.
    """
    registry = Registry.in_folder(spark, folder)
    current_tables = registry.currents(MATCH_DATASETS)
    stage_tables = registry.stages(MATCH_DATASETS)
    return loads.late_export_overwrites(current_tables, stage_tables)


def vanished_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find current rows that are missing from the latest export; merges never delete them.

    Returns one row per dataset and key, with the last dated export that contained it. These may be
    decommissioned units.
    """
    registry = Registry.in_folder(spark, folder)
    current_tables = registry.currents(MATCH_DATASETS)
    stage_tables = registry.stages(MATCH_DATASETS)
    return loads.vanished_records(current_tables, stage_tables)


def stage_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report keys with conflicting records within a run and how each conflict was resolved.

    ``winner_file`` differs from ``highest_file`` when lexicographic and numeric file order
    disagree. ``tied`` means that the selected file itself contains conflicting records.
    """
    return loads.stage_conflicts(
        Registry.in_folder(spark, folder).stages(MATCH_DATASETS)
    )


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every staged column per run to detect drops in completeness before merging.

    Returns one row per dataset, run and column, with null and blank counts, and the exact distinct
    count, range and maximum length of the remaining values.
    """
    return loads.field_profile(Registry.in_folder(spark, folder).stages(MATCH_DATASETS))


def export_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the two latest solar exports: added, removed and changed units, with changed fields.

    Uses the last run of each export. Values are compared as trimmed strings, so ``5`` and ``5.0``
    differ.
    """
    diff = loads.export_diff(
        read_table(spark, folder, SOLAR_UNITS.stage_table), SOLAR_UNITS
    )
    return diff.withColumnRenamed("record_key", "unit_id")


def connection_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the SCD Type 2 history of connection points, which the current table does not retain.

    Returns one row per connection point and version, valid from its run until the next run that
    changes it. The latest version is open-ended.
    """
    history = loads.connection_history(
        read_table(spark, folder, CONNECTIONS.stage_table)
    )
    return Warehouse.scratch(spark).replace("connection_history", history)


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct connection points, locations and meters in each run.

    Returns one row per run, including the cumulative distinct meter count. Counts come from
    sketches and have a relative error of about one percent.
    """
    return estimates.estimate_distinct_ids(
        read_table(spark, folder, CONNECTIONS.stage_table)
    )


def approx_capacity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate capacity quantiles per run to detect changes in measurement unit or number format.

    Returns five percentiles per kind and run, over all staged rows with a numeric power value.
    """
    units = union_units(
        solar=read_table(spark, folder, SOLAR_UNITS.stage_table),
        storage=read_table(spark, folder, STORAGE_UNITS.stage_table),
    )
    return estimates.estimate_capacity_quantiles(with_parsed_columns(units))


def frequent_link_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find pooled locations and dummy meters that occur in at least 0.2 percent of staged rows.

    These hot join keys link unrelated records and inflate their totals. Returns one row per field
    and value, with the value's count and the field's total count.
    """
    return union_all(
        estimates.find_frequent_values(
            read_table(spark, folder, dataset.stage_table), column
        ).select(lit(field).alias("field"), "*")
        for field, dataset, column in (
            ("sel", SOLAR_UNITS, SEL),
            ("melo", CONNECTIONS, "melo"),
        )
    )


def approx_export_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the pairwise similarity of solar runs to detect duplicate or partial exports.

    ``similarity`` is the fraction of distinct record hashes that two runs share, from 0 to 1.
    """
    return estimates.estimate_run_overlap(
        read_table(spark, folder, SOLAR_UNITS.stage_table), SOLAR_UNITS
    )
