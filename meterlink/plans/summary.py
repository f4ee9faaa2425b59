"""Write the meter summary and publish the views built on it.

The summary has two layouts. With ``with_lists``, it is a single table that stores each meter's
units in array columns. Otherwise, it is a totals table plus a table with one row per meter and
unit, which keeps row size bounded however many units a location has. Callers should choose one
layout and use it consistently.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from meterlink.datasets import CONNECTIONS, MATCH_DATASETS, SEL, Dataset
from meterlink.functions.exports import UNKNOWN_DATE
from meterlink.operators.joins import skew_aware_join, union_all
from meterlink.operators.matching import customer_match_sql, unmetered_connections_sql
from meterlink.operators.rollup import (
    DEFAULT_RULE,
    ID_LIST_COLUMNS,
    TOTAL_COLUMNS,
    UNIT_LIST_COLUMNS,
    CapacityRule,
    get_metered_connections,
    build_meter_summary,
    meter_totals,
    build_meter_units,
    get_distinct_meters,
)
from meterlink.plans.staging import current_table
from meterlink.registry import Registry
from meterlink.runtime import run_concurrently, materialize
from meterlink.sinks.ledger import ensure_ledger, get_last_loaded_export_date
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.tables import CUSTOMER_COLUMNS

SUMMARY_TABLE = "meter_summary"
METER_TOTALS_TABLE = "meter_totals"
METER_UNITS_TABLE = "meter_units"
MATCH_VIEW = "customer_match"
UNMETERED_VIEW = "unmetered_connections"


def rebuild_summary(
    warehouse: Warehouse,
    clock: datetime,
    export_date: str | None = None,
    rule: CapacityRule = DEFAULT_RULE,
    with_lists: bool = True,
) -> DataFrame:
    """Overwrite the summary with a rollup of the current tables and return one row per meter.

    ``export_date`` defaults to the export date of the last successful run.
    """
    tables = {d.current_table: current_table(warehouse, d) for d in MATCH_DATASETS}
    registry = Registry(tables.__getitem__)
    metadata_columns = _build_metadata_columns(warehouse, export_date, clock)
    if with_lists:
        summary = build_meter_summary(registry.connections, registry.raw_units, rule)
        return warehouse.replace(SUMMARY_TABLE, summary.withColumns(metadata_columns))
    totals = meter_totals(registry.connections, registry.raw_units, rule).drop(
        "has_sel", "has_san"
    )
    write_tasks = [
        partial(
            warehouse.prepare,
            METER_UNITS_TABLE,
            build_meter_units(registry.connections, registry.units),
        ),
        partial(
            warehouse.prepare, METER_TOTALS_TABLE, totals.withColumns(metadata_columns)
        ),
    ]
    for snapshot in run_concurrently(warehouse.spark, write_tasks):
        warehouse.commit(snapshot)
    return warehouse.read(METER_TOTALS_TABLE)


def publish_views(
    warehouse: Warehouse,
    customer_table: str | None,
    customer_columns: Sequence[str] = CUSTOMER_COLUMNS,
    with_lists: bool = True,
) -> None:
    """Publish the unmetered connections view and, given a customer table, the match view."""
    publish_unmetered_connections(warehouse)
    if customer_table is not None:
        publish_customer_match(warehouse, customer_table, customer_columns, with_lists)


def publish_customer_match(
    warehouse: Warehouse,
    customer_table: str,
    customer_columns: Sequence[str] = CUSTOMER_COLUMNS,
    with_lists: bool = True,
) -> DataFrame:
    """Publish the match view for a customer table in the catalog, without modifying that table."""
    table_name, list_columns = (
        (SUMMARY_TABLE, UNIT_LIST_COLUMNS) if with_lists else (METER_TOTALS_TABLE, ())
    )
    summary_table = warehouse.name(table_name)
    connections_table = warehouse.name(CONNECTIONS.current_table)
    query = customer_match_sql(
        customer_table, summary_table, connections_table, customer_columns, list_columns
    )
    return warehouse.publish(MATCH_VIEW, query)


def publish_unmetered_connections(warehouse: Warehouse) -> DataFrame:
    """Publish a view of the connection points that can never match because they have no meter."""
    query = unmetered_connections_sql(warehouse.name(CONNECTIONS.current_table))
    return warehouse.publish(UNMETERED_VIEW, query)


def refresh_summary(
    warehouse: Warehouse,
    previous_tables: dict[Dataset, DataFrame],
    clock: datetime,
    export_date: str | None = None,
    rule: CapacityRule = DEFAULT_RULE,
) -> DataFrame:
    """Incrementally refresh the summary, recomputing only the meters affected by merges.

    Args:
        warehouse: Contains the merged tables and the pre-merge summary, built ``with_lists``.
        previous_tables: The tables as read when the summary was built. Any number of merges, with
            any timestamps, may have run since.
        clock: The build timestamp to record.
        export_date: The export date to record; defaults to that of the last successful run.
        rule: The capacity rule that the existing summary was built with.

    Returns:
        One row per meter that was added, removed or changed, with its new totals.
    """
    registry = Registry(warehouse.read)
    affected_meters = materialize(
        _get_affected_meters(registry, previous_tables), "reached"
    )
    connections = skew_aware_join(
        registry.connections, affected_meters, "melo", "left_semi"
    )
    locations = get_metered_connections(connections).select("sel").distinct()
    units = skew_aware_join(registry.raw_units, locations, "sel", "left_semi")
    recomputed_rows = materialize(
        build_meter_summary(connections, units, rule), "fresh"
    )

    existing_summary = warehouse.read(SUMMARY_TABLE)
    unaffected_rows = existing_summary.join(
        affected_meters, "melo", "left_anti"
    ).select(*recomputed_rows.columns)
    metadata_columns = _build_metadata_columns(warehouse, export_date, clock)
    warehouse.replace(
        SUMMARY_TABLE,
        unaffected_rows.unionByName(recomputed_rows).withColumns(metadata_columns),
    )
    return diff_summaries(
        existing_summary.join(affected_meters, "melo", "left_semi"), recomputed_rows
    )


def _get_affected_meters(
    registry: Registry, previous_tables: dict[Dataset, DataFrame]
) -> DataFrame:
    """Return the meters linked to the current or previous version of any upserted row."""
    row_versions = {}
    for dataset, table in registry.currents(MATCH_DATASETS).items():
        version = struct("record_hash", "updated_at_utc").alias("_write")
        previous_versions = previous_tables[dataset].select(dataset.key, version)
        upserted_rows = table.select("*", version).join(
            previous_versions, previous_versions.columns, "left_anti"
        )
        replaced_rows = previous_tables[dataset].join(
            upserted_rows.select(dataset.key), dataset.key, "left_semi"
        )
        row_versions[dataset] = union_all([upserted_rows, replaced_rows])
    connection_meters = row_versions.pop(CONNECTIONS).select("melo")
    locations = (
        union_all(units.select(SEL) for units in row_versions.values())
        .toDF("sel")
        .distinct()
    )
    unit_meters = skew_aware_join(
        get_metered_connections(registry.connections), locations, "sel", "left_semi"
    ).select("melo")
    return get_distinct_meters(connection_meters.unionByName(unit_meters))


def diff_summaries(old_summary: DataFrame, new_summary: DataFrame) -> DataFrame:
    """Return the meters whose counts, totals or lists differ between two summaries."""
    compared_values = struct(*TOTAL_COLUMNS, *ID_LIST_COLUMNS, *UNIT_LIST_COLUMNS)
    joined = old_summary.select("melo", compared_values.alias("old")).join(
        new_summary.select("melo", compared_values.alias("new")), "melo", "full"
    )
    return joined.filter("NOT old <=> new").selectExpr(
        "melo",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change",
        *[f"new.{column}" for column in TOTAL_COLUMNS],
        "coalesce(new.total_solar_kwp, 0) - coalesce(old.total_solar_kwp, 0) AS solar_kwp_change",
        "coalesce(new.total_storage_kw, 0) - coalesce(old.total_storage_kw, 0)"
        " AS storage_kw_change",
    )


def _build_metadata_columns(
    warehouse: Warehouse, export_date: str | None, clock: datetime
) -> dict[str, Column]:
    if export_date is None:
        ensure_ledger(warehouse)
        export_date = get_last_loaded_export_date(warehouse)
    resolved_date = UNKNOWN_DATE if export_date is None else export_date
    return {"export_date": lit(resolved_date), "built_at_utc": lit(clock)}
