"""Queries on the meter summary and customer matching."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlink.datasets import CONNECTIONS, MATCH_DATASETS
from meterlink.functions.exports import UNKNOWN_DATE
from meterlink.operators import rollup
from meterlink.operators.matching import classify_customers, get_meter_statuses
from meterlink.plans import summary
from meterlink.plans.staging import merge_stage
from meterlink.queries.workspace import CLOCK, create_scratch_warehouse
from meterlink.registry import Registry
from meterlink.reports import match_rate
from meterlink.runtime import run_concurrently
from meterlink.sinks.ledger import RUN_EVENTS_TABLE
from meterlink.sources.tables import CUSTOMER_COLUMNS, CUSTOMERS_TABLE


def rebuild_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate current units per meter, overwrite the summary table and publish both views.

    Does not require an archive or modify the current tables. Returns one row per meter, tagged
    with the export of the last successful run.
    """
    warehouse = create_scratch_warehouse(
        spark, folder, MATCH_DATASETS, CUSTOMERS_TABLE, RUN_EVENTS_TABLE
    )
    meter_summary = summary.rebuild_summary(warehouse, CLOCK)
    summary.publish_views(warehouse, warehouse.name(CUSTOMERS_TABLE))
    return meter_summary


def customer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each customer to the solar and storage units at their meter.

    Returns one row per customer row, including duplicates. Codes must match a meter exactly;
    unmatched customers get null totals and a ``match_status`` that gives the reason.
    """
    warehouse = create_scratch_warehouse(spark, folder, MATCH_DATASETS, CUSTOMERS_TABLE)
    summary.rebuild_summary(warehouse, CLOCK, UNKNOWN_DATE)
    return summary.publish_customer_match(warehouse, warehouse.name(CUSTOMERS_TABLE))


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's match status, unit counts and capacity, without the unit lists.

    Rows stay small even when thousands of customers share a dummy meter. No tables are written.
    """
    registry = Registry.in_folder(spark, folder)
    statuses = get_meter_statuses(registry.connections, registry.raw_units)
    classified = classify_customers(registry.customers, statuses)
    return classified.select(*CUSTOMER_COLUMNS, *rollup.TOTAL_COLUMNS, "match_status")


def unmetered_connections(spark: SparkSession, folder: str) -> DataFrame:
    """List connection points that have no meter and therefore cannot match a customer.

    A connection point is included even if another one at the same location has a meter.
    """
    return summary.publish_unmetered_connections(
        create_scratch_warehouse(spark, folder, [CONNECTIONS])
    )


def stale_summary_match(spark: SparkSession, folder: str) -> DataFrame:
    """Read the customer match view after merging without rebuilding the summary.

    Until the next rebuild, readers see current flags with stale totals. A new meter shows
    ``MISSING_UNITS``, and a removed meter shows ``NO_MATCH`` with its old totals.
    """
    warehouse = create_scratch_warehouse(
        spark, folder, MATCH_DATASETS, CUSTOMERS_TABLE, CONNECTIONS.stage_table
    )
    summary.rebuild_summary(warehouse, CLOCK, UNKNOWN_DATE)
    customer_columns = ("meteringcode", "crm_customer_id")
    summary.publish_customer_match(
        warehouse, warehouse.name(CUSTOMERS_TABLE), customer_columns
    )
    merge_stage(warehouse, CONNECTIONS, CLOCK)
    return warehouse.read(summary.MATCH_VIEW).drop(
        "sel", "san", *rollup.UNIT_LIST_COLUMNS
    )


def summary_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged runs, refresh only the affected meters and return the changes.

    Returns one row per added, removed or changed meter, with its new totals and their deltas. The
    stored summary is identical to the result of a full rebuild.
    """
    stage_table_names = [dataset.stage_table for dataset in MATCH_DATASETS]
    warehouse = create_scratch_warehouse(
        spark, folder, MATCH_DATASETS, *stage_table_names
    )
    summary.rebuild_summary(warehouse, CLOCK, UNKNOWN_DATE)
    pre_merge_tables = Registry(warehouse.read).currents(MATCH_DATASETS)
    run_concurrently(
        spark, [partial(merge_stage, warehouse, d, CLOCK) for d in MATCH_DATASETS]
    )
    return summary.refresh_summary(warehouse, pre_merge_tables, CLOCK)


def meter_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bridge table of meters, locations and connection points, with mapping flags.

    Returns one row per metered connection point. Counts and flags are computed over all connection
    points of the same meter.
    """
    return rollup.build_meter_bridge(Registry.in_folder(spark, folder).connections)


def meter_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary's unit lists in long format, so row size does not grow with unit count.

    Returns one row per meter and unit, with the number of connection points that link them.
    """
    registry = Registry.in_folder(spark, folder)
    return rollup.build_meter_units(registry.connections, registry.units)


def match_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by match status, per postcode zone and overall.

    A zone is the first two digits of a postcode; ``ALL`` covers all customers. Each row includes
    account and code counts and its share of the zone.
    """
    registry = Registry.in_folder(spark, folder)
    statuses = get_meter_statuses(registry.connections, registry.raw_units)
    return match_rate.status_report(classify_customers(registry.customers, statuses))


def match_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic stratified sample of 100 customers per match status for manual review.

    Sampling is hash-based, so row order and duplicates have no effect. Use ``weight`` to
    extrapolate findings to all customers with that status.
    """
    registry = Registry.in_folder(spark, folder)
    statuses = get_meter_statuses(registry.connections, registry.raw_units)
    return match_rate.status_sample(registry.customers, statuses)


def match_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List customers whose match status the staged runs will change, as a change feed for the CRM.

    Returns one row per affected customer row, with the status and unit count before and after.
    """
    registry = Registry.in_folder(spark, folder)
    current_tables = registry.currents(MATCH_DATASETS)
    stage_tables = registry.stages(MATCH_DATASETS)
    return match_rate.status_changes(registry.customers, current_tables, stage_tables)


def match_trend_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Track the customer count for each match status across staged runs.

    Returns five rows per run, each with the count after that run's merge and the change from the
    previous run.
    """
    registry = Registry.in_folder(spark, folder)
    current_tables = registry.currents(MATCH_DATASETS)
    stage_tables = registry.stages(MATCH_DATASETS)
    return match_rate.status_trend(registry.customers, current_tables, stage_tables)
