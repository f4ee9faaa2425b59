"""Data quality checks on the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlink.datasets import DATASETS
from meterlink.plans.typed_tables import store_typed_units
from meterlink.registry import Registry
from meterlink.reports import quality
from meterlink.sinks.ledger import RUN_EVENTS_TABLE, run_ledger
from meterlink.sinks.warehouse import Warehouse


def lineage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the lineage of current rows to find data written by failed or unknown runs.

    Returns one row per dataset and run, with the run's ledger status and the number of rows whose
    export differs from the one in the ledger.
    """
    registry = Registry.in_folder(spark, folder)
    return quality.lineage_audit(
        registry.currents(DATASETS), run_ledger(registry.read(RUN_EVENTS_TABLE))
    )


def record_hash_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with an incorrect stored hash, which would cause missed or spurious merge updates.

    Returns one row per dataset and key whose hash is missing or stale, e.g. after a manual edit.
    """
    return quality.record_hash_audit(
        Registry.in_folder(spark, folder).currents(DATASETS)
    )


def typed_units(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the units' string columns, write one typed table and quarantine unparseable data.

    Returns one row per unit. Invalid postcodes, dates and numbers are not repaired: they are set
    to null and the affected fields are listed in ``unreadable``.
    """
    return store_typed_units(
        Warehouse.scratch(spark), Registry.in_folder(spark, folder).raw_units
    )


def location_link_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each location's ID lists with the records that reference the location.

    Returns one row per link found on either side. ``state`` is confirmed, or indicates which side
    is inconsistent and whether the referenced record exists.
    """
    registry = Registry.in_folder(spark, folder)
    return quality.location_link_check(
        registry.locations, registry.connections, registry.raw_units
    )


def unreachable_units(spark: SparkSession, folder: str) -> DataFrame:
    """List units that are not linked to any meter and whose capacity therefore cannot be matched.

    ``reason`` identifies the first missing link: no_location, no_connection or no_meter.
    """
    registry = Registry.in_folder(spark, folder)
    return quality.unreachable_units(registry.connections, registry.units)


def shared_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Find locations whose capacity is counted more than once in the summary.

    Returns one row per location with multiple metered connection points. ``excess_kw`` is the
    amount overcounted when summing across all meters.
    """
    registry = Registry.in_folder(spark, folder)
    return quality.shared_locations(registry.connections, registry.units)


def duplicate_units(spark: SparkSession, folder: str) -> DataFrame:
    """Find units that appear to be registered under multiple IDs, which inflates the totals.

    Duplicates have the same kind, location, commissioning date and power. Returns one row per unit
    in a duplicate group, with the group's size and minimum ID.
    """
    return quality.duplicate_units(Registry.in_folder(spark, folder).units)


def storage_flag_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the solar units' on-site storage flag against storage registered at the location.

    Returns one row per solar location. A result of storage_missing suggests an unregistered
    battery.
    """
    return quality.storage_flag_check(Registry.in_folder(spark, folder).raw_units)


def capacity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag capacities 100x above or below the group median, such as watts entered as kilowatts.

    Units are grouped by kind and commissioning year. Returns one row per outlier, with the exact
    median and the ratio of its capacity to that median.
    """
    return quality.capacity_outliers(Registry.in_folder(spark, folder).units)
