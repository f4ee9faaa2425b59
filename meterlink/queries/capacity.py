"""Queries on installed capacity and on sites formed by shared locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlink.registry import Registry
from meterlink.reports import capacity, networks


def meter_capacity_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each meter's exact capacity and the error in the default summary's totals.

    Exact capacity keeps three decimal places and deduplicates units linked through multiple
    connection points. The excess may be negative.
    """
    registry = Registry.in_folder(spark, folder)
    return capacity.meter_capacity_exact(registry.connections, registry.units)


def capacity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate capacity by postcode and zone, including the portion installed at our customers.

    Returns one row per kind and area, at three aggregation levels that sum to the same total.
    Units without a valid postcode are grouped under ``unknown``.
    """
    registry = Registry.in_folder(spark, folder)
    return capacity.capacity_by_region(
        registry.customers, registry.connections, registry.units
    )


def capacity_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly solar and storage growth, with cumulative and trailing-year totals.

    Returns one row per kind and month in which a unit was commissioned. Units without a parseable
    date are excluded.
    """
    return capacity.capacity_growth(Registry.in_folder(spark, folder).units)


def registration_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Measure unit registration delay, which determines how long a customer stays unmatched.

    Returns one row per kind and commissioning year, with the mean, exact median and 90th percentile
    in days. A delay of more than 30 days counts as late.
    """
    return capacity.registration_delay(Registry.in_folder(spark, folder).units)


def storage_retrofit_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Match each battery to the preceding solar unit to distinguish retrofits from joint installs.

    Returns one row per storage unit with a location and a date. The solar columns are null if the
    location had no solar unit as of that date.
    """
    return capacity.storage_retrofit_lag(Registry.in_folder(spark, folder).units)


def meter_location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group meters into sites whose capacity can be summed without double counting.

    A site is a connected component of the meter-location graph. Returns one row per meter, with
    its site's totals.
    """
    registry = Registry.in_folder(spark, folder)
    return networks.meter_clusters(registry.connections, registry.units)


def hops_to_units(spark: SparkSession, folder: str) -> DataFrame:
    """For each meter without units, find the nearest meter with units, as in cascaded metering.

    Meters that share a location are one hop apart. Returns one row per meter that has a location
    but no units, with nulls if no meter with units is reachable.
    """
    registry = Registry.in_folder(spark, folder)
    return networks.hops_to_units(registry.connections, registry.raw_units)
