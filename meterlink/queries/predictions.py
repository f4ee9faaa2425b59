"""Queries that train a model on the input tables and apply it to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlink.models import imputation, meter_link, propensity, segments, towns
from meterlink.registry import Registry
from meterlink.reports.recovery import address_agreement
from meterlink.runtime import materialize


def learned_meter_link(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the registry meter, if any, for invalid customer codes based on manual reviews.

    Returns one row per unmatched code, with a confidence score. Reviews of ``held_out`` codes are
    excluded from training, so they can be used to evaluate the model.
    """
    registry = Registry.in_folder(spark, folder)
    return meter_link.link_codes(
        registry.customers, registry.connections, registry.raw_units
    )


def storage_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each solar location is to have storage, to rank leads.

    Returns one row per location. A high score without storage suggests a sales lead or an
    unregistered battery. ``held_out`` rows can be used to evaluate the model.
    """
    registry = Registry.in_folder(spark, folder)
    storage_units = registry.raw_units.filter("kind = 'storage'")
    return propensity.score_storage_propensity(registry.solar_units, storage_units)


def capacity_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the gross power of solar units to impute values that the summary cannot parse.

    Uses only net and inverter power as features. Returns one row per unit. ``held_out`` rows with
    a ``known_kw`` can be used to evaluate the model.
    """
    return imputation.impute_capacity(Registry.in_folder(spark, folder).solar_units)


def location_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster locations into five segments by solar and storage capacity, for targeting offers.

    Returns one row per location. Segments are numbered by ascending solar capacity.
    """
    return segments.segment_locations(Registry.in_folder(spark, folder).units)


def town_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Map each town spelling in the registry and the CRM to its canonical name, by postcode.

    Returns one row per postcode and spelling, with the resolved ``town`` and the ``rule`` applied.
    """
    return _get_canonical_towns(Registry.in_folder(spark, folder))


def resolved_address_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each customer's address with their units' addresses, using canonical town names.

    Returns the rows of ``address_agreement``, with the canonical name in ``abn_ort``. Umlauts,
    typos and district suffixes do not cause mismatches, so fewer valid matches need review.
    """
    registry = Registry.in_folder(spark, folder)
    canonical_towns = materialize(_get_canonical_towns(registry), "usual-towns")
    customers = towns.with_canonical_towns(
        registry.customers, canonical_towns, "abn_plz", "abn_ort"
    )
    units = towns.with_canonical_towns(
        registry.raw_units, canonical_towns, "postleitzahl", "ort"
    )
    return address_agreement(
        materialize(customers, "customers"), registry.connections, units
    )


def _get_canonical_towns(registry: Registry) -> DataFrame:
    town_spellings = registry.raw_units.select("postleitzahl", "ort").union(
        registry.customers.select("abn_plz", "abn_ort")
    )
    return towns.resolve_towns(town_spellings.toDF("postcode", "spelling"))
