"""Queries for customer match recovery, validation and grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlink.functions.text import is_not_blank
from meterlink.operators import bloom
from meterlink.operators.matching import (
    classify_customers,
    count_customers_by_code,
    get_meter_statuses,
)
from meterlink.registry import Registry
from meterlink.reports import networks, recovery, sales
from meterlink.sinks.warehouse import Warehouse


def meter_code_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how malformed meter codes in the CRM and the registry affect exact matching.

    Returns one row per source and code format, with the number of rows found in the other source.
    The repairable category shows the potential gain from normalization.
    """
    registry = Registry.in_folder(spark, folder)
    return recovery.code_quality(registry.customers, registry.connections)


def normalized_meter_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match codes that differ from the registry only by case, separators or concatenated values.

    Returns one row per unmatched code and meter with the same normalized alphanumeric value. A code
    whose ``candidates`` is 1 can be corrected without review.
    """
    registry = Registry.in_folder(spark, folder)
    return recovery.normalized_matches(registry.customers, registry.connections)


def fuzzy_meter_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find all registry meters within an edit distance of two from an unmatched code.

    The search is exhaustive, regardless of edit position. ``is_best`` flags a meter that is
    strictly closer to the code than all other candidates.
    """
    registry = Registry.in_folder(spark, folder)
    return recovery.fuzzy_matches(registry.customers, registry.connections)


def meter_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest one correction per unmatched code, as a worklist for the CRM.

    Normalized matches rank first, then edit distance one, then two. ``melo`` is null unless there
    is a unique best meter; ``new_status`` is the match status after the correction.
    """
    registry = Registry.in_folder(spark, folder)
    statuses = get_meter_statuses(registry.connections, registry.raw_units)
    return recovery.suggest_corrections(
        registry.customers, registry.connections, statuses
    )


def former_meter_match(spark: SparkSession, folder: str) -> DataFrame:
    """Map customer codes for replaced meters to the current meter at the same connection point.

    Returns one row per code that is unmatched after merging the staged runs and connection point
    that previously had that code.
    """
    registry = Registry.in_folder(spark, folder)
    current = registry.read("cur_connections")
    stage = registry.read("stg_connections")
    return recovery.former_meter_matches(registry.customers, current, stage)


def location_list_match(spark: SparkSession, folder: str) -> DataFrame:
    """Recover units and matches by filling missing location IDs from the locations' ID lists.

    A connection point or unit without a location is assigned one if exactly one location lists it.
    Returns one row per customer row, with the old and new status, the new totals and the change in
    unit count.
    """
    registry = Registry.in_folder(spark, folder)
    return recovery.matches_by_location_lists(
        registry.customers, registry.connections, registry.locations, registry.raw_units
    )


def meter_prefilter(spark: SparkSession, folder: str) -> DataFrame:
    """Store a Bloom filter of registry meters and check customer codes against the filter alone.

    Returns one row per code. ``maybe_registered`` has no false negatives and a low false positive
    rate.
    """
    registry = Registry.in_folder(spark, folder)
    bloom_filter = bloom.build_bloom_filter(
        registry.connections.filter(is_not_blank("melo")), "melo"
    )
    stored_filter = Warehouse.scratch(spark).replace("meter_digest", bloom_filter)
    codes = count_customers_by_code(registry.customers)
    return bloom.might_contain(stored_filter, codes, "meteringcode", "maybe_registered")


def address_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Flag suspect matches by comparing each customer's address with their units' addresses.

    Returns one row per customer row that has units. Postcode and town each agree if they match any
    unit, and are unknown if missing on either side.
    """
    registry = Registry.in_folder(spark, folder)
    return recovery.address_agreement(
        registry.customers, registry.connections, registry.raw_units
    )


def address_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate unmetered locations for unmatched customers by postcode and town.

    Returns one row per unmatched customer row, with the candidate count and, if there is exactly
    one candidate, its location ID.
    """
    registry = Registry.in_folder(spark, folder)
    return recovery.address_candidates(
        registry.customers, registry.connections, registry.raw_units
    )


def account_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate distinct solar and storage units per CRM account.

    Returns one row per account. Summing per-meter totals instead would count a shared location
    once for each of its meters.
    """
    registry = Registry.in_folder(spark, folder)
    return sales.account_portfolio(
        registry.customers, registry.connections, registry.units
    )


def storage_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten battery leads per postcode, ranked by solar capacity.

    A lead is a customer's meter with solar but no storage. It is listed under the customer's
    postcode, with the IDs to contact.
    """
    registry = Registry.in_folder(spark, folder)
    return sales.storage_leads(registry.customers, registry.connections, registry.units)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group CRM IDs that belong to the same entity and flag whether any of them has a match.

    IDs are linked transitively through shared ``gcid`` values. Returns one row per ID; each group
    is identified by its minimum ID.
    """
    registry = Registry.in_folder(spark, folder)
    statuses = get_meter_statuses(registry.connections, registry.raw_units)
    return networks.identity_groups(classify_customers(registry.customers, statuses))
