"""Validate addresses against those of the units linked to a meter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lower

from meterlink.functions.text import null_if_empty, strip
from meterlink.operators.joins import skew_aware_join
from meterlink.operators.rollup import get_meter_location_links
from meterlink.runtime import materialize

ADDRESS_FIELDS = ("postcode", "town")


def normalise_address(postcode: str, town: str) -> dict[str, Column]:
    """Return ``postcode`` and lowercased ``town`` for comparison, stripped and null if empty."""
    return {
        "postcode": null_if_empty(strip(postcode)),
        "town": lower(null_if_empty(strip(town))),
    }


def check_addresses(
    addresses: DataFrame, connections: DataFrame, units: DataFrame
) -> DataFrame:
    """Check rows of ``melo``, ``abn_plz`` and ``abn_ort`` against the units at that meter.

    Adds ``has_units``, ``postcode_check`` and ``town_check``. Each check is ``agrees`` if any unit
    has the value, ``unknown`` if it is missing on either side, and ``differs`` otherwise.
    """
    addresses = addresses.withColumns(normalise_address("abn_plz", "abn_ort"))
    input_values = _unpivot_address_fields(addresses, "melo").filter(
        "value IS NOT NULL"
    )
    unit_values = _unpivot_address_fields(
        units.withColumns(normalise_address("postleitzahl", "ort")), "sel"
    )
    unit_values = materialize(unit_values, "addresses")

    per_location = unit_values.groupBy("sel").agg(
        count("*").alias("known_values"),
        *[
            expr(f"max(field = '{f}' AND value IS NOT NULL) AS has_{f}")
            for f in ADDRESS_FIELDS
        ],
    )
    per_meter = addresses.groupBy("melo").agg(count("*").alias("claims"))
    links = skew_aware_join(
        get_meter_location_links(connections), per_meter, "melo", "inner"
    )
    links = materialize(skew_aware_join(links, per_location, "sel", "inner"), "paths")
    confirmed = materialize(
        _find_confirmed_values(input_values, links, unit_values), "confirmed"
    )

    meter_flags = links.groupBy("melo").agg(
        *[F.max(f"has_{f}").alias(f"has_{f}") for f in ADDRESS_FIELDS]
    )
    checked = skew_aware_join(addresses, meter_flags, "melo").withColumn(
        "has_units", isnotnull("has_town")
    )
    for field in ADDRESS_FIELDS:
        matches = confirmed.filter(col("field") == field)
        checked = skew_aware_join(
            checked,
            matches.selectExpr("melo", f"value AS {field}", "true AS hit"),
            ["melo", field],
        )
        check_result = expr(
            f"CASE WHEN hit THEN 'agrees' WHEN has_{field} AND {field} IS NOT NULL THEN 'differs'"
            " ELSE 'unknown' END"
        )
        checked = checked.withColumn(f"{field}_check", check_result).drop(
            "hit", field, f"has_{field}"
        )
    return checked


def _unpivot_address_fields(df: DataFrame, key: str) -> DataFrame:
    return (
        df.filter(isnotnull(key))
        .unpivot(key, list(ADDRESS_FIELDS), "field", "value")
        .distinct()
    )


def _find_confirmed_values(
    input_values: DataFrame, links: DataFrame, unit_values: DataFrame
) -> DataFrame:
    """Return values found at a meter's locations, including at least all matching input values.

    Each meter-location link is joined to the side with fewer values. This avoids a fan-out in
    which a pooled location with thousands of addresses, or a dummy meter with thousands of
    customers, is multiplied by its number of links.
    """
    columns = ["melo", "field", "value"]
    meter_side_links = links.filter("claims < known_values").select("melo", "sel")
    location_side_links = links.filter("claims >= known_values").select("melo", "sel")
    candidates = skew_aware_join(meter_side_links, input_values, "melo", "inner")
    matched_values = skew_aware_join(
        candidates, unit_values, ["sel", "field", "value"], "left_semi"
    )
    location_values = skew_aware_join(location_side_links, unit_values, "sel", "inner")
    return (
        matched_values.select(*columns)
        .union(location_values.select(*columns))
        .distinct()
    )
