"""Roll units up to locations and meters.

Units are always pre-aggregated to one row per location before being joined to the connection
points, so a location with millions of units contributes one row to the join, however many meters
share it. A unit has one location and one row, so a meter's distinct unit count is a plain sum over
its distinct locations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    struct,
    when,
)

from meterlink.functions.text import as_column, is_not_blank, empty_if_null
from meterlink.functions.values import parse_number, total
from meterlink.operators.joins import skew_aware_join
from meterlink.registry import UNIT_KINDS

CAPACITY_COLUMNS = ("solar_units", "solar_kw", "storage_units", "storage_kw")
TOTAL_COLUMNS = ("solar_units", "total_solar_kwp", "storage_units", "total_storage_kw")
UNIT_LIST_COLUMNS = (
    "solar_names",
    "storage_names",
    "raw_solar_list",
    "raw_storage_list",
)
ID_LIST_COLUMNS = ("sel_list", "san_list")

_UNIT_NAME_COLUMN = "namestromerzeugungseinheit"


@dataclass(frozen=True)
class CapacityRule:
    """Settings for summing gross power in the summary. The defaults give the established figures.

    Attributes:
        scale: Decimal places each unit's power is rounded to before summing.
        count_once: Count a unit once per meter instead of once per linked connection point.
    """

    scale: int = 0
    count_once: bool = False

    def with_kw(self, units: DataFrame) -> DataFrame:
        """Add each unit's gross power as ``kw``, rounded to ``scale`` decimal places."""
        return units.withColumn("kw", parse_number("bruttoleistung_raw", self.scale))

    def totals(self) -> list[Column]:
        """Return aggregates over location rows that have capacity and a ``connections`` count."""
        weight = "1" if self.count_once else "connections"
        return [
            total("solar_units").alias("solar_units"),
            total(expr(f"solar_kw * {weight}")).cast("double").alias("total_solar_kwp"),
            total("storage_units").alias("storage_units"),
            total(expr(f"storage_kw * {weight}"))
            .cast("double")
            .alias("total_storage_kw"),
        ]


DEFAULT_RULE = CapacityRule()


def when_kind(kind: str, column: Column | str) -> Column:
    """Return the column for units of the given kind, and null otherwise."""
    return when(col("kind") == kind, as_column(column))


def cast_sums_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast exact sums to double, replacing nulls from unmatched join rows with 0."""
    return df.withColumns({c: expr(f"double(coalesce({c}, 0))") for c in columns})


def get_metered_connections(connections: DataFrame) -> DataFrame:
    """Return the connection points that have a meter, with null locations as empty strings."""
    return connections.filter(is_not_blank("melo")).withColumn(
        "sel", empty_if_null("sel")
    )


def aggregate_meter_locations(connections: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build a bridge table with one row per location and meter, and its ``connections`` count."""
    return (
        get_metered_connections(connections)
        .groupBy("sel", "melo")
        .agg(count("*").alias("connections"), *extra_aggs)
    )


def get_distinct_meters(connections: DataFrame) -> DataFrame:
    """Return the distinct meters in the registry."""
    return connections.filter(is_not_blank("melo")).select("melo").distinct()


def get_meter_location_links(connections: DataFrame) -> DataFrame:
    """Return the distinct meter-location pairs where neither is blank."""
    return (
        connections.filter(is_not_blank("melo") & is_not_blank("sel"))
        .select("melo", "sel")
        .distinct()
    )


def aggregate_location_capacity(units: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute unit counts and total ``kw`` by kind for each ``sel``, plus any ``extra_aggs``."""
    aggs = []
    for kind in UNIT_KINDS:
        aggs.append(expr(f"count_if(kind = '{kind}') AS {kind}_units"))
        aggs.append(total(when_kind(kind, "kw")).alias(f"{kind}_kw"))
    return units.filter("sel IS NOT NULL").groupBy("sel").agg(*aggs, *extra_aggs)


def get_link_capacity(connections: DataFrame, units: DataFrame) -> DataFrame:
    """Return each meter-location link with its location's capacity, or null if it has no units."""
    return skew_aware_join(
        get_meter_location_links(connections), aggregate_location_capacity(units), "sel"
    )


def capacity_sums() -> list[Column]:
    """Return aggregates that sum capacity across locations."""
    return [total(column).alias(column) for column in CAPACITY_COLUMNS]


def build_meter_summary(
    connections: DataFrame, units: DataFrame, rule: CapacityRule = DEFAULT_RULE
) -> DataFrame:
    """Build one row per meter with its ids, unit counts, total power and sorted lists of units.

    ``sel`` and ``san`` are the greatest pair that actually occurs for the meter. A location shared
    by several meters counts in full for each. The lists make row size grow with the meter;
    :func:`meter_totals` and :func:`build_meter_units` give the same data in fixed-size rows.
    """
    location_aggs = []
    meter_aggs = [expr("sort_array(collect_list(struct(sel, sans))) AS sites")]
    for kind in UNIT_KINDS:
        names_column = f"{kind}_names"
        ids_column = f"raw_{kind}_list"
        # Sort once per location, so a pooled location's lists only need merging for each meter.
        location_aggs += [
            expr(
                f"sort_array(collect_set(if(kind = '{kind}', {_UNIT_NAME_COLUMN}, NULL))) AS {names_column}"
            ),
            expr(
                f"sort_array(collect_list(if(kind = '{kind}', unit_id, NULL))) AS {ids_column}"
            ),
        ]
        meter_aggs += [
            expr(
                f"sort_array(array_distinct(flatten(collect_list({names_column})))) AS {names_column}"
            ),
            expr(f"sort_array(flatten(collect_list({ids_column}))) AS {ids_column}"),
        ]
    meter_locations = aggregate_meter_locations(
        connections, collect_list("san").alias("sans")
    )
    return (
        skew_aware_join(
            meter_locations,
            aggregate_location_capacity(rule.with_kw(units), *location_aggs),
            "sel",
        )
        .groupBy("melo")
        .agg(*rule.totals(), *meter_aggs)
        .selectExpr(
            "melo",
            "element_at(sites, -1).sel AS sel",
            "array_max(element_at(sites, -1).sans) AS san",
            "sites.sel AS sel_list",
            "sort_array(flatten(sites.sans)) AS san_list",
            *TOTAL_COLUMNS,
            *UNIT_LIST_COLUMNS,
        )
    )


def meter_totals(
    connections: DataFrame, units: DataFrame, rule: CapacityRule = DEFAULT_RULE
) -> DataFrame:
    """Build the meter summary without list columns, adding ``has_sel`` and ``has_san`` flags."""
    meter_locations = aggregate_meter_locations(
        connections,
        F.max("san").alias("san"),
        F.max(is_not_blank("san")).alias("has_san"),
    )
    max_pair = F.max(struct("sel", "san"))
    return (
        skew_aware_join(
            meter_locations, aggregate_location_capacity(rule.with_kw(units)), "sel"
        )
        .groupBy("melo")
        .agg(
            *[max_pair[column].alias(column) for column in ("sel", "san")],
            *rule.totals(),
            F.max(is_not_blank("sel")).alias("has_sel"),
            F.max("has_san").alias("has_san"),
        )
    )


def build_meter_units(connections: DataFrame, units: DataFrame) -> DataFrame:
    """Build one row per meter and linked unit, with the number of connection points between them."""
    return skew_aware_join(
        units, aggregate_meter_locations(connections), "sel", "inner"
    ).selectExpr(
        "melo",
        "kind",
        "unit_id",
        "sel",
        f"{_UNIT_NAME_COLUMN} AS unit_name",
        "double(kw) AS kw",
        "connections",
    )


def build_meter_bridge(connections: DataFrame) -> DataFrame:
    """Return every metered connection point with its meter's counts and mapping flags."""
    metered = get_metered_connections(connections)
    per_meter = metered.groupBy("melo").agg(
        count_distinct(when(is_not_blank("sel"), col("sel"))).alias("meter_locations"),
        count("*").alias("meter_connections"),
        F.max(is_not_blank("sel").cast("int")).alias("has_sel_in_mastr"),
        F.max(is_not_blank("san").cast("int")).alias("has_san_in_mastr"),
    )
    return skew_aware_join(metered, per_meter, "melo").select(
        "sel", "melo", "san", *per_meter.columns[1:]
    )
