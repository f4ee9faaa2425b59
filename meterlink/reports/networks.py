"""Graph reports on meters linked by shared locations and customers linked by shared CRM IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, expr, lit

from meterlink.functions.text import is_not_blank
from meterlink.functions.values import total
from meterlink.operators.graph import connected_components, find_nearest_sources
from meterlink.operators.joins import skew_aware_join
from meterlink.operators.rollup import (
    cast_sums_to_double,
    get_meter_location_links,
    aggregate_location_capacity,
    get_distinct_meters,
)
from meterlink.runtime import materialize

# The graphs are bipartite: members (meters, customers) connect through hubs (locations, group IDs).
# A one-letter prefix prevents node ID collisions between the two types.
_MEMBER, _HUB = "m", "h"
_MEMBER_ID = f"if(startswith(node, '{_MEMBER}'), substring(node, 2), NULL)"


def _node_id(prefix: str, column: str) -> Column:
    return concat(lit(prefix), column)


def _build_edges(pairs: DataFrame, member_column: str, hub_column: str) -> DataFrame:
    return pairs.select(
        _node_id(_HUB, hub_column).alias("src"),
        _node_id(_MEMBER, member_column).alias("dst"),
    )


def meter_clusters(connections: DataFrame, units: DataFrame) -> DataFrame:
    """Cluster meters connected by shared locations into sites, counting each unit once."""
    components = connected_components(
        _build_edges(get_meter_location_links(connections), "melo", "sel")
    )
    capacity = aggregate_location_capacity(units).withColumn(
        "node", _node_id(_HUB, "sel")
    )
    clusters = (
        components.join(capacity, "node", "left")
        .withColumn("melo", expr(_MEMBER_ID))
        .groupBy("component")
        .agg(
            F.min("melo").alias("cluster_id"),
            count("melo").alias("meters"),
            expr("count_if(melo IS NULL) AS locations"),
            total("solar_kw").alias("solar_kw"),
            total("storage_kw").alias("storage_kw"),
        )
    )
    meter_nodes = get_distinct_meters(connections).withColumn(
        "node", _node_id(_MEMBER, "melo")
    )
    clustered_meters = skew_aware_join(
        meter_nodes.join(components, "node", "left"), clusters, "component"
    ).selectExpr(
        "melo",
        "coalesce(cluster_id, melo) AS cluster_id",
        "coalesce(meters, 1) AS meters",
        "coalesce(locations, 0) AS locations",
        "solar_kw",
        "storage_kw",
    )
    return cast_sums_to_double(clustered_meters, "solar_kw", "storage_kw")


def identity_groups(classified: DataFrame) -> DataFrame:
    """Group customer IDs connected by shared ``gcid`` values and flag groups with any match."""
    id_column = "crm_customer_id"
    identities = (
        classified.filter(is_not_blank(id_column))
        .groupBy(id_column, "gcid")
        .agg(expr("max(match_status = 'MATCH') AS has_match"))
    )
    identities = materialize(identities, "identities")
    components = connected_components(
        _build_edges(identities.filter(is_not_blank("gcid")), id_column, "gcid")
    )
    customer_nodes = (
        identities.groupBy(id_column)
        .agg(F.max("has_match").alias("has_match"))
        .withColumn("node", _node_id(_MEMBER, id_column))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = customer_nodes.groupBy("component").agg(
        F.min(id_column).alias("group_id"),
        count("*").alias("group_size"),
        F.max("has_match").alias("group_has_match"),
    )
    return skew_aware_join(
        customer_nodes.select(id_column, "component"), groups, "component"
    ).drop("component")


def hops_to_units(connections: DataFrame, units: DataFrame) -> DataFrame:
    """For each meter with a location but no units, find the nearest with units via shared locations."""
    locations_with_units = units.select("sel", lit(True).alias("has_units")).distinct()
    links = materialize(
        skew_aware_join(
            get_meter_location_links(connections), locations_with_units, "sel"
        ),
        "links",
    )
    per_meter = links.groupBy("melo").agg((count("has_units") > 0).alias("is_equipped"))
    links = materialize(skew_aware_join(links, per_meter, "melo"), "links")

    # Traverse only meters without units, starting from locations they share with equipped meters.
    unequipped_links = links.filter("NOT is_equipped")
    seeds = (
        links.groupBy("sel")
        .agg(
            expr("min(if(is_equipped, melo, NULL)) AS source"),
            expr("max(NOT is_equipped) AS has_bare_meter"),
        )
        .filter("source IS NOT NULL AND has_bare_meter")
        .select(_node_id(_HUB, "sel").alias("node"), lit(1).alias("distance"), "source")
    )
    nearest_sources = find_nearest_sources(
        _build_edges(unequipped_links, "melo", "sel"), seeds
    )
    return (
        unequipped_links.select("melo", _node_id(_MEMBER, "melo").alias("node"))
        .distinct()
        .join(nearest_sources, "node", "left")
        # One hop is two edges: meter -> shared location -> meter.
        .selectExpr("melo", "int(distance DIV 2) AS hops", "source AS nearest_melo")
    )
