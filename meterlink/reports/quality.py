"""Data quality checks on the current tables: lineage, hashes, values and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    split,
    struct,
    when,
)

from meterlink.functions.text import is_not_blank, record_hash, strip
from meterlink.functions.values import parse_date, parse_number, parse_postcode
from meterlink.operators.fingerprints import Tables, union_datasets
from meterlink.operators.joins import skew_aware_join, union_all
from meterlink.operators.quantiles import rank_values, doubled_median
from meterlink.operators.rollup import cast_sums_to_double, aggregate_location_capacity

# Maps each typed unit column to its source column and parser.
TYPED_COLUMNS = {
    "postcode": ("postleitzahl", parse_postcode),
    "registered_on": ("registrierungsdatum", parse_date),
    "commissioned_on": ("inbetriebnahmedatum", parse_date),
    "gross_kw": ("bruttoleistung_raw", parse_number),
    "net_kw": ("nettonennleistung_raw", parse_number),
    "inverter_kw": ("zugeordnetewirkleistungwechselrichter_raw", parse_number),
}


def lineage_audit(current_tables: Tables, ledger: DataFrame) -> DataFrame:
    """Count current rows by dataset and the run that wrote them, with the run's ledger status."""
    row_counts = (
        union_datasets(current_tables, "run_id", "export_date", "updated_at_utc")
        .groupBy("dataset", "run_id", "export_date")
        .agg(count("*").alias("rows"), F.max("updated_at_utc").alias("updated_at"))
    )
    runs = ledger.selectExpr("run_id", "status", "export_date AS logged_date")
    export_date_mismatch = "status IS NOT NULL AND NOT export_date <=> logged_date"
    return (
        row_counts.join(runs, "run_id", "left")
        .groupBy("dataset", "run_id", expr("coalesce(status, 'UNKNOWN') AS run_status"))
        .agg(
            F.sum("rows").alias("current_rows"),
            F.max("updated_at").alias("last_updated_at"),
            expr(f"sum(if({export_date_mismatch}, rows, 0)) AS other_export_rows"),
        )
    )


def record_hash_audit(current_tables: Tables) -> DataFrame:
    """Return current rows whose stored hash is missing or differs from the recomputed hash."""
    rehashed = {
        dataset: table.withColumn("actual_hash", record_hash(dataset.columns))
        for dataset, table in current_tables.items()
    }
    return (
        union_datasets(rehashed, "record_hash", "actual_hash")
        .filter("NOT record_hash <=> actual_hash")
        .selectExpr(
            "dataset",
            "record_key",
            "if(record_hash IS NULL, 'missing', 'stale') AS problem",
            "record_hash AS stored_hash",
            "actual_hash",
        )
    )


def typed_units(units: DataFrame) -> DataFrame:
    """Parse unit columns, listing failures in ``unreadable`` and keeping source text in ``raw``."""
    source_columns = [source for source, _ in TYPED_COLUMNS.values()]
    typed = units.withColumns(
        {name: parse(col) for name, (col, parse) in TYPED_COLUMNS.items()}
    )
    parse_failures = [
        when(isnull(name) & is_not_blank(source), name)
        for name, (source, _) in TYPED_COLUMNS.items()
    ]
    return typed.select(
        "kind",
        "unit_id",
        "sel",
        *[
            F.col(name).cast("double") if name.endswith("_kw") else name
            for name in TYPED_COLUMNS
        ],
        array_compact(array(*parse_failures)).alias("unreadable"),
        struct(*source_columns).alias("raw"),
    )


def explode_linked_ids(locations: DataFrame) -> DataFrame:
    """Explode each location's ID lists into rows of ``sel``, ``link_type`` and ``linked_id``."""
    return (
        locations.toDF("sel", "unit", "connection")
        .unpivot("sel", None, "link_type", "ids")
        .select("sel", "link_type", explode(split("ids", "[,|]")).alias("piece"))
        .select("sel", "link_type", strip("piece").alias("linked_id"))
        .filter("linked_id <> ''")
    )


def location_link_check(
    locations: DataFrame, connections: DataFrame, units: DataFrame
) -> DataFrame:
    """Reconcile the IDs listed by each location with the records that reference it."""
    link_keys = ["sel", "link_type", "linked_id"]
    listed_links = explode_linked_ids(locations).withColumn("listed", lit(True))
    records = units.selectExpr(
        "sel", "'unit' AS link_type", "unit_id AS linked_id"
    ).union(connections.selectExpr("sel", "'connection'", "san"))
    actual_links = records.filter(is_not_blank("sel")).withColumn("listed", lit(False))
    links = (
        listed_links.union(actual_links)
        .groupBy(*link_keys)
        .agg(expr("max(listed) AS listed"), expr("max(NOT listed) AS actual"))
    )

    # Classify one-sided links by whether the referenced record exists.
    existing_ids = union_all(
        [
            records.selectExpr(
                "linked_id AS other_id", "link_type AS other_type"
            ).distinct(),
            locations.selectExpr("sel AS other_id", "'location' AS other_type"),
        ]
    ).withColumn("exists", lit(True))
    one_sided = links.filter("listed <> actual").selectExpr(
        "*",
        "if(listed, linked_id, sel) AS other_id",
        "if(listed, link_type, 'location') AS other_type",
    )
    classified = skew_aware_join(
        one_sided, existing_ids, ["other_id", "other_type"]
    ).selectExpr(
        *link_keys,
        "CASE WHEN listed THEN if(exists, 'points_elsewhere', 'unknown_id')"
        " ELSE if(exists, 'not_listed', 'unknown_location') END AS state",
    )
    return classified.union(
        links.filter("listed AND actual").selectExpr(*link_keys, "'confirmed'")
    )


def unreachable_units(connections: DataFrame, units: DataFrame) -> DataFrame:
    """Return units that cannot be joined to a meter, with the first missing link as the reason."""
    location_stats = (
        connections.filter(is_not_blank("sel"))
        .groupBy("sel")
        .agg(
            count("*").alias("connections"),
            F.max(is_not_blank("melo")).alias("is_metered"),
        )
    )
    reason = (
        when(~is_not_blank("sel"), "no_location")
        .when(isnull("connections"), "no_connection")
        .otherwise("no_meter")
    )
    return (
        skew_aware_join(units, location_stats, "sel")
        .filter("is_metered IS NOT TRUE")
        .select(
            "kind",
            "unit_id",
            reason.alias("reason"),
            "sel",
            "postleitzahl",
            F.col("kw").cast("double"),
            expr("coalesce(connections, 0) AS connections"),
        )
    )


def shared_locations(connections: DataFrame, units: DataFrame) -> DataFrame:
    """Return locations with multiple metered connection points and their overcounted capacity."""
    shared = (
        connections.filter(is_not_blank("sel") & is_not_blank("melo"))
        .groupBy("sel")
        .agg(
            count("*").alias("connections"),
            sort_array(collect_set("melo")).alias("meters"),
        )
        .filter("connections > 1")
    )
    with_capacity = shared.join(
        aggregate_location_capacity(units), "sel", "left"
    ).selectExpr(
        *shared.columns,
        "solar_kw",
        "storage_kw",
        "(solar_kw + storage_kw) * (connections - 1) AS excess_kw",
    )
    return cast_sums_to_double(with_capacity, "solar_kw", "storage_kw", "excess_kw")


def duplicate_units(units: DataFrame) -> DataFrame:
    """Return units that are duplicates by kind, location, commissioning date and capacity."""
    match_keys = ["sel", "kind", "commissioned_on", "kw"]
    candidates = units.filter(is_not_blank("sel")).select("unit_id", *match_keys)
    duplicate_groups = (
        candidates.groupBy(*match_keys)
        .agg(count("*").alias("group_size"), F.min("unit_id").alias("first_unit_id"))
        .filter("group_size > 1")
    )
    return skew_aware_join(
        candidates, duplicate_groups, match_keys, "inner"
    ).selectExpr(
        "kind",
        "unit_id",
        "sel",
        "commissioned_on",
        "double(kw) AS kw",
        "group_size",
        "first_unit_id",
    )


def storage_flag_check(units: DataFrame) -> DataFrame:
    """Check each solar location's on-site storage flags against its registered storage units."""
    location_counts = (
        units.filter(is_not_blank("sel"))
        .groupBy("sel")
        .agg(
            expr("count_if(kind = 'solar') AS solar_units"),
            expr("count_if(speicheramgleichenort = '1') AS flagged_yes"),
            expr("count_if(speicheramgleichenort = '0') AS flagged_no"),
            expr("count_if(kind = 'storage') AS storage_units"),
        )
    )
    verdict = """CASE WHEN flagged_yes + flagged_no = 0 THEN 'not_stated'
                      WHEN flagged_yes > 0 AND storage_units = 0 THEN 'storage_missing'
                      WHEN flagged_yes = 0 AND storage_units > 0 THEN 'flag_missing'
                      ELSE 'consistent' END"""
    return location_counts.filter("solar_units > 0").withColumn(
        "verdict", expr(verdict)
    )


def capacity_outliers(units: DataFrame, factor: float = 100) -> DataFrame:
    """Find units at least ``factor`` times above or below the median kW for their kind and year."""
    if not factor > 1:
        raise ValueError(f"factor must be above 1, got {factor}")
    group_keys = ["kind", "commissioning_year"]
    valid_units = units.selectExpr(
        "kind", "unit_id", "year(commissioned_on) AS commissioning_year", "kw"
    ).filter("kw > 0 AND commissioning_year IS NOT NULL")
    medians = (
        rank_values(valid_units, group_keys, "kw")
        .groupBy(*group_keys)
        .agg(
            F.max("group_rows").alias("peers"),
            doubled_median("kw").alias("twice_median"),
        )
    )
    high = f"2 * kw >= {factor}BD * twice_median"
    low = f"2 * kw * {factor}BD <= twice_median"
    return (
        # Safe to broadcast: at most one row per kind and year (1 to 9999).
        valid_units.join(broadcast(medians), group_keys)
        .filter(f"{high} OR {low}")
        .selectExpr(
            "kind",
            "unit_id",
            "commissioning_year",
            "double(kw) AS kw",
            "peers",
            "double(twice_median) / 2 AS median_kw",
            "double(kw) * 2 / double(twice_median) AS ratio",
            f"if({high}, 'high', 'low') AS direction",
        )
    )
