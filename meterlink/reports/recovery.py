"""Reports that recover customers missed by exact matching and validate existing matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, last, lit, struct

from meterlink.datasets import CONNECTIONS, SAN, SEL
from meterlink.functions.meters import classify_code_format, normal_code
from meterlink.functions.text import is_not_blank
from meterlink.operators.addresses import (
    ADDRESS_FIELDS,
    check_addresses,
    normalise_address,
)
from meterlink.operators.joins import skew_aware_join, union_all
from meterlink.operators.matching import (
    classify_customers,
    count_customers_by_code,
    get_meter_statuses,
    get_normalized_meters,
    filter_unmatched_codes,
)
from meterlink.operators.merge import build_merge_log, deduplicate_per_run
from meterlink.operators.rollup import TOTAL_COLUMNS, get_distinct_meters
from meterlink.operators.similarity import SERIAL_SEGMENTS, edit_distance_join
from meterlink.reports.quality import explode_linked_ids
from meterlink.runtime import materialize

_CUSTOMER_ADDRESS_COLUMNS = ("meteringcode", "crm_customer_id", "abn_plz", "abn_ort")


def code_quality(customers: DataFrame, connections: DataFrame) -> DataFrame:
    """Count rows, distinct codes and matched rows by source (CRM or registry) and code format."""
    code_counts = (
        customers.selectExpr("meteringcode AS code", "true AS from_crm")
        .union(connections.selectExpr("melo", "false"))
        .groupBy("code")
        .agg(
            expr("count_if(from_crm) AS crm"),
            expr("count_if(NOT from_crm) AS registry"),
        )
        .withColumn("shape", classify_code_format("code"))
    )
    stack_expr = "stack(2, 'crm', crm, registry, 'registry', registry, crm) AS (side, here, there)"
    return (
        code_counts.selectExpr("code", "shape", stack_expr)
        .filter("here > 0")
        .groupBy("side", "shape")
        .agg(
            F.sum("here").alias("row_count"),
            count("code").alias("distinct_codes"),
            expr("sum(if(there > 0 AND trim(code) <> '', here, 0)) AS matched_rows"),
        )
    )


def normalized_matches(customers: DataFrame, connections: DataFrame) -> DataFrame:
    """Join unmatched codes to all meters that match when case and separators are ignored."""
    codes = filter_unmatched_codes(
        count_customers_by_code(customers), connections
    ).withColumn("normal_code", normal_code("meteringcode"))
    pairs = materialize(
        skew_aware_join(
            get_normalized_meters(connections), codes, "normal_code", "inner"
        ),
        "pairs",
    )
    candidate_counts = pairs.groupBy("meteringcode").agg(count("*").alias("candidates"))
    return skew_aware_join(pairs, candidate_counts, "meteringcode").select(
        "meteringcode", "melo", "normal_code", "customers", "candidates"
    )


def fuzzy_matches(customers: DataFrame, connections: DataFrame) -> DataFrame:
    """Join unmatched codes to meters at edit distance 1 or 2, flagging a unique closest match."""
    codes = filter_unmatched_codes(
        count_customers_by_code(customers), connections
    ).selectExpr("meteringcode AS probe")
    pairs = edit_distance_join(
        codes, get_distinct_meters(connections).toDF("target"), segments=SERIAL_SEGMENTS
    )
    pairs = materialize(pairs, "pairs")
    candidate_counts = pairs.groupBy("probe").agg(
        expr("count_if(distance = 1) AS within_one"), count("*").alias("within_two")
    )
    return skew_aware_join(pairs, candidate_counts, "probe").selectExpr(
        "probe AS meteringcode",
        "target AS melo",
        "distance",
        "if(distance = 1, within_one, within_two) = 1 AS is_best",
    )


def suggest_corrections(
    customers: DataFrame, connections: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return each unmatched code's strongest ``evidence`` and its best meter match, if unique."""
    normalized = normalized_matches(customers, connections).withColumn(
        "distance", lit(0)
    )
    best_matches = (
        union_all([normalized, fuzzy_matches(customers, connections)])
        .groupBy("meteringcode", "distance")
        .agg(count("*").alias("candidates"), F.min("melo").alias("melo"))
        .groupBy("meteringcode")
        .agg(F.min(struct("distance", "candidates", "melo")).alias("best"))
    )
    codes = filter_unmatched_codes(count_customers_by_code(customers), connections)
    proposals = codes.join(best_matches, "meteringcode", "left").selectExpr(
        *codes.columns,
        "decode(best.distance, 0, 'same_code', 1, 'one_edit', 2, 'two_edits', 'none') AS evidence",
        "coalesce(best.candidates, 0) AS candidates",
        "if(best.candidates = 1, best.melo, NULL) AS melo",
    )
    new_statuses = statuses.selectExpr("melo", "match_status AS new_status")
    return skew_aware_join(proposals, new_statuses, "melo").select(
        *proposals.columns, "new_status"
    )


def former_meter_matches(
    customers: DataFrame, current: DataFrame, staging: DataFrame
) -> DataFrame:
    """Join codes left unmatched after the staging merge to their former connection points."""
    history_window = (
        Window.partitionBy(SAN)
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    upserted_values = expr(
        f"if(action = 'unchanged', NULL, struct(melo, {SEL} AS sel))"
    )
    history = (
        build_merge_log(current, deduplicate_per_run(staging, CONNECTIONS), [SAN])
        .withColumn(
            "final", last(upserted_values, ignorenulls=True).over(history_window)
        )
        .selectExpr(
            f"{SAN} AS san",
            "melo AS meteringcode",
            "final.melo AS current_melo",
            "final.sel AS current_sel",
            "run_id",
        )
        .groupBy("san", "meteringcode", "current_melo", "current_sel")
        .agg(F.max("run_id").alias("last_run_id"))
    )
    history = materialize(history, "held")
    unmatched = filter_unmatched_codes(
        count_customers_by_code(customers), history.selectExpr("current_melo AS melo")
    )
    former_meters = history.filter("NOT meteringcode <=> current_melo")
    return skew_aware_join(former_meters, unmatched, "meteringcode", "inner")


def address_agreement(
    customers: DataFrame, connections: DataFrame, units: DataFrame
) -> DataFrame:
    """For customers whose meter has units, check if any unit matches their postcode and town."""
    addresses = customers.select(
        *_CUSTOMER_ADDRESS_COLUMNS, col("meteringcode").alias("melo")
    )
    checked = check_addresses(
        addresses.filter(is_not_blank("melo")), connections, units
    )
    return checked.filter("has_units").select(
        *_CUSTOMER_ADDRESS_COLUMNS, "postcode_check", "town_check"
    )


def address_candidates(
    customers: DataFrame, connections: DataFrame, units: DataFrame
) -> DataFrame:
    """Count the unmetered locations that share each unmatched customer's postcode and town.

    ``sel`` identifies the location when there is exactly one candidate.
    """
    metered = connections.filter(is_not_blank("melo")).select("sel").distinct()
    candidates_by_address = (
        skew_aware_join(units.filter(is_not_blank("sel")), metered, "sel", "left_anti")
        .withColumns(normalise_address("postleitzahl", "ort"))
        .select(*ADDRESS_FIELDS, "sel")
        .distinct()
        .groupBy(*ADDRESS_FIELDS)
        .agg(count("*").alias("candidates"), F.min("sel").alias("sel"))
    )
    known_meters = get_distinct_meters(connections).toDF("meteringcode")
    unmatched = skew_aware_join(
        customers, known_meters, "meteringcode", "left_anti"
    ).withColumns(normalise_address("abn_plz", "abn_ort"))
    return skew_aware_join(unmatched, candidates_by_address, ADDRESS_FIELDS).selectExpr(
        *_CUSTOMER_ADDRESS_COLUMNS,
        "coalesce(candidates, 0) AS candidates",
        "if(candidates = 1, sel, NULL) AS sel",
    )


def matches_by_location_lists(
    customers: DataFrame, connections: DataFrame, locations: DataFrame, units: DataFrame
) -> DataFrame:
    """Compare customer matches before and after backfilling ``sel`` from location ID lists."""
    location_lookup = (
        explode_linked_ids(locations.filter(is_not_blank("sel")))
        .groupBy("link_type", "linked_id")
        .agg(F.min("sel").alias("home"), F.max("sel").alias("other_home"))
        .filter("home = other_home")
    )

    def backfill_sel(df: DataFrame, link_type: str, key: str) -> DataFrame:
        lookup = location_lookup.filter(col("link_type") == link_type).selectExpr(
            f"linked_id AS {key}", "home"
        )
        missing_sel = df.filter(~is_not_blank("sel")).join(lookup, key, "left")
        backfilled = missing_sel.withColumn("sel", coalesce("home", "sel")).drop("home")
        return df.filter(is_not_blank("sel")).unionByName(backfilled)

    unit_count = "solar_units + storage_units"
    before = get_meter_statuses(connections, units).selectExpr(
        "melo", "match_status AS old_status", f"{unit_count} AS old_units"
    )
    after = get_meter_statuses(
        backfill_sel(connections, "connection", "san"),
        backfill_sel(units, "unit", "unit_id"),
    )
    # Backfilling neither adds nor removes meters, so an unknown code keeps the same status.
    return classify_customers(customers, after.join(before, "melo")).selectExpr(
        "meteringcode",
        "crm_customer_id",
        "coalesce(old_status, match_status) AS old_status",
        "match_status AS new_status",
        *TOTAL_COLUMNS,
        f"coalesce({unit_count} - old_units, 0) AS unit_change",
    )
