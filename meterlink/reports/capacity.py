"""Installed capacity by meter, region and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    last,
    lit,
    trunc,
    year,
)

from meterlink.functions.text import is_not_blank
from meterlink.functions.values import parse_date, parse_number, parse_postcode, total
from meterlink.operators.joins import skew_aware_join
from meterlink.operators.quantiles import percentile, rank_values
from meterlink.operators.rollup import (
    DEFAULT_RULE,
    cast_sums_to_double,
    aggregate_location_capacity,
    aggregate_meter_locations,
    when_kind,
)
from meterlink.registry import UNIT_KINDS


def meter_capacity_exact(connections: DataFrame, units: DataFrame) -> DataFrame:
    """Sum unrounded capacity over each meter's distinct units and report the default summary's excess."""
    units_with_rounded_kw = units.withColumn(
        "rounded_kw", parse_number("bruttoleistung_raw", DEFAULT_RULE.scale)
    )
    per_location = aggregate_location_capacity(
        units_with_rounded_kw,
        expr("count_if(kw IS NULL) AS unreadable_units"),
        *[
            F.sum(when_kind(kind, "rounded_kw")).alias(f"{kind}_rounded")
            for kind in UNIT_KINDS
        ],
    )
    excess_kw = {
        kind: total(expr(f"{kind}_rounded * connections")) - total(f"{kind}_kw")
        for kind in UNIT_KINDS
    }
    return (
        skew_aware_join(aggregate_meter_locations(connections), per_location, "sel")
        .groupBy("melo")
        .agg(
            *[
                total(f"{kind}_kw").cast("double").alias(f"{kind}_kw")
                for kind in UNIT_KINDS
            ],
            total("unreadable_units").alias("unreadable_units"),
            *[
                excess_kw[kind].cast("double").alias(f"{kind}_excess_kw")
                for kind in UNIT_KINDS
            ],
        )
    )


def capacity_by_region(
    customers: DataFrame, connections: DataFrame, units: DataFrame
) -> DataFrame:
    """Roll up overall and customer-linked units and capacity by postcode, zone and grand total."""
    customer_meters = customers.select(col("meteringcode").alias("melo")).distinct()
    customer_locations = (
        skew_aware_join(
            connections.filter(is_not_blank("melo") & is_not_blank("sel")),
            customer_meters,
            "melo",
            "left_semi",
        )
        .select("sel", lit(True).alias("is_served"))
        .distinct()
    )
    postcode = coalesce(parse_postcode("postleitzahl"), lit("unknown")).alias(
        "postcode"
    )
    per_postcode = (
        skew_aware_join(units, customer_locations, "sel")
        .groupBy("kind", postcode)
        .agg(
            count("*").alias("units"),
            F.sum("kw").alias("kw"),
            count("is_served").alias("customer_units"),
            expr("sum(if(is_served, kw, NULL)) AS customer_kw"),
        )
    )
    measures = per_postcode.columns[2:]
    area_levels_sql = """stack(3, 'postcode', postcode,
                        'zone', if(postcode = 'unknown', postcode, left(postcode, 2)),
                        'total', 'ALL') AS (level, area)"""
    per_area = (
        per_postcode.selectExpr("*", area_levels_sql)
        .groupBy("kind", "level", "area")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
    )
    return cast_sums_to_double(per_area, "kw", "customer_kw")


def capacity_growth(units: DataFrame) -> DataFrame:
    """Return capacity added per kind and month, with cumulative and trailing 12-month totals.

    The windows run over monthly aggregates, so the date range caps each partition at 120,000 rows.
    """
    monthly_totals = (
        units.groupBy("kind", trunc("commissioned_on", "month").alias("month_start"))
        .agg(count("*").alias("units"), total("kw").alias("added_kw"))
        .filter("month_start IS NOT NULL")
    )
    month_window = Window.partitionBy("kind").orderBy(
        expr("year(month_start) * 12 + month(month_start)")
    )
    growth = monthly_totals.withColumns(
        {
            "cumulative_kw": F.sum("added_kw").over(month_window),
            "trailing_year_kw": F.sum("added_kw").over(
                month_window.rangeBetween(-11, 0)
            ),
        }
    )
    return cast_sums_to_double(growth, "added_kw", "cumulative_kw", "trailing_year_kw")


def registration_delay(units: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Summarize days from commissioning to registration by kind and year, with exact percentiles."""
    group_columns = ["kind", "commissioning_year"]
    delays = units.select(
        "kind",
        year("commissioned_on").alias("commissioning_year"),
        datediff(parse_date("registrierungsdatum"), "commissioned_on").alias("days"),
    ).filter("days IS NOT NULL")
    return (
        rank_values(delays, group_columns, "days")
        .groupBy(*group_columns)
        .agg(
            F.sum("occurrences").alias("units"),
            expr("sum(if(days < 0, occurrences, 0)) AS early_units"),
            expr(f"sum(if(days > {late_after_days:d}, occurrences, 0)) AS late_units"),
            expr("sum(days * occurrences) / sum(occurrences) AS mean_days"),
            percentile("days", 50).alias("median_days"),
            percentile("days", 90).alias("p90_days"),
        )
    )


def storage_retrofit_lag(units: DataFrame) -> DataFrame:
    """Join each storage unit to the latest solar unit commissioned on or before it at its location.

    The as-of join runs over one row per location and day, so window partition size is bounded
    by the date range, regardless of how many units a location has.
    """
    join_keys = ["sel", "commissioned_on"]
    valid_units = units.filter(is_not_blank("sel") & isnotnull("commissioned_on"))
    daily_solar_sql = (
        "max(if(kind = 'solar', struct(commissioned_on AS date, unit_id), NULL))"
    )
    as_of_window = Window.partitionBy("sel").orderBy("commissioned_on")
    latest_solar = (
        valid_units.groupBy(*join_keys)
        .agg(
            expr(daily_solar_sql).alias("solar"),
            expr("max(kind = 'storage') AS has_storage"),
        )
        .withColumn("solar", last("solar", ignorenulls=True).over(as_of_window))
        .filter("has_storage")
    )
    return skew_aware_join(
        valid_units.filter("kind = 'storage'"), latest_solar, join_keys
    ).selectExpr(
        "unit_id AS storage_unit_id",
        "sel",
        "commissioned_on AS storage_date",
        "solar.unit_id AS solar_unit_id",
        "solar.date AS solar_date",
        "datediff(commissioned_on, solar.date) AS lag_days",
    )
