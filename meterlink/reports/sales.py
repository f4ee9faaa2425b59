"""Sales reports: account portfolios and battery storage leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
)

from meterlink.functions.text import is_not_blank, strip
from meterlink.functions.values import parse_postcode
from meterlink.operators.joins import skew_aware_join
from meterlink.operators.rollup import (
    CAPACITY_COLUMNS,
    cast_sums_to_double,
    capacity_sums,
    get_link_capacity,
)
from meterlink.runtime import materialize


def account_portfolio(
    customers: DataFrame, connections: DataFrame, units: DataFrame
) -> DataFrame:
    """Aggregate meters, locations, units and capacity per account without double counting.

    Each account starts from the pre-aggregated totals of its main meter (the one with the most
    locations), then adds the extra locations of its other meters. This avoids a join fan-out
    when a dummy meter with thousands of locations is shared by thousands of accounts.
    """
    account_key = "crm_account_id"
    measures = ("locations", *CAPACITY_COLUMNS)
    aggs = [count("*").alias("locations"), *capacity_sums()]
    links = materialize(get_link_capacity(connections, units), "links")
    account_meters = (
        customers.filter(is_not_blank(account_key))
        .groupBy(account_key, col("meteringcode").alias("melo"))
        .agg(count("*").alias("customer_rows"))
    )
    account_meters = materialize(
        skew_aware_join(account_meters, links.groupBy("melo").agg(*aggs), "melo"),
        "holdings",
    )
    accounts = account_meters.groupBy(account_key).agg(
        F.sum("customer_rows").alias("customer_rows"),
        F.max(struct(*measures, "melo")).alias("main"),
    )

    main_meters = accounts.selectExpr(account_key, "main.melo AS main_melo")
    other_meters = skew_aware_join(
        account_meters.select(account_key, "melo"), main_meters, account_key
    )
    other_meters = other_meters.filter("melo <> main_melo")
    other_links = (
        skew_aware_join(other_meters, links, "melo", "inner").drop("melo").distinct()
    )
    main_links = links.selectExpr("melo AS main_melo", "sel")
    extra_totals = (
        skew_aware_join(other_links, main_links, ["sel", "main_melo"], "left_anti")
        .groupBy(account_key)
        .agg(*aggs)
    )

    known_meters = connections.filter(is_not_blank("melo")).select("melo").distinct()
    meter_counts = (
        skew_aware_join(account_meters, known_meters, "melo", "left_semi")
        .groupBy(account_key)
        .count()
    )
    portfolio = (
        accounts.join(meter_counts, account_key, "left")
        .join(extra_totals, account_key, "left")
        .selectExpr(
            account_key,
            "customer_rows",
            "coalesce(count, 0) AS meters",
            *[f"coalesce(main.{m}, 0) + coalesce({m}, 0) AS {m}" for m in measures],
        )
    )
    return cast_sums_to_double(portfolio, "solar_kw", "storage_kw")


def storage_leads(
    customers: DataFrame,
    connections: DataFrame,
    units: DataFrame,
    per_postcode: int = 10,
) -> DataFrame:
    """Return the top customer meters without storage per postcode, ranked by solar capacity."""
    prospects = (
        get_link_capacity(connections, units)
        .groupBy(col("melo").alias("meteringcode"))
        .agg(*capacity_sums())
        .filter("solar_kw > 0 AND storage_units = 0")
    )
    customer_postcodes = customers.select(
        parse_postcode(strip("abn_plz")).alias("postcode"),
        "meteringcode",
        "crm_customer_id",
    ).filter("postcode IS NOT NULL")
    lead_keys = ["postcode", "meteringcode"]
    rank_window = Window.partitionBy("postcode").orderBy(
        desc("solar_kw"), "meteringcode"
    )
    leads = (
        skew_aware_join(
            customer_postcodes.select(*lead_keys).distinct(),
            prospects,
            "meteringcode",
            "inner",
        )
        .withColumn("lead_rank", row_number().over(rank_window))
        .filter(col("lead_rank") <= per_postcode)
    )
    # Collect customer IDs only for the top-ranked leads.
    return (
        skew_aware_join(customer_postcodes, leads, lead_keys, "inner")
        .groupBy(
            "postcode",
            "lead_rank",
            "meteringcode",
            expr("double(solar_kw) AS solar_kw"),
        )
        .agg(sort_array(collect_set("crm_customer_id")).alias("customer_ids"))
    )
