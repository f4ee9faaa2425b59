"""Match customers to meters by exact code, and report the reason when a match fails.

The two published results are built as SQL text, because only a view defined in SQL reflects later
changes to its underlying tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    count,
    explode,
    expr,
    split,
    transform,
)

from meterlink.datasets import SAN, SEL
from meterlink.functions.meters import normal_code
from meterlink.functions.text import is_not_blank, quoted
from meterlink.operators.joins import skew_aware_join
from meterlink.operators.rollup import (
    TOTAL_COLUMNS,
    UNIT_LIST_COLUMNS,
    meter_totals,
    get_distinct_meters,
)
from meterlink.sources.tables import CUSTOMER_COLUMNS

STATUSES = (
    "CUSTOMER_NO_MELO",
    "NO_MATCH",
    "MATCH",
    "MISSING_UNITS",
    "INCOMPLETE_MASTR_MAPPING",
)

# The status of a customer whose code matches no meter in the registry.
_UNMATCHED_STATUS = "if(meteringcode IS NULL, 'CUSTOMER_NO_MELO', 'NO_MATCH')"


def meter_status_sql(has_sel: str, has_san: str, has_units: str) -> str:
    """Build the status expression for a meter in the registry from three SQL conditions."""
    return f"""CASE WHEN NOT ({has_sel} AND {has_san}) THEN 'INCOMPLETE_MASTR_MAPPING'
                    WHEN {has_units} THEN 'MATCH' ELSE 'MISSING_UNITS' END"""


def customer_match_sql(
    customers_table: str,
    summary_table: str,
    connections_table: str,
    customer_columns: Sequence[str] = CUSTOMER_COLUMNS,
    list_columns: Sequence[str] = UNIT_LIST_COLUMNS,
) -> str:
    """Build a query for every customer row with its meter's summary, mapping flags and status.

    Flags come from the live connection points, and totals and ``list_columns`` from the stored
    summary. The two are joined per meter first, so customers are shuffled once. The customer join
    wraps its key as :func:`~meterlink.operators.joins.skew_aware_join` does, so that the many
    customers with no code, or with the same placeholder, are split across tasks.
    """
    customer_select = ", ".join(
        f"customer.{quoted(column)}" for column in customer_columns
    )
    summary_select = ", ".join(
        f"meter.{c}" for c in ("melo", "sel", "san", *TOTAL_COLUMNS, *list_columns)
    )
    status = meter_status_sql(
        "meter.has_sel", "meter.has_san", "meter.solar_units + meter.storage_units > 0"
    )
    return f"""
        SELECT {customer_select}, {summary_select},
               int(meter.has_sel IS NOT NULL) AS melo_present_in_mastr,
               int(meter.has_sel IS TRUE) AS has_sel_in_mastr,
               int(meter.has_san IS TRUE) AS has_san_in_mastr,
               if(meter.has_sel IS NULL, {_UNMATCHED_STATUS}, {status}) AS match_status
        FROM {customers_table} AS customer
        LEFT JOIN (
            SELECT coalesce(flags.melo, summary.melo) AS code, has_sel, has_san, summary.*
            FROM (
                SELECT melo, count_if(trim({SEL}) <> '') > 0 AS has_sel,
                       count_if(trim({SAN}) <> '') > 0 AS has_san
                FROM {connections_table} WHERE trim(melo) <> '' GROUP BY melo
            ) AS flags
            FULL JOIN {summary_table} AS summary ON flags.melo = summary.melo
        ) AS meter ON greatest(customer.meteringcode, customer.meteringcode) = meter.code
    """


def unmetered_connections_sql(connections_table: str) -> str:
    """Build a query for connection points without a meter, from a table with one row per point."""
    return f"""
        SELECT {SEL} AS sel, {SAN} AS san FROM {connections_table} WHERE coalesce(trim(melo), '') = ''
    """


def get_meter_statuses(connections: DataFrame, units: DataFrame) -> DataFrame:
    """Return each meter's counts, totals and the ``match_status`` assigned to its customers.

    No lists are built, and power is read only if the caller uses the totals.
    """
    status = meter_status_sql("has_sel", "has_san", "solar_units + storage_units > 0")
    return meter_totals(connections, units).selectExpr(
        "melo", *TOTAL_COLUMNS, f"{status} AS match_status"
    )


def classify_customers(customers: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``match_status`` and any other per-meter columns of ``statuses`` to customer rows."""
    statuses_by_code = statuses.withColumnRenamed("melo", "meteringcode")
    return skew_aware_join(customers, statuses_by_code, "meteringcode").withColumn(
        "match_status", expr(f"coalesce(match_status, {_UNMATCHED_STATUS})")
    )


def count_customers_by_code(customers: DataFrame) -> DataFrame:
    """Return each distinct non-blank code with its row count as ``customers``."""
    customers_with_code = customers.filter(is_not_blank("meteringcode"))
    return customers_with_code.groupBy("meteringcode").agg(
        count("*").alias("customers")
    )


def filter_unmatched_codes(codes: DataFrame, connections: DataFrame) -> DataFrame:
    """Return the rows whose ``meteringcode`` matches no meter. Expects one row per code."""
    return codes.join(
        get_distinct_meters(connections).toDF("meteringcode"),
        "meteringcode",
        "left_anti",
    )


def get_normalized_meters(connections: DataFrame) -> DataFrame:
    """Return one row per meter and ``normal_code``; a pipe-delimited value can have several."""
    normalized_parts = transform(split("melo", r"\|"), normal_code)
    distinct_codes = array_remove(array_distinct(normalized_parts), "")
    return get_distinct_meters(connections).withColumn(
        "normal_code", explode(distinct_codes)
    )
