"""Append-only streams of matched customers and new solar unit versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from meterlink.datasets import SEL, SOLAR_UNITS, UNIT_ID
from meterlink.functions.text import null_if_empty, strip
from meterlink.operators.matching import classify_customers
from meterlink.operators.merge import get_merge_candidates
from meterlink.operators.rollup import TOTAL_COLUMNS
from meterlink.sinks.warehouse import Warehouse

MATCHED_CUSTOMERS = "matched_customers"
SOLAR_VERSIONS = "solar_unit_versions"

_VERSION_COLUMNS = {
    "sel": SEL,
    "gross_power": "bruttoleistung_raw",
    "unit_name": "namestromerzeugungseinheit",
}


def match_customers(
    customers: DataFrame, warehouse: Warehouse, meter_totals: DataFrame
) -> DataStreamWriter:
    """Append each incoming customer with its match status and totals, exactly once.

    ``meter_totals`` is joined to every micro-batch, so pass a materialized table.
    """
    matched = classify_customers(customers, meter_totals).select(
        "meteringcode",
        "crm_customer_id",
        "crm_account_id",
        *TOTAL_COLUMNS,
        "match_status",
    )
    return _build_append_writer(matched, warehouse, MATCHED_CUSTOMERS)


def append_new_versions(
    solar_records: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Deduplicate solar unit versions, appending each in the micro-batch where it first appears.

    A version can reappear at any time, so its state must not be evicted by a watermark. The state
    store holds one ID and hash per output row, and the cost of a batch depends only on its size.
    """
    versions = get_merge_candidates(solar_records, SOLAR_UNITS).select(
        col(UNIT_ID).alias("unit_id"),
        "record_hash",
        *[
            null_if_empty(strip(source)).alias(name)
            for name, source in _VERSION_COLUMNS.items()
        ],
    )
    return _build_append_writer(
        versions.dropDuplicates(["unit_id", "record_hash"]), warehouse, SOLAR_VERSIONS
    )


def read_feed(warehouse: Warehouse, table: str) -> DataFrame:
    """Refresh and read a feed table, including all batches committed so far."""
    warehouse.spark.catalog.refreshTable(warehouse.name(table))
    return warehouse.read(table)


def _build_append_writer(
    df: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Build a Parquet stream writer. The file sink's commit log makes batch replays idempotent."""
    warehouse.ensure(table, df.schema)
    return df.writeStream.format("parquet").option("path", warehouse.path(table))
