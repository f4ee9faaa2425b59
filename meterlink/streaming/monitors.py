"""Streaming aggregations that monitor load runs and download pages.

Neither monitor sets a watermark, so late events are never dropped. State is limited to one row per
run, or per page and day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from meterlink.operators.merge import get_max_row_per_key
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.pages import fetch_succeeded, latest_date_on_page

RUN_STATUS = "run_status"
DAILY_FETCHES = "daily_fetches"
# Enough for either monitor, since their state does not grow with the registry.
STATE_PARTITIONS = 4


def monitor_runs(
    events: DataFrame, warehouse: Warehouse, slow_after: timedelta = timedelta(hours=2)
) -> DataStreamWriter:
    """Maintain one row per run with its earliest start, latest end and ``alert`` status."""
    last_end = expr(
        "max(if(status = 'STARTED', NULL, struct(logged_at, event_id, status)))"
    )
    runs = (
        events.filter("status IN ('STARTED', 'SUCCESS', 'FAILED')")
        .groupBy("run_id")
        .agg(
            expr("min(if(status = 'STARTED', logged_at, NULL)) AS started_at"),
            last_end["logged_at"].alias("ended_at"),
            last_end["status"].alias("end_status"),
        )
    )
    duration_micros = unix_micros("ended_at") - unix_micros("started_at")
    alert = (
        when(isnull("started_at"), "NO_START")
        .when(isnull("ended_at"), "NO_END")
        .when(col("end_status") == "FAILED", "FAILED")
        .when(duration_micros > slow_after // timedelta(microseconds=1), "SLOW")
        .otherwise("OK")
    )
    return _upsert_aggregate(
        runs.withColumn("alert", alert), warehouse, RUN_STATUS, ["run_id"]
    )


def monitor_exports(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the fetch count, failure count and latest export date per page and UTC day."""
    window_start = window("fetched_at", "1 day").start.alias("window_start")
    daily_stats = pages.groupBy("page_url", window_start).agg(
        count("*").alias("fetches"),
        count_if(~fetch_succeeded()).alias("failed_fetches"),
        F.max(latest_date_on_page()).alias("newest_export_date"),
    )
    return _upsert_aggregate(
        daily_stats, warehouse, DAILY_FETCHES, ["page_url", "window_start"]
    )


def _upsert_aggregate(
    aggregate: DataFrame, warehouse: Warehouse, table: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Idempotently upsert the aggregate rows updated by each micro-batch."""
    warehouse.ensure(table, aggregate.schema)

    def process_batch(batch: DataFrame, _: int) -> None:
        stored = warehouse.read(table).selectExpr("false AS is_fresh", "*")
        combined = batch.selectExpr("true AS is_fresh", "*").unionByName(stored)
        warehouse.replace(
            table, get_max_row_per_key(combined, keys).select(*batch.columns)
        )

    return aggregate.writeStream.outputMode("update").foreachBatch(process_batch)
