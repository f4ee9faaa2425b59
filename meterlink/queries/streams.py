"""Queries that replay a table through a streaming job and return the job's stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlink.datasets import CONNECTIONS, DATASETS, SOLAR_UNITS
from meterlink.operators.fingerprints import union_datasets
from meterlink.operators.matching import get_meter_statuses
from meterlink.plans.backfill import archive_id_from_run_id
from meterlink.queries.workspace import CLOCK, create_scratch_warehouse
from meterlink.registry import Registry
from meterlink.sinks.ledger import RUN_EVENTS_TABLE
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.archives import land_archives
from meterlink.sources.tables import read_table
from meterlink.streaming import capacity, feeds, monitors, upserts
from meterlink.streaming.replay import replay, with_state_partitions


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest archives as they land and return the source archive of each key's current record.

    The most recently fetched archive containing a key takes precedence, regardless of arrival order.
    """
    warehouse = Warehouse.scratch(spark)
    landed_archives = land_archives(read_table(spark, folder, "export_archives"))
    replay(
        landed_archives,
        lambda stream: upserts.ingest_archives(stream, warehouse, clock=CLOCK),
    )
    current_tables = Registry(warehouse.read).currents(DATASETS)
    archive_id = archive_id_from_run_id().alias("archive_id")
    return union_datasets(
        current_tables, "record_hash", "source_file", archive_id, "export_date"
    )


def stream_upsert_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged connection points as they arrive; late files never overwrite a newer run.

    Returns the full current table, with each streamed key's values taken from its latest run.
    """
    warehouse = create_scratch_warehouse(spark, folder, [CONNECTIONS])
    records = read_table(spark, folder, CONNECTIONS.stage_table)
    replay(
        records,
        lambda stream: upserts.upsert_records(stream, warehouse, CONNECTIONS, CLOCK),
    )
    return warehouse.read(CONNECTIONS.current_table).drop(upserts.STREAMED)


def stream_customer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match customers against the registry as they arrive from the CRM.

    Each customer row is appended exactly once, with the status and totals of ``customer_match``.
    """
    warehouse = Warehouse.scratch(spark)
    registry = Registry.in_folder(spark, folder)
    statuses = get_meter_statuses(registry.connections, registry.raw_units)
    stored_statuses = warehouse.replace("meter_statuses", statuses)
    replay(
        registry.customers,
        lambda stream: feeds.match_customers(stream, warehouse, stored_statuses),
    )
    return feeds.read_feed(warehouse, feeds.MATCHED_CUSTOMERS)


def stream_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate repeated full exports into a feed of distinct solar unit versions.

    Returns one row per unit and hash. Reverting to an earlier version does not add a row.
    """
    warehouse = Warehouse.scratch(spark)
    records = read_table(spark, folder, SOLAR_UNITS.stage_table)
    replay(records, lambda stream: feeds.append_new_versions(stream, warehouse))
    return feeds.read_feed(warehouse, feeds.SOLAR_VERSIONS)


def stream_meter_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Update each meter's solar unit count and capacity as units are added, moved or changed.

    Returns one row per meter, equivalent to aggregating the latest version of each unit.
    """
    warehouse = create_scratch_warehouse(spark, folder, [CONNECTIONS, SOLAR_UNITS])
    records = read_table(spark, folder, SOLAR_UNITS.stage_table)
    replay(records, lambda stream: capacity.track_meter_capacity(stream, warehouse))
    return warehouse.read(capacity.METER_CAPACITY).selectExpr(
        "melo", "solar_units", "double(total_solar_kwp) AS total_solar_kwp"
    )


def stream_run_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Match run start and end events as they arrive to flag slow, failed and unfinished runs.

    Returns one row per run. ``alert`` is NO_START, NO_END, FAILED, SLOW (over two hours) or OK.
    """
    warehouse = Warehouse.scratch(spark)
    session = with_state_partitions(spark, monitors.STATE_PARTITIONS)
    events = read_table(session, folder, RUN_EVENTS_TABLE)
    replay(events, lambda stream: monitors.monitor_runs(stream, warehouse))
    return warehouse.read(monitors.RUN_STATUS)


def stream_export_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Track daily fetch failures and the latest available export for each download page.

    Returns one row per page and UTC day. Late-arriving fetches are counted by event time.
    """
    warehouse = Warehouse.scratch(spark)
    session = with_state_partitions(spark, monitors.STATE_PARTITIONS)
    pages = read_table(session, folder, "download_pages")
    replay(pages, lambda stream: monitors.monitor_exports(stream, warehouse))
    return warehouse.read(monitors.DAILY_FETCHES)
