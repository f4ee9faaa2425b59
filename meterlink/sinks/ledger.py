"""Run ledger: append-only tables of status events and per-file row counts, and a view of runs."""

from __future__ import annotations

import secrets
import time
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
)

from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.shards import get_shard_id_columns, with_row_counts
from meterlink.sources.tables import SCHEMAS

RUN_EVENTS_TABLE = "run_events"
RUN_LEDGER_VIEW = "run_ledger"
RUN_FILES_TABLE = "run_files"
MAX_ERROR_LENGTH = 8000

_RUN_FILES_SCHEMA = (
    "run_id string, export_date string, archive_id bigint, member_index int, member_path string, "
    "dataset string, source_file string, malformed boolean, loaded_rows bigint, "
    "skipped_missing_key bigint"
)


@dataclass(frozen=True)
class Run:
    """A run's lineage ID and the single timestamp applied to all rows it writes."""

    run_id: str
    clock: datetime

    @classmethod
    def now(cls) -> Run:
        timestamp = datetime.now(UTC)
        return cls(f"{timestamp:%Y%m%d_%H%M%S}_{secrets.token_hex(3)}", timestamp)


def run_id_from_timestamp(timestamp_col: str, tiebreaker: Column) -> Column:
    """Build a run ID that sorts lexicographically by timestamp, then by ``tiebreaker``."""
    micros = f"unix_micros({timestamp_col})"
    utc = f"string(timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    prefix = expr(f"translate(left({utc}, 19), ' -:', '_')")
    return concat_ws(
        "_", prefix, expr(f"lpad(pmod({micros}, 1000000), 6, '0')"), tiebreaker
    )


def ledger_sql(events_table: str) -> str:
    """Build SQL for one row per started run, with its first start metadata and last end status."""
    return f"""
        SELECT run_id, first.logged_at AS fetch_ts_utc,
               first.download_page_url AS download_page_url,
               first.download_url AS download_url, first.local_filename AS local_filename,
               first.file_size_bytes AS file_size_bytes, first.sha256 AS sha256,
               first.export_date AS export_date, coalesce(last.status, 'STARTED') AS status,
               if(last.status = 'FAILED', last.error, NULL) AS error_message
        FROM (
            SELECT run_id,
                   min(struct(logged_at, event_id, download_page_url, download_url, local_filename,
                              file_size_bytes, sha256, export_date))
                       FILTER (WHERE status = 'STARTED') AS first,
                   max(struct(logged_at, event_id, status,
                              left(error_message, {MAX_ERROR_LENGTH}) AS error))
                       FILTER (WHERE status IN ('SUCCESS', 'FAILED')) AS last
            FROM {events_table} GROUP BY run_id
        ) WHERE first IS NOT NULL
    """


def run_ledger(events: DataFrame) -> DataFrame:
    """Build the ledger from run events. Duplicates and arrival order do not affect the result."""
    return events.sparkSession.sql(ledger_sql("{events}"), events=events)


def ensure_ledger(warehouse: Warehouse) -> None:
    warehouse.ensure(RUN_EVENTS_TABLE, SCHEMAS[RUN_EVENTS_TABLE])
    if not warehouse.exists(RUN_LEDGER_VIEW):
        warehouse.publish(RUN_LEDGER_VIEW, ledger_sql(warehouse.name(RUN_EVENTS_TABLE)))


def build_archive_start_events(archives: DataFrame) -> DataFrame:
    """Build a start event for each valid inspected archive, with its URL, size and checksum."""
    return archives.filter("is_valid").select(
        "run_id",
        "download_url",
        "local_filename",
        "file_size_bytes",
        "sha256",
        "export_date",
    )


def log_starts(warehouse: Warehouse, starts: DataFrame, clock: datetime) -> int:
    """Append a STARTED event per row and return the count. Each row requires a ``run_id``."""
    return _append_events(warehouse, starts.withColumn("status", lit("STARTED")), clock)


def log_ends(warehouse: Warehouse, runs: DataFrame) -> None:
    """Log each run's end at the current time: FAILED if ``error_message`` is set, else SUCCESS."""
    end_events = runs.selectExpr(
        "run_id",
        "if(error_message IS NULL, 'SUCCESS', 'FAILED') AS status",
        f"left(error_message, {MAX_ERROR_LENGTH}) AS error_message",
    )
    _append_events(warehouse, end_events, datetime.now(UTC))


def log_files(warehouse: Warehouse, shards: DataFrame) -> None:
    """Record loaded and skipped row counts for each scanned archive member, once per run."""
    warehouse.ensure(RUN_FILES_TABLE, _RUN_FILES_SCHEMA)
    existing = warehouse.read(RUN_FILES_TABLE)
    counts = with_row_counts(shards).select(*existing.columns)
    warehouse.append(
        RUN_FILES_TABLE,
        counts.join(existing, ["run_id", *get_shard_id_columns(existing)], "left_anti"),
    )


def create_run_df(spark: SparkSession, run: Run, **details: str | None) -> DataFrame:
    """Create a single-row run DataFrame for :func:`log_starts` or :func:`log_ends`."""
    values = {"run_id": run.run_id, **details}
    columns = [lit(value).cast("string").alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(*columns)


def get_last_loaded_export_date(warehouse: Warehouse) -> str | None:
    """Return the export date of the latest successful run, if any."""
    successful_runs = warehouse.read(RUN_LEDGER_VIEW).filter("status = 'SUCCESS'")
    return successful_runs.agg(max_by("export_date", "run_id")).first()[0]


def _append_events(warehouse: Warehouse, events: DataFrame, logged_at: datetime) -> int:
    # IDs increment from the time in nanoseconds; appends are too far apart for them to collide.
    sorted_events = events.coalesce(1).sortWithinPartitions(*events.columns)
    event_id = time.time_ns() + monotonically_increasing_id()
    audit_columns = {"event_id": event_id, "logged_at": lit(logged_at)}
    return warehouse.append(RUN_EVENTS_TABLE, sorted_events.withColumns(audit_columns))
