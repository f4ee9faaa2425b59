"""Tests for warehouse state after each micro-batch of streaming upserts."""

from functools import partial

from meterlink.datasets import CONNECTIONS, SOLAR_UNITS
from meterlink.plans.refresh import refresh
from meterlink.plans.summary import UNMETERED_VIEW, rebuild_summary
from meterlink.queries import streams
from meterlink.queries.workspace import CLOCK
from meterlink.sources.tables import SCHEMAS
from meterlink.streaming import monitors
from meterlink.streaming.capacity import METER_CAPACITY, track_meter_capacity
from meterlink.streaming.replay import replay
from meterlink.streaming.upserts import upsert_records
from tests.support.compare import assert_rows, collect_rows
from tests.support.exports import downloads
from tests.support.frames import make_df
from tests.support.worked_example import FIRST_RUN, JANUARY, make_unit_row


def stream_record(spark, dataset, record, job):
    """Stream one record through a job that starts from a new checkpoint."""
    staged_rows = [("20240115_000000_cccccc", "20240115", "file.xml", *record)]
    replay(make_df(spark, SCHEMAS[dataset.stage_table], staged_rows), job, deliveries=1)


def test_upsert_is_immediately_visible_and_replay_writes_nothing(spark, warehouse):
    def upsert_connections(stream):
        return upsert_records(stream, warehouse, CONNECTIONS)

    refresh(warehouse, downloads(spark, JANUARY), run=FIRST_RUN)
    stream_record(spark, CONNECTIONS, ("SAN9", "SEL1", None), upsert_connections)
    assert warehouse.read(CONNECTIONS.current_table).count() == 8
    assert_rows(warehouse.read(UNMETERED_VIEW), [("SEL4", "SAN6"), ("SEL1", "SAN9")])

    snapshot_path = warehouse.path(CONNECTIONS.current_table)
    stream_record(spark, CONNECTIONS, ("SAN9", "SEL1", None), upsert_connections)
    assert warehouse.path(CONNECTIONS.current_table) == snapshot_path


def test_totals_match_full_rebuild_after_checkpoint_reset(spark, warehouse):
    refresh(warehouse, downloads(spark, JANUARY), run=FIRST_RUN)
    for record in (
        make_unit_row("SEE7", "SEL3", "10"),
        make_unit_row("SEE8", "SEL3", "7"),
    ):
        for job in (track_meter_capacity, partial(upsert_records, dataset=SOLAR_UNITS)):
            stream_record(spark, SOLAR_UNITS, record, partial(job, warehouse=warehouse))

    columns = ("melo", "solar_units", "double(total_solar_kwp)")
    rebuilt_rows = collect_rows(rebuild_summary(warehouse, CLOCK).selectExpr(*columns))
    assert ("M3", 2, 17.0) in rebuilt_rows
    assert_rows(warehouse.read(METER_CAPACITY).selectExpr(*columns), rebuilt_rows)


def test_monitor_does_not_modify_caller_session_config(spark, messy, monkeypatch):
    shuffle_partitions = set()
    original_monitor_runs = monitors.monitor_runs

    def monitor_runs_spy(events, warehouse):
        sessions = (spark, events.sparkSession)
        shuffle_partitions.add(
            tuple(
                session.conf.get("spark.sql.shuffle.partitions") for session in sessions
            )
        )
        return original_monitor_runs(events, warehouse)

    monkeypatch.setattr(monitors, "monitor_runs", monitor_runs_spy)
    streams.stream_run_monitor(spark, messy)
    assert shuffle_partitions == {("8", str(monitors.STATE_PARTITIONS))}
