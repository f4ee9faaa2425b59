"""A streaming query that fails mid-batch recovers without data loss or duplicates."""

import pytest
from pyspark.errors import StreamingQueryException

from meterlink.queries import streams
from meterlink.queries.catalog import QUERIES
from meterlink.queries.statements import load_statements
from meterlink.sinks.warehouse import Warehouse
from meterlink.streaming import replay
from meterlink.streaming.capacity import UNIT_STATES
from tests.support.compare import assert_matches_sql

STREAMING_QUERIES = [name for name in QUERIES if hasattr(streams, name)]


def test_crash_between_totals_and_unit_state_commits_does_not_double_count(
    spark, messy, monkeypatch
):
    original_catch_up = replay.catch_up
    original_commit = Warehouse.commit

    def fail_unit_state_commit(warehouse, snapshot):
        if snapshot.table == UNIT_STATES:
            raise OSError("made-up crash")
        original_commit(warehouse, snapshot)

    def crash_then_resume(writer, checkpoint):
        with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
            patcher.setattr(Warehouse, "commit", fail_unit_state_commit)
            original_catch_up(writer, checkpoint)
        original_catch_up(writer, checkpoint)

    monkeypatch.setattr(replay, "catch_up", crash_then_resume)
    totals = streams.stream_meter_capacity(spark, messy)
    assert_matches_sql(totals, messy, load_statements()["stream_meter_capacity"])
