"""Tests for creating, evolving, replacing and reopening warehouse tables."""

import os
import uuid
from datetime import timedelta

import pytest

from meterlink.datasets import CONNECTIONS, SAN
from meterlink.operators.merge import merge_runs
from meterlink.plans.staging import current_table, merge_stage
from meterlink.queries.workspace import CLOCK
from meterlink.runtime import scratch_scope
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.tables import read_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df, get_shuffled_columns


def reopen_warehouse(warehouse):
    """Open the same files under a new database, simulating a later session without a metastore."""
    return Warehouse(
        warehouse.spark, f"reopened_{uuid.uuid4().hex}", warehouse.location
    )


def make_warehouse(spark, location, buckets=0):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(location), buckets)


def test_ensure_adds_missing_columns_and_preserves_existing_schema(spark, warehouse):
    warehouse.replace("t", make_df(spark, "ID int, extra string", [(1, "kept")]))
    assert warehouse.ensure("t", "id string, added string") == ["added"]
    assert warehouse.ensure("t", "id string, added string") == []
    assert (
        warehouse.append("t", make_df(spark, "ADDED string, id int", [("new", 2)])) == 1
    )
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert instance.read("t").dtypes == [
            ("ID", "int"),
            ("extra", "string"),
            ("added", "string"),
        ]
        assert_rows(instance.read("t"), [(1, "kept", None), (2, None, "new")])


def test_rejects_empty_schema_missing_table_and_unknown_column(spark, warehouse):
    with pytest.raises(ValueError, match="at least one column"):
        warehouse.ensure("t", "")
    with pytest.raises(LookupError):
        warehouse.append("t", spark.range(1))
    warehouse.ensure("t", "id bigint")
    with pytest.raises(ValueError, match="other"):
        warehouse.append("t", spark.range(1).toDF("other"))
    assert warehouse.append("t", spark.range(0)) == 0


def test_readers_see_only_committed_snapshots(spark, warehouse):
    original_df = warehouse.replace("t", spark.range(3))
    warehouse.publish("v", f"SELECT sum(id) AS total FROM {warehouse.name('t')}")
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(
            "t", original_df.filter("id < 2 OR raise_error('made-up failure') IS NULL")
        )
    snapshot = warehouse.prepare("t", original_df.selectExpr("id * 10 AS id"))
    assert collect_rows(warehouse.read("v")) == [(3,)]
    assert_rows(reopen_warehouse(warehouse).read("t"), [(0,), (1,), (2,)])

    warehouse.commit(snapshot)
    assert collect_rows(warehouse.read("v")) == [(30,)]
    assert_rows(reopen_warehouse(warehouse).read("t"), [(0,), (10,), (20,)])
    assert_rows(original_df, [(0,), (1,), (2,)])


def test_open_reader_keeps_its_snapshot_across_commits(spark, warehouse):
    original_df = warehouse.replace("t", spark.range(3))
    for row_count in range(10):
        warehouse.replace("t", spark.range(row_count))
    warehouse.clear("t")
    assert_rows(original_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize("name", ["tables", "100% of the tables"])
def test_append_does_not_modify_attached_data(spark, tmp_path, name):
    external_path = str(tmp_path / "given")
    spark.range(2).write.parquet(external_path)
    warehouse = make_warehouse(spark, tmp_path / name)
    warehouse.attach("t", external_path, "id bigint")
    warehouse.append("t", spark.range(5))
    copy_path = warehouse.path("t")
    warehouse.append("t", spark.range(1))
    assert (spark.read.parquet(external_path).count(), warehouse.read("t").count()) == (
        2,
        8,
    )
    assert warehouse.path("t") == copy_path


def test_scope_exit_drops_scratch_database_and_preserves_attached_data(spark, tmp_path):
    spark.range(2).write.parquet(external_path := str(tmp_path / "given"))
    with scratch_scope(spark):
        warehouse = Warehouse.scratch(spark)
        warehouse.attach("t", external_path, "id bigint")
    assert not spark.catalog.databaseExists(warehouse.database)
    assert spark.read.parquet(external_path).count() == 2


def test_warehouse_expires_only_its_own_old_snapshots(spark, tmp_path):
    external_path = str(tmp_path / "given")
    spark.range(2).write.parquet(external_path)
    previous_warehouse = make_warehouse(spark, tmp_path / "tables")
    previous_warehouse.attach("t", external_path, "id bigint")
    previous_warehouse.replace("t", spark.range(3))

    warehouse = reopen_warehouse(previous_warehouse)
    for row_count in range(5):
        warehouse.replace("t", spark.range(row_count))
    assert [warehouse.expire(timedelta(hours=hours)) for hours in (1, 0, 0)] == [
        0,
        4,
        0,
    ]
    assert len(list((tmp_path / "tables" / "t").iterdir())) == 2
    assert warehouse.read("t").count() == 4
    warehouse.clear("t")
    assert (
        warehouse.read("t").isEmpty()
        and reopen_warehouse(warehouse).read("t").isEmpty()
    )
    assert (
        spark.read.parquet(external_path).count(),
        previous_warehouse.read("t").count(),
    ) == (2, 3)


def test_merge_does_not_shuffle_bucketed_table(spark, tmp_path, messy):
    warehouse = make_warehouse(spark, tmp_path, buckets=8)
    stage_df = warehouse.replace(
        CONNECTIONS.stage_table, read_table(spark, messy, "stg_connections")
    )
    expected = collect_rows(
        merge_runs(current_table(warehouse, CONNECTIONS), stage_df, CONNECTIONS, CLOCK)
    )
    merge_stage(warehouse, CONNECTIONS, CLOCK, keep_stage=True)

    current_df = merge_stage(reopen_warehouse(warehouse), CONNECTIONS, CLOCK)
    assert_rows(current_df, expected)
    assert len(current_df.inputFiles()) <= 8
    assert current_df.filter(current_df[SAN] == "SAN7").count() == 1
    merged_df = merge_runs(
        current_df, stage_df, CONNECTIONS, CLOCK, touch_unchanged=True, bucketed=True
    )
    assert get_shuffled_columns(merged_df, CONNECTIONS.current_table) == []


def test_attach_resolves_relative_paths_and_rejects_missing_paths(
    spark, warehouse, tmp_path
):
    spark.range(2).write.parquet(str(tmp_path / "given"))
    warehouse.attach("t", os.path.relpath(tmp_path / "given"), "id bigint")
    assert warehouse.read("t").count() == 2
    with pytest.raises(FileNotFoundError):
        warehouse.attach("u", str(tmp_path / "mistyped"), "id bigint")
