"""CLI tests. Each invocation opens the warehouse under a new database to simulate a new process."""

import uuid

import pytest

from meterlink.cli import main
from meterlink.plans.refresh import ExportValidationError
from meterlink.queries.catalog import QUERIES
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.tables import CUSTOMERS_TABLE, table_path
from tests.support.compare import assert_rows
from tests.support.messy import write_tables
from tests.support.worked_example import FEBRUARY, JANUARY


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(*args):
        database = f"cli_{uuid.uuid4().hex}"
        location = str(tmp_path / "tables")
        main([*map(str, args), "--warehouse", location, "--database", database])
        return Warehouse(spark, database, location)

    return run_cli


def write_landing_files(landing_dir, *files):
    landing_dir.mkdir(exist_ok=True)
    for url, content in files:
        (landing_dir / url.rpartition("/")[2]).write_bytes(content)
    return landing_dir


def test_refresh_summary_and_match_end_to_end(spark, run, tmp_path):
    landing_dir = write_landing_files(tmp_path / "inbox", JANUARY, FEBRUARY)
    customers_path = table_path(
        write_tables(tmp_path, crm_customers=[("M2",), ("M9",)]), CUSTOMERS_TABLE
    )

    run(
        "refresh", "--archives", landing_dir, "--export-url", JANUARY[0], "--buckets", 8
    )
    run("refresh", "--archives", landing_dir, "--skip-summary")
    run("summary", "--capacity-scale", 3, "--count-once")
    run("match", "--customers", customers_path, "--output", tmp_path / "match")
    matches_df = spark.read.parquet(str(tmp_path / "match"))
    assert_rows(
        matches_df.select("meteringcode", "total_solar_kwp", "match_status"),
        [("M2", 5.5, "MATCH"), ("M9", 3.0, "MATCH")],
    )


def test_ingest_after_backfill_processes_new_files_once(run, tmp_path):
    run("backfill", "--archives", write_landing_files(tmp_path / "old", JANUARY))
    landing_dir = write_landing_files(
        tmp_path / "new arrivals", FEBRUARY, ("empty.zip", b"")
    )
    ingest_args = (
        "ingest",
        "--archives",
        landing_dir,
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    first_warehouse = run(*ingest_args)
    second_warehouse = run(*ingest_args)
    assert first_warehouse.read("cur_connections").count() == 8
    assert first_warehouse.path("cur_connections") == second_warehouse.path(
        "cur_connections"
    )
    quarantined_df = second_warehouse.read("quarantined_files").selectExpr(
        "problem", "right(path, 9)"
    )
    assert_rows(quarantined_df, [("invalid_archive", "empty.zip")])


def test_corrupt_archive_fails_run_and_leaves_summary_unchanged(run, tmp_path):
    run(
        "refresh",
        "--archives",
        write_landing_files(tmp_path / "inbox", JANUARY),
        "--no-lists",
    )
    with pytest.raises(ExportValidationError):
        run(
            "refresh",
            "--archives",
            write_landing_files(tmp_path / "inbox", (FEBRUARY[0], b"made-up damage")),
        )
    warehouse = run("summary", "--no-lists")
    runs_df = warehouse.read("run_ledger").select("export_date", "status")
    assert_rows(runs_df, [("20240101", "SUCCESS"), ("20240201", "FAILED")])
    assert_rows(
        warehouse.read("meter_totals").select("export_date").distinct(), [("20240101",)]
    )


def test_check_downloads_writes_metadata_without_run_events(run, messy):
    table_paths = [
        table_path(messy, table) for table in ("export_archives", "download_pages")
    ]
    warehouse = run(
        "check-downloads", "--downloads", table_paths[0], "--pages", table_paths[1]
    )
    assert not warehouse.read("export_metadata").isEmpty()
    assert not warehouse.exists("run_events")


def test_queries_are_listed_and_run_by_name(spark, messy, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "meter_code_quality", messy])
    assert "repairable" in capsys.readouterr().out
