"""End-to-end refresh tests on two small exports, with hand-computed expected results."""

from dataclasses import replace
from datetime import timedelta
from hashlib import sha256

import pytest
from pyspark.sql.functions import concat

from meterlink.datasets import (
    CONNECTIONS,
    DATASETS,
    LOCATIONS,
    SAN,
    DerivedColumn,
    Dataset,
)
from meterlink.operators.rollup import TOTAL_COLUMNS, CapacityRule, meter_totals
from meterlink.plans.refresh import (
    ExportValidationError,
    RefreshOptions,
    find_export,
    refresh,
)
from meterlink.plans.schedule import run_daily_refreshes
from meterlink.plans.staging import StageReport
from meterlink.plans.summary import (
    MATCH_VIEW,
    SUMMARY_TABLE,
    UNMETERED_VIEW,
    rebuild_summary,
)
from meterlink.registry import Registry
from meterlink.sinks.ledger import (
    MAX_ERROR_LENGTH,
    RUN_EVENTS_TABLE,
    RUN_FILES_TABLE,
    RUN_LEDGER_VIEW,
)
from meterlink.sinks.quarantine import QUARANTINE_TABLE
from meterlink.sources.tables import SCHEMAS
from tests.support.compare import assert_rows, collect_rows
from tests.support.exports import archive, downloads, export_url, make_shard
from tests.support.frames import make_df
from tests.support.worked_example import (
    CUSTOMER_CODES,
    FEBRUARY,
    FIRST_RUN,
    JANUARY,
    JANUARY_MEMBERS,
    SECOND_RUN,
)

LOAD_ONLY = RefreshOptions(skip_summary=True)
T1, T2 = FIRST_RUN.clock, SECOND_RUN.clock


@pytest.fixture
def options(spark, warehouse):
    columns = ("meteringcode", "CRM Customer ID")
    customers_df = make_df(
        spark, "a string, b int", [(c, n) for n, c in enumerate(CUSTOMER_CODES)]
    )
    warehouse.replace("crm", customers_df.toDF(*columns))
    return RefreshOptions(
        customer_table=warehouse.name("crm"), customer_columns=columns
    )


def load(warehouse, *files, **kwargs):
    return refresh(warehouse, downloads(warehouse.spark, *files), **kwargs)


def read_match_statuses(warehouse):
    matches_df = warehouse.read(MATCH_VIEW).orderBy("CRM Customer ID")
    return [status for (status,) in matches_df.select("match_status").collect()]


def count_table_rows(warehouse, table_attr):
    return [
        warehouse.read(getattr(dataset, table_attr)).count() for dataset in DATASETS
    ]


def test_initial_load(warehouse, options):
    report = load(warehouse, JANUARY, options=options, run=FIRST_RUN)

    assert report.datasets[CONNECTIONS.name] == StageReport(2, 2, 0, 8, 1)
    assert report.datasets[LOCATIONS.name] == StageReport()
    assert count_table_rows(warehouse, "current_table") == [7, 0, 5, 1]
    assert count_table_rows(warehouse, "stage_table") == [0, 0, 0, 0]
    summary_columns = (
        "melo",
        "sel",
        "san",
        *TOTAL_COLUMNS,
        "solar_names",
        "raw_solar_list",
    )
    assert_rows(
        warehouse.read(SUMMARY_TABLE).select(*summary_columns),
        [
            ("M1", "SEL1", "SAN1", 2, 10.0, 1, 3.0, ["Dach"], ["SEE1", "SEE2"]),
            ("M2", "SEL2", "SAN3", 2, 12.0, 0, 0.0, ["Garage"], ["SEE3", "SEE4"]),
            ("M3", "SEL3", "SAN4", 0, 0.0, 0, 0.0, [], []),
            ("M4", "", "SAN5", 0, 0.0, 0, 0.0, [], []),
            ("M5", "SEL1", "SAN7", 2, 10.0, 1, 3.0, ["Dach"], ["SEE1", "SEE2"]),
        ],
    )
    assert read_match_statuses(warehouse) == [
        *["MATCH"] * 3,
        "MISSING_UNITS",
        "INCOMPLETE_MASTR_MAPPING",
        *["NO_MATCH"] * 4,
        "CUSTOMER_NO_MELO",
    ]
    assert_rows(warehouse.read(UNMETERED_VIEW), [("SEL4", "SAN6")])
    url, content = JANUARY
    checksum = sha256(content).hexdigest()
    assert_rows(
        warehouse.read(RUN_LEDGER_VIEW).drop(
            "download_page_url", "local_filename", "error_message"
        ),
        [(FIRST_RUN.run_id, T1, url, len(content), checksum, "20240101", "SUCCESS")],
    )

    exact_rule = CapacityRule(scale=3, count_once=True)
    summary_df = rebuild_summary(warehouse, T2, rule=exact_rule)
    registry = Registry(warehouse.read)
    assert_rows(
        summary_df.select("export_date", "built_at_utc").distinct(), [("20240101", T2)]
    )
    for totals_df in (
        summary_df,
        meter_totals(registry.connections, registry.raw_units, exact_rule),
    ):
        assert_rows(
            totals_df.filter("melo < 'M3'").select("melo", *TOTAL_COLUMNS),
            [("M1", 2, 9.9, 1, 2.5), ("M2", 2, 5.5, 0, 0.0)],
        )


@pytest.mark.parametrize("touch", [False, True])
def test_upserts_second_export(warehouse, options, touch):
    load(warehouse, JANUARY, options=replace(options, keep_stage=True), run=FIRST_RUN)
    second_options = replace(
        options, touch_unchanged=touch, keep_stage=touch, skip_summary=True
    )
    load(warehouse, JANUARY, FEBRUARY, options=second_options, run=SECOND_RUN)

    columns = (SAN, "melo", "export_date", "created_at_utc", "updated_at_utc")
    assert_rows(
        warehouse.read(CONNECTIONS.current_table).select(*columns),
        [
            (
                ("SAN1", "M1", "20240201", T1, T2)
                if touch
                else ("SAN1", "M1", "20240101", T1, T1)
            ),
            ("SAN2", "M2", "20240101", T1, T1),
            ("SAN3", "M2", "20240101", T1, T1),
            ("SAN4", "M3", "20240201", T1, T2),
            ("SAN5", "M4", "20240101", T1, T1),
            ("SAN6", None, "20240101", T1, T1),
            ("SAN7", None, "20240201", T1, T2),
            ("SAN8", "M9", "20240201", T2, T2),
        ],
    )
    assert count_table_rows(warehouse, "stage_table") == [4 if touch else 0, 0, 0, 0]
    # Views reflect table changes immediately, but totals are stale until the summary is rebuilt.
    assert_rows(warehouse.read(UNMETERED_VIEW), [("SEL4", "SAN6"), ("SEL1", "SAN7")])
    assert read_match_statuses(warehouse)[3:6:2] == ["MISSING_UNITS", "MISSING_UNITS"]
    rebuild_summary(warehouse, T2)
    assert read_match_statuses(warehouse)[3:6:2] == ["MATCH", "MATCH"]


def test_failed_run_keeps_completed_merges_and_rerun_succeeds(warehouse):
    def fail_after_locations(dataset):
        if dataset is LOCATIONS:
            raise OSError("é" * (MAX_ERROR_LENGTH + 1))

    with pytest.raises(OSError, match="é"):
        load(warehouse, JANUARY, run=FIRST_RUN, after_merge=fail_after_locations)
    assert count_table_rows(warehouse, "current_table") == [7, 0, 0, 0]
    assert not warehouse.exists(SUMMARY_TABLE)
    connections = collect_rows(warehouse.read(CONNECTIONS.current_table))

    load(warehouse, JANUARY, run=SECOND_RUN)
    assert count_table_rows(warehouse, "current_table") == [7, 0, 5, 1]
    assert_rows(warehouse.read(CONNECTIONS.current_table), connections)
    assert_rows(
        warehouse.read(RUN_LEDGER_VIEW).select("run_id", "status", "error_message"),
        [
            (FIRST_RUN.run_id, "FAILED", "é" * MAX_ERROR_LENGTH),
            (SECOND_RUN.run_id, "SUCCESS", None),
        ],
    )


def test_corrupt_files_are_quarantined_and_fail_only_in_strict_mode(warehouse):
    # Simulated corruption: a truncated shard and an error page in place of an archive.
    truncated = (
        JANUARY[0],
        archive(JANUARY_MEMBERS | {"EinheitenSolar_2.xml": b"<Root><Record>"}),
    )
    error_page = (export_url("20240101", part=2), b"<html>")

    with pytest.raises(ExportValidationError, match="EinheitenSolar_2"):
        load(
            warehouse,
            truncated,
            error_page,
            options=replace(LOAD_ONLY, strict=True),
            run=FIRST_RUN,
        )
    assert count_table_rows(warehouse, "current_table") == [7, 0, 0, 0]
    report = load(warehouse, truncated, error_page, options=LOAD_ONLY, run=SECOND_RUN)
    assert report.quarantined_files == 2
    assert_rows(
        warehouse.read("cur_solar_units").select("run_id"), [(SECOND_RUN.run_id,)] * 5
    )
    quarantined_df = warehouse.read(QUARANTINE_TABLE).filter("error <> ''")
    assert_rows(
        quarantined_df.select("problem", "archive_id", "member_path"),
        [("malformed_shard", 1, "EinheitenSolar_2.xml"), ("invalid_archive", 2, None)]
        * 2,
    )


def test_strict_mode_requires_valid_archive(warehouse):
    with pytest.raises(ExportValidationError, match="no valid archive"):
        load(warehouse, (JANUARY[0], b""), options=RefreshOptions(strict=True))
    runs_df = warehouse.read(RUN_LEDGER_VIEW)
    assert_rows(runs_df.select("export_date", "status"), [("20240101", "FAILED")])


def test_run_is_marked_failed_when_nothing_is_loaded(warehouse):
    load(warehouse, JANUARY, run=FIRST_RUN)
    load(warehouse, (FEBRUARY[0], b""), run=SECOND_RUN)
    runs_df = warehouse.read(RUN_LEDGER_VIEW).select("export_date", "status")
    assert_rows(runs_df, [("20240101", "SUCCESS"), ("20240201", "FAILED")])
    assert_rows(
        warehouse.read(SUMMARY_TABLE).select("export_date").distinct(), [("20240101",)]
    )


def test_run_records_unique_events_and_per_file_counts(warehouse):
    load(
        warehouse, JANUARY, (export_url("20240101", 2), FEBRUARY[1]), options=LOAD_ONLY
    )
    events_df = warehouse.read(RUN_EVENTS_TABLE).orderBy("event_id")
    assert events_df.select("event_id").distinct().count() == 3
    assert collect_rows(events_df.select("status", "local_filename")) == [
        ("STARTED", None),
        ("STARTED", None),
        ("SUCCESS", None),
    ]
    columns = ("archive_id", "source_file", "loaded_rows", "skipped_missing_key")
    assert_rows(
        warehouse.read(RUN_FILES_TABLE).select(*columns),
        [
            (1, "Netzanschlusspunkte_2.xml", 7, 1),
            (1, "Netzanschlusspunkte_10.xml", 1, 0),
            (1, "EinheitenSolar_1.xml", 5, 0),
            (1, "EinheitenStromSpeicher_1.xml", 1, 0),
            (2, "Netzanschlusspunkte_1.xml", 4, 0),
        ],
    )


def test_daily_refreshes_continue_after_failed_runs(spark, warehouse):
    march_url = export_url("20240301")
    bodies = [
        JANUARY[0],
        JANUARY[0],
        "no link",
        FEBRUARY[0],
        march_url,
        None,
        JANUARY[0],
    ]
    fetches = [
        (n, "page", T1 + timedelta(n), html and 200, html)
        for n, html in enumerate(bodies)
    ]
    # The second part of the March export simulates a corrupt download.
    files = (
        JANUARY,
        FEBRUARY,
        (march_url, FEBRUARY[1]),
        (export_url("20240301", 2), b""),
    )
    pages_df = make_df(spark, SCHEMAS["download_pages"], fetches)

    runs_df = run_daily_refreshes(warehouse, downloads(spark, *files), pages_df, T2)
    assert collect_rows(runs_df.orderBy("run_day").drop("run_day", "fetch_id")) == [
        ("loaded", "20240101", 13, 0, "20240101"),
        ("loaded", "20240101", 0, 0, "20240101"),
        ("no_link", None, 0, 0, "20240101"),
        ("loaded", "20240201", 1, 2, "20240201"),
        ("bad_download", "20240301", 0, 0, "20240201"),
        ("fetch_failed", None, 0, 0, "20240201"),
        ("loaded", "20240101", 0, 2, "20240101"),
    ]
    assert count_table_rows(warehouse, "current_table") == [8, 0, 5, 1]
    assert_rows(
        warehouse.read(SUMMARY_TABLE).select("export_date").distinct(), [("20240101",)]
    )
    failed_df = (
        warehouse.read(RUN_LEDGER_VIEW)
        .filter("status <> 'SUCCESS'")
        .select("error_message")
    )
    assert_rows(failed_df, [("no_link",), ("bad_download",), ("fetch_failed",)])


def test_key_can_be_derived_from_multiple_tags(warehouse):
    base = Dataset("masts", "Masts_", "masts", {"park": ["Park"], "number": ["No"]})
    masts = replace(base, fields={"mast": DerivedColumn(["Park", "No"], concat)})
    members = {
        "Masts_1.xml": make_shard(
            base, ("A", "1"), ("A", "2"), ("A", None), (None, None)
        )
    }
    options = replace(LOAD_ONLY, datasets=[masts])
    report = load(warehouse, (JANUARY[0], archive(members)), options=options)
    assert_rows(warehouse.read(masts.current_table).select("mast"), [("A1",), ("A2",)])
    assert report.datasets["masts"] == StageReport(1, 1, 0, 2, 2)


def test_file_limit_selects_files_in_lexicographic_order(warehouse):
    report = load(warehouse, JANUARY, options=replace(LOAD_ONLY, file_limit=1))
    assert report.datasets[CONNECTIONS.name] == StageReport(2, 1, 0, 1, 0)
    assert_rows(Registry(warehouse.read).connections, [("SAN1", "SEL9", "M1")])


def test_custom_dataset_loads_alongside_builtin_dataset(warehouse):
    wind = Dataset(
        "wind", "EinheitenWind_", "wind_units", {"Unit": ["Id"], "order": ["H", "h"]}
    )
    wind_shard = make_shard(wind, ("SEE9", "120")).replace(b"H>", b"h>")
    export = (
        JANUARY[0],
        archive(JANUARY_MEMBERS | {"EinheitenWind_1.xml": wind_shard}),
    )
    load(warehouse, export, options=replace(LOAD_ONLY, datasets=[CONNECTIONS, wind]))
    assert_rows(
        warehouse.read(wind.current_table).select(*wind.columns), [("SEE9", "120")]
    )
    assert warehouse.read(CONNECTIONS.current_table).count() == 7


def test_find_export_selects_by_url(spark):
    undated_url = "https://registry.example/all.zip"
    archives_df = downloads(
        spark, JANUARY, (export_url("20240101", 2), b""), FEBRUARY, (undated_url, b"")
    )
    for url, expected_date, expected_ids in [
        (None, "20240201", [3]),
        (JANUARY[0], "20240101", [1, 2]),
        (undated_url, "unknown_date", [4]),
    ]:
        export = find_export(archives_df, export_url=url)
        assert export.export_date == expected_date
        assert_rows(export.archives.select("archive_id"), zip(expected_ids))
