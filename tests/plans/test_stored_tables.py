"""Tests for tables written by backfills, staging, incremental summaries and typed unit loads."""

from meterlink.datasets import CONNECTIONS, MATCH_DATASETS, SOLAR_UNITS
from meterlink.operators.rollup import ID_LIST_COLUMNS, UNIT_LIST_COLUMNS
from meterlink.plans.backfill import backfill_archives, backfill_exports
from meterlink.plans.refresh import RefreshOptions, refresh
from meterlink.plans.staging import StageReport, merge_stage, stage_xml_files
from meterlink.plans.summary import (
    METER_UNITS_TABLE,
    SUMMARY_TABLE,
    publish_customer_match,
    rebuild_summary,
    refresh_summary,
)
from meterlink.plans.typed_tables import QUARANTINED_UNITS_TABLE, store_typed_units
from meterlink.queries.workspace import CLOCK, create_scratch_warehouse
from meterlink.registry import Registry
from meterlink.sinks.ledger import RUN_LEDGER_VIEW
from meterlink.sinks.quarantine import QUARANTINE_TABLE
from meterlink.sources.shards import shards_in_folder
from meterlink.sources.tables import CUSTOMERS_TABLE
from tests.support.compare import assert_rows, collect_rows
from tests.support.exports import archive, downloads, export_url, make_shard
from tests.support.worked_example import (
    FEBRUARY,
    FIRST_RUN,
    JANUARY,
    JANUARY_MEMBERS,
    SECOND_RUN,
    make_unit_row,
)


def read_run_ledger(warehouse):
    runs_df = warehouse.read(RUN_LEDGER_VIEW).orderBy("run_id")
    return collect_rows(
        runs_df.selectExpr("export_date", "status", "error_message IS NOT NULL")
    )


def test_backfill_orders_exports_by_first_fetch_not_export_date(spark, warehouse):
    backfill_exports(warehouse, downloads(spark, FEBRUARY, JANUARY, FEBRUARY), CLOCK)
    assert read_run_ledger(warehouse) == [
        ("20240201", "SUCCESS", False),
        ("20240101", "SUCCESS", False),
    ]
    connections_df = Registry(warehouse.read).connections.filter("san >= 'SAN7'")
    assert_rows(connections_df, [("SAN7", "SEL1", "M5"), ("SAN8", "SEL4", "M9")])


def test_backfill_keeps_merged_datasets_and_continues_after_failed_run(
    spark, warehouse
):
    empty_shard_export = (
        JANUARY[0],
        archive(JANUARY_MEMBERS | {"EinheitenSolar_0.xml": b"<Root/>"}),
    )
    archives_df = downloads(spark, empty_shard_export, (JANUARY[0], b""), FEBRUARY)
    assert_rows(
        backfill_archives(
            warehouse, archives_df, CLOCK, strict=True
        ).outcome_per_archive(),
        [
            (1, "FAILED", "einheiten_solar", 7, 0),
            (2, "REJECTED", None, 0, 0),
            (3, "SUCCESS", None, 1, 2),
        ],
    )
    assert read_run_ledger(warehouse) == [
        ("20240101", "FAILED", True),
        ("20240201", "SUCCESS", False),
    ]
    assert Registry(warehouse.read).raw_units.isEmpty()


def test_staging_overwrites_previous_rows_and_is_idempotent(spark, warehouse, tmp_path):
    # The last shard is deliberately malformed.
    for name, content in (
        JANUARY_MEMBERS | {"Netzanschlusspunkte_0.xml": b"<Root>"}
    ).items():
        (tmp_path / name).write_bytes(content)
    shards_df = shards_in_folder(spark, str(tmp_path), "run", "20240101")
    for _ in range(2):
        assert stage_xml_files(warehouse, shards_df, CONNECTIONS) == StageReport(
            3, 3, 1, 8, 1
        )
    assert warehouse.read(CONNECTIONS.stage_table).count() == 8
    assert warehouse.read(QUARANTINE_TABLE).count() == 1

    assert stage_xml_files(warehouse, shards_df.limit(0), CONNECTIONS) == StageReport()
    assert warehouse.read(CONNECTIONS.stage_table).isEmpty()


def test_incremental_summary_matches_full_rebuild(spark, typical):
    stage_tables = [dataset.stage_table for dataset in MATCH_DATASETS]
    warehouse = create_scratch_warehouse(spark, typical, MATCH_DATASETS, *stage_tables)
    rebuild_summary(warehouse, CLOCK, "20241201")
    previous_snapshots = Registry(warehouse.read).currents(MATCH_DATASETS)
    for dataset in MATCH_DATASETS:
        merge_stage(warehouse, dataset, CLOCK)
        assert warehouse.read(dataset.stage_table).isEmpty()

    refresh_summary(warehouse, previous_snapshots, CLOCK, "20250301")
    refreshed_rows = collect_rows(warehouse.read(SUMMARY_TABLE))
    assert_rows(rebuild_summary(warehouse, CLOCK, "20250301"), refreshed_rows)


def test_incremental_summary_includes_runs_with_different_timestamps(spark, warehouse):
    refresh(warehouse, downloads(spark, JANUARY), run=FIRST_RUN)
    previous_snapshots = Registry(warehouse.read).currents(MATCH_DATASETS)
    members = {
        "EinheitenSolar_1.xml": make_shard(
            SOLAR_UNITS, make_unit_row("SEE3", "SEL2", "50")
        )
    }
    for export, run in (
        (FEBRUARY, SECOND_RUN),
        ((export_url("20240301"), archive(members)), None),
    ):
        refresh(
            warehouse,
            downloads(spark, export),
            None,
            RefreshOptions(skip_summary=True),
            run,
        )

    changes_df = refresh_summary(warehouse, previous_snapshots, CLOCK).select(
        "melo", "change"
    )
    assert_rows(
        changes_df,
        [("M2", "changed"), ("M3", "changed"), ("M5", "removed"), ("M9", "added")],
    )
    refreshed_df = warehouse.read(SUMMARY_TABLE)
    assert_rows(refreshed_df.select("export_date").distinct(), [("20240301",)])
    assert_rows(rebuild_summary(warehouse, CLOCK), collect_rows(refreshed_df))


def test_summary_without_lists_is_equivalent_to_full_summary(spark, folder):
    full, flat = (
        create_scratch_warehouse(spark, folder, MATCH_DATASETS, CUSTOMERS_TABLE)
        for _ in range(2)
    )
    summary_df = rebuild_summary(full, CLOCK, "20250301")
    totals_df = rebuild_summary(flat, CLOCK, "20250301", with_lists=False)
    assert not flat.exists(SUMMARY_TABLE)
    assert_rows(
        totals_df, collect_rows(summary_df.drop(*ID_LIST_COLUMNS, *UNIT_LIST_COLUMNS))
    )

    exploded_df = summary_df.selectExpr(
        "melo", "explode(concat(raw_solar_list, raw_storage_list))"
    )
    assert_rows(
        flat.read(METER_UNITS_TABLE).select("melo", "unit_id"),
        collect_rows(exploded_df),
    )
    assert_rows(
        publish_customer_match(flat, flat.name(CUSTOMERS_TABLE), with_lists=False),
        collect_rows(
            publish_customer_match(full, full.name(CUSTOMERS_TABLE)).drop(
                *UNIT_LIST_COLUMNS
            )
        ),
    )


def test_reloading_same_export_writes_no_new_snapshot(spark, warehouse):
    snapshot_paths = []
    for run in (FIRST_RUN, SECOND_RUN):
        refresh(
            warehouse,
            downloads(spark, JANUARY),
            None,
            RefreshOptions(skip_summary=True),
            run,
        )
        snapshot_paths.append(
            [warehouse.path(dataset.current_table) for dataset in MATCH_DATASETS]
        )
    assert snapshot_paths[0] == snapshot_paths[1]


def test_unparseable_values_are_quarantined_as_raw_strings(spark, warehouse, messy):
    units_df = Registry.in_folder(spark, messy).raw_units
    typed_df = store_typed_units(warehouse, units_df)
    expected_df = typed_df.filter("size(unreadable) > 0").join(
        units_df, ["kind", "unit_id"]
    )
    assert_rows(
        warehouse.read(QUARANTINED_UNITS_TABLE).select(
            "kind", "unit_id", "bruttoleistung_raw"
        ),
        expected_df.select("kind", "unit_id", "bruttoleistung_raw").collect(),
    )
