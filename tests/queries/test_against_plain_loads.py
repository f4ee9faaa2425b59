"""Compare queries that read XML and ZIP files with a pure Python reference implementation."""

import re
from collections import Counter
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from meterlink.datasets import (
    AUDIT_TIMESTAMP_COLUMNS,
    DATASETS,
    LOCATIONS,
    SOLAR_UNITS,
    UNIT_ID,
)
from meterlink.queries import files, merges, runs, streams
from meterlink.queries.statements import load_statements
from meterlink.queries.workspace import RUN
from meterlink.sinks.quarantine import QUARANTINE_TABLE
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.tables import CUSTOMERS_TABLE, table_path
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support.messy import write_tables
from tests.support.plain_loads import (
    InputTables,
    content_hash,
    group_by_key,
    expected_ingested_rows,
    join_tag_values,
    to_keyed_rows,
    kw,
    load,
    get_load_record_tag,
    select_columns,
    stage,
    get_validation_status,
)


@pytest.fixture(scope="session")
def inputs(folder):
    return InputTables(folder)


@pytest.fixture(scope="session")
def loads(inputs):
    """Return (run ID, dataset, shards, shared record tag) for each run and dataset."""
    return [
        (
            run_id,
            dataset,
            [f for f in run_files if f.is_shard_of(dataset)],
            get_load_record_tag(run_files, dataset),
        )
        for run_id, run_files in inputs.runs.items()
        for dataset in DATASETS
    ]


@pytest.fixture(scope="session")
def newest_links(folder):
    links = [
        row[:2]
        for row in collect_rows(run_sql(folder, load_statements()["export_links"]))
    ]
    latest_date = max((date for _, date in links if date.isdigit()), default=None)
    return [(url, date) for url, date in links if date == latest_date]


@pytest.fixture
def stored(warehouse, monkeypatch):
    """Patch Warehouse.scratch so queries use the test warehouse, and return that warehouse."""
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    return warehouse


def test_archive_audit(spark, folder, inputs):
    by_checksum = group_by_key(inputs.archives, lambda archive: archive.sha256)
    expected = [
        (
            a.id,
            a.date,
            a.size,
            a.sha256,
            a.is_valid,
            min(copy.id for copy in by_checksum[a.sha256]),
        )
        for a in inputs.archives
    ]
    assert_rows(files.archive_audit(spark, folder), expected)


def test_archive_members(spark, folder, inputs):
    expected = []
    for archive in inputs.archives:
        shards = sorted(
            (f for f in archive.files if f.dataset), key=lambda f: (f.name, f.path)
        )
        for dataset, members in group_by_key(
            shards, lambda shard: shard.dataset
        ).items():
            for order, member in enumerate(members, 1):
                expected.append(
                    (archive.id, dataset, order, member.path, member.name, member.size)
                )
    assert_rows(files.archive_members(spark, folder), expected)


def test_download_check(spark, folder, inputs, newest_links):
    expected = []
    for url, date in newest_links:
        downloads = [archive for archive in inputs.archives if archive.url == url]
        states = [("invalid" if downloads else "missing", None, None, None)]
        states += [("valid", a.id, a.size, a.sha256) for a in downloads if a.is_valid]
        expected.append((url, date, len(downloads), *states[-1]))
    assert_rows(runs.download_check(spark, folder), expected)


def test_record_tags(spark, folder, inputs, loads):
    tags = {shard: tag for _, _, shards, tag in loads for shard in shards}
    expected = [
        (f.row["shard_id"], f.dataset, f.state, f.own_tag, f.own_tag_count, tags.get(f))
        for f in inputs.files
    ]
    assert_rows(files.record_tags(spark, folder), expected)


def test_xml_records(spark, folder, inputs):
    expected = [
        (
            file.row["shard_id"],
            position,
            tag,
            "" if tag == file.own_tag else join_tag_values(texts),
        )
        for file in inputs.files
        for position, record in enumerate(file.records(file.own_tag), 1)
        for tag, texts in record.items()
    ]
    assert_rows(files.xml_records(spark, folder), expected)


def test_load_counts(spark, folder, loads):
    expected = []
    for run_id, dataset, shards, tag in loads:
        rows_per_shard = [shard.mapped_rows(dataset, tag) for shard in shards]
        counts = [
            Counter(bool(row[dataset.key]) for row in rows) for rows in rows_per_shard
        ]
        total = sum(counts, Counter())
        for shard, count in zip(shards, counts, strict=True):
            metadata = (shard.row["shard_id"], run_id, dataset.name, shard.name)
            totals = (len(shards), total[True], total[False])
            expected.append((*metadata, count[True], count[False], *totals))
    assert_rows(files.load_counts(spark, folder), expected)


def test_archive_load_counts(spark, folder, inputs):
    expected = []
    for export_date, archives in group_by_key(
        inputs.archives, lambda archive: archive.date
    ).items():
        for dataset in DATASETS:
            tag, rows = get_load_record_tag(inputs.export(export_date), dataset), []
            for archive in archives:
                shards = [file for file in archive.files if file.is_shard_of(dataset)]
                for order, file in enumerate(
                    sorted(shards, key=lambda f: (f.name, f.path)), 1
                ):
                    mapped_rows = file.mapped_rows(dataset, tag)
                    count = Counter(bool(row[dataset.key]) for row in mapped_rows)
                    metadata = (archive.id, dataset.name, order, export_date, file.name)
                    rows.append(
                        (
                            *metadata,
                            file.state == "malformed",
                            count[True],
                            count[False],
                        )
                    )
            totals = (
                len(rows),
                sum(row[-2] for row in rows),
                sum(row[-1] for row in rows),
            )
            expected += [(*row, *totals) for row in rows]
    assert_rows(files.archive_load_counts(spark, folder), expected)


def test_load_validation(spark, folder, loads, stored):
    failed_runs = {
        run
        for run, d, shards, _ in loads
        if get_validation_status(shards, d) not in ("OK", "NO_FILES")
    }
    expected = [
        (
            run_id,
            dataset.name,
            len(shards),
            sum(shard.state == "malformed" for shard in shards),
            sum(shard.state == "ok" and not shard.records(tag) for shard in shards),
            get_validation_status(shards, dataset),
            "FAILED" if run_id in failed_runs else "SUCCESS",
        )
        for run_id, dataset, shards, tag in loads
    ]
    assert_rows(files.load_validation(spark, folder), expected)
    quarantined = [
        s.row for _, _, shards, _ in loads for s in shards if s.state == "malformed"
    ]
    assert_rows(
        stored.read(QUARANTINE_TABLE).select("shard_id"),
        select_columns(quarantined, "shard_id"),
    )


def test_tag_drift(spark, folder, loads):
    expected, seen = [], set()
    for run_id, dataset, shards, record_tag in loads:
        columns = {
            tag: column for column, tags in dataset.fields.items() for tag in tags
        }
        tag_items = (
            item
            for s in shards
            for record in s.records(record_tag)
            for item in record.items()
        )
        for tag, occurrences in group_by_key(tag_items, lambda item: item[0]).items():
            repeated = sum(len(texts) > 1 for _, texts in occurrences)
            non_empty = sum(any(texts) for _, texts in occurrences)
            stats = (
                len(occurrences),
                repeated,
                non_empty,
                columns.get(tag),
                (dataset, tag) not in seen,
            )
            expected.append((run_id, dataset.name, tag, *stats))
            seen.add((dataset, tag))
    assert_rows(files.tag_drift(spark, folder), expected)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.table)
def test_stage(spark, folder, inputs, dataset):
    stage_df = getattr(merges, f"stage_{dataset.table}")(spark, folder)
    rows = [
        row for run_files in inputs.runs.values() for row in stage(run_files, dataset)
    ]
    assert stage_df.schema == dataset.stage_schema
    assert_rows(stage_df, select_columns(rows, *stage_df.columns))


def test_merge_locations(spark, folder, inputs):
    table = inputs.current(LOCATIONS)
    for run_files in inputs.runs.values():
        load(table, run_files, LOCATIONS)
    expected = select_columns(table.values(), *LOCATIONS.current_schema.names)
    assert_rows(merges.merge_locations(spark, folder), expected)


def test_custom_dataset_load(spark, folder, inputs):
    table = {}
    for run_files in inputs.runs.values():
        load(table, run_files, merges.WIND_UNITS)
    columns = [
        c
        for c in merges.WIND_UNITS.current_schema.names
        if c not in AUDIT_TIMESTAMP_COLUMNS
    ]
    assert_rows(
        merges.custom_dataset_load(spark, folder),
        select_columns(table.values(), *columns),
    )


def test_computed_dataset_load(spark, folder, inputs):
    def derive_columns(row):
        powers = [row["bruttoleistung_raw"], row["nettonennleistung_raw"]]
        powers = [text for text in powers if kw(text or "") is not None]
        watts = [
            str(int((Decimal(text) * 1000).quantize(1, ROUND_HALF_UP)))
            for text in powers
        ]
        raw_date = row["inbetriebnahmedatum"] or ""
        year = None
        with suppress(ValueError):
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", raw_date):
                year = f"{datetime.fromisoformat(raw_date).year:04d}"
        values = (row[UNIT_ID], [*watts, None][0], year)
        return row["source_file"], content_hash(values), row["export_date"], *values[1:]

    table = {}
    for run_id, run_files in inputs.runs.items():
        for key, rows in group_by_key(
            stage(run_files, SOLAR_UNITS), lambda row: row[UNIT_ID]
        ).items():
            file, digest, export_date, *values = max(
                map(derive_columns, rows), key=lambda row: row[:3]
            )
            if key not in table or table[key][1] != digest:
                table[key] = (key, digest, export_date, file, run_id, *values)
    assert_rows(merges.computed_dataset_load(spark, folder), table.values())


def test_scheduled_refresh(spark, folder, inputs, stored):
    exports_by_fetch = {
        row[0]: row[1:]
        for row in collect_rows(run_sql(folder, load_statements()["latest_export"]))
    }
    pages = pq.read_table(table_path(folder, "download_pages"))
    fetches = collect_rows(pages.select(["fetched_at", "fetch_id"]))
    valid_urls = {archive.url for archive in inputs.archives if archive.is_valid}
    tables = {d: inputs.current(d) for d in DATASETS}
    expected = []
    last_loaded_date = None
    for day, fetch_id in {
        fetched_at.date(): id_ for fetched_at, id_ in sorted(fetches)
    }.items():
        (outcome, url, export_date), actions = exports_by_fetch[fetch_id], Counter()
        if outcome == "ok":
            required_urls = {
                url,
                *(
                    archive.url
                    for archive in inputs.archives
                    if archive.date == export_date
                ),
            }
            outcome = "loaded" if required_urls <= valid_urls else "bad_download"
        for dataset in DATASETS if outcome == "loaded" else ():
            last_loaded_date, upserted = export_date, load(
                tables[dataset], inputs.export(export_date), dataset
            )
            actions.update(row["action"] for row in upserted)
        write_counts = actions["inserted"], actions["updated"]
        expected.append(
            (day, fetch_id, outcome, export_date, *write_counts, last_loaded_date)
        )
    assert_rows(runs.scheduled_refresh(spark, folder), expected)
    statuses = [("SUCCESS" if row[2] == "loaded" else "FAILED",) for row in expected]
    assert (
        collect_rows(stored.read("run_ledger").orderBy("run_id").select("status"))
        == statuses
    )


def test_registry_refresh(spark, folder, inputs, newest_links, tmp_path):
    tables = {
        CUSTOMERS_TABLE: pq.read_table(table_path(folder, CUSTOMERS_TABLE)).to_pylist()
    }
    for dataset in DATASETS:
        table = inputs.current(dataset)
        for _, date in newest_links[:1]:
            load(table, inputs.export(date), dataset)
        tables[dataset.current_table] = list(table.values())
    merged_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(
        runs.registry_refresh(spark, folder),
        merged_dir,
        load_statements()["customer_match"],
    )


def test_refresh_load_only(spark, folder, inputs):
    expected = []
    for dataset in DATASETS:
        table = inputs.current(dataset)
        load(table, inputs.export(), dataset, touch=True, run_id=RUN.run_id)
        expected += to_keyed_rows(dataset, table.values())
    assert_rows(runs.refresh_load_only(spark, folder), expected)


def test_refresh_file_limit(spark, folder, inputs):
    expected = []
    for dataset in DATASETS:
        names = sorted(
            {file.name for file in inputs.export() if file.is_shard_of(dataset)}
        )
        first_files = [file for file in inputs.export() if file.name in names[:3]]
        upserted = load(inputs.current(dataset), first_files, dataset)
        expected += to_keyed_rows(
            dataset, upserted, "action", "record_hash", "source_file"
        )
    assert_rows(runs.refresh_file_limit(spark, folder), expected)


def test_refresh_restart(spark, folder, inputs):
    expected = []
    for dataset, run in zip(
        DATASETS, [RUN, RUN, runs.SECOND_RUN, runs.SECOND_RUN], strict=True
    ):
        table = inputs.current(dataset)
        load(table, inputs.export(), dataset, run.clock, run_id=run.run_id)
        expected += to_keyed_rows(dataset, table.values())
    assert_rows(runs.refresh_restart(spark, folder), expected)


def test_refresh_strict(spark, folder, inputs):
    expected = []
    tables = {dataset: inputs.current(dataset) for dataset in DATASETS}
    for archive in inputs.archives:
        outcome = ("SUCCESS" if archive.is_valid else "REJECTED", None)
        actions = Counter()
        for dataset, table in tables.items():
            if get_validation_status(archive.files, dataset) in (
                "MALFORMED",
                "NO_RECORD_TAG",
            ):
                outcome = ("FAILED", dataset.name)
                break
            actions.update(row["action"] for row in load(table, archive.files, dataset))
        expected.append((archive.id, *outcome, actions["inserted"], actions["updated"]))
    assert_rows(runs.refresh_strict(spark, folder), expected)


def test_export_backfill(spark, folder, inputs):
    fetches = sorted((a.fetched_at, a.date) for a in inputs.archives if a.is_valid)
    expected = []
    for dataset in DATASETS:
        table = {}
        for date in dict.fromkeys(date for _, date in fetches):
            for row in load(table, inputs.export(date), dataset):
                row.update(
                    first=row.get("first", date), writes=row.get("writes", 0) + 1
                )
        columns = ("record_hash", "export_date", "source_file", "first", "writes")
        expected += to_keyed_rows(dataset, table.values(), *columns)
    assert_rows(runs.export_backfill(spark, folder), expected)


def test_stream_archive_ingest(spark, folder, inputs, stored):
    assert_rows(
        streams.stream_archive_ingest(spark, folder), expected_ingested_rows(inputs)
    )
    quarantined = [
        ("invalid_archive", a.id, None) for a in inputs.archives if not a.is_valid
    ] + [
        ("malformed_shard", archive.id, file.path)
        for archive in inputs.archives
        for file in archive.files
        if file.dataset and file.state == "malformed"
    ]
    assert_rows(
        stored.read(QUARANTINE_TABLE).select("problem", "archive_id", "member_path"),
        quarantined,
    )
