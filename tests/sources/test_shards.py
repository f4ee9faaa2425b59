"""Tests for shards too large for one task. All files are synthetic, including the malformed ones."""

import zipfile

import pytest
from pyspark.sql.functions import count, count_distinct, lit

from meterlink.datasets import Dataset
from meterlink.sources.archives import inspect_archives, land_archives
from meterlink.sources.files import land_files
from meterlink.sources.records import flatten_files, keyed_record_extractor, stage_rows
from meterlink.sources.shards import classify_shards, scan_shards, shards_in_folder
from meterlink.sources.tables import SCHEMAS
from meterlink.sources.xml_stream import TAG_SAMPLE_EVENTS
from tests.support.compare import assert_rows, collect_rows
from tests.support.exports import archive, downloads
from tests.support.frames import (
    SKEW_JOIN_CONF,
    fail_first_attempt,
    make_df,
    settings,
    get_shuffled_columns,
)

ITEMS = Dataset("items", "Items_", "items", {"item": ("K",)})
# Each record emits four parser events, so this many fill the tag sample. A split is larger than the sample.
SAMPLED_RECORD_COUNT = TAG_SAMPLE_EVENTS // 4
RECORD_COUNT = 200_000
SPLIT_BYTES = 1_300_000

RECORDS_XML = "".join(f"<R><K>{i:06d}</K></R>" for i in range(RECORD_COUNT))
PLAIN_XML = f"<Root>{RECORDS_XML}</Root>".encode()
SMALL_XML = b"<Root><R><K>999999</K></R><R/></Root>"


def table(spark, *contents):
    rows = [
        (i, "run", "day", f"Items_{i}.xml", content)
        for i, content in enumerate(contents)
    ]
    return classify_shards(make_df(spark, SCHEMAS["xml_shards"], rows), [ITEMS])


def scan(manifest):
    return scan_shards(manifest, keyed_record_extractor([ITEMS]), SPLIT_BYTES)


def collect_shard_outcomes(result):
    columns = ("state", "own_tag", "own_tag_count", "records", "extracted_rows")
    return collect_rows(result.shards.orderBy("source_file").select(*columns))


def count_staged_rows_and_keys(result):
    return tuple(
        stage_rows(result, ITEMS).agg(count("*"), count_distinct("item")).first()
    )


@pytest.mark.parametrize("source", ["table", "folder", "archive"])
def test_large_shard_is_parsed_in_splits(spark, tmp_path, source):
    files = {"Items_0.xml": PLAIN_XML, "Items_1.xml": SMALL_XML}
    if source == "table":
        manifest = table(spark, *files.values())
    elif source == "folder":
        for name, content in files.items():
            (tmp_path / name).write_bytes(content)
        manifest = classify_shards(
            shards_in_folder(spark, str(tmp_path), "run", "day"), [ITEMS]
        )
    else:
        landed = land_archives(downloads(spark, ("url", archive(files))))
        run_archives = landed.withColumns(
            {"run_id": lit("run"), "export_date": lit("day")}
        )
        manifest = inspect_archives(run_archives, [ITEMS]).shards

    result = scan(manifest)
    assert result.candidates.filter("outline.piece IS NOT NULL").count() == 3
    assert collect_shard_outcomes(result) == [
        ("ok", "R", SAMPLED_RECORD_COUNT, RECORD_COUNT, RECORD_COUNT),
        ("ok", "R", 2, 2, 1),
    ]
    assert count_staged_rows_and_keys(result) == (RECORD_COUNT + 1, RECORD_COUNT + 1)


def test_large_shard_with_wrapped_records_is_parsed_in_splits(spark):
    result = scan(
        table(spark, SMALL_XML, f"<Root><G>{RECORDS_XML}</G></Root>".encode())
    )
    assert result.candidates.filter("outline.piece IS NOT NULL").count() == 3
    assert collect_shard_outcomes(result) == [
        ("ok", "R", 2, 2, 1),
        ("ok", "G", 1, RECORD_COUNT, RECORD_COUNT),
    ]
    assert count_staged_rows_and_keys(result) == (RECORD_COUNT + 1, RECORD_COUNT + 1)


@pytest.mark.parametrize(
    "content",
    [SMALL_XML, b"<Root></R>" + SMALL_XML, PLAIN_XML],
    ids=["ok", "bad", "hot"],
)
def test_crc_error_during_parsing_rejects_entire_archive(spark, content):
    other_tag_xml = SMALL_XML.replace(b"R>", b"S>")
    members = {"Items_0.xml": other_tag_xml, "Items_1.xml": content + b"<!--ok-->"}
    corrupt_archive = archive(members, zipfile.ZIP_STORED).replace(b"--ok--", b"--no--")
    files = ("damaged", corrupt_archive), ("sound", archive({"Items_2.xml": SMALL_XML}))
    landed = land_archives(downloads(spark, *files))
    run_archives = landed.withColumns({"run_id": lit("run"), "export_date": lit("day")})
    inspection = inspect_archives(run_archives, [ITEMS], read_shards=False)
    assert inspection.shards.count() == 3

    result = scan(inspection.shards)
    archive_validity = inspection.archives_after(result).select(
        "download_url", "is_valid"
    )
    assert_rows(archive_validity, [("damaged", False), ("sound", True)])
    assert collect_shard_outcomes(result) == [("ok", "R", 2, 2, 1)]
    assert count_staged_rows_and_keys(result) == (1, 1)


@pytest.mark.parametrize("shards_to_broadcast", [100, 1_000])
def test_parsed_records_are_not_shuffled(spark, monkeypatch, shards_to_broadcast):
    monkeypatch.setattr("meterlink.sources.shards.BROADCAST_ROWS", shards_to_broadcast)
    with settings(spark, SKEW_JOIN_CONF):
        result = scan(table(spark, *[SMALL_XML] * 500, *[SMALL_XML[:-1]] * 3))
        assert get_shuffled_columns(stage_rows(result, ITEMS), "candidates") == []
        assert count_staged_rows_and_keys(result) == (500, 1)


def test_unsplittable_shards_fall_back_to_whole_file_reads(spark):
    result = scan(
        table(
            spark,
            f"<Root>{RECORDS_XML}".replace("R>", "S>").encode(),
            SMALL_XML,
            f"<Root><G>{RECORDS_XML}</G></Root>".encode(),
            f"<Root><R><K>seen</K></R><!-- {RECORDS_XML} --></Root>".encode(),
            f"<n:R xmlns:n='urn:n'><K>root</K>{RECORDS_XML}</n:R>".encode(),
        )
    )
    assert collect_shard_outcomes(result) == [
        ("malformed", None, None, 0, 0),
        ("ok", "R", 2, 2, 1),
        ("ok", "G", 1, RECORD_COUNT, RECORD_COUNT),
        ("ok", "R", 1, 1, 1),
        ("ok", "R", SAMPLED_RECORD_COUNT, RECORD_COUNT + 1, RECORD_COUNT + 1),
    ]
    assert count_staged_rows_and_keys(result) == (
        2 * RECORD_COUNT + 3,
        RECORD_COUNT + 3,
    )


def test_rows_before_late_parse_error_are_not_loaded(spark):
    result = scan_shards(
        table(spark, SMALL_XML, PLAIN_XML[:-1]), keyed_record_extractor([ITEMS])
    )
    assert count_staged_rows_and_keys(result) == (1, 1)


def test_records_are_numbered_sequentially_across_splits(spark):
    fields = flatten_files(table(spark, PLAIN_XML, SMALL_XML), piece_bytes=SPLIT_BYTES)
    expected = [(0, i + 1, "K", f"{i:06d}") for i in range(RECORD_COUNT)]
    assert_rows(fields, [*expected, (1, 1, "K", "999999")])


@pytest.mark.parametrize(
    ("tags", "kept"), [(None, "AB"), ([], "AB"), (["B", "a"], "B")]
)
def test_flatten_filters_fields_by_tag_list(spark, tags, kept):
    files = table(spark, b"<Root><R/><R><A>1</A><B>1</B></R></Root>")
    assert_rows(flatten_files(files, tags), [(0, 2, tag, "1") for tag in kept])


def test_nested_record_has_empty_value_in_parent(spark):
    files = table(spark, b"<Root><R><R>text<A>1</A></R><R>more</R></R></Root>")
    assert_rows(flatten_files(files), [(0, 1, "A", "1"), (0, 3, "R", "")])


def test_task_retries_do_not_lose_or_duplicate_records(spark):
    files = fail_first_attempt(table(spark, *[SMALL_XML] * 64))
    assert count_staged_rows_and_keys(scan(files)) == (64, 1)
    assert count_staged_rows_and_keys(
        scan(land_files(files, ["shard_id"], ".xml"))
    ) == (64, 1)
