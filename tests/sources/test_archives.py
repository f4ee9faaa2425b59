"""Tests for reading ZIP files from a folder. All archives are synthetic, including the corrupt ones."""

import hashlib
import zipfile

import pytest
from pyspark.sql.functions import col, isnull, lit, spark_partition_id

from meterlink.sources.archives import archives_in_folder, inspect_archives
from meterlink.sources.files import repartition_manifest, total_size
from meterlink.sources.shards import limit_files
from tests.support.compare import assert_rows
from tests.support.exports import archive, make_archive_with_bad_crc

SHARD_NAMES = [
    "sub/EinheitenSolar_1.XML",
    "EinheitenSolar_2.xml",
    "EinheitenSolar_10.xml",
]
IGNORED_NAMES = [
    "einheitensolar_1.xml",
    "EinheitenSolar_1.txt",
    "EinheitenSolar_1.xml/",
]


def inspect_files(spark, folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    manifest = archives_in_folder(spark, str(folder))
    return inspect_archives(manifest.withColumn("run_id", lit("run")))


def test_corrupt_archives_are_reported_and_yield_no_shards(spark, tmp_path):
    members = [(name, b"<not xml") for name in SHARD_NAMES + IGNORED_NAMES]
    valid = {"sound 100%.ZIP": archive(members), "no members.zip": archive([])}
    corrupt = {
        "empty.zip": b"",
        "page.zip": b"<html>",
        "cut.zip": archive(members)[:-9],
        "crc.zip": make_archive_with_bad_crc(members),
    }
    inspection = inspect_files(
        spark, tmp_path / "übergabe 1", valid | corrupt | {"notes.txt": b""}
    )

    assert_rows(
        inspection.archives.select(
            "file_size_bytes", "sha256", "is_valid", isnull("error")
        ),
        [
            (
                len(content),
                hashlib.sha256(content).hexdigest(),
                name in valid,
                name in valid,
            )
            for name, content in (valid | corrupt).items()
        ],
    )
    assert_rows(
        inspection.shards.select("member_path"), [(name,) for name in SHARD_NAMES]
    )
    assert_rows(
        limit_files(inspection.shards, 2).select("member_path"),
        [(SHARD_NAMES[0],), (SHARD_NAMES[2],)],
    )


def test_empty_folder_has_no_archives(spark, tmp_path):
    assert inspect_files(spark, tmp_path, {}).archives.isEmpty()


def test_large_archive_is_distributed_across_partitions(spark, tmp_path):
    members = {f"Lokationen_{i}.xml": bytes(300_000) for i in range(60)}
    shards = inspect_files(
        spark, tmp_path, {"all.zip": archive(members, zipfile.ZIP_STORED)}
    ).shards
    partition_counts = (
        repartition_manifest(shards, total_size(shards))
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts.count() > 1


def test_unreachable_storage_raises_instead_of_reporting_corruption(spark, tmp_path):
    manifest = spark.range(1).select(
        col("id").alias("archive_id"),
        lit(str(tmp_path / "gone.zip")).alias("path"),
        lit(1).alias("size_bytes"),
    )
    with pytest.raises(Exception, match="cannot open"):
        inspect_archives(manifest)
