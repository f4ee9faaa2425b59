"""Validate ZIP archives and list their shards, without extracting anything to disk.

An *archive manifest* has ``archive_id``, ``download_url``, ``fetched_at``, ``path`` and
``size_bytes``. The unit of work is a block of adjacent members, so one huge archive still uses
the whole cluster and a small one is opened by a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from meterlink.datasets import DATASETS, Dataset
from meterlink.runtime import materialize
from meterlink.sources.files import (
    CorruptArchiveError,
    FileOpener,
    drain,
    land_files,
    list_files,
    scan_files,
    repartition_manifest,
    total_size,
)
from meterlink.sources.shards import ShardScan, classify_shards

# Block size in compressed bytes. Members that start in the same block are read together.
_BLOCK_BYTES = 512 * 1024
# Cost of validating a compressed byte relative to parsing a byte. Only affects the task count.
_CHECK_COST = 2


@dataclass(frozen=True)
class ArchiveInspection:
    """The result of one pass over the archives. Both DataFrames keep the manifest's columns.

    Attributes:
        archives: One row per archive with ``file_size_bytes``, ``sha256``, ``is_valid`` and,
            if it is invalid, ``error``.
        shards: The manifest of the shards in the valid archives.
    """

    archives: DataFrame
    shards: DataFrame

    def archives_after(self, scan: ShardScan) -> DataFrame:
        """Return ``archives``, also marking as invalid those where the scan hit a corrupt shard."""
        if scan.damage is None:
            return self.archives
        joined = self.archives.join(scan.damage, "archive_id", "left")
        with_errors = joined.withColumn("error", coalesce("error", "damage")).drop(
            "damage"
        )
        return with_errors.withColumn("is_valid", isnull("error"))


def archives_in_folder(
    spark: SparkSession, folder: str, *, stream: bool = False
) -> DataFrame:
    """Build a batch or streaming manifest of the ZIP files under a folder.

    A file's path is used as its download URL and its modification time as its fetch time. A stream
    processes each file once, so files must be complete before they get their ``.zip`` name.
    """
    return list_files(spark, folder, "*.[zZ][iI][pP]", stream).selectExpr(
        "xxhash64(path) AS archive_id",
        "path AS download_url",
        "modificationTime AS fetched_at",
        "path",
        "length AS size_bytes",
    )


def land_archives(downloads: DataFrame) -> DataFrame:
    """Write downloads with inline ``content`` to ZIP files and return the manifest.

    ``local_filename`` is only set for files that outlive the job, so it is null for these copies.
    """
    if "content" in downloads.columns:
        landed = land_files(downloads, ["archive_id"], ".zip")
        return landed.withColumn("local_filename", lit(None).cast("string"))
    if "local_filename" in downloads.columns:
        return downloads
    return downloads.withColumn("local_filename", col("path"))


def inspect_archives(
    manifest: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    checksums: bool = True,
    read_shards: bool = True,
) -> ArchiveInspection:
    """Checksum every archive, verify every member's CRC and classify the shards.

    An archive is valid if it opens and all its members, shards or not, can be read in full. A
    corrupt archive never fails the job; unreachable storage does.

    Args:
        checksums: Whether to compute ``sha256``, which takes an extra read of every archive.
        read_shards: Whether to verify shard CRCs here. A caller that parses all shards afterwards
            can skip this and get the final results from :meth:`ArchiveInspection.archives_after`.
    """
    compressed_bytes = total_size(manifest)
    archives = manifest.withColumnRenamed("size_bytes", "file_size_bytes")
    entries = scan_files(
        repartition_manifest(archives, compressed_bytes),
        _list_entries,
        "block bigint, member_index int, member_path string, size_bytes bigint, open_error string",
    )

    def inspect_entry(entry: dict[str, Any], opener: FileOpener) -> Iterator[list]:
        if entry["member_index"] is None:
            yield [(_compute_checksum(entry, opener) if checksums else None, None)]
        else:
            yield [
                (
                    None,
                    (
                        _get_member_error(entry, opener)
                        if read_shards or not entry["dataset"]
                        else None
                    ),
                )
            ]

    classified = repartition_manifest(
        classify_shards(entries, datasets), compressed_bytes * _CHECK_COST
    )
    inspected = materialize(
        scan_files(classified, inspect_entry, "sha256 string, error string"),
        "inspection",
    )

    archive_results = inspected.groupBy(*archives.columns).agg(
        F.max("sha256").alias("sha256"),
        expr("min(coalesce(open_error, error)) AS error"),
    )
    members = inspected.drop("file_size_bytes", "sha256", "open_error", "error")
    corrupt_ids = inspected.filter("error IS NOT NULL").select("archive_id")
    return ArchiveInspection(
        archives=archive_results.withColumn("is_valid", isnull("error")),
        shards=members.filter("dataset IS NOT NULL").join(
            corrupt_ids, "archive_id", "left_anti"
        ),
    )


def find_failed_downloads(archives: DataFrame) -> DataFrame:
    """Return each ``download_url``, with its ``export_date``, that has no valid archive."""
    urls = archives.groupBy("download_url", "export_date").agg(
        F.max("is_valid").alias("is_valid")
    )
    return urls.filter("NOT is_valid").drop("is_valid")


def _list_entries(archive: dict[str, Any], opener: FileOpener) -> Iterator[list]:
    """Yield one entry for the archive itself and one per member."""
    try:
        members, error = opener.archive(archive["path"]).infolist(), None
    except CorruptArchiveError as exc:
        members, error = [], str(exc)
    yield [(0, None, None, None, error)]
    yield [
        (info.header_offset // _BLOCK_BYTES, index, info.filename, info.file_size, None)
        for index, info in enumerate(members)
    ]


def _compute_checksum(archive: dict[str, Any], opener: FileOpener) -> str:
    with opener.open(archive) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def _get_member_error(member: dict[str, Any], opener: FileOpener) -> str | None:
    try:
        with opener.open(member) as stream:
            drain(stream)
    except CorruptArchiveError as exc:
        return f"{member['member_path']}: {exc}"
    return None
