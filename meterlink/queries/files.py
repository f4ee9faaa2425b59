"""Queries on download pages, archives and XML shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlink.datasets import DATASETS
from meterlink.functions.exports import export_date
from meterlink.reports import files
from meterlink.sinks.ledger import RUN_FILES_TABLE, log_files
from meterlink.sinks.quarantine import quarantine
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources import pages
from meterlink.sources.archives import inspect_archives, land_archives
from meterlink.sources.records import (
    TAG_USAGE_EXTRACTOR,
    flatten_files,
    keyed_record_extractor,
)
from meterlink.sources.shards import classify_shards, scan_shards
from meterlink.sources.tables import read_table


def export_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all ZIP links and their export dates from the fetched pages.

    Only absolute links on successfully fetched pages are included. Returns one row per URL, with
    its occurrence count and first-seen and last-seen times.
    """
    return pages.export_links(read_table(spark, folder, "download_pages"))


def latest_export(spark: SparkSession, folder: str) -> DataFrame:
    """Select the archive a run would load for each fetch, or report why there is none.

    Links are ordered by export date, then URL, both descending, with undated links last. The
    ``outcome`` is ok, no_link or fetch_failed.
    """
    return pages.latest_export_per_fetch(read_table(spark, folder, "download_pages"))


def archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each archive's size, checksum and validity, and detect duplicate downloads.

    An archive is valid if the ZIP file opens and every member passes its CRC check; the XML is not
    validated. ``same_as`` is the minimum ID among byte-identical archives.
    """
    return files.archive_audit(inspect_archives(_archives(spark, folder)).archives)


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the shards in each valid archive by dataset, in load order.

    Members are assigned to datasets by base name only. ``load_order`` sorts these names
    lexicographically, and ``size_bytes`` is the uncompressed size.
    """
    return files.archive_members(
        inspect_archives(_archives(spark, folder), checksums=False).shards
    )


def record_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each XML file's own record tag with the tag used to load it.

    A file's own tag is the most frequent child of its root. A load uses the tag of its first
    well-formed shard, so a shard with a different tag may load no rows.
    """
    shards = scan_shards(
        classify_shards(read_table(spark, folder, "xml_shards"))
    ).shards
    return shards.select(
        "shard_id", "dataset", "state", "own_tag", "own_tag_count", "load_tag"
    )


def xml_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each XML file into numbered records of tag-value pairs, without a schema.

    Each file is parsed using its own record tag. Returns one row per file, record and tag. Useful
    for exploring a dataset before defining it.
    """
    return flatten_files(
        read_table(spark, folder, "xml_shards").select("shard_id", "content")
    )


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count loaded and skipped rows per shard, with totals per run and dataset.

    Records without a key are skipped. Malformed shards are included with zero counts so that every
    file in a run is accounted for.
    """
    scan = scan_shards(
        _read_shards(spark, folder), keyed_record_extractor(DATASETS, with_values=False)
    )
    return files.load_counts(scan.shards)


def archive_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and store loaded and skipped row counts for each export's archive members.

    All valid archives with the same export date form one run. Returns the stored counts, one row
    per shard, with totals per run and dataset. Malformed shards have zero counts.
    """
    lineage = dict.fromkeys(["run_id", "export_date"], export_date("download_url"))
    manifest = _archives(spark, folder).withColumns(lineage)
    warehouse = Warehouse.scratch(spark)
    shards = inspect_archives(manifest, checksums=False, read_shards=False).shards
    log_files(
        warehouse,
        scan_shards(shards, keyed_record_extractor(DATASETS, with_values=False)).shards,
    )
    return files.member_counts(warehouse.read(RUN_FILES_TABLE))


def load_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report which runs would fail in strict mode, and quarantine their malformed shards.

    Returns one row per run and dataset. Also counts well-formed shards that silently load no rows
    because of a record tag mismatch.
    """
    shards = scan_shards(_read_shards(spark, folder)).shards
    quarantine(Warehouse.scratch(spark), shards)
    runs = read_table(spark, folder, "xml_shards").select("run_id").distinct()
    return files.load_validation(runs, shards)


def tag_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift by listing each run's XML tags and flagging unmapped and new ones.

    Returns one row per run, dataset and tag, with counts of records in which the tag is present,
    repeated and populated. This reveals a renamed tag before its column fills with nulls.
    """
    return files.tag_drift(
        scan_shards(_read_shards(spark, folder), TAG_USAGE_EXTRACTOR).rows
    )


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return land_archives(read_table(spark, folder, "export_archives"))


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return classify_shards(read_table(spark, folder, "xml_shards")).filter(
        "dataset IS NOT NULL"
    )
