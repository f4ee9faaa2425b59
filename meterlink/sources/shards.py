"""Parse a manifest of XML shards in one pass.

The record tag, and whether a file is well-formed, are known only after all shards are read. Tasks
therefore write every candidate record, plus per-file metadata in ``outline``. That metadata yields
small tables of record tags and rejected shards, which filter the candidates without a shuffle. A
shard too large for one task is parsed in splits, indexed by the ``piece`` column.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    dense_rank,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from meterlink.datasets import DATASETS, LINEAGE_COLUMNS, Dataset
from meterlink.functions.exports import base_name
from meterlink.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    skew_aware_join,
)
from meterlink.runtime import materialize, materialize_counted, ensure_min_parallelism
from meterlink.sources.files import (
    CorruptArchiveError,
    FileOpener,
    drain,
    few_files_at_a_time,
    land_files,
    list_files,
    scan_files,
    repartition_manifest,
    total_size,
)
from meterlink.sources.xml_stream import (
    OUTLINE_SCHEMA,
    StreamingDocument,
    frame_tags,
    read_split,
    read_chunks,
)

# Identifies a load: the shards that are loaded together and therefore share one record tag.
LOAD_KEY_COLUMNS = ["run_id", "dataset"]
# Minimum split size. The first split must contain the sample used to infer the record tag.
SPLIT_BYTES = 16 * 1024 * 1024
_ALWAYS_OVERSIZED_BYTES = 1024 * 1024 * 1024


@dataclass(frozen=True)
class Extractor:
    """Defines what to extract from each shard.

    Attributes:
        read: Takes a manifest row and its document, fully consumes the document, and yields lists
            of tuples. Each tuple holds the element name followed by the values of ``columns``.
        columns: Column definitions, each as a DDL name and type.
    """

    read: Callable[[dict[str, Any], StreamingDocument], Iterable[list[tuple]]]
    columns: Sequence[str] = ()


METADATA_ONLY_EXTRACTOR = Extractor(lambda _, document: ([] for _ in document))


@dataclass(frozen=True)
class ShardScan:
    """The materialized result of parsing shards.

    Attributes:
        shards: The manifest with each shard's ``state``, ``error``, ``own_tag``,
            ``own_tag_count`` and ``load_tag``, and the number of its ``records`` and
            ``extracted_rows`` for that tag.
        candidates: All extracted rows, regardless of element name or shard state.
        count: The number of shards.
        damage: The ``archive_id`` and error message (``damage``) of archives with a shard that
            fails its CRC check, if any. All their shards are excluded from ``shards``.
    """

    shards: DataFrame
    candidates: DataFrame
    count: int
    damage: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """The rows extracted from the records of well-formed shards, with lineage columns."""
        id_columns = get_shard_id_columns(self.shards)
        rows = self.candidates.drop("outline")
        tagged = self.shards.withColumnRenamed("load_tag", "element")
        if self.count <= BROADCAST_ROWS:
            well_formed = tagged.filter("state <> 'malformed'").select(
                *id_columns, "element"
            )
            rows = rows.join(broadcast(well_formed), well_formed.columns, "left_semi")
        else:
            # Too many shards to broadcast, but there are still few loads and malformed shards.
            load_tags = tagged.select(*LOAD_KEY_COLUMNS, "element").distinct()
            malformed = tagged.filter("state = 'malformed'").select(*id_columns)
            for filter_df, join_type in (
                (load_tags, "left_semi"),
                (malformed, "left_anti"),
            ):
                rows = rows.join(
                    broadcast_if_small(filter_df, filter_df.count()),
                    filter_df.columns,
                    join_type,
                )
        return (
            rows
            if self.damage is None
            else rows.join(self.damage, "archive_id", "left_anti")
        )


def shards_in_folder(
    spark: SparkSession, folder: str, run_id: str, export_date: str
) -> DataFrame:
    """Build a manifest of the extracted XML files under a folder, as a single run."""
    files = list_files(spark, folder, "*.[xX][mM][lL]").selectExpr(
        "xxhash64(path) AS shard_id",
        "path AS member_path",
        "path",
        "length AS size_bytes",
    )
    return files.withColumns({"run_id": lit(run_id), "export_date": lit(export_date)})


def get_shard_id_columns(manifest: DataFrame) -> list[str]:
    """Return the columns that identify a shard, either as a standalone file or as a ZIP member."""
    return (
        ["shard_id"]
        if "shard_id" in manifest.columns
        else ["archive_id", "member_index"]
    )


def classify_shards(
    manifest: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Add ``source_file`` and ``dataset`` from ``member_path``; non-shards get a null dataset."""
    name = base_name("member_path")
    prefix_matches = [
        when(name.startswith(dataset.prefix), dataset.name) for dataset in datasets
    ]
    dataset = coalesce(*prefix_matches, lit(None).cast("string"))
    return manifest.withColumns(
        {"source_file": name, "dataset": when(name.rlike(r"(?i)\.xml\z"), dataset)}
    )


def limit_files(shards: DataFrame, file_limit: int) -> DataFrame:
    """Keep shards with the first ``file_limit`` sorted base names per load; 0 or less keeps all."""
    if file_limit <= 0:
        return shards
    rank = dense_rank().over(
        Window.partitionBy(*LOAD_KEY_COLUMNS).orderBy("source_file")
    )
    return (
        shards.withColumn("place", rank)
        .filter(col("place") <= file_limit)
        .drop("place")
    )


class SizedShards:
    """A repartitioned manifest that separates out oversized shards to avoid straggler tasks.

    A shard is oversized if it is larger than two splits. When sizes are known without reading the
    shards, it must also exceed either ``up_to`` bytes or half the average bytes per core.
    """

    def __init__(
        self,
        manifest: DataFrame,
        piece_bytes: int,
        up_to: int = _ALWAYS_OVERSIZED_BYTES,
    ):
        self._limit = 2 * piece_bytes
        self._sizes = Observation()
        if "content" in manifest.columns:
            size = expr("bigint(octet_length(content))")
            self._files = ensure_min_parallelism(manifest).withColumn(
                "size_bytes", size
            )
        else:
            total_bytes = total_size(manifest)
            cores = manifest.sparkSession.sparkContext.defaultParallelism
            self._limit = max(self._limit, min(total_bytes // (2 * cores), up_to))
            # Sorting by dataset lets a later scan for one dataset skip the rows of the others.
            self._files = repartition_manifest(manifest, total_bytes, order=["dataset"])
        observed = self._files.observe(
            self._sizes, F.max("size_bytes").alias("largest")
        )
        self.ordinary = observed.filter(col("size_bytes") <= self._limit)

    def hot(self) -> DataFrame | None:
        """Return the oversized shards, if any.

        Run an action on ``ordinary`` first to populate the size observation this relies on.
        """
        if (self._sizes.get.get("largest") or 0) <= self._limit:
            return None
        return self._files.filter(col("size_bytes") > self._limit)


def scan_shards(
    manifest: DataFrame,
    extractor: Extractor = METADATA_ONLY_EXTRACTOR,
    piece_bytes: int = SPLIT_BYTES,
) -> ShardScan:
    """Parse classified shards that have ``run_id`` and ``export_date``; materialize the result."""
    sized, id_columns, corrupt_count = (
        SizedShards(manifest, piece_bytes),
        get_shard_id_columns(manifest),
        0,
    )
    manifest_ddl = sized.ordinary.drop("content").schema.toDDL()

    def parse_and_materialize(files: DataFrame) -> DataFrame:
        nonlocal corrupt_count
        parsed = _parse(files, extractor, manifest_ddl)
        with few_files_at_a_time(files):
            materialized, (count,) = materialize_counted(
                parsed, "candidates", F.count("outline.damage")
            )
        corrupt_count += count
        return materialized

    candidates = parse_and_materialize(sized.ordinary)
    if (oversized := sized.hot()) is None:
        return _resolve_record_tags(candidates, corrupt_count)

    oversized = _ensure_seekable_files(oversized)
    splits = oversized.withColumn("pieces", expr(f"size_bytes DIV {piece_bytes}"))
    # A member that could not be extracted has no splits. Reading it whole reports the corruption.
    split_index = expr("explode_outer(if(pieces > 0, sequence(0, pieces - 1), NULL))")
    splits = splits.withColumn("piece", split_index)
    candidates = candidates.union(
        parse_and_materialize(
            repartition_manifest(splits, splits.count() * piece_bytes)
        )
    )
    scan = _resolve_record_tags(candidates, corrupt_count, cut_by=id_columns)
    while not (
        reparse_ids := scan.shards.filter("is_doubted").select(*id_columns)
    ).isEmpty():
        reparsed = parse_and_materialize(
            _repartition_evenly(oversized.join(reparse_ids, id_columns, "left_semi"))
        )
        unaffected = scan.candidates.join(reparse_ids, id_columns, "left_anti")
        scan = _resolve_record_tags(
            unaffected.unionByName(reparsed), corrupt_count, cut_by=id_columns
        )
    return scan


def with_row_counts(shards: DataFrame) -> DataFrame:
    """Add a ``malformed`` flag and the loaded and skipped row counts to scanned shards."""
    return shards.selectExpr(
        "*",
        "state = 'malformed' AS malformed",
        "extracted_rows AS loaded_rows",
        "records - extracted_rows AS skipped_missing_key",
    )


def validate_loads(shards: DataFrame) -> DataFrame:
    """Classify each load of scanned shards as ``MALFORMED``, ``NO_RECORD_TAG`` or ``OK``.

    ``silent_shards`` counts well-formed, non-empty shards with no records matching the load's tag.
    """
    first_shard = F.min(struct("source_file", "state"))
    first_error = F.min(
        when(isnotnull("error"), concat_ws(": ", "source_file", "error"))
    )
    first_is_empty = first_shard["state"] == "childless"
    no_tag_error = concat(
        first_shard["source_file"], lit(": the root holds no records")
    )
    return shards.groupBy(*LOAD_KEY_COLUMNS).agg(
        F.count("*").alias("shards"),
        F.count("error").alias("malformed_shards"),
        expr("count_if(state = 'ok' AND records = 0) AS silent_shards"),
        when(first_error.isNotNull(), "MALFORMED")
        .when(first_is_empty, "NO_RECORD_TAG")
        .otherwise("OK")
        .alias("verdict"),
        coalesce(first_error, when(first_is_empty, no_tag_error)).alias("error"),
    )


def _ensure_seekable_files(shards: DataFrame) -> DataFrame:
    """Add a ``copy`` column pointing to a seekable file, extracting the shards if necessary."""
    if "content" in shards.columns:
        return land_files(shards, get_shard_id_columns(shards), ".xml", "copy")
    if "member_index" in shards.columns:
        return land_files(
            _repartition_evenly(shards), get_shard_id_columns(shards), ".xml", "copy"
        )
    return shards.withColumn("copy", col("path"))


def _repartition_evenly(oversized: DataFrame) -> DataFrame:
    """Range-partition the few oversized shards, as hashing would often put two in one task."""
    cores = oversized.sparkSession.sparkContext.defaultParallelism
    return oversized.repartitionByRange(2 * cores, *get_shard_id_columns(oversized))


def _parse(files: DataFrame, extractor: Extractor, manifest_ddl: str) -> DataFrame:
    """Return the extracted rows of each file or split, followed by one ``outline`` metadata row."""
    extract = extractor.read
    padding = [None] * (len(extractor.columns) + 1)

    def parse_file(file: dict[str, Any], opener: FileOpener) -> Iterator[list]:
        extracted_counts = Counter()
        is_split = file.get("piece") is not None
        try:
            with opener.open(file) as stream:
                if is_split:
                    chunks = read_split(
                        stream, file["size_bytes"], file["piece"], file["pieces"]
                    )
                else:
                    chunks = read_chunks(stream)
                document = StreamingDocument(chunks)
                for rows in extract(file, document):
                    extracted_counts.update(row[0] for row in rows)
                    yield [(*row, None) for row in rows]
                metadata = {**document.outline, "extracted": extracted_counts}
                if is_split:
                    metadata["frame_tags"] = frame_tags(stream)
                else:
                    # Parsing stops at an XML error, so read the rest to verify the member's CRC.
                    drain(stream)
        except CorruptArchiveError as exc:
            metadata = {"state": "damaged", "damage": f"{file['member_path']}: {exc}"}
        yield [(*padding, file | metadata)]

    outline_ddl = (
        f"{manifest_ddl}, piece bigint, frame_tags array<string>, damage string, {OUTLINE_SCHEMA}, "
        "extracted map<string, bigint>"
    )
    schema = ", ".join(
        ["element string", *extractor.columns, f"outline struct<{outline_ddl}>"]
    )
    return scan_files(
        files,
        parse_file,
        schema,
        keep=[*get_shard_id_columns(files), "dataset", *LINEAGE_COLUMNS],
    )


def _resolve_record_tags(
    candidates: DataFrame, corrupt_count: int, cut_by: Sequence[str] = ()
) -> ShardScan:
    """Assign each load the tag of its first valid shard, and count matching records per shard.

    If any shard was split, ``cut_by`` gives the key columns that group its splits.
    """
    outlines = candidates.filter("outline.state IS NOT NULL").select("outline.*")
    corrupt_archives = None
    if corrupt_count:
        corrupt_archives = outlines.groupBy("archive_id").agg(
            F.min("damage").alias("damage")
        )
        corrupt_archives = materialize(
            corrupt_archives.filter("damage IS NOT NULL"), "damage"
        )
        outlines = outlines.join(corrupt_archives, "archive_id", "left_anti")
    load_tags = (
        outlines.filter("state = 'ok' AND coalesce(piece, 0) = 0")
        .groupBy(*LOAD_KEY_COLUMNS)
        .agg(expr("min(struct(source_file, own_tag)).own_tag AS load_tag"))
    )
    shards = skew_aware_join(outlines, load_tags, LOAD_KEY_COLUMNS).selectExpr(
        "*",
        "coalesce(elements[load_tag], 0) AS records",
        "coalesce(if(error IS NULL, extracted[load_tag], 0), 0) AS extracted_rows",
    )
    shards = _aggregate_splits(shards, cut_by) if cut_by else shards
    shards = shards.drop(
        "piece", "frame_tags", "damage", "fills_sample", "elements", "extracted"
    )
    shards, (count,) = materialize_counted(shards, "shards")
    return ShardScan(shards, candidates, count, corrupt_archives)


def _aggregate_splits(splits: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return one row per shard, with counts summed across its splits.

    ``is_doubted`` flags a shard that must be reparsed whole: a split is malformed, the first split
    is too short for the tag sample, or a wrapper element repeated in every split is a record.
    """
    shard_window = Window.partitionBy(*id_columns)
    needs_reparse = expr(
        "piece IS NOT NULL AND (state = 'malformed' OR (piece = 0 AND NOT fills_sample)"
        " OR array_contains(frame_tags, load_tag))"
    )
    totals = {
        name: F.sum(name).over(shard_window) for name in ("records", "extracted_rows")
    }
    aggregated = splits.withColumns(
        totals | {"is_doubted": count_if(needs_reparse).over(shard_window) > 0}
    )
    return aggregated.filter("coalesce(piece, 0) = 0")
