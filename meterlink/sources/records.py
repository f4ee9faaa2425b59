"""Extract records from XML shards as dataset columns, tag counts or tag-value pairs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr

from meterlink.datasets import LINEAGE_COLUMNS, DerivedColumn, Dataset
from meterlink.functions.text import (
    first_non_empty,
    is_not_blank,
    record_hash,
    text_hash,
)
from meterlink.operators.joins import broadcast_if_small
from meterlink.runtime import materialize, materialize_counted
from meterlink.sources.files import FileOpener, few_files_at_a_time, scan_files
from meterlink.sources.shards import (
    SPLIT_BYTES,
    Extractor,
    ShardScan,
    SizedShards,
    scan_shards,
    get_shard_id_columns,
)
from meterlink.sources.xml_stream import (
    LOCAL_NAME_CACHE,
    StreamingDocument,
    read_chunks,
    extract_tag_values,
)

_FIELD_COLUMNS = ("record_no bigint", "tag string", "value string")


def keyed_record_extractor(
    datasets: Sequence[Dataset], *, with_values: bool = True
) -> Extractor:
    """Build an extractor for elements that have their dataset's key. Emits only declared tags."""
    # Tags are case-sensitive but column names are not, so tags map to columns by position.
    num_columns = (
        max((len(dataset.tags) for dataset in datasets), default=0)
        if with_values
        else 0
    )
    padded_tags = {
        dataset.name: [*dataset.tags, *[None] * num_columns][:num_columns]
        for dataset in datasets
    }
    key_tags_by_dataset = {
        dataset.name: dataset.tags_of(dataset.key) for dataset in datasets
    }

    def extract_records(
        file: dict[str, Any], document: StreamingDocument
    ) -> Iterator[list]:
        tags = padded_tags[file["dataset"]]
        key_tags = key_tags_by_dataset[file["dataset"]]
        for batch in document:
            candidates = (
                (parent.tag, extract_tag_values(parent).get)
                for parent in filter(len, batch)
            )
            yield [
                (LOCAL_NAME_CACHE[name], *map(get_value, tags))
                for name, get_value in candidates
                if any(map(get_value, key_tags))
            ]

    return Extractor(
        extract_records, [f"tag_{position} string" for position in range(num_columns)]
    )


def stage_rows(scan: ShardScan, dataset: Dataset, *extra_columns: str) -> DataFrame:
    """Build a dataset's staging rows from a scan made with :func:`keyed_record_extractor`.

    Any ``extra_columns`` are passed through from the scan.
    """

    def build_column(column: str) -> Column:
        field = dataset.fields[column]
        tag_columns = [
            f"tag_{dataset.tags.index(tag)}" for tag in dataset.tags_of(column)
        ]
        value = (
            field.compute(*tag_columns)
            if isinstance(field, DerivedColumn)
            else first_non_empty(tag_columns)
        )
        return value.cast("string").alias(column)

    dataset_rows = scan.rows.filter(col("dataset") == dataset.name)
    mapped = dataset_rows.select(
        *LINEAGE_COLUMNS, *map(build_column, dataset.columns), *extra_columns
    )
    if dataset.computed_columns:
        mapped = mapped.filter(is_not_blank(dataset.key))
        digest = record_hash(dataset.columns)
    else:
        # The parser has already trimmed the values and dropped records without a key.
        digest = text_hash(dataset.columns)
    return mapped.withColumn("record_hash", digest).select(
        *dataset.stage_schema.names, *extra_columns
    )


def _count_tag_uses(_: dict[str, Any], document: StreamingDocument) -> Iterator[list]:
    for batch in document:
        usage_counts = Counter()
        for parent in filter(len, batch):
            name, values = LOCAL_NAME_CACHE[parent.tag], extract_tag_values(parent)
            has_repeats = len(values) < len(parent)
            tag_counts = (
                Counter(LOCAL_NAME_CACHE[child.tag] for child in parent)
                if has_repeats
                else {}
            )
            usage_counts.update(
                [
                    (name, t, tag_counts.get(t, 1) > 1, v != "")
                    for t, v in values.items()
                ]
            )
        yield [(*usage, record_count) for usage, record_count in usage_counts.items()]


# Record counts by tag, is_repeated and is_filled, pre-aggregated within each batch of a file.
TAG_USAGE_EXTRACTOR = Extractor(
    _count_tag_uses,
    ["tag string", "is_repeated boolean", "is_filled boolean", "records bigint"],
)


def flatten_files(
    manifest: DataFrame,
    tags: Collection[str] | None = None,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return one row per file, ``record_no`` and ``tag``, using each file's own record tag.

    ``tags`` filters the tags; ``None`` or an empty list keeps all. Malformed files produce no rows.
    A nested record gets its own rows and appears in the outer record with an empty string value.
    """
    extract_fields = partial(_extract_fields, wanted=frozenset(tags or ()))
    id_columns = get_shard_id_columns(manifest)

    def read_fields(file: dict[str, Any], opener: FileOpener) -> Iterator[list]:
        # A regular-sized file is small enough to buffer until its record tag and state are known.
        with opener.open(file) as stream:
            document = StreamingDocument(read_chunks(stream))
            batches = list(extract_fields(file, document))
        record_tag = document.outline.get("own_tag")
        for rows in batches:
            yield [row[2:] for row in rows if row[0] == record_tag]

    # Treat each file as a separate load.
    loads = manifest.withColumns(
        dict.fromkeys(["dataset", *LINEAGE_COLUMNS], concat_ws("/", *id_columns))
    )
    sized = SizedShards(loads, piece_bytes, up_to=0)
    fields = scan_files(
        sized.ordinary, read_fields, ", ".join(_FIELD_COLUMNS), id_columns
    )
    with few_files_at_a_time(manifest):
        rows = materialize(fields, "fields")
    if (oversized := sized.hot()) is None:
        return rows
    scan = scan_shards(
        oversized,
        Extractor(extract_fields, ["piece bigint", *_FIELD_COLUMNS]),
        piece_bytes,
    )
    return rows.union(_renumber_records_across_splits(scan).select(*rows.columns))


def _extract_fields(
    file: dict[str, Any], document: StreamingDocument, wanted: Collection[str]
) -> Iterator[list]:
    """Yield the field values of all elements, numbering elements per name in closing-tag order."""
    split_index = file.get("piece")
    element_counts = {}
    for batch in document:
        rows = []
        for element in batch:
            name = LOCAL_NAME_CACHE[element.tag]
            record_no = element_counts[name] = element_counts.get(name, 0) + 1
            if len(element):
                rows += [
                    (name, split_index, record_no, tag, "" if tag == name else value)
                    for tag, value in extract_tag_values(element).items()
                    if not wanted or tag in wanted
                ]
        yield rows


def _renumber_records_across_splits(scan: ShardScan) -> DataFrame:
    id_columns = get_shard_id_columns(scan.shards)
    counts = scan.candidates.filter("outline.piece IS NOT NULL").selectExpr(
        *id_columns, "outline.piece", "explode(outline.elements) AS (element, count)"
    )
    running_total = F.sum("count").over(
        Window.partitionBy(*id_columns, "element").orderBy("piece")
    )
    offsets, (row_count,) = materialize_counted(
        counts.withColumn("so_far", running_total), "offsets"
    )
    with_offsets = scan.rows.join(
        broadcast_if_small(offsets, row_count),
        [*id_columns, "piece", "element"],
        "left",
    )
    return with_offsets.withColumn(
        "record_no", expr("record_no + coalesce(so_far - count, 0)")
    )
