"""Build small XML shards and ZIP archives. All content is synthetic, including any corruption."""

from __future__ import annotations

import io
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from meterlink.datasets import Dataset
from meterlink.sources.tables import SCHEMAS
from tests.support.frames import make_df


def export_url(date: str, part: int = 1) -> str:
    return f"https://registry.example/Gesamtdatenexport_{date}_{part}.zip"


def make_shard(
    dataset: Dataset, *rows: Sequence[str | None], record_tag: str = "Record"
) -> bytes:
    """Build an XML file with one record per row.

    Values map to the dataset's business fields in order. Tags with None or missing values are omitted.
    """
    tags = [aliases[0] for aliases in dataset.fields.values()]
    records = (
        "".join(
            f"<{tag}>{escape(value)}</{tag}>"
            for tag, value in zip(tags, row, strict=False)
            if value is not None
        )
        for row in rows
    )
    body = "".join(f"<{record_tag}>{record}</{record_tag}>" for record in records)
    return f"<Root>{body}</Root>".encode()


def archive(
    members: Mapping[str, bytes] | Iterable[tuple[str, bytes]],
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build a ZIP archive. Pass members as (name, content) pairs to allow duplicate names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as zip_file:
        for name, data in members.items() if isinstance(members, Mapping) else members:
            zip_file.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def downloads(spark: SparkSession, *files: tuple[str, bytes]) -> DataFrame:
    """Build a DataFrame of archives from (URL, content) pairs, with fetch times one day apart."""
    rows = [
        (archive_id, url, datetime(2024, 1, archive_id, tzinfo=UTC), content)
        for archive_id, (url, content) in enumerate(files, 1)
    ]
    return make_df(spark, SCHEMAS["export_archives"], rows)


def make_archive_with_bad_crc(members: Iterable[tuple[str, bytes]]) -> bytes:
    """Build a ZIP archive that opens and has intact shards, but whose notes.txt fails its CRC check."""
    valid_archive = archive(
        [*members, ("notes.txt", b"note as packed")], zipfile.ZIP_STORED
    )
    return valid_archive.replace(b"note as packed", b"note as broken")
