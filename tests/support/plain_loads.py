"""Pure-Python reference implementation that computes expected results for the file queries.

Favors simplicity over speed: files are parsed into DOM trees and runs are upserted sequentially
into dicts. Only the dataset definitions are shared with the Spark jobs.
"""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from meterlink.datasets import AUDIT_COLUMNS, DATASETS, Dataset
from meterlink.queries.workspace import CLOCK
from meterlink.sources.tables import table_path

Table = dict[str, dict]


def content_hash(values: Iterable[str | None]) -> str:
    text = "\x1f".join("" if value is None else value.strip() for value in values)
    return hashlib.sha256(text.encode()).hexdigest()


def is_blank(text: str | None) -> bool:
    return not (text or "").strip(" ")


def kw(text: str) -> float | None:
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text, re.ASCII | re.IGNORECASE
    ):
        return None
    number = Decimal(text)
    return (
        float(number.quantize(Decimal("0.001"), ROUND_HALF_UP))
        if abs(number) < 1e20
        else None
    )


def group_by_key(items: Iterable, key) -> dict:
    """Group items into a dict of lists, sorted by key."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(sorted(groups.items()))


def select_columns(rows: Iterable[dict], *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def _child_elements(node: minidom.Node) -> list[minidom.Element]:
    return [child for child in node.childNodes if isinstance(child, minidom.Element)]


def _iter_postorder(node: minidom.Node) -> Iterator[minidom.Element]:
    for child in _child_elements(node):
        yield from _iter_postorder(child)
        yield child


def _leading_text(element: minidom.Element) -> str:
    leading_nodes = takewhile(
        lambda node: not isinstance(node, minidom.Element), element.childNodes
    )
    return "".join(
        node.data for node in leading_nodes if isinstance(node, minidom.Text)
    ).strip()


def join_tag_values(values: list[str]) -> str:
    return "|".join(value for index, value in enumerate(values) if value or index == 0)


class XmlFile:
    """A parsed XML file, assumed small enough that the tag sampling limit has no effect."""

    def __init__(self, member_path: str, content: bytes, **metadata: object) -> None:
        self.path = member_path
        self.size = len(content)
        self.row = metadata
        self.name = member_path.split("/")[-1]
        self.dataset = next((d.name for d in DATASETS if self.is_shard_of(d)), None)
        try:
            self.document = minidom.parseString(content)
            tags = [
                child.localName
                for child in _child_elements(self.document.documentElement)
            ]
            self.state = "ok" if tags else "childless"
        except ExpatError:
            self.document, tags, self.state = minidom.Document(), [], "malformed"
        self.own_tag, self.own_tag_count = (
            Counter(tags).most_common(1) or [(None, None)]
        )[0]

    def is_shard_of(self, dataset: Dataset) -> bool:
        return self.name.startswith(dataset.prefix) and self.name[-4:].lower() == ".xml"

    def records(self, record_tag: str | None) -> list[dict[str, list[str]]]:
        """Return one dict per record, mapping each child tag to its text values."""
        return [
            {
                name: list(map(_leading_text, children))
                for name, children in group_by_key(
                    _child_elements(element), lambda c: c.localName
                ).items()
            }
            for element in _iter_postorder(self.document)
            if element.localName == record_tag
        ]

    def mapped_rows(self, dataset: Dataset, record_tag: str | None) -> Iterator[dict]:
        for record in self.records(record_tag):
            values = {
                column: next(
                    filter(None, (join_tag_values(record.get(t, [])) for t in tags)),
                    None,
                )
                for column, tags in dataset.fields.items()
            }
            audit = {
                "source_file": self.name,
                "record_hash": content_hash(values.values()),
            }
            yield self.row | values | audit


class Archive:
    def __init__(
        self, archive_id: int, download_url: str, fetched_at: datetime, content: bytes
    ) -> None:
        self.id = archive_id
        self.url = download_url
        self.fetched_at = fetched_at
        self.size = len(content)
        self.sha256 = hashlib.sha256(content).hexdigest()
        self.date = [
            *re.findall("Gesamtdatenexport_([0-9]{8})_", download_url),
            "unknown_date",
        ][0]
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
                members = [
                    (info.filename, zip_file.read(info)) for info in zip_file.infolist()
                ]
            self.is_valid = True
        except Exception:
            members, self.is_valid = [], False
        self.files = [XmlFile(*member, export_date=self.date) for member in members]


def get_load_record_tag(files: Iterable[XmlFile], dataset: Dataset) -> str | None:
    file_tags = [
        (f.name, f.own_tag) for f in files if f.is_shard_of(dataset) and f.own_tag
    ]
    return min(file_tags)[1] if file_tags else None


def get_validation_status(files: Iterable[XmlFile], dataset: Dataset) -> str:
    shards = [file for file in files if file.is_shard_of(dataset)]
    if not shards:
        return "NO_FILES"
    if any(shard.state == "malformed" for shard in shards):
        return "MALFORMED"
    first_shard_name = min(shard.name for shard in shards)
    empty_shard_names = {shard.name for shard in shards if shard.state == "childless"}
    return "NO_RECORD_TAG" if first_shard_name in empty_shard_names else "OK"


def stage(files: list[XmlFile], dataset: Dataset) -> list[dict]:
    """Return the staging rows for a batch of files, dropping rows with a null key."""
    tag = get_load_record_tag(files, dataset)
    rows = (
        row
        for f in files
        if f.is_shard_of(dataset)
        for row in f.mapped_rows(dataset, tag)
    )
    return [row for row in rows if row[dataset.key] is not None]


def load(
    table: Table,
    files: list[XmlFile],
    dataset: Dataset,
    loaded_at: datetime = CLOCK,
    touch: bool = False,
    **audit_values: object,
) -> list[dict]:
    """Stage, deduplicate and upsert one run; return the written rows with their merge action."""
    written_rows = []
    for key, rows in group_by_key(
        stage(files, dataset), lambda row: row[dataset.key]
    ).items():
        source_row = max(
            rows, key=lambda r: (r["source_file"], r["record_hash"], r["export_date"])
        )
        target_row = table.get(key, {"record_hash": None, "created_at_utc": loaded_at})
        if touch or target_row["record_hash"] != source_row["record_hash"]:
            action = "updated" if key in table else "inserted"
            table[key] = (
                target_row
                | source_row
                | audit_values
                | {"updated_at_utc": loaded_at, "action": action}
            )
            written_rows.append(table[key])
    return written_rows


class InputTables:
    """Reader for the XML shards, archives and current tables in an input directory."""

    def __init__(self, directory: str) -> None:
        self.folder = directory
        self.files = [XmlFile(**row) for row in self._read("xml_shards")]
        self.runs = group_by_key(self.files, lambda file: file.row["run_id"])
        archives = (Archive(**row) for row in self._read("export_archives"))
        self.archives = sorted(
            archives, key=lambda archive: (archive.fetched_at, archive.id)
        )

    def current(self, dataset: Dataset) -> Table:
        return {row[dataset.key]: row for row in self._read(dataset.current_table)}

    def export(self, date: str | None = None) -> list[XmlFile]:
        """Return the files for the given export date, defaulting to the latest available."""
        date = date or max(
            (a.date for a in self.archives if a.date.isdigit()), default=None
        )
        return [
            file
            for archive in self.archives
            if archive.date == date
            for file in archive.files
        ]

    def _read(self, table: str) -> list[dict]:
        return pq.read_table(table_path(self.folder, table)).to_pylist()


def to_keyed_rows(dataset: Dataset, rows: Iterable[dict], *columns: str) -> list[tuple]:
    """Project rows to (dataset name, key, *columns) tuples, defaulting to the audit columns."""
    return [
        (dataset.name, *row)
        for row in select_columns(rows, dataset.key, *(columns or AUDIT_COLUMNS))
    ]


def expected_ingested_rows(inputs: InputTables) -> list[tuple]:
    """Return each key's record hash and lineage after loading all archives in fetch order."""
    rows = []
    for dataset in DATASETS:
        table = {}
        for archive in inputs.archives:
            load(table, archive.files, dataset, touch=True, archive_id=archive.id)
        columns = ("record_hash", "source_file", "archive_id", "export_date")
        rows += to_keyed_rows(dataset, table.values(), *columns)
    return rows
