"""Generate small input tables made up mostly of edge-case values.

All data is synthetic, including the corrupted files. Values are sampled from small pools, so
duplicate keys, ties and null or blank join keys occur far more often than in a real export.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from meterlink.datasets import DATASETS, MATCH_DATASETS, SAN, SEL, UNIT_ID, Dataset
from meterlink.queries.merges import WIND_UNITS
from meterlink.sources.tables import SCHEMAS, table_path
from tests.support.exports import archive, make_archive_with_bad_crc, export_url
from tests.support.plain_loads import content_hash

BLANKS = [None, "", "  "]
CODES = [f"DE00011122233S00000000000000{number * 7919:05d}" for number in range(12)]
METERS = [
    *CODES,
    CODES[0].lower(),
    f"{CODES[1]}|DE-9",
    "\t",
    "M",
    "SEL1",
    "zähler",
    "-",
    *BLANKS,
]
TYPOS = [
    *(code[:20] + code[21:] for code in CODES[:3]),
    *(f"{code[:9]}-{code[9:]}\xa0" for code in CODES[2:5]),
    *("ED" + code[2:] for code in CODES[4:7]),
    *("de9", "zahler", "zäh😀er", "N", "unknown", CODES[7].lower()),
]
SELS = [*(f"SEL{number}" for number in range(26)), " SEL1", "sel2", "\t", *BLANKS]
SANS = [*(f"SAN{number}" for number in range(48)), "SAN1 ", " ", *BLANKS]
UNIT_IDS = [
    *(f"SEE{number}" for number in range(64)),
    " SEE1",
    "SEE😀",
    "SEE￠",
    *BLANKS,
]
NUMBERS = [
    "5",
    "5.0",
    " 9.6 ",
    "0.3",
    "2.5",
    "-2.5",
    ".5",
    "5.",
    "1.07E+01",
    "0.0005",
    "7200",
    "0",
]
POWERS = [
    *NUMBERS * 2,
    "+3",
    "1e-40",
    "1e20",
    "7,2",
    "9 kW",
    "NaN",
    "1_200",
    "5\n",
    "٣",
    *BLANKS,
]
DAYS = ["2020-01-31", "2020-02-29", "2020-12-01", "2021-01-01"]
DATES = [
    *DAYS * 4,
    "0001-01-01",
    "9999-12-31",
    "0000-01-01",
    "2021-02-29",
    "2020-1-5",
    *BLANKS,
]
POSTCODES = ["01067", "01067", "01069", "99084", " 01067\t", "1067", "01067\n", *BLANKS]
TOWNS = [
    "Öderau",
    "öderau ",
    "OEDERAU",
    "Wiesental",
    "Wiesental OT Aue",
    "\xa0",
    *BLANKS,
]
NAMES = ["Dach", "Dach ", "dach", "Halle\nNord", "<Süd & West>", "☀️😀", "￠", *BLANKS]
RUNS = [f"2025010{day}_120000_abcdef" for day in range(1, 6)]
EXPORT_DATES = [
    "20250101",
    "20250201",
    "20250301",
    "00000000",
    "unknown_date",
    "202504011",
]
FILE_NUMBERS = ["1", "2", "10", "010", "x", "3_99999999999999999999"]

_VALUE_POOLS = {
    SAN: SANS,
    SEL: SELS,
    UNIT_ID: UNIT_IDS,
    "melo": METERS,
    "postleitzahl": POSTCODES,
    "ort": TOWNS,
    "registrierungsdatum": DATES,
    "inbetriebnahmedatum": DATES,
    "speicheramgleichenort": ["1", "0", " 1", "ja", None],
    "eegmastrnummer": ["EEG1", None],
    "namestromerzeugungseinheit": NAMES,
}


def write_tables(directory: Path, **tables: list) -> str:
    """Write all input tables as Parquet and return the directory path.

    Omitted tables are written empty. Each row is either a dict keyed by column name or a
    sequence of values for the leading columns.
    """
    for name, schema in SCHEMAS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
            for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, table_path(directory, name))
    return str(directory)


def write_messy_tables(directory: Path, seed: int) -> str:
    return write_tables(directory, **_MessyDataGenerator(seed).tables())


class _MessyDataGenerator(Random):
    def tables(self) -> dict[str, list]:
        self.usual: dict[tuple, dict] = {}
        return {
            "download_pages": [self.page(number) for number in range(24)],
            "export_archives": [self.download(number * 7 - 20) for number in range(20)],
            "xml_shards": [
                (number, self.choice(RUNS[:3]), self.choice(EXPORT_DATES), *self.file())
                for number in range(70)
            ],
            "run_events": [self.event(number) for number in self.sample(range(99), 24)],
            "crm_customers": self.with_repeats([self.customer() for _ in range(120)]),
            **{dataset.current_table: self.current(dataset) for dataset in DATASETS},
            **{dataset.stage_table: self.stage(dataset) for dataset in MATCH_DATASETS},
        }

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8)

    def instant(self) -> datetime:
        offset = timedelta(
            hours=self.choice([0, 2, 23, 24, 50]), microseconds=self.randrange(2)
        )
        return datetime(2025, 3, 29, tzinfo=UTC) + offset

    def value(self, dataset: Dataset, column: str) -> str | None:
        if column.endswith("_nummern"):
            ids = self.choices(
                UNIT_IDS if "einheiten" in column else SANS, k=self.randrange(12)
            )
            return self.choice([", ", ",", "|"]).join(filter(None, ids)) or None
        if column == SEL and dataset.key == UNIT_ID:
            return self.choice(SELS[:9] + SELS[-6:])
        return self.choice(_VALUE_POOLS.get(column, POWERS))

    def record(self, dataset: Dataset, key: str | None) -> dict:
        """Return the key's baseline record, sometimes with one value changed or space-padded."""
        sampled = {column: self.value(dataset, column) for column in dataset.columns}
        baseline = self.usual.setdefault((dataset, key), sampled | {dataset.key: key})
        column = self.choice([dataset.columns[1], *dataset.columns[1:]])
        return baseline | self.choice(
            [{}, {}, {column: sampled[column]}, {column: f"{baseline[column] or ''} "}]
        )

    def lineage(self, dataset: Dataset) -> dict:
        run_id = self.choice(RUNS)
        default_date = EXPORT_DATES[RUNS.index(run_id) * 2 % 3]
        return {
            "run_id": run_id,
            "export_date": self.choice([default_date] * 12 + EXPORT_DATES),
            "source_file": f"{dataset.prefix}{self.choice(FILE_NUMBERS)}.xml",
        }

    def stage(self, dataset: Dataset) -> list[dict]:
        keys = self.choices(_VALUE_POOLS[dataset.key][6:], k=260)
        return self.with_repeats(
            [self.lineage(dataset) | self.record(dataset, k) for k in keys]
        )

    def current(self, dataset: Dataset) -> list[dict]:
        rows = []
        for key in _VALUE_POOLS[dataset.key]:
            if key is not None and self.random() < 0.8:
                audit = self.lineage(dataset) | {
                    "record_hash": content_hash(self.record(dataset, key).values()),
                    "created_at_utc": self.instant(),
                    "updated_at_utc": self.instant(),
                }
                partial_audit = {
                    column: value
                    for column, value in audit.items()
                    if self.random() < 0.85
                }
                rows.append(self.record(dataset, key) | partial_audit)
        return rows

    def customer(self) -> dict:
        def random_id(prefix: str, count: int) -> str | None:
            return self.choice(
                [*(f"{prefix}{n}" for n in range(count)), *BLANKS * (count // 9)]
            )

        return {
            "meteringcode": self.choice(METERS + TYPOS),
            "crm_customer_id": random_id("K", 70),
            "crm_account_id": random_id("A", 14),
            "gcid": random_id("K", 60),
            "abn_plz": self.choice(POSTCODES),
            "abn_ort": self.choice(TOWNS),
            "reviewed_melo": self.choice([None, None, "NONE", *CODES[:6]]),
        }

    def event(self, event_id: int) -> dict:
        return {
            "event_id": event_id,
            "run_id": self.choice(
                [*RUNS, "20240101_000000_000000", "20260101_000000_000000"]
            ),
            "logged_at": self.instant(),
            "status": self.choice(
                ["STARTED", "STARTED", "SUCCESS", "FAILED", "success"]
            ),
            "file_size_bytes": self.choice([None, event_id]),
            "export_date": self.choice([None, *EXPORT_DATES]),
            "error_message": self.choice([None, "", "é😀" * 4100]),
        }

    def url(self) -> str:
        dated_url = export_url(
            self.choice(["20250501", "20250601", "20250601"]), self.randrange(5)
        )
        return self.choice(
            [dated_url] * 5 + [dated_url.upper(), "http://registry.example/all.zip"]
        )

    def page(self, fetch_id: int) -> tuple:
        templates = [
            '<a href="{}">',
            "<a href='{}'>",
            "{}?copy=a.Zip&b",
            "{} ",
            "x{},{}",
        ]
        link_count = self.randrange(4)
        links = [
            self.choice(templates).format(self.url(), self.url())
            for _ in range(link_count)
        ]
        invalid_links = [
            "/Gesamtdatenexport_20990101_1.zip",
            "http://.zip",
            "httpſ://a.zip",
        ]
        html = " ".join(links + invalid_links)
        status = self.choice([200, 200, 200, 399, 400, 199, None])
        page_url = self.choice(["https://registry.example/", "https://mirror.example/"])
        return (
            fetch_id,
            page_url,
            self.instant(),
            status,
            self.choice([html] * 6 + [None]),
        )

    def download(self, archive_id: int) -> tuple:
        members = [self.file() for _ in range(self.randrange(8))]
        valid_zip = archive([("folder/", b""), *members])
        bad_zips = [
            b"",
            valid_zip[:-30],
            b"<html>",
            make_archive_with_bad_crc(members),
            archive([]),
        ]
        return (
            archive_id,
            self.url(),
            self.instant(),
            self.choice([valid_zip] * 14 + bad_zips),
        )

    def file(self) -> tuple[str, bytes]:
        dataset = self.choice([*DATASETS, WIND_UNITS])
        prefix = self.choice([dataset.prefix] * 15 + [dataset.prefix.lower()])
        extension = self.choice([".xml"] * 12 + [".XML", ".txt", ".xml\n"])
        path = f"{self.choice(['', 'a/', 'b c/'])}{prefix}{self.choice(FILE_NUMBERS)}{extension}"

        tag = self.choice(["Satz"] * 6 + ["satz", "n:Satz", "Root"])
        wrappers = ["{}"] * 8 + [
            "<Gruppe>{}</Gruppe>",
            "<Kopf/>{}",
            f"<{tag}>außen{{}}</{tag}>",
        ]
        body = "\n".join(
            self.choice(wrappers).format(f"<{tag}>{self.children(dataset)}</{tag}>")
            for _ in range(self.choice([0, 1, 2, 9, 9, 9, 20]))
        )
        namespace = self.choice(["", ' xmlns="urn:example"'])
        encoding = self.choice(["utf-8", "utf-8-sig", "utf-16"])
        declaration = (
            f'<?xml version="1.0" encoding="{encoding.removesuffix("-sig")}"?>'
        )
        text = f'{declaration}<Root xmlns:n="urn:n"{namespace}>{body}</Root>'
        malformed = [
            "",
            text.removesuffix("</Root>"),
            text + "<Root/>",
            text[: len(text) // 2],
        ]
        return path, self.choice([text] * 36 + malformed).encode(encoding)

    def children(self, dataset: Dataset) -> str:
        templates = ["<{0}>{1}</{0}>"] * 40 + [
            "",
            "<n:{0} unit='kW'>\t{1}\xa0</n:{0}>",
            "<{0}>{1}<Notiz>x</Notiz>y</{0}>",
            "<{0}><!-- c -->{1}<![CDATA[ <&> ]]></{0}>",
            "<{0}/><{0}>{1}</{0}>",
            "<{0}>{1}</{0}><{0}> </{0}><Extra/><{0}>2</{0}>",
            "<{2}>{1}</{2}>",
            "<{3}/><{0}>{1}</{0}>",
        ]
        parts = []
        for column, value in self.record(
            dataset, self.choice(_VALUE_POOLS[dataset.key])
        ).items():
            tag, alt_tag = self.choices(dataset.fields[column], k=2)
            parts.append(
                self.choice(templates).format(
                    tag, escape(value or ""), tag.lower(), alt_tag
                )
            )
        return "".join(parts)
