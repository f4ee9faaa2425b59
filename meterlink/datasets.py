"""Definitions of the datasets in an export: their files, columns and XML tags."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

LINEAGE_COLUMNS = ("run_id", "export_date", "source_file")
AUDIT_TIMESTAMP_COLUMNS = ("created_at_utc", "updated_at_utc")
AUDIT_COLUMNS = (
    "record_hash",
    "export_date",
    "source_file",
    "run_id",
    *AUDIT_TIMESTAMP_COLUMNS,
)

SAN = "netzanschlusspunkt_mastr_nummer"
SEL = "lokation_mastr_nummer"
UNIT_ID = "einheit_mastr_nummer"


def build_table_schema(columns: Iterable[str]) -> StructType:
    """Build a staging or current table schema: all strings except for the audit timestamps."""
    return StructType(
        [
            StructField(
                c, TimestampType() if c in AUDIT_TIMESTAMP_COLUMNS else StringType()
            )
            for c in columns
        ]
    )


@dataclass(frozen=True)
class DerivedColumn:
    """A string column derived from a record's XML tags by a Spark expression.

    ``compute`` receives one column name per tag; the value is null if the record lacks that tag. A
    derived key counts as present if at least one of its tags is populated and the result is not
    blank.
    """

    tags: Sequence[str]
    compute: Callable[..., Column]


@dataclass(frozen=True, eq=False)
class Dataset:
    """The definition of one record type in an export.

    Attributes:
        name: The dataset name used in manifests and reports.
        prefix: The case-sensitive prefix of its XML files' base names.
        table: The base name of its staging and current tables.
        fields: Its business columns in hash order, key first. Each maps to its candidate XML
            tags, which are tried left to right, or to a :class:`DerivedColumn`.
    """

    name: str
    prefix: str
    table: str
    fields: Mapping[str, Sequence[str] | DerivedColumn]

    def __post_init__(self) -> None:
        if not self.fields:
            raise ValueError(f"dataset {self.name} declares no columns")
        for column in self.fields:
            if not (column.isascii() and column.isidentifier()):
                raise ValueError(
                    f"column {column!r} may have only letters, digits and underscores"
                )
            if column.lower() in AUDIT_COLUMNS:
                raise ValueError(f"{column} is reserved for lineage")
            if isinstance(tags := self.tags_of(column), str) or not tags:
                raise ValueError(f"{column} needs a list of at least one XML tag")

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def tags(self) -> list[str]:
        return list(
            dict.fromkeys(tag for column in self.fields for tag in self.tags_of(column))
        )

    @property
    def computed_columns(self) -> list[str]:
        return [
            column
            for column, field in self.fields.items()
            if isinstance(field, DerivedColumn)
        ]

    def tags_of(self, column: str) -> Sequence[str]:
        field = self.fields[column]
        return field.tags if isinstance(field, DerivedColumn) else field

    @property
    def stage_table(self) -> str:
        return f"stg_{self.table}"

    @property
    def current_table(self) -> str:
        return f"cur_{self.table}"

    @property
    def stage_schema(self) -> StructType:
        return build_table_schema([*LINEAGE_COLUMNS, "record_hash", *self.columns])

    @property
    def current_schema(self) -> StructType:
        return build_table_schema([self.key, *AUDIT_COLUMNS, *self.columns[1:]])


# File prefixes and XML tag spellings, as used by the registry.
CONNECTIONS = Dataset(
    name="netzanschlusspunkte",
    prefix="Netzanschlusspunkte_",
    table="connections",
    fields={
        SAN: ("NetzanschlusspunktMastrNummer", "NetzanschlusspunktMaStRNummer"),
        SEL: ("LokationMaStRNummer", "LokationMastrNummer"),
        "melo": ("Messlokation", "MELO", "MeteringCode"),
    },
)

LOCATIONS = Dataset(
    name="lokationen",
    prefix="Lokationen_",
    table="locations",
    fields={
        SEL: (
            "MastrNummer",
            "MaStRNummer",
            "LokationMaStRNummer",
            "LokationMastrNummer",
        ),
        "verknuepfte_einheiten_mastr_nummern": ("VerknuepfteEinheitenMaStRNummern",),
        "netzanschlusspunkte_mastr_nummern": ("NetzanschlusspunkteMaStRNummern",),
    },
)

_UNIT_NAME_FIELD = {
    UNIT_ID: ("EinheitMastrNummer", "EinheitMaStRNummer"),
    SEL: ("LokationMaStRNummer", "LokationMastrNummer"),
    "postleitzahl": ("Postleitzahl", "PLZ"),
    "ort": ("Ort", "Stadt", "Gemeinde"),
    "registrierungsdatum": ("Registrierungsdatum",),
    "inbetriebnahmedatum": ("Inbetriebnahmedatum",),
    "bruttoleistung_raw": ("Bruttoleistung",),
    "nettonennleistung_raw": ("Nettonennleistung",),
    "zugeordnetewirkleistungwechselrichter_raw": (
        "ZugeordneteWirkleistungWechselrichter",
        "ZUGEORDNETEWIRKLEISTUNGWECHSELRICHTER",
    ),
}
_UNIT_NAME = {
    "namestromerzeugungseinheit": (
        "NameStromerzeugungseinheit",
        "NAMESTROMERZEUGUNGSEINHEIT",
    ),
}

SOLAR_UNITS = Dataset(
    name="einheiten_solar",
    prefix="EinheitenSolar_",
    table="solar_units",
    fields={
        **_UNIT_NAME_FIELD,
        "speicheramgleichenort": ("SpeicherAmGleichenOrt", "SPEICHERAMGLEICHENORT"),
        **_UNIT_NAME,
    },
)

STORAGE_UNITS = Dataset(
    name="einheiten_stromspeicher",
    prefix="EinheitenStromSpeicher_",
    table="storage_units",
    fields={
        **_UNIT_NAME_FIELD,
        "eegmastrnummer": ("EEGMastrNummer", "EEGMaStRNummer", "EEGMASTRNUMMER"),
        **_UNIT_NAME,
    },
)

# Listed in the order a run merges them.
DATASETS = (CONNECTIONS, LOCATIONS, SOLAR_UNITS, STORAGE_UNITS)
# The datasets that the meter summary and the customer match depend on.
MATCH_DATASETS = (CONNECTIONS, SOLAR_UNITS, STORAGE_UNITS)
