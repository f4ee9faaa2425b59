"""Registry tables with the short column names used by summaries and reports.

``melo`` is a meter, ``san`` a grid connection point, ``sel`` a location and ``unit_id`` a solar
or storage unit. Customers join to meters on their metering code, connection points link meters
to locations, and units belong to locations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterlink.datasets import (
    CONNECTIONS,
    LOCATIONS,
    SAN,
    SEL,
    SOLAR_UNITS,
    STORAGE_UNITS,
    UNIT_ID,
    Dataset,
)
from meterlink.functions.values import parse_date, parse_number
from meterlink.operators.joins import union_all
from meterlink.sources.tables import CUSTOMERS_TABLE, read_table

UNIT_KINDS = ("solar", "storage")


def select_connections(df: DataFrame) -> DataFrame:
    """Select the connection point columns as ``san``, ``sel`` and ``melo``."""
    return df.selectExpr(f"{SAN} AS san", f"{SEL} AS sel", "melo")


def union_units(**units_by_kind: DataFrame) -> DataFrame:
    """Union unit tables, adding ``kind`` and renaming the ID columns to ``unit_id`` and ``sel``."""
    units = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in units_by_kind.items()
    )
    return units.withColumnsRenamed({UNIT_ID: "unit_id", SEL: "sel"})


def with_parsed_columns(units: DataFrame) -> DataFrame:
    """Add gross capacity as ``kw`` and the ``commissioned_on`` date, null if parsing fails."""
    return units.withColumns(
        {
            "kw": parse_number("bruttoleistung_raw"),
            "commissioned_on": parse_date("inbetriebnahmedatum"),
        }
    )


class Registry:
    """Registry table accessor, backed by a function that reads a table by name."""

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self.read = read

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Registry:
        return cls(partial(read_table, spark, folder))

    def stages(self, datasets: Sequence[Dataset]) -> dict[Dataset, DataFrame]:
        return {dataset: self.read(dataset.stage_table) for dataset in datasets}

    def currents(self, datasets: Sequence[Dataset]) -> dict[Dataset, DataFrame]:
        return {dataset: self.read(dataset.current_table) for dataset in datasets}

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS_TABLE)

    @property
    def connections(self) -> DataFrame:
        return select_connections(self.read(CONNECTIONS.current_table))

    @property
    def locations(self) -> DataFrame:
        """Locations (``sel``) with their unparsed ``unit_ids`` and ``sans`` lists."""
        df = self.read(LOCATIONS.current_table)
        return df.select(*LOCATIONS.columns).toDF("sel", "unit_ids", "sans")

    @property
    def raw_units(self) -> DataFrame:
        """Solar and storage units with unparsed string values."""
        return union_units(
            solar=self.read(SOLAR_UNITS.current_table),
            storage=self.read(STORAGE_UNITS.current_table),
        )

    @property
    def units(self) -> DataFrame:
        return with_parsed_columns(self.raw_units)

    @property
    def solar_units(self) -> DataFrame:
        return with_parsed_columns(
            union_units(solar=self.read(SOLAR_UNITS.current_table))
        )
