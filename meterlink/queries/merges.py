"""Queries that load staging tables and merge them into current tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, substring, when

from meterlink.datasets import (
    AUDIT_TIMESTAMP_COLUMNS,
    CONNECTIONS,
    LOCATIONS,
    SEL,
    SOLAR_UNITS,
    STORAGE_UNITS,
    UNIT_ID,
    DerivedColumn,
    Dataset,
)
from meterlink.functions.values import parse_date, parse_number
from meterlink.operators.merge import deduplicate_per_run
from meterlink.plans.staging import merge_stage, stage_xml_files
from meterlink.queries.workspace import CLOCK, create_scratch_warehouse
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.tables import read_table

WIND_UNITS = Dataset(
    name="einheiten_wind",
    prefix="EinheitenWind_",
    table="wind_units",
    fields={
        UNIT_ID: SOLAR_UNITS.fields[UNIT_ID],
        SEL: SOLAR_UNITS.fields[SEL],
        "bruttoleistung_raw": ("Bruttoleistung",),
        "nabenhoehe_raw": ("Nabenhoehe",),
    },
)


def _parse_watts(gross: str, net: str) -> Column:
    return (1000 * coalesce(parse_number(gross), parse_number(net))).cast(
        "decimal(25, 0)"
    )


def _parse_year(day: str) -> Column:
    return when(parse_date(day).isNotNull(), substring(day, 1, 4))


SOLAR_POWER = Dataset(
    name="solar_power",
    prefix=SOLAR_UNITS.prefix,
    table="solar_power",
    fields={
        UNIT_ID: SOLAR_UNITS.fields[UNIT_ID],
        "power_watts": DerivedColumn(
            ("Bruttoleistung", "Nettonennleistung"), _parse_watts
        ),
        "commissioning_year": DerivedColumn(("Inbetriebnahmedatum",), _parse_year),
    },
)


def stage_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Stage connection point XML shards as flat rows with lineage columns and a record hash.

    Returns one row per record with a key, including duplicates. Multiple meters in a record are
    concatenated with ``|``.
    """
    return _stage_dataset(Warehouse.scratch(spark), folder, CONNECTIONS)


def stage_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage location XML shards, keeping their ID lists as raw strings.

    Returns one row per record with a key, including duplicates. ``location_link_check`` parses the
    lists.
    """
    return _stage_dataset(Warehouse.scratch(spark), folder, LOCATIONS)


def stage_solar_units(spark: SparkSession, folder: str) -> DataFrame:
    """Stage solar unit XML shards, keeping postcodes, dates and power as raw strings.

    Returns one row per record with a key, including duplicates. ``typed_units`` parses the values
    downstream, so a malformed value never causes a row to be dropped.
    """
    return _stage_dataset(Warehouse.scratch(spark), folder, SOLAR_UNITS)


def stage_storage_units(spark: SparkSession, folder: str) -> DataFrame:
    """Stage storage unit XML shards, keeping postcodes, dates and power as raw strings.

    Returns one row per record with a key, including duplicates. Tags that are not in the dataset
    definition are dropped.
    """
    return _stage_dataset(Warehouse.scratch(spark), folder, STORAGE_UNITS)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Hash the staged solar units and deduplicate them by run and key, as a merge would.

    Keeps the row from the lexicographically last file, breaking ties by highest hash.
    ``staged_rows`` is the row count before deduplication.
    """
    stage = read_table(spark, folder, SOLAR_UNITS.stage_table)
    return deduplicate_per_run(stage, SOLAR_UNITS).select(
        *SOLAR_UNITS.stage_schema.names, "staged_rows"
    )


def merge_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all staged runs of connection points, writing only new and changed records.

    Runs are applied in run ID order and no rows are deleted. Returns the full current table, whose
    lineage columns record when each row last changed.
    """
    warehouse = create_scratch_warehouse(
        spark, folder, [CONNECTIONS], CONNECTIONS.stage_table
    )
    return merge_stage(warehouse, CONNECTIONS, CLOCK)


def merge_solar_units(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all staged runs of solar units, writing only new and changed records.

    Updates apply all incoming values, including nulls, and preserve the creation timestamp. Returns
    the full current table.
    """
    warehouse = create_scratch_warehouse(
        spark, folder, [SOLAR_UNITS], SOLAR_UNITS.stage_table
    )
    return merge_stage(warehouse, SOLAR_UNITS, CLOCK)


def merge_storage_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all staged runs of storage units so that lineage records when each was last seen.

    Every staged key is rewritten, even if its hash is unchanged. Returns the full current table.
    """
    warehouse = create_scratch_warehouse(
        spark, folder, [STORAGE_UNITS], STORAGE_UNITS.stage_table
    )
    return merge_stage(warehouse, STORAGE_UNITS, CLOCK, touch_unchanged=True)


def merge_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage location XML shards and upsert them into the current table.

    Lists are compared as strings, so reordering one counts as a change. Returns the full current
    table and leaves the staging table empty.
    """
    warehouse = create_scratch_warehouse(spark, folder, [LOCATIONS])
    _stage_dataset(warehouse, folder, LOCATIONS)
    return merge_stage(warehouse, LOCATIONS, CLOCK)


def custom_dataset_load(
    spark: SparkSession, folder: str, dataset: Dataset = WIND_UNITS
) -> DataFrame:
    """Load a custom dataset (wind units by default) from the XML shards into a new table.

    The dataset definition fully determines the files, columns, key and hash. Returns one row per
    key, with the lineage of its last write.
    """
    warehouse = Warehouse.scratch(spark)
    _stage_dataset(warehouse, folder, dataset)
    return merge_stage(warehouse, dataset, CLOCK).drop(*AUDIT_TIMESTAMP_COLUMNS)


def computed_dataset_load(
    spark: SparkSession, folder: str, dataset: Dataset = SOLAR_POWER
) -> DataFrame:
    """Load a dataset with derived columns (solar watts and commissioning year by default).

    The hash covers only the derived values, so reformatting ``9.6`` as ``9.60`` in the source does
    not trigger an update. Returns one row per key, with the lineage of its last write.
    """
    return custom_dataset_load(spark, folder, dataset)


def _stage_dataset(warehouse: Warehouse, folder: str, dataset: Dataset) -> DataFrame:
    stage_xml_files(
        warehouse, read_table(warehouse.spark, folder, "xml_shards"), dataset
    )
    return warehouse.read(dataset.stage_table)
