"""Write the units with typed columns and quarantine raw values that fail to parse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from meterlink.reports.quality import typed_units
from meterlink.runtime import run_concurrently
from meterlink.sinks.warehouse import Warehouse

TYPED_UNITS_TABLE = "typed_units"
QUARANTINED_UNITS_TABLE = "quarantined_units"


def store_typed_units(warehouse: Warehouse, units: DataFrame) -> DataFrame:
    """Overwrite the typed and quarantine tables, and return the stored typed table."""
    typed_df = typed_units(units)
    invalid_df = typed_df.filter("size(unreadable) > 0").select(
        "kind", "unit_id", "unreadable", "raw.*"
    )
    stored_df, _ = run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace, TYPED_UNITS_TABLE, typed_df.drop("raw")),
            partial(warehouse.replace, QUARANTINED_UNITS_TABLE, invalid_df),
        ],
    )
    return stored_df
