"""Scratch warehouse and fixed clock shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from meterlink.datasets import Dataset
from meterlink.sinks.ledger import Run
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.tables import SCHEMAS, table_path

CLOCK = datetime(2025, 7, 1, tzinfo=UTC)
RUN = Run("20250701_000000_000001", CLOCK)


def create_scratch_warehouse(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset], *extra_tables: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the current and extra tables from ``folder``."""
    warehouse = Warehouse.scratch(spark)
    for table in [*(dataset.current_table for dataset in datasets), *extra_tables]:
        warehouse.attach(table, table_path(folder, table), SCHEMAS[table])
    return warehouse
