"""Compare a DataFrame with expected rows or a SQL query result, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlink.sources.tables import SCHEMAS, table_path


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the local time zone."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if Path(path := table_path(folder, table)).exists():
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_rows(df: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(_normalize_value, collect_rows(df)))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} rows too many, such as {sorted(extra, key=repr)[:3]}\n"
            f"{len(missing)} rows missing, such as {sorted(missing, key=repr)[:3]}"
        )


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL statement's result."""
    actual = df.toArrow()
    expected = run_sql(folder, statement)
    if _get_column_types(actual) != _get_column_types(expected):
        raise AssertionError(
            f"columns are {_get_column_types(actual)}, not {_get_column_types(expected)}"
        )
    assert_rows(actual, collect_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return value
