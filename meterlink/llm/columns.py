"""Built-in expressions that all corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, make_valid_utf8


def sanitized_text() -> Column:
    """The ``text`` column, with null as empty and U+FFFD in place of bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def with_struct_fields(
    rows: DataFrame, record: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns of the same names.

    The struct is computed once per row, however later filters and projections use its fields.
    """
    return rows.drop(*names).select("*", inline(array(record)))
