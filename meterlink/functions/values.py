"""Strict parsers for the numbers, dates and postcodes that exports provide as strings.

Malformed values become null; they are never repaired and never raise an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from meterlink.functions.text import as_column, quoted

KW_SCALE = 3

_PLAIN_NUMBER_PATTERN = r"\A[0-9]{1,15}(?:\.[0-9]{1,15})?\z"
_ANY_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
)
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_POSTCODE_PATTERN = r"\A[0-9]{5}\z"


def parse_number(column: str, scale: int = KW_SCALE) -> Column:
    """Parse a decimal of magnitude below 10^20, rounded to ``scale`` places (ties away from zero).

    A sign, one decimal point, an exponent and surrounding spaces are allowed; ``7,2``, ``9 kW``
    and ``NaN`` return null.
    """
    if not 0 <= scale <= 6:
        raise ValueError(f"scale must be between 0 and 6, got {scale}")
    col_sql = quoted(column)
    rounded = f"try_cast({col_sql} AS decimal({21 + scale}, {scale}))"
    # Range-check as a double first, since rescaling 1e-999999999 exactly would never finish.
    # If the double rounds to 10^20, a leading nine shows that the exact value is below the limit.
    magnitude = f"abs(try_cast({col_sql} AS double))"
    in_range = (
        f"{magnitude} < 1e20 OR ({magnitude} = 1e20 AND {col_sql} RLIKE '^[^1-9]*9')"
    )
    return expr(f"""CASE WHEN {col_sql} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {rounded}
                 WHEN NOT {col_sql} RLIKE r'{_ANY_NUMBER_PATTERN}' THEN NULL
                 WHEN {magnitude} < 1e-9 THEN 0
                 WHEN {in_range} THEN {rounded} END""")


def parse_date(column: Column | str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    raw_col = as_column(column)
    return when(raw_col.rlike(_ISO_DATE_PATTERN), raw_col.try_cast("date"))


def parse_postcode(column: Column | str) -> Column:
    """Return the postcode if it is exactly five digits, otherwise null."""
    raw_col = as_column(column)
    return when(raw_col.rlike(_POSTCODE_PATTERN), raw_col)


def total(column: Column | str) -> Column:
    """Aggregate a column to its exact sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
