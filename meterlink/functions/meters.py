"""Expressions for meter codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim, upper, when

from meterlink.functions.text import as_column

# Standard meter code format: country code, 11 digits, then 20 digits or uppercase letters.
_STANDARD_CODE_PATTERN = r"\ADE[0-9]{11}[0-9A-Z]{20}\z"


def normal_code(code: Column | str) -> Column:
    """Normalize a code by keeping only ASCII letters and digits and converting to uppercase."""
    return upper(regexp_replace(code, "[^A-Za-z0-9]+", ""))


def classify_code_format(code: Column | str) -> Column:
    """Classify a code's format as null, blank, standard, joined, repairable or other."""
    code_col = as_column(code)
    return (
        when(code_col.isNull(), "null")
        .when(trim(code_col) == "", "blank")
        .when(code_col.rlike(_STANDARD_CODE_PATTERN), "standard")
        .when(code_col.contains("|"), "joined")
        .when(normal_code(code_col).rlike(_STANDARD_CODE_PATTERN), "repairable")
        .otherwise("other")
    )
