"""Expressions for the links, dates and file names of registry exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
)

from meterlink.functions.text import WHITE_SPACE_CLASS, as_column, null_if_empty

UNKNOWN_DATE = "unknown_date"

# Patterns for the export date in a registry URL and for links to ZIP archives.
_EXPORT_DATE_PATTERN = r"Gesamtdatenexport_([0-9]{8})_"
_ZIP_LINK_PATTERN = f"(?i)https?://[^{WHITE_SPACE_CLASS}\"']+\\.zip"


def extract_zip_links(html: Column | str) -> Column:
    """Extract the distinct absolute ZIP URLs from a page, without normalizing them."""
    return array_distinct(regexp_extract_all(html, lit(_ZIP_LINK_PATTERN), 0))


def url_date(url: Column | str) -> Column:
    """Extract the eight-digit export date from a URL, or null if there is none."""
    return null_if_empty(regexp_extract(url, _EXPORT_DATE_PATTERN, 1))


def export_date(url: Column | str) -> Column:
    """Return the eight-digit export date to store for a URL, defaulting to ``unknown_date``."""
    return coalesce(url_date(url), lit(UNKNOWN_DATE))


def has_export_date(column: Column | str) -> Column:
    """Return whether a stored export date is exactly eight digits."""
    return as_column(column).rlike(r"\A[0-9]{8}\z")


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def file_number_sort_key(file_name: Column | str) -> Column:
    """Build a key that sorts file names by their last number (of any length), then by name.

    Names without digits sort first. The key's ``name`` field contains the file name.
    """
    digits = regexp_extract(file_name, r"0*([0-9]+)[^0-9]*\z", 1)
    return struct(
        length(digits).alias("width"),
        digits.alias("digits"),
        as_column(file_name).alias("name"),
    )
