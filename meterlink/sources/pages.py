"""Find the available exports in fetched download pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from meterlink.functions.exports import export_date, url_date, extract_zip_links


def fetch_succeeded() -> Column:
    """Return whether a fetch ended with an HTTP status from 200 to 399. Never null."""
    return expr("http_status IS NOT NULL AND http_status >= 200 AND http_status < 400")


def latest_date_on_page() -> Column:
    """Return the latest export date linked from a successfully fetched page, or null."""
    return when(
        fetch_succeeded(), array_max(transform(extract_zip_links("html"), url_date))
    )


def export_links(pages: DataFrame) -> DataFrame:
    """Return one row per archive URL with its export date and how often and when it was seen."""
    return (
        pages.filter(fetch_succeeded())
        .select(explode(extract_zip_links("html")).alias("url"), "fetched_at")
        .groupBy("url")
        .agg(
            export_date("url").alias("export_date"),
            count("*").alias("fetches"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def latest_export_per_fetch(pages: DataFrame) -> DataFrame:
    """Return each fetch's latest link, ranked by date and then URL, or the reason it has none."""
    dated_links = transform(
        extract_zip_links("html"),
        lambda url: struct(coalesce(url_date(url), lit("00000000")), url.alias("url")),
    )
    with_latest_url = pages.withColumn(
        "url", when(fetch_succeeded(), array_max(dated_links)["url"])
    )
    return with_latest_url.select(
        "fetch_id",
        when(~fetch_succeeded(), "fetch_failed")
        .when(isnull("url"), "no_link")
        .otherwise("ok")
        .alias("outcome"),
        "url",
        when(isnotnull("url"), export_date("url")).alias("export_date"),
    )


def find_latest_export(pages: DataFrame) -> tuple[str, str] | tuple[None, None]:
    """Return the latest available export date and the URL of a page that links to it."""
    page_export = struct(latest_date_on_page().alias("export_date"), "page_url")
    (latest,) = pages.agg(F.max(page_export)).first()
    return tuple(latest) if latest and latest.export_date else (None, None)
