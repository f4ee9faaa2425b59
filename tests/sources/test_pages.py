"""Tests for extracting export links from download pages. All pages are synthetic."""

from meterlink.sources.pages import (
    export_links,
    latest_export_per_fetch,
    find_latest_export,
)
from meterlink.sources.tables import SCHEMAS
from tests.support.compare import assert_rows
from tests.support.exports import export_url
from tests.support.frames import make_df

OLD = export_url("20240101")
NEW = export_url("20240201")
UNDATED = "HTTP://registry.example/z.ZIP"


def test_extracts_only_absolute_links_from_successful_fetches(spark):
    html = f"<a href='{NEW}'> {OLD}\xa0(a.zip) {UNDATED} {OLD} /Gesamtdatenexport_20990101_1.zip"
    pages = make_df(
        spark,
        SCHEMAS["download_pages"],
        [
            (1, "page", None, 200, html),
            (2, "page", None, 503, export_url("20990101")),
            (3, "mirror", None, 200, "nothing here"),
        ],
    )
    assert_rows(
        export_links(pages).select("url", "export_date", "fetches"),
        [(OLD, "20240101", 1), (NEW, "20240201", 1), (UNDATED, "unknown_date", 1)],
    )
    assert_rows(
        latest_export_per_fetch(pages),
        [
            (1, "ok", NEW, "20240201"),
            (2, "fetch_failed", None, None),
            (3, "no_link", None, None),
        ],
    )
    assert find_latest_export(pages) == ("20240201", "page")
    assert find_latest_export(pages.filter("fetch_id > 1")) == (None, None)
