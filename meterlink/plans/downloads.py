"""Download-only job: verify that the latest export has been downloaded, without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlink.functions.exports import url_date
from meterlink.reports.files import download_states
from meterlink.runtime import materialize
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.archives import inspect_archives, land_archives
from meterlink.sources.pages import export_links

EXPORT_METADATA_TABLE = "export_metadata"


def check_downloads(
    warehouse: Warehouse, archives: DataFrame, pages: DataFrame
) -> DataFrame:
    """Write and return the state, size and checksum of each linked archive of the latest export."""
    links = materialize(export_links(pages), "links")
    (latest_date,) = links.agg(F.max(url_date("url"))).first()
    manifest = land_archives(archives.filter(url_date("download_url") == latest_date))
    inspected_archives = inspect_archives(manifest).archives
    states = download_states(
        links.filter(url_date("url") == latest_date), inspected_archives
    )
    return warehouse.replace(EXPORT_METADATA_TABLE, states)
