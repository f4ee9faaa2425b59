"""Read the input tables from a folder of Parquet tables, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from meterlink.datasets import DATASETS, LINEAGE_COLUMNS, build_table_schema

CUSTOMERS_TABLE = "crm_customers"
CUSTOMER_COLUMNS = (
    "meteringcode",
    "crm_customer_id",
    "crm_account_id",
    "gcid",
    "abn_nr",
    "abn_plz",
    "abn_ort",
    "abn_strasse",
    "abn_hausnr",
)

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampType()
_BYTES = BinaryType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    "download_pages": _build_schema(
        fetch_id=_LONG,
        page_url=_TEXT,
        fetched_at=_TIME,
        http_status=IntegerType(),
        html=_TEXT,
    ),
    "export_archives": _build_schema(
        archive_id=_LONG, download_url=_TEXT, fetched_at=_TIME, content=_BYTES
    ),
    "xml_shards": _build_schema(
        shard_id=_LONG,
        run_id=_TEXT,
        export_date=_TEXT,
        member_path=_TEXT,
        content=_BYTES,
    ),
    "run_events": _build_schema(
        event_id=_LONG,
        run_id=_TEXT,
        logged_at=_TIME,
        status=_TEXT,
        download_page_url=_TEXT,
        download_url=_TEXT,
        local_filename=_TEXT,
        file_size_bytes=_LONG,
        sha256=_TEXT,
        export_date=_TEXT,
        error_message=_TEXT,
    ),
    CUSTOMERS_TABLE: build_table_schema([*CUSTOMER_COLUMNS, "reviewed_melo"]),
    **{
        dataset.stage_table: build_table_schema([*LINEAGE_COLUMNS, *dataset.columns])
        for dataset in DATASETS
    },
    **{dataset.current_table: dataset.current_schema for dataset in DATASETS},
}


def table_path(folder: str, table: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table. The explicit schema avoids schema inference from file footers."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))
