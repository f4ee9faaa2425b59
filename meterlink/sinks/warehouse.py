"""A database of Parquet tables in Spark's catalog.

Plain Parquet cannot be updated in place. A table is therefore replaced by writing a new snapshot
directory and then switching the table location, so the change is atomic for readers and views.
Superseded snapshots are retained until :meth:`Warehouse.expire` is called.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType

from meterlink.folders import Folder
from meterlink.functions.text import quoted
from meterlink.runtime import at_scope_exit, new_scratch_path

# Marker file for committed snapshots. Stores the table's schema and bucketing clause.
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Snapshot:
    """A version of a table's data that is not visible to readers until committed."""

    table: str
    folder: str
    schema: StructType
    bucketing: str = ""


class Warehouse:
    """Tables and views in ``database``, stored under ``location``. Supports one writer at a time.

    Tables missing from the catalog, e.g. in a session without a metastore, are re-registered from
    their latest snapshots.

    If ``buckets`` is set, new keyed tables are bucketed by their key. Set it to the value of
    ``spark.sql.shuffle.partitions`` so that a merge shuffles only the incoming rows.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str, buckets: int = 0
    ) -> None:
        self.spark = spark
        self.database = database
        self._buckets = buckets
        self._folder = Folder(spark, location)
        # Snapshots written by this instance: the latest per table, and when others were replaced.
        self._latest: dict[str, str] = {}
        self._replaced_at: dict[str, datetime] = {}
        self._layouts: dict[str, tuple[str | None, int]] = {}
        self.location = self._folder.uri
        self._sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :path",
            self.location,
        )
        self._take_up_stored_tables()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, dropped on scratch scope exit."""
        database = f"meterlink_{uuid.uuid4().hex[:12]}"
        at_scope_exit(lambda: spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE"))
        return cls(spark, database, new_scratch_path(spark, "warehouse"))

    def name(self, table: str) -> str:
        """Return the qualified name of a table or view for use in SQL."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def path(self, table: str) -> str:
        """Return the table's current storage location."""
        return self._details(table)["location"]

    def is_bucketed(self, table: str) -> bool:
        return self._layout(table)[1] > 0

    def attach(
        self, table: str, path: str, schema: StructType | str, bucketing: str = ""
    ) -> None:
        """Create an external table over the Parquet data at ``path``, without copying it."""
        # The catalog resolves relative paths against the database and reads missing paths as empty.
        data_dir = Folder(self.spark, path)
        if not data_dir.exists():
            raise FileNotFoundError(f"no data for table {table} at {data_dir.uri}")
        definition = (
            f"({_columns_ddl(_get_schema_fields(schema))}) USING parquet {bucketing}"
        )
        self._sql(
            f"CREATE TABLE {self.name(table)} {definition} LOCATION :path", data_dir.uri
        )

    def link(self, view: str, path: str) -> DataFrame:
        """Publish externally managed Parquet data as a read-only view."""
        return self.publish(
            view, f"SELECT * FROM parquet.{quoted(Folder(self.spark, path).uri)}"
        )

    def ensure(
        self, table: str, schema: StructType | str, key: str | None = None
    ) -> list[str]:
        """Create a table if it does not exist, or add any missing columns and return their names.

        Column names are compared case-insensitively. Columns are never dropped or retyped.
        """
        fields = _get_schema_fields(schema)
        if not fields:
            raise ValueError(f"table {table} needs at least one column")
        if not self.exists(table):
            bucketing = _bucketing_clause(key, self._buckets)
            self.commit(
                Snapshot(table, self._next_folder(table), StructType(fields), bucketing)
            )
            return []
        return self._add_columns(table, fields)

    def append(self, table: str, df: DataFrame) -> int:
        """Append rows to an existing table by column name and return the number written.

        Attached external data is never modified. It is copied into a snapshot first.
        """
        if not self.exists(table):
            raise LookupError(f"cannot append to the missing table {self.name(table)}")
        target_schema = self.read(table).schema
        source_columns = {column.lower(): quoted(column) for column in df.columns}
        unknown_columns = source_columns.keys() - {
            column.lower() for column in target_schema.names
        }
        if unknown_columns:
            raise ValueError(f"table {table} has no columns {sorted(unknown_columns)}")
        cast_exprs = [
            f"CAST({source_columns.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()}) "
            f"AS {quoted(field.name)}"
            for field in target_schema
        ]
        if not self._folder.holds(self.path(table)):
            self.replace(table, self.read(table))
        observation = Observation()
        observed = df.selectExpr(*cast_exprs).observe(
            observation, count("*").alias("rows")
        )
        observed.write.insertInto(self.name(table))
        # A streaming micro-batch uses a separate session, which refreshes only its own cache.
        self.spark.catalog.refreshTable(self.name(table))
        return observation.get.get("rows", 0)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the updated table.

        ``df`` may be derived from the table itself. If the write fails, the table is left
        unchanged.
        """
        self.commit(self.prepare(table, df))
        return self.read(table)

    def prepare(self, table: str, df: DataFrame) -> Snapshot:
        """Write an uncommitted snapshot of a table, preserving its bucketing if any."""
        folder = self._next_folder(table)
        path = f"{self.location}/{folder}"
        key, buckets = self._layout(table)
        if buckets:
            # Bucketed writes require a catalog table. Dropping the external table keeps its files.
            temp_table = self.name(f"{table}_{uuid.uuid4().hex[:8]}")
            df.write.bucketBy(buckets, key).saveAsTable(
                temp_table, format="parquet", path=path
            )
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            df.write.parquet(path)
        return Snapshot(table, folder, df.schema, _bucketing_clause(key, buckets))

    def commit(self, snapshot: Snapshot) -> None:
        """Point a table at a prepared snapshot, creating the table or adding columns as needed."""
        table = snapshot.table
        path = f"{self.location}/{snapshot.folder}"
        metadata = json.dumps([snapshot.schema.jsonValue(), snapshot.bucketing])
        self._folder.write_note(f"{snapshot.folder}/{_COMMIT_MARKER}", metadata)
        if self.exists(table):
            self._add_columns(table, _get_schema_fields(snapshot.schema))
            self._sql(f"ALTER TABLE {self.name(table)} SET LOCATION :path", path)
        else:
            self.attach(table, path, snapshot.schema, snapshot.bucketing)
        if table in self._latest:
            self._replaced_at[self._latest[table]] = datetime.now(UTC)
        self._latest[table] = snapshot.folder

    def clear(self, table: str) -> None:
        """Truncate a table by committing an empty snapshot, unless it is already empty."""
        df = self.read(table)
        if not df.isEmpty():
            bucketing = _bucketing_clause(*self._layout(table))
            self.commit(Snapshot(table, self._next_folder(table), df.schema, bucketing))

    def expire(self, retention: timedelta) -> int:
        """Delete snapshots that this instance wrote and replaced at least ``retention`` ago.

        The retention period must outlast every reader. Returns the number of snapshots deleted.
        """
        cutoff = datetime.now(UTC) - retention
        expired = [
            folder for folder, time in list(self._replaced_at.items()) if time <= cutoff
        ]
        for folder in expired:
            self._folder.remove(folder)
            del self._replaced_at[folder]
        return len(expired)

    def publish(self, view: str, query: str) -> DataFrame:
        """Create or replace a view. Its source tables are resolved on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")
        return self.read(view)

    def _add_columns(self, table: str, fields: list[StructField]) -> list[str]:
        existing = {column.lower() for column in self.read(table).columns}
        missing = [field for field in fields if field.name.lower() not in existing]
        if missing:
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD COLUMNS ({_columns_ddl(missing)})"
            )
        return [field.name for field in missing]

    def _take_up_stored_tables(self) -> None:
        for table, name in dict(
            self._folder.holders_of(f"*/*/{_COMMIT_MARKER}")
        ).items():
            if not self.exists(table):
                path = f"{self.location}/{table}/{name}"
                schema, bucketing = json.loads(
                    self._folder.read_note(f"{path}/{_COMMIT_MARKER}")
                )
                df = self.spark.read.schema(StructType.fromJson(schema)).parquet(path)
                if not df.isEmpty():
                    # Appended files may have columns that were added after the commit.
                    df = self.spark.read.parquet(path, mergeSchema=True)
                self.attach(table, path, df.schema, bucketing)

    def _next_folder(self, table: str) -> str:
        """Return a unique directory name that sorts after all committed snapshots of the table."""
        committed = self._folder.holders_of(f"{table}/*/{_COMMIT_MARKER}")
        version = (
            max((int(name.partition("-")[0]) for _, name in committed), default=0) + 1
        )
        return f"{table}/{version:08d}-{uuid.uuid4().hex[:8]}"

    def _layout(self, table: str) -> tuple[str | None, int]:
        """Return the table's bucket column and bucket count, cached because they never change."""
        if table not in self._layouts and self.exists(table):
            details = self._details(table)
            key = details.get("bucket_columns", [None])[0]
            self._layouts[table] = key, details.get("num_buckets", 0)
        return self._layouts.get(table, (None, 0))

    def _details(self, table: str) -> dict:
        ((raw_json,),) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name(table)} AS JSON"
        ).collect()
        return json.loads(raw_json)

    def _sql(self, statement: str, path: str) -> None:
        self.spark.sql(statement, args={"path": path})


def _bucketing_clause(key: str | None, buckets: int) -> str:
    return (
        f"CLUSTERED BY ({quoted(key)}) INTO {buckets:d} BUCKETS"
        if key and buckets
        else ""
    )


def _get_schema_fields(schema: StructType | str) -> list[StructField]:
    return list(
        StructType.fromDDL(schema) if schema and isinstance(schema, str) else schema
    )


def _columns_ddl(fields: list[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )
