"""Build small DataFrames, inspect query plans and inject task failures."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Make small tables behave like large ones under the default config: no automatic broadcast joins,
# and a partition over five times the median size counts as skewed.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing trailing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_shuffled_columns(df: DataFrame, path_substring: str) -> list[set[str]]:
    """Return the scanned columns for each shuffle above a scan whose path contains ``path_substring``."""

    def walk_plan(node, shuffle_count: int) -> Iterator[set[str]]:
        if node.nodeName().startswith("Scan parquet"):
            if path_substring in node.relation().location().rootPaths().toString():
                yield from [set(node.requiredSchema().fieldNames())] * shuffle_count
        elif node.nodeName() != "BroadcastExchange":
            for child in map(node.children().apply, range(node.children().size())):
                yield from walk_plan(
                    child, shuffle_count + (node.nodeName() == "Exchange")
                )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return list(walk_plan(df.select("*")._jdf.queryExecution().executedPlan(), 0))


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all its batches."""

    def inject_failure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(inject_failure, df.schema)
