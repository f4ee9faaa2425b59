"""Materialize a corpus in small blocks, so jobs can reread its text without shuffling it.

The blocks are stored as a Parquet table in shared scratch space, bucketed by block, so Spark only
shuffles the messages addressed to each block. A block and a position within it also form a stable
row identifier, regardless of document ids or duplicate rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from meterlink.folders import Folder
from meterlink.llm.tasks import (
    ROW_BYTES,
    ddl_to_arrow_schema,
    map_batches,
    rebatch_by_size,
    build_record_batch,
)
from meterlink.runtime import new_scratch_path


@dataclass(frozen=True)
class DocumentBlocks:
    """A table of ``block``, ``position``, ``doc_id`` and ``text``, with its text size in bytes."""

    rows: DataFrame
    text_bytes: int

    def visit(
        self,
        func: Callable[..., Sequence],
        schema: str,
        messages_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block and return its output columns as a DataFrame.

        ``func`` receives the block id and the block's documents in a deterministic order. If
        ``messages_df`` is given, it also receives the messages with a matching ``block``.
        """
        arrow_schema = ddl_to_arrow_schema(schema)

        def process_block(docs: pa.Table, *messages: pa.Table) -> pa.Table:
            batches = map(_to_record_batch, (docs.sort_by("position"), *messages))
            columns = func(docs["block"][0].as_py(), *batches)
            return pa.Table.from_batches([build_record_batch(columns, arrow_schema)])

        grouped = self.rows.groupBy("block")
        if messages_df is None:
            return grouped.applyInArrow(lambda docs: process_block(docs), schema)
        cogrouped = grouped.cogroup(messages_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda docs, messages: process_block(docs, messages), schema
        )


def store_blocks(docs: DataFrame, block_bytes: int) -> DocumentBlocks:
    """Store ``doc_id`` and binary ``text``. A text over ``block_bytes`` gets its own block."""

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        first_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            rebatch_by_size(batches, "text", block_bytes, ROW_BYTES), first_id
        ):
            yield np.full(len(batch), block_id), np.arange(len(batch)), *batch.columns

    input_df = docs.select(
        col("doc_id").cast("long"), col("text").cast("string").cast("binary")
    )
    blocks_df = map_batches(
        input_df, assign_block_ids, "block long, position int, doc_id long, text binary"
    )
    with_size_df = blocks_df.withColumn("size", octet_length("text"))
    bucketed_df = store_bucketed(
        with_size_df, "block", choose_bucket_count(input_df), "blocks"
    )
    return DocumentBlocks(
        bucketed_df.drop("size"), bucketed_df.agg(F.sum("size")).first()[0] or 0
    )


def choose_bucket_count(df: DataFrame) -> int:
    """Choose one bucket per input partition, but at least enough to use all cores."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def store_bucketed(df: DataFrame, key: str, num_buckets: int, label: str) -> DataFrame:
    """Write to shared scratch space, bucketed by ``key`` for shuffle-free joins and grouping."""
    spark = df.sparkSession
    table_name = f"meterlink_{label}_{uuid.uuid4().hex}"
    path = Folder(spark, new_scratch_path(spark, label)).uri
    # Bucketed writes require a catalog table. The table is external, so dropping it keeps the files.
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=path
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
