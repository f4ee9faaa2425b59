"""Apply vectorised Python functions to a DataFrame in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlink.llm.arrays import slice_by_size, run_offsets
from meterlink.llm.columns import sanitized_text, with_struct_fields

T = TypeVar("T")

# Limit the text per batch, since vectorised operations use tens of bytes of memory per input byte.
BATCH_BYTES = 1 << 20
# Per-row overhead added to the text size, which also caps the number of rows per batch.
ROW_BYTES = 256


def with_python_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    inputs: Sequence[Column] = (),
    step_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add columns computed row-wise by an Arrow UDF. Only the input columns leave the JVM.

    Args:
        df: Input DataFrame. Existing columns with the same name as a new column are replaced.
        func: Takes one Arrow array per input, batched to about ``step_bytes`` of the first input,
            and returns one array or list per new column.
        schema: DDL schema of the new columns.
        inputs: Columns to pass to ``func``. Defaults to :func:`sanitized_text`.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_size(_sizes(columns[0]) + ROW_BYTES, step_bytes):
                results = func(*(column[row_slice] for column in columns))
                yield build_record_batch(results, arrow_schema).to_struct_array()

    udf = arrow_udf(process_batches, output_schema)
    return with_struct_fields(
        df, udf(struct(*(inputs or [sanitized_text()]))), output_schema.names
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema to an Arrow schema. Call this on the driver, before tasks start."""
    return to_arrow_schema(StructType.fromDDL(schema))


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain sequences of columns."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield build_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *inputs: Any
) -> Callable[[], T]:
    """Broadcast ``inputs`` and return a getter that calls ``factory`` once per Python worker.

    The inputs must be small enough to broadcast. Workers retain broadcast values between tasks, so
    the object and its caches are reused across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["inputs"])
        return cache["built"]

    return get_or_create


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream the groups of a partition sorted by an integer key, without buffering them."""

    def split_batches_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys)):
                yield int(keys[start]), batch.slice(start, end - start)

    for key_value, group in groupby(split_batches_by_key(), itemgetter(0)):
        yield key_value, map(itemgetter(1), group)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, row_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to ``max_bytes``, measured on a string or binary column."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = _sizes(batch[column]) + row_bytes
        for row_slice in slice_by_size(sizes, max_bytes):
            step_bytes = sizes[row_slice].sum()
            if buffer and buffered_bytes + step_bytes > max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[row_slice])
            buffered_bytes += step_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _sizes(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy()
