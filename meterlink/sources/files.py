"""Distribute files across tasks and read them as streams.

A *manifest* is a DataFrame with one row per file. The row holds the bytes inline in ``content``,
or points to a ``path`` on shared storage, or to a ``member_index`` within the ZIP file at that
path. If it also points to an extracted ``copy``, that is read instead.
"""

from __future__ import annotations

import io
import math
import shutil
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from typing import Any, BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlink.folders import Folder
from meterlink.runtime import materialize, new_scratch_path, ensure_min_parallelism

READ_BYTES = 256 * 1024
MIN_TASK_BYTES = 2 * 1024 * 1024
MAX_TASK_BYTES = 512 * 1024 * 1024

# An output Arrow batch is flushed at this many rows or after this many reads. The read limit
# keeps a few very long values from producing a large batch.
_BATCH_ROWS = 8192
_BATCH_READS = 256
# Size limit for an input batch. A worker holds two batches while it receives the next.
_MAX_INPUT_BATCH_BYTES = 4 * 1024 * 1024
_INPUT_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class StorageError(Exception):
    """A file could not be read from storage. Unlike file corruption, this is retryable."""


class CorruptArchiveError(Exception):
    """A ZIP file or one of its members cannot be read in full."""


@contextmanager
def _translate_zip_errors() -> Iterator[None]:
    """Re-raise everything except storage and memory errors as :class:`CorruptArchiveError`.

    The catch is broad because corrupt ZIP data raises many different exception types.
    """
    try:
        yield
    except (StorageError, MemoryError):
        raise
    except Exception as exc:
        raise CorruptArchiveError(f"{type(exc).__name__}: {exc}") from exc


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":/")
    if not rest or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest or uri).lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}:/{quote(rest, safe='/:@')}")


class _StoredFile(io.RawIOBase):
    """A seekable file that raises :class:`StorageError` to tell I/O failures from corruption."""

    def __init__(self, uri: str) -> None:
        super().__init__()
        self._position = 0
        try:
            filesystem, path = _resolve_filesystem(uri)
            self._file = filesystem.open_input_file(path)
            self._size = self._file.size()
        except (OSError, pa.ArrowException) as exc:
            raise StorageError(f"cannot open {uri}: {exc}") from exc

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        if bytes_to_read <= 0:
            return 0
        try:
            data = self._file.read_at(bytes_to_read, self._position)
        except (OSError, pa.ArrowException) as exc:
            raise StorageError(str(exc)) from exc
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


class _ZipMember(io.BufferedIOBase):
    """A member of a ZIP file, whose CRC is verified once it is fully read."""

    def __init__(self, archive: zipfile.ZipFile, index: int) -> None:
        super().__init__()
        with _translate_zip_errors():
            self._stream = archive.open(archive.infolist()[index])

    def read(self, size: int | None = -1) -> bytes:
        with _translate_zip_errors():
            return self._stream.read(size)


def drain(stream: BinaryIO) -> None:
    """Read a stream to EOF, discarding the data."""
    while stream.read(READ_BYTES):
        pass


def open_file(uri: str) -> BinaryIO:
    """Open a file on shared storage from within a task."""
    return io.BufferedReader(_StoredFile(uri), READ_BYTES)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file from within a task, using a temporary name until it is complete."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(temp_path, None) as stream:
        yield stream
    filesystem.move(temp_path, path)


class FileOpener:
    """Opens the files in a manifest within a task, caching the most recent ZIP archive."""

    def __init__(self) -> None:
        self._open_files = ExitStack()
        self._archives: dict[str, zipfile.ZipFile] = {}

    def open(self, file: dict[str, Any]) -> BinaryIO:
        if "content" in file:
            return io.BytesIO(file["content"])
        if file.get("copy"):
            return self.open({"path": file["copy"]})
        if file.get("member_index") is None:
            return open_file(file["path"])
        return _ZipMember(self.archive(file["path"]), file["member_index"])

    def archive(self, path: str) -> zipfile.ZipFile:
        if path not in self._archives:
            self.close()
            stream = self._open_files.enter_context(self.open({"path": path}))
            with _translate_zip_errors():
                self._archives[path] = self._open_files.enter_context(
                    zipfile.ZipFile(stream)
                )
        return self._archives[path]

    def close(self) -> None:
        self._archives.clear()
        self._open_files.close()


FileReader = Callable[[dict[str, Any], FileOpener], Iterable[list]]


@contextmanager
def few_files_at_a_time(manifest: DataFrame) -> Iterator[None]:
    """Temporarily limit the size of the Arrow batches that send inline ``content`` to Python.

    Spark only has a session-wide setting for this, which it reads when an action starts. An
    existing session limit is left unchanged. A file larger than the limit is still sent whole.
    """
    conf = manifest.sparkSession.conf
    with ExitStack() as cleanup:
        if (
            "content" in manifest.columns
            and conf.get(_INPUT_BATCH_CONFIG_KEY, None) is None
        ):
            conf.set(_INPUT_BATCH_CONFIG_KEY, _MAX_INPUT_BATCH_BYTES)
            cleanup.callback(conf.unset, _INPUT_BATCH_CONFIG_KEY)
        yield


def _iter_manifest_rows(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    """Yield the rows of a batch as dicts, copying ``content`` lazily, one file at a time."""
    if "content" not in batch.schema.names:
        yield from batch.to_pylist()
        return
    metadata = batch.select([name for name in batch.schema.names if name != "content"])
    for file, content in zip(metadata.to_pylist(), batch["content"], strict=True):
        yield file | {"content": content.as_py()}


def scan_files(
    manifest: DataFrame,
    reader: FileReader,
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``reader`` on every file and return the rows it yields, in bounded Arrow batches.

    If the manifest may have ``content``, run actions on the result in :func:`few_files_at_a_time`.

    Args:
        manifest: The files to read.
        reader: Takes a manifest row and an opener; yields lists of tuples or dicts.
        schema: The schema of those tuples or dicts, as DDL.
        keep: Manifest columns to pass through to each row; by default all but ``content``.
    """
    keep = (
        [c for c in manifest.columns if c != "content"] if keep is None else list(keep)
    )
    reader_schema = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(reader_schema))

    def build_output_batch(
        batch: pa.RecordBatch, file_indices: list[int], rows: list
    ) -> pa.RecordBatch:
        passthrough = batch.select(keep).take(pa.array(file_indices, pa.int32()))
        reader_columns = pa.array(rows, arrow_type).flatten()
        return pa.record_batch(
            [*passthrough.columns, *reader_columns], names=[*keep, *reader_schema.names]
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(FileOpener()) as opener:
            for batch in batches:
                file_indices, rows, read_count = [], [], 0
                for file_index, file in enumerate(_iter_manifest_rows(batch)):
                    for new_rows in reader(file, opener):
                        file_indices += [file_index] * len(new_rows)
                        rows += new_rows
                        read_count += 1
                        if rows and (
                            len(rows) >= _BATCH_ROWS or read_count >= _BATCH_READS
                        ):
                            yield build_output_batch(batch, file_indices, rows)
                            file_indices, rows, read_count = [], [], 0
                if rows:
                    yield build_output_batch(batch, file_indices, rows)

    passthrough_fields = [manifest.schema[column] for column in keep]
    return manifest.mapInArrow(
        scan_partition, StructType([*passthrough_fields, *reader_schema])
    )


def list_files(
    spark: SparkSession, folder: str, pattern: str, stream: bool = False
) -> DataFrame:
    """List the ``path``, ``modificationTime`` and ``length`` of matching files under a folder.

    Empty files are omitted in streaming mode.
    """
    reader = spark.readStream if stream else spark.read
    listing = reader.load(
        folder,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    if stream:
        return listing.drop("content")
    # Empty files must be reported too. Spark's scan skips them, but its file index includes them.
    uris = listing.inputFiles()
    indexed_files = pa.table({"uri": uris, "decoded": list(map(unquote, uris))})
    return (
        spark.createDataFrame(indexed_files, "uri string, decoded string")
        .join(
            listing.drop("content").withColumn("uri", input_file_name()), "uri", "left"
        )
        .selectExpr(
            "nvl(path, decoded) AS path", "modificationTime", "nvl(length, 0) AS length"
        )
    )


def task_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the task count: up to one per core, or more if tasks would exceed the size limit."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / MIN_TASK_BYTES)
    )
    return max(1, usable_cores, math.ceil(total_bytes / MAX_TASK_BYTES))


def total_size(manifest: DataFrame) -> int:
    """Return the sum of a manifest's ``size_bytes``."""
    return manifest.agg(F.sum("size_bytes")).first()[0] or 0


def repartition_manifest(
    manifest: DataFrame, total_bytes: int, order: Sequence[str] = ()
) -> DataFrame:
    """Distribute files across tasks, partitioning archive blocks and file splits independently."""
    if "content" in manifest.columns:
        return ensure_min_parallelism(manifest)
    partition_columns = [
        c for c in ("path", "block", "copy", "piece") if c in manifest.columns
    ]
    num_partitions = task_count(manifest.sparkSession, total_bytes)
    return manifest.repartition(
        num_partitions, *partition_columns
    ).sortWithinPartitions(*order, *partition_columns)


def land_files(
    manifest: DataFrame,
    id_columns: Sequence[str],
    suffix: str,
    path_column: str = "path",
) -> DataFrame:
    """Copy each file to its own scratch file, named after its integer ``id_columns``.

    A file gets its final name only when complete, so task retries are safe. Returns the manifest
    with the new location in ``path_column`` and with ``size_bytes`` instead of ``content``. A
    corrupt archive member gets a null location and size 0.
    """
    spark = manifest.sparkSession
    target = Folder(spark, new_scratch_path(spark, "files"))
    target.create()
    uri = target.uri

    def copy_file(file: dict[str, Any], opener: FileOpener) -> Iterator[list]:
        name = "_".join(f"{file[column]:d}" for column in id_columns)
        location = f"{uri}/{name}{suffix}"
        try:
            with opener.open(file) as source, create_file(location) as stream:
                shutil.copyfileobj(source, stream, READ_BYTES)
                size = stream.tell()
        except CorruptArchiveError:
            location, size = None, 0
        yield [(location, size)]

    passthrough_columns = [
        c for c in manifest.columns if c not in ("content", path_column, "size_bytes")
    ]
    landed = scan_files(
        manifest,
        copy_file,
        f"{path_column} string, size_bytes bigint",
        passthrough_columns,
    )
    with few_files_at_a_time(manifest):
        return materialize(landed, "manifest")
