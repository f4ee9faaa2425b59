"""Spark runtime utilities: session configuration, shared scratch space and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlink.folders import Folder

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # IDs share long prefixes and sort slowly, so prefer shuffled hash joins for small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state grows with the registry, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load has more stages than the default codegen cache holds, so every batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def session_builder(app_name: str = "meterlink") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The library also works with any session."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder, inside ``spark.checkpoint.dir``, that every executor can reach."""
    return f"{_scope.get() or _scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch data in a new directory that is deleted on exit.

    For jobs that persist results elsewhere. DataFrames on scratch data must not outlive the block.
    """
    root = Folder(spark, _scratch_root(spark))
    name = f"job-{uuid.uuid4().hex}"
    with ExitStack() as cleanup:
        cleanup.callback(root.remove, name)
        cleanup.callback(_scope.reset, _scope.set(f"{root.uri}/{name}"))
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def at_scope_exit(callback: Callable[[], object]) -> None:
    """Register an exit callback on the enclosing :func:`scratch_scope`. No-op outside a scope."""
    if (cleanup := _cleanup.get()) is not None:
        cleanup.callback(callback)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics for choosing a join strategy.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_counted(
    rows: DataFrame, label: str, *counts: Column
) -> tuple[DataFrame, list[int]]:
    """Like :func:`materialize`, but also observe the given aggregates (default: the row count)."""
    observation = Observation()
    metrics = {
        f"count_{index}": count for index, count in enumerate(counts or [F.count("*")])
    }
    observed = rows.observe(
        observation, *[count.alias(name) for name, count in metrics.items()]
    )
    materialized = materialize(observed, label)
    return materialized, [observation.get.get(name) or 0 for name in metrics]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so none waits on another's straggler tasks."""
    return [future.result() for future in run_concurrently_as_futures(spark, actions)]


def run_concurrently_as_futures(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[Future[T]]:
    """Like :func:`run_concurrently`, but return completed futures holding each result or error."""
    with ThreadPoolExecutor() as pool:
        return [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def _scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="meterlink-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return root.rstrip("/")
