"""Upsert staged runs into a current table with one row per key. Rows are never deleted.

A run may contain duplicate keys. Deduplication keeps the row with the lexicographically greatest
``source_file``, breaking ties by the greatest hash and then the greatest remaining columns. That
row is written if its key is new or its hash differs from the stored one. Only hashes are compared,
so the last load wins even if its export is older.

Change detection uses only keys, lineage and hashes. Business columns are shuffled only for the rows
that are written, and if those are few the current table is copied without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from meterlink.datasets import AUDIT_TIMESTAMP_COLUMNS, Dataset
from meterlink.functions.text import is_not_blank, empty_if_null, quoted, record_hash
from meterlink.operators.joins import skew_aware_join, union_all
from meterlink.runtime import materialize, materialize_counted

_CREATED, _UPDATED = AUDIT_TIMESTAMP_COLUMNS
_HASH_DIFFERS = "coalesce(stored.record_hash, '') <> incoming.record_hash"


def get_precedence_columns(dataset: Dataset, through: str | None = None) -> list[str]:
    """Return the columns used to rank rows with the same key, in precedence order.

    ``through`` names the last column the caller needs. Later columns cannot affect the earlier
    values of the top-ranked row, so they can be dropped before the shuffle.
    """
    columns = [
        "run_id",
        "source_file",
        "record_hash",
        "export_date",
        *dataset.columns[1:],
    ]
    return columns if through is None else columns[: columns.index(through) + 1]


def get_merge_candidates(
    staged: DataFrame, dataset: Dataset, through: str | None = None, *extra_columns: str
) -> DataFrame:
    """Return the staged rows with a non-blank key, hashed and with columns in precedence order."""
    keyed = staged.filter(is_not_blank(dataset.key))
    if "record_hash" not in keyed.columns:
        keyed = keyed.withColumn("record_hash", record_hash(dataset.columns))
    return keyed.selectExpr(
        *map(
            quoted,
            [dataset.key, *get_precedence_columns(dataset, through), *extra_columns],
        )
    )


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], *constant_columns: str
) -> DataFrame:
    """Return each key's greatest row, comparing columns left to right, and its ``staged_rows`` count.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    ``constant_columns`` must be constant within a key and are passed through without comparison.
    """
    ordering_sql = ", ".join(
        quoted(c) for c in rows.columns if c not in (*keys, *constant_columns)
    )
    max_row = expr(f"max(struct({ordering_sql})) AS winner")
    passthrough_aggs = [first(column).alias(column) for column in constant_columns]
    return (
        rows.groupBy(*keys)
        .agg(max_row, count("*").alias("staged_rows"), *passthrough_aggs)
        .select(*keys, "winner.*", "staged_rows", *constant_columns)
    )


def deduplicate_per_run(
    staged: DataFrame, dataset: Dataset, through: str | None = None
) -> DataFrame:
    """Return the top-ranked row per run and key, with the original row count as ``staged_rows``."""
    return get_max_row_per_key(
        get_merge_candidates(staged, dataset, through), [dataset.key, "run_id"]
    )


def get_latest_records(
    staged: DataFrame, dataset: Dataset, through: str | None = None
) -> DataFrame:
    """Return each key's top-ranked row from the latest run that contains the key."""
    return get_max_row_per_key(
        get_merge_candidates(staged, dataset, through), [dataset.key]
    ).drop("staged_rows")


def merge_runs(
    current: DataFrame,
    staged: DataFrame,
    dataset: Dataset,
    clock: datetime,
    *,
    touch_unchanged: bool = False,
    through: str | None = None,
    one_run: bool = False,
    bucketed: bool = False,
) -> DataFrame:
    """Merge all staged runs in one pass, as if they were applied sequentially in ``run_id`` order.

    Returns ``current`` itself if nothing is written.

    Args:
        touch_unchanged: Write every staged key, so that lineage means "last seen".
        through: Drop the business columns after this one.
        one_run: Whether ``staged`` is known to contain a single run, which saves a shuffle.
        bucketed: Whether ``current`` is bucketed by its key.
    """
    key = dataset.key
    if through is not None:
        current = current.drop(
            *set(get_precedence_columns(dataset)).difference(
                get_precedence_columns(dataset, through)
            )
        )
    if touch_unchanged:
        return _upsert_all(current, staged, dataset, clock, through, bucketed)
    if one_run:
        candidates = get_latest_records(staged, dataset, "record_hash")
        update_condition = expr(_HASH_DIFFERS)
    else:
        candidates = _get_latest_changes(staged, dataset)
        update_condition = expr(f"_earlier_hash IS NOT NULL OR {_HASH_DIFFERS}")
    changes = _select_rows_to_write(
        current, candidates, key, update_condition, get_precedence_columns(dataset)
    )
    lineage = struct("run_id", "source_file").alias("_origin")
    writes, (num_writes,) = materialize_counted(
        changes.select(key, lineage, "_kept"), "writes"
    )
    if not num_writes:
        return current

    source_rows = skew_aware_join(
        staged.select("*", lineage), writes, [key, "_origin"], "inner"
    )
    rows = get_max_row_per_key(
        get_merge_candidates(source_rows, dataset, through, "_kept"), [key], "_kept"
    )
    return _write(current, rows, writes.select(key), clock, bucketed)


def upsert(
    current: DataFrame,
    incoming: DataFrame,
    key: str,
    clock: datetime,
    update_condition: Column,
    bucketed: bool = False,
) -> DataFrame:
    """Insert a batch's new keys and update existing ones where ``update_condition`` is true.

    Both sides must have one row per key; the condition refers to them as ``stored`` and
    ``incoming``. A written row takes all incoming values, including nulls. Its creation time is
    preserved, as are columns that exist only in ``current``. Returns ``current`` itself if nothing
    is written.
    """
    incoming = materialize(incoming, "incoming")
    matched = current.join(incoming.select(key), key, "left_semi")
    changes = _select_rows_to_write(
        matched, incoming, key, update_condition, incoming.columns
    )
    writes, (num_writes,) = materialize_counted(changes, "writes")
    return (
        _write(current, writes, writes.select(key), clock, bucketed)
        if num_writes
        else current
    )


def _upsert_all(
    current: DataFrame,
    staged: DataFrame,
    dataset: Dataset,
    clock: datetime,
    through: str | None,
    bucketed: bool,
) -> DataFrame:
    """Upsert every key's latest record. Without change detection, ``staged`` is shuffled once."""
    keys = staged.select(dataset.key).filter(is_not_blank(dataset.key))
    if keys.isEmpty():
        return current
    latest = get_latest_records(staged, dataset, through)
    rows = _select_rows_to_write(
        current, latest, dataset.key, lit(True), get_precedence_columns(dataset)
    )
    return _write(current, rows, keys.distinct(), clock, bucketed)


def _get_latest_changes(staged: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each key's latest deduplicated row whose hash differs from the previous run's.

    After any run, a key's stored hash equals that of its deduplicated row, so this is the key's
    last write. The previous hash is returned as ``_earlier_hash``; the stored hash matters only if
    no earlier run contains the key.
    """
    run_window = Window.partitionBy(dataset.key).orderBy("run_id")
    return (
        deduplicate_per_run(staged, dataset, "record_hash")
        .drop("staged_rows")
        .withColumn("_earlier_hash", lag("record_hash").over(run_window))
        .filter("NOT _earlier_hash <=> record_hash")
        .withColumn("_later_run", lead("run_id").over(run_window))
        .filter("_later_run IS NULL")
    )


def _select_rows_to_write(
    current: DataFrame,
    incoming: DataFrame,
    key: str,
    update_condition: Column,
    update_columns: Sequence[str],
) -> DataFrame:
    """Select the incoming rows to write. ``_kept`` holds preserved values, or null for a new key."""
    replaced_columns = {column.lower() for column in (key, *update_columns, _UPDATED)}
    preserved_columns = [
        f"stored.{quoted(c)}"
        for c in current.columns
        if c.lower() not in replaced_columns
    ]
    join_condition = expr(f"stored.{quoted(key)} = incoming.{quoted(key)}")
    key_exists = expr(f"stored.{quoted(key)} IS NOT NULL")
    return (
        incoming.alias("incoming")
        .join(current.alias("stored"), join_condition, "left")
        .filter(~key_exists | update_condition)
        .select(
            "incoming.*", when(key_exists, struct(*preserved_columns)).alias("_kept")
        )
    )


def _write(
    current: DataFrame,
    rows: DataFrame,
    keys: DataFrame,
    clock: datetime,
    bucketed: bool,
) -> DataFrame:
    """Upsert ``rows`` into ``current``. Their ``keys`` come from a stored table of known size."""
    (key,), incoming_columns = keys.columns, {column.lower() for column in rows.columns}
    audit_exprs = {
        _CREATED: f"if(_kept IS NULL, _clock, _kept.{_CREATED})",
        _UPDATED: "_clock",
    }

    def build_select_expr(column: str) -> str:
        source_expr = (
            quoted(column)
            if column.lower() in incoming_columns
            else f"_kept.{quoted(column)}"
        )
        return f"{audit_exprs.get(column.lower(), source_expr)} AS {quoted(column)}"

    upserted = rows.withColumn("_clock", lit(clock)).selectExpr(
        *map(build_select_expr, current.columns)
    )
    if not bucketed:
        unchanged = current.join(keys, key, "left_anti")
        return upserted.unionByName(unchanged)
    # Shuffle the upserted rows into their buckets, so that each bucket remains a single file.
    stored, incoming = (
        df.select(key, struct("*").alias(name))
        for df, name in ((current, "_stored"), (upserted, "_written"))
    )
    merged_row = coalesce("_written", "_stored").alias("_row")
    return stored.join(incoming, key, "full").select(merged_row).select("_row.*")


def build_merge_log(
    current: DataFrame, deduplicated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each run's deduplicated rows with the action a sequential merge would take.

    The ``action`` is ``inserted``, ``updated`` or ``unchanged``. The rows of ``current`` are
    included as ``stored``, with a null ``run_id`` that sorts first. A key has at most one row per
    run, which bounds the partition size of every window over the log.
    """
    common_columns = [
        c for c in deduplicated.columns if c in current.columns and c != "run_id"
    ]
    stored_hash = lag(empty_if_null("record_hash")).over(
        Window.partitionBy(*keys).orderBy("run_id")
    )
    return union_all([deduplicated, current.select(*common_columns)]).withColumn(
        "action",
        when(isnull("run_id"), "stored")
        .when(stored_hash.isNull(), "inserted")
        .when(stored_hash != col("record_hash"), "updated")
        .otherwise("unchanged"),
    )
