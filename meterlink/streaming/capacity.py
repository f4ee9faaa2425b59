"""Incrementally update each meter's solar unit count and capacity from streamed unit records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from meterlink.datasets import SEL, SOLAR_UNITS, UNIT_ID, build_table_schema
from meterlink.functions.values import parse_number, total
from meterlink.operators.joins import skew_aware_join
from meterlink.operators.merge import get_latest_records, get_precedence_columns
from meterlink.operators.rollup import DEFAULT_RULE, aggregate_meter_locations
from meterlink.registry import Registry
from meterlink.runtime import run_concurrently, materialize, scratch_scope
from meterlink.sinks.warehouse import Warehouse
from meterlink.streaming.upserts import STREAMED, outranks_stored

METER_CAPACITY = "meter_solar_capacity"
METER_LINKS = "meter_solar_links"
UNIT_STATES = "solar_unit_states"

_POWER_COLUMN = "bruttoleistung_raw"
_PRECEDENCE_COLUMNS = get_precedence_columns(SOLAR_UNITS, through=_POWER_COLUMN)
_TOTAL_TYPE = f"decimal(38,{DEFAULT_RULE.scale})"
_TOTALS_SCHEMA = (
    f"melo string, solar_units bigint, total_solar_kwp {_TOTAL_TYPE}, "
    f"last_change struct<states: string, units: bigint, kw: {_TOTAL_TYPE}>"
)


def track_meter_capacity(
    solar_records: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Apply each micro-batch's deltas to the stored meter totals.

    The first run bootstraps units and meters from the current tables; meter-to-location links are
    fixed from then on. A unit whose location or power changes is subtracted from its old meters
    and added to its new ones, so locations are never re-aggregated.

    Totals are committed before unit states and record the state snapshot that their last delta was
    based on. If that snapshot is still current, the job crashed between the two commits, and the
    next batch rolls back the delta first. Recovery does not rely on batch IDs or the checkpoint.
    """
    state_schema = build_table_schema([UNIT_ID, *_PRECEDENCE_COLUMNS]).add(
        STREAMED, "boolean"
    )
    warehouse.ensure(UNIT_STATES, state_schema, UNIT_ID)
    warehouse.ensure(METER_LINKS, "sel string, melo string, connections bigint")
    warehouse.ensure(METER_CAPACITY, _TOTALS_SCHEMA)
    if warehouse.read(METER_CAPACITY).isEmpty():
        _bootstrap_from_current_tables(warehouse)

    def process_batch(batch: DataFrame, _: int) -> None:
        states = warehouse.read(UNIT_STATES)
        links = warehouse.read(METER_LINKS)
        incoming = get_latest_records(batch, SOLAR_UNITS, _POWER_COLUMN).withColumn(
            STREAMED, lit(True)
        )
        changes = (
            incoming.alias("incoming")
            .join(states.alias("stored"), UNIT_ID, "left")
            .filter(outranks_stored(_PRECEDENCE_COLUMNS))
            .selectExpr(
                "incoming.*",
                f"stored.{SEL} AS old_sel",
                f"stored.{_POWER_COLUMN} AS old_power",
            )
        )
        unpivot_expr = f"stack(2, {SEL}, {_POWER_COLUMN}, 1, old_sel, old_power, -1) AS (sel, power, sign)"
        with scratch_scope(warehouse.spark):
            changes = materialize(changes, "changes")
            deltas = _aggregate_by_meter(
                links, changes.selectExpr(unpivot_expr), "inner"
            )
            unchanged = states.join(changes, UNIT_ID, "left_anti")
            snapshot_id = warehouse.path(UNIT_STATES).rpartition("/")[2]
            tables = {
                METER_CAPACITY: _apply_deltas(
                    warehouse.read(METER_CAPACITY), deltas, snapshot_id
                ),
                UNIT_STATES: unchanged.unionByName(changes.select(*states.columns)),
            }
            _write_and_commit_in_order(warehouse, tables)

    return solar_records.writeStream.foreachBatch(process_batch)


def _bootstrap_from_current_tables(warehouse: Warehouse) -> None:
    links = aggregate_meter_locations(Registry(warehouse.read).connections)
    units = warehouse.read(SOLAR_UNITS.current_table)
    signed_units = units.selectExpr(
        f"{SEL} AS sel", f"{_POWER_COLUMN} AS power", "1 AS sign"
    )
    tables = {
        METER_LINKS: links,
        UNIT_STATES: units.select(UNIT_ID, SEL, _POWER_COLUMN),
        METER_CAPACITY: _aggregate_by_meter(links, signed_units, "left"),
    }
    _write_and_commit_in_order(warehouse, tables)


def _write_and_commit_in_order(
    warehouse: Warehouse, tables: dict[str, DataFrame]
) -> None:
    write_tasks = [
        partial(warehouse.prepare, table, df) for table, df in tables.items()
    ]
    for snapshot in run_concurrently(warehouse.spark, write_tasks):
        warehouse.commit(snapshot)


def _aggregate_by_meter(
    links: DataFrame, signed_units: DataFrame, how: str
) -> DataFrame:
    """Sum signed unit counts and capacity per meter, using the same rules as the summary."""
    location_totals = signed_units.groupBy("sel").agg(
        F.sum("sign").alias("units"),
        F.sum(col("sign") * parse_number("power", DEFAULT_RULE.scale)).alias("kw"),
    )
    return (
        skew_aware_join(links, location_totals, "sel", how)
        .groupBy("melo")
        .agg(
            total("units").alias("solar_units"),
            total(expr("kw * connections")).cast(_TOTAL_TYPE).alias("total_solar_kwp"),
        )
    )


def _apply_deltas(totals: DataFrame, deltas: DataFrame, snapshot_id: str) -> DataFrame:
    """Add ``deltas`` to the totals, rolling back any earlier delta from the same state snapshot."""
    uncommitted = when(col("last_change.states") == snapshot_id, col("last_change"))
    last_change = struct(lit(snapshot_id).alias("states"), "units", "kw")

    def adjust_total(column: str, delta: str) -> Column:
        zero = lit(0)
        return col(column) - coalesce(uncommitted[delta], zero) + coalesce(delta, zero)

    return totals.join(deltas.toDF("melo", "units", "kw"), "melo", "left").select(
        "melo",
        adjust_total("solar_units", "units").alias("solar_units"),
        adjust_total("total_solar_kwp", "kw").alias("total_solar_kwp"),
        when(isnotnull("units"), last_change).alias("last_change"),
    )
