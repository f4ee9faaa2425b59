"""Customer match rates and how they change between loads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lead,
    least,
    left,
    lit,
    row_number,
)

from meterlink.datasets import (
    CONNECTIONS,
    SAN,
    SEL,
    SOLAR_UNITS,
    STORAGE_UNITS,
    Dataset,
)
from meterlink.functions.text import (
    null_if_blank,
    is_not_blank,
    empty_if_null,
    strip,
    text_hash,
)
from meterlink.functions.values import parse_postcode
from meterlink.operators.fingerprints import Tables
from meterlink.operators.joins import skew_aware_join, union_all
from meterlink.operators.matching import (
    STATUSES,
    classify_customers,
    count_customers_by_code,
    meter_status_sql,
    get_meter_statuses,
)
from meterlink.operators.merge import build_merge_log, merge_runs, deduplicate_per_run
from meterlink.registry import select_connections, union_units
from meterlink.runtime import materialize

# The last business column in each dataset that is needed to join customers to units.
_LAST_LINK_COLUMN = {CONNECTIONS: "melo", SOLAR_UNITS: SEL, STORAGE_UNITS: SEL}


def status_report(classified: DataFrame) -> DataFrame:
    """Count customers, accounts and metering codes by match status, per postcode zone and ``ALL``."""
    zone = coalesce(left(parse_postcode(strip("abn_plz")), lit(2)), lit("unknown"))
    return (
        classified.withColumn("zone", explode(array(zone, lit("ALL"))))
        .groupBy("zone", "match_status")
        .agg(
            count("*").alias("customers"),
            count_distinct(null_if_blank("crm_account_id")).alias("accounts"),
            count_distinct(null_if_blank("meteringcode")).alias("meter_codes"),
        )
        .withColumn(
            "share", expr("customers / sum(customers) OVER (PARTITION BY zone)")
        )
    )


def status_sample(
    customers: DataFrame, statuses: DataFrame, sample_size: int = 100
) -> DataFrame:
    """Sample up to ``sample_size`` distinct (metering code, customer ID) pairs per match status.

    Pairs are ranked by hash, so the sample is deterministic. Each task shuffles only its local top N.
    """
    key_columns = ["meteringcode", "crm_customer_id"]
    classified = classify_customers(customers.select(*key_columns).distinct(), statuses)
    classified = materialize(
        classified.select(*key_columns, "match_status"), "classified"
    )
    hash_window = Window.partitionBy("match_status").orderBy(
        text_hash(key_columns), *key_columns
    )
    populations = classified.groupBy("match_status").agg(count("*").alias("population"))
    rank = row_number().over(hash_window).alias("sample_rank")
    return (
        classified.select("match_status", rank, *key_columns)
        .filter(col("sample_rank") <= sample_size)
        # Safe to broadcast: one row per status.
        .join(broadcast(populations), "match_status")
        .withColumn("weight", col("population") / least("population", lit(sample_size)))
    )


def status_changes(
    customers: DataFrame, current_tables: Tables, stage_tables: Tables
) -> DataFrame:
    """Return the customer rows whose status would change if all staged runs were merged."""
    now = datetime.now(UTC)
    merged_tables = {
        dataset: merge_runs(
            current_tables[dataset],
            stage_tables[dataset],
            dataset,
            now,
            through=last_column,
        )
        for dataset, last_column in _LAST_LINK_COLUMN.items()
    }

    def get_status_snapshot(prefix: str, tables: Tables) -> DataFrame:
        units = union_units(solar=tables[SOLAR_UNITS], storage=tables[STORAGE_UNITS])
        # Status depends only on unit counts, so the capacity column was excluded from the merge.
        units = units.withColumn("bruttoleistung_raw", lit(None).cast("string"))
        return get_meter_statuses(
            select_connections(tables[CONNECTIONS]), units
        ).selectExpr(
            "melo AS meteringcode",
            f"match_status AS {prefix}_status",
            f"solar_units + storage_units AS {prefix}_units",
        )

    changed_meters = (
        get_status_snapshot("old", current_tables)
        .join(get_status_snapshot("new", merged_tables), "meteringcode", "full")
        .fillna("NO_MATCH", ["old_status", "new_status"])
        .fillna(0, ["old_units", "new_units"])
        .filter("old_status <> new_status")
    )
    id_columns = ["meteringcode", "crm_customer_id", "crm_account_id"]
    return skew_aware_join(
        customers.select(*id_columns), changed_meters, "meteringcode", "inner"
    ).select(*id_columns, "old_status", "new_status", "old_units", "new_units")


def status_trend(
    customers: DataFrame, current_tables: Tables, stage_tables: Tables
) -> DataFrame:
    """Count customers per status as of each staged run, with the change from the previous run.

    Meter statuses are derived from validity interval boundaries instead of rebuilding a snapshot
    for each run, so the cost scales only with the number of changes. A null ``run_id``
    represents the baseline before the first staged run.
    """
    transitions = _get_status_transitions(current_tables, stage_tables).join(
        count_customers_by_code(customers).toDF("melo", "customers"), "melo"
    )
    runs = union_all(
        stage.select("run_id") for stage in stage_tables.values()
    ).distinct()
    deltas = union_all(
        [
            # Every customer starts as unmatched, then follows their meter's status transitions.
            customers.selectExpr(
                "if(meteringcode IS NULL, 'CUSTOMER_NO_MELO', 'NO_MATCH') AS match_status",
                "1L AS change",
            ),
            transitions.selectExpr(
                "run_id",
                "stack(2, status, customers, earlier_status, -customers) AS (match_status, change)",
            ),
            runs.select(
                "run_id",
                explode(lit(list(STATUSES))).alias("match_status"),
                lit(0).alias("change"),
            ),
        ]
    )
    running_total = F.sum("change").over(
        Window.partitionBy("match_status").orderBy("run_id")
    )
    return (
        deltas.groupBy("run_id", "match_status")
        .agg(F.sum("change").alias("change"))
        .select("run_id", "match_status", running_total.alias("customers"), "change")
        .filter("run_id IS NOT NULL")
    )


def _get_status_transitions(current_tables: Tables, stage_tables: Tables) -> DataFrame:
    """Return one row per meter and run where ``status`` differs from ``earlier_status``."""
    units = union_all(
        _get_record_versions(current_tables, stage_tables, d)
        for d in (SOLAR_UNITS, STORAGE_UNITS)
    )
    units_with_location = units.filter("sel IS NOT NULL").withColumn("units", lit(1))
    occupied_intervals = (
        _running_counts(units_with_location, "sel", "units")
        .withColumn(
            "until", lead("run_id").over(Window.partitionBy("sel").orderBy("run_id"))
        )
        .filter("units > 0")
        .selectExpr(
            "sel", "run_id AS occupied_since", "until AS occupied_until", "units"
        )
    )
    connections = _get_record_versions(
        current_tables, stage_tables, CONNECTIONS
    ).filter(is_not_blank("melo"))
    # The join duplicates a connection point for each interval in which its location has units.
    # This fan-out is harmless because status depends only on whether each count is positive.
    intervals = skew_aware_join(
        connections.withColumn("sel", empty_if_null("sel")), occupied_intervals, "sel"
    ).selectExpr(
        "melo",
        f"""stack(2, since, until, 1, int(trim(sel) <> ''), int(trim({SAN}) <> ''), 0,
                     greatest(since, occupied_since), least(until, occupied_until),
                     0, 0, 0, int(units IS NOT NULL))
            AS (since, until, points, sels, sans, equipped)""",
    )
    intervals = intervals.filter("(since >= until) IS NOT TRUE")
    known_meter_status_sql = meter_status_sql("sels > 0", "sans > 0", "equipped > 0")
    status_sql = f"if(points > 0, {known_meter_status_sql}, 'NO_MATCH')"
    run_window = Window.partitionBy("melo").orderBy("run_id")
    return (
        _running_counts(intervals, "melo", "points", "sels", "sans", "equipped")
        .withColumn("status", expr(status_sql))
        .withColumn("earlier_status", lag("status", 1, "NO_MATCH").over(run_window))
        .filter("status <> earlier_status")
    )


def _get_record_versions(
    current_tables: Tables, stage_tables: Tables, dataset: Dataset
) -> DataFrame:
    """Return every version of the current table's records, valid from run ``since`` to ``until``."""
    deduplicated = deduplicate_per_run(
        stage_tables[dataset], dataset, _LAST_LINK_COLUMN[dataset]
    )
    merge_log = build_merge_log(current_tables[dataset], deduplicated, [dataset.key])
    run_window = Window.partitionBy(dataset.key).orderBy("run_id")
    return (
        merge_log.filter("action <> 'unchanged'")
        .withColumn("until", lead("run_id").over(run_window))
        .withColumnsRenamed({"run_id": "since", SEL: "sel"})
    )


def _running_counts(intervals: DataFrame, key: str, *count_columns: str) -> DataFrame:
    """Sum ``count_columns`` over each key's active intervals at every run where one starts or ends."""
    boundaries = intervals.selectExpr(
        key, *count_columns, "stack(2, since, 1, until, -1) AS (run_id, sign)"
    )
    run_window = Window.partitionBy(key).orderBy("run_id")
    return (
        boundaries.filter("sign = 1 OR run_id IS NOT NULL")
        .groupBy(key, "run_id")
        .agg(*[expr(f"sum(sign * {c}) AS {c}") for c in count_columns])
        .select(
            key, "run_id", *[F.sum(c).over(run_window).alias(c) for c in count_columns]
        )
    )
