"""Check that the main query plans prune unused columns and avoid unnecessary shuffles."""

import re

import pytest

from meterlink.datasets import CONNECTIONS, SAN, SEL, UNIT_ID
from meterlink.operators import merge
from meterlink.operators.merge import (
    get_latest_records,
    merge_runs,
    get_precedence_columns,
    upsert,
)
from meterlink.queries.catalog import QUERIES
from meterlink.queries.workspace import CLOCK
from meterlink.sources.tables import read_table
from meterlink.streaming.upserts import STREAMED, outranks_stored
from tests.support.frames import (
    SKEW_JOIN_CONF,
    get_physical_plan,
    settings,
    get_shuffled_columns,
)


def get_scanned_columns(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        schemas = re.findall("ReadSchema: struct<(.*)>", get_physical_plan(df))
    return set(re.findall(r"(\w+):", ",".join(schemas)))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("unmetered_connections", {SAN, SEL, "melo"}),
        ("vanished_records", {SAN, UNIT_ID, "export_date"}),
        ("capacity_growth", {"inbetriebnahmedatum", "bruttoleistung_raw"}),
        (
            "match_status_report",
            {SAN, SEL, "melo", "meteringcode", "crm_account_id", "abn_plz"},
        ),
    ],
)
def test_scans_are_pruned(spark, typical, name, columns):
    assert get_scanned_columns(QUERIES[name](spark, typical)) == columns


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("unmetered_connections", 0),
        ("record_hash_audit", 0),
        ("latest_export", 0),
        ("latest_per_key", 1),
        ("storage_flag_check", 1),
    ],
)
def test_query_shuffle_count(spark, typical, name, shuffles):
    assert (
        get_physical_plan(QUERIES[name](spark, typical)).count("Exchange") == shuffles
    )


def test_small_merge_does_not_shuffle_current_table(spark, typical):
    current_df, stage_df = (
        read_table(spark, typical, t) for t in ("cur_connections", "stg_connections")
    )
    merged_df = merge_runs(current_df, stage_df, CONNECTIONS, CLOCK)
    assert get_shuffled_columns(merged_df, "cur_connections") == []
    assert len(get_shuffled_columns(merged_df, "stg_connections")) == 1
    assert "partial_max" in get_physical_plan(merged_df)

    current_df = current_df.selectExpr("*", f"boolean(NULL) AS {STREAMED}")
    batch_df = get_latest_records(stage_df, CONNECTIONS)
    update_condition = outranks_stored(get_precedence_columns(CONNECTIONS))
    upserted_df = upsert(current_df, batch_df, SAN, CLOCK, update_condition)
    assert (
        upserted_df is not current_df
        and get_shuffled_columns(upserted_df, "cur_connections") == []
    )


def test_change_detection_does_not_shuffle_stored_business_columns(
    spark, typical, monkeypatch
):
    captured_dfs = []
    materialize = merge.materialize_counted
    monkeypatch.setattr(
        merge,
        "materialize_counted",
        lambda rows, name: captured_dfs.append(rows) or materialize(rows, name),
    )
    current_df, stage_df = (
        read_table(spark, typical, t) for t in ("cur_connections", "stg_connections")
    )
    merge_runs(current_df, stage_df, CONNECTIONS, CLOCK)
    with settings(spark, SKEW_JOIN_CONF):
        shuffled_columns = get_shuffled_columns(*captured_dfs, "cur_connections")
    assert shuffled_columns == [{SAN, "record_hash", "created_at_utc"}]


def test_touch_unchanged_shuffles_staged_values_once(spark, typical):
    current_df, stage_df = (
        read_table(spark, typical, t) for t in ("cur_connections", "stg_connections")
    )
    merged_df = merge_runs(
        current_df, stage_df, CONNECTIONS, CLOCK, touch_unchanged=True
    )
    assert not any(
        "melo" in columns
        for columns in get_shuffled_columns(merged_df, "cur_connections")
    )
    with settings(spark, SKEW_JOIN_CONF):
        shuffled_columns = get_shuffled_columns(merged_df, "stg_connections")
    assert sum("melo" in columns for columns in shuffled_columns) == 1


def test_customer_match_shuffles_customers_once(spark, typical):
    with settings(spark, SKEW_JOIN_CONF):
        matches_df = QUERIES["customer_match"](spark, typical)
        assert len(get_shuffled_columns(matches_df, "crm_customers")) == 1


@pytest.mark.parametrize("name", ["match_review_sample", "storage_leads"])
def test_ranking_queries_use_partial_window_group_limit(spark, typical, name):
    assert re.search(
        "WindowGroupLimit .*Partial", get_physical_plan(QUERIES[name](spark, typical))
    )
