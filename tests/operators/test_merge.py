"""Tests for merge invariants that hold for any staging table."""

from datetime import timedelta

import pytest

from meterlink.datasets import CONNECTIONS, SAN
from meterlink.functions.text import is_not_blank
from meterlink.operators.merge import merge_runs
from meterlink.queries.workspace import CLOCK
from meterlink.sources.tables import read_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.messy import RUNS


@pytest.fixture
def tables(spark, messy):
    return [
        read_table(spark, messy, name)
        for name in ("cur_connections", "stg_connections")
    ]


@pytest.mark.parametrize("touch", [False, True])
def test_single_pass_merge_matches_sequential_merges(tables, touch):
    current_df, staging_df = tables
    single_pass_df = merge_runs(
        current_df, staging_df.repartition(5), CONNECTIONS, CLOCK, touch_unchanged=touch
    )
    for run_id in RUNS:
        run_df = staging_df.filter(staging_df.run_id == run_id)
        current_df = merge_runs(
            current_df, run_df, CONNECTIONS, CLOCK, touch_unchanged=touch, one_run=True
        )
    assert_rows(single_pass_df, collect_rows(current_df))


def test_merging_last_run_is_idempotent(tables):
    current_df, staging_df = tables
    merged_df = merge_runs(current_df, staging_df, CONNECTIONS, CLOCK)
    last_run_df = staging_df.filter(staging_df.run_id == RUNS[-1])
    assert (
        merge_runs(merged_df, last_run_df, CONNECTIONS, CLOCK + timedelta(1))
        is merged_df
    )


def test_merge_is_noop_when_all_staging_keys_are_blank(tables):
    current_df, staging_df = tables
    blank_keys_df = staging_df.filter(~is_not_blank(SAN))
    assert (
        merge_runs(current_df, blank_keys_df, CONNECTIONS, CLOCK, touch_unchanged=True)
        is current_df
    )


@pytest.mark.parametrize("touch", [False, True])
def test_merge_preserves_existing_keys_and_target_only_columns(tables, touch):
    current_df, staging_df = tables
    annotated_df = current_df.withColumn("note", current_df[SAN])
    merged_df = merge_runs(
        annotated_df, staging_df, CONNECTIONS, CLOCK, touch_unchanged=touch
    )
    notes_df = merged_df.filter("note IS NOT NULL").select(SAN, "note")
    assert_rows(notes_df, current_df.select(SAN, SAN).collect())
    assert merged_df.select(SAN).distinct().count() == merged_df.count()
