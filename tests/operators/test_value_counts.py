"""Field profiles stay exact while the values are counted in tasks of bounded size."""

import re

import pytest

from meterlink.datasets import Dataset
from meterlink.reports.loads import field_profile
from tests.support.compare import assert_rows
from tests.support.frames import make_df, get_physical_plan

ITEMS = Dataset("items", "Items_", "items", {"item": ("K",), "value": ("V",)})
NOTES = Dataset("notes", "Notes_", "notes", {"note": ("N",)})


def items(spark, num_rows, different):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "if(id >= 0, 'run', NULL) AS run_id",
        f"lpad(string(id % {different}), 40, '0') AS item",
        "array('common', '', '  ', NULL)[id % 4] AS value",
    )


@pytest.mark.parametrize("rows", [50_000_000, 500_000_000])
def test_shuffle_partition_size_stays_bounded_as_input_grows(spark, rows):
    plan = get_physical_plan(field_profile({ITEMS: items(spark, rows, different=rows)}))
    *_, value_shuffle, input_shuffle = re.finditer(r"Exchange \w+\(.*, (\d+)\)", plan)
    for shuffle in (value_shuffle, input_shuffle):
        assert len(ITEMS.columns) * rows / int(shuffle[1]) <= 2_000_000
    assert plan.count("Exchange") == 3
    assert "Aggregate" not in plan[input_shuffle.end() :]


def test_distinct_count_is_exact_when_values_repeat_across_batches(spark):
    profile_df = field_profile({ITEMS: items(spark, 400_000, different=150_000)})
    assert_rows(
        profile_df,
        [
            (
                "items",
                "run",
                "item",
                400_000,
                0,
                0,
                150_000,
                "0" * 40,
                f"{149_999:040d}",
                40,
            ),
            (
                "items",
                "run",
                "value",
                400_000,
                100_000,
                200_000,
                1,
                "common",
                "common",
                6,
            ),
        ],
    )


def test_profiles_each_run_and_dataset_separately(spark):
    notes = [
        ("a", "\uffff"),
        ("a", "\U00010000"),
        ("a", "x"),
        ("a", "x "),
        (None, "x"),
        ("b",),
    ]
    stage_dfs = {
        ITEMS: items(spark, 0, different=1),
        NOTES: make_df(spark, "run_id string, note string", notes * 2),
    }
    assert_rows(
        field_profile(stage_dfs),
        [
            ("notes", "a", "note", 8, 0, 0, 4, "x", "\U00010000", 2),
            ("notes", "b", "note", 2, 2, 0, 0, None, None, None),
            ("notes", None, "note", 2, 0, 0, 1, "x", "x", 1),
        ],
    )
