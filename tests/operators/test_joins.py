"""Tests for skewed joins where one join key accounts for a third of the rows."""

import pytest

from meterlink.operators.joins import skew_aware_join
from tests.support.compare import assert_rows
from tests.support.frames import SKEW_JOIN_CONF, get_physical_plan, settings


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_skew_aware_join_splits_hot_key_between_aggregations(spark, hot_key):
    skewed_df = spark.range(60_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id % 3000)) AS key",
        "sha2(string(id), 256) AS payload",
    )
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, SKEW_JOIN_CONF):
        baseline_df, skew_aware_df = (
            joined_df.groupBy("key", "count").agg({"payload": "max"})
            for joined_df in (
                skewed_df.join(counts_df, "key", "left"),
                skew_aware_join(skewed_df, counts_df, "key"),
            )
        )
        assert_rows(skew_aware_df, baseline_df.collect())
        assert "skew=true" in get_physical_plan(skew_aware_df)
        assert "skew=true" not in get_physical_plan(baseline_df)
