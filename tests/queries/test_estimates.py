"""Check that approximate results stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from meterlink.datasets import CONNECTIONS, SEL, SOLAR_UNITS, STORAGE_UNITS, UNIT_ID
from meterlink.queries import customers, loads
from meterlink.reports.estimates import estimate_run_overlap
from meterlink.sources.tables import CUSTOMERS_TABLE, table_path
from tests.support.compare import collect_rows
from tests.support.frames import get_physical_plan
from tests.support.plain_loads import (
    content_hash,
    group_by_key,
    is_blank,
    kw,
    select_columns,
)


@pytest.fixture(scope="module", params=["large", "messy", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def read(folder, table):
    return pq.read_table(table_path(folder, table)).to_pylist()


def runs(folder, dataset):
    return group_by_key(read(folder, dataset.stage_table), lambda row: row["run_id"])


def values(rows, column):
    return [row[column] for row in rows if not is_blank(row[column])]


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    actual = {
        run: counts
        for run, *counts in collect_rows(loads.approx_distinct_ids(spark, folder))
    }
    meters = set()
    for run_id, rows in runs(folder, CONNECTIONS).items():
        meters.update(values(rows, "melo"))
        exact = [*(len(set(values(rows, c))) for c in CONNECTIONS.columns), len(meters)]
        staged_rows, *estimates = actual.pop(run_id)
        assert staged_rows == len(rows)
        assert estimates == pytest.approx(exact, rel=0.05)
    assert not actual


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    quantiles = sorted(collect_rows(loads.approx_capacity_quantiles(spark, folder)))
    actual = group_by_key(quantiles, lambda row: row[:2])
    for kind, dataset in (("solar", SOLAR_UNITS), ("storage", STORAGE_UNITS)):
        for run_id, rows in runs(folder, dataset).items():
            powers = sorted(
                p for p in map(kw, values(rows, "bruttoleistung_raw")) if p is not None
            )
            estimates = actual.pop((kind, run_id))
            assert [row[2] for row in estimates] == [1, 25, 50, 75, 99]
            assert [row[4] for row in estimates] == sorted(row[4] for row in estimates)
            for *_, percentile, count, power in estimates:
                min_rank = bisect_left(powers, power) + 1
                max_rank = bisect_right(powers, power)
                tolerance = 1 + 0.005 * count
                assert count == len(powers) and min_rank <= max_rank
                assert (
                    min_rank - tolerance
                    <= count * percentile / 100
                    <= max_rank + tolerance
                )
    assert not actual


def test_finds_all_frequent_values_with_exact_counts(spark, folder):
    expected = set()
    for field, dataset, column in (
        ("sel", SOLAR_UNITS, SEL),
        ("melo", CONNECTIONS, "melo"),
    ):
        counts = Counter(values(read(folder, dataset.stage_table), column))
        total = counts.total()
        expected |= {
            (field, value, n, total) for value, n in counts.items() if n * 500 >= total
        }
    assert sorted(collect_rows(loads.frequent_link_values(spark, folder))) == sorted(
        expected
    )


def test_jaccard_similarity_is_within_five_percentage_points(spark, folder):
    run_hashes = {
        run_id: set(map(content_hash, select_columns(keyed_rows, *SOLAR_UNITS.columns)))
        for run_id, rows in runs(folder, SOLAR_UNITS).items()
        if (keyed_rows := [row for row in rows if not is_blank(row[UNIT_ID])])
    }
    actual = {
        (a, b): jaccard
        for a, b, jaccard in collect_rows(loads.approx_export_overlap(spark, folder))
    }
    exact = {
        (a, b): len(run_hashes[a] & run_hashes[b]) / len(run_hashes[a] | run_hashes[b])
        for a, b in combinations(run_hashes, 2)
    }
    assert actual == pytest.approx(exact, abs=0.05)


def test_overlap_of_many_runs_avoids_single_partition(spark):
    # Run n covers keys 20 * n through 20 * n + n * n // 4, so sizes and overlaps vary widely.
    keys = {f"{n:03d}": range(20 * n, 20 * n + n * n // 4 + 1) for n in range(200)}
    stage_df = spark.range(200).selectExpr(
        "lpad(id, 3, '0') AS run_id",
        "explode(sequence(20 * id, 20 * id + id * id DIV 4)) AS key",
    )
    column_exprs = [f"string(key) AS {column}" for column in CONNECTIONS.columns]
    stage_df = stage_df.selectExpr("run_id", "'' AS source_file", *column_exprs)
    overlap_df = estimate_run_overlap(stage_df, CONNECTIONS)
    actual = collect_rows(overlap_df)
    assert "SinglePartition" not in get_physical_plan(overlap_df)
    assert len(actual) == 200 * 199 // 2
    for a, b, jaccard in actual:
        intersection = len(range(keys[b].start, keys[a].stop))
        assert jaccard == pytest.approx(
            intersection / (len(keys[a]) + len(keys[b]) - intersection), abs=0.05
        )


def test_meter_prefilter_has_no_false_negatives_and_few_false_positives(spark, folder):
    meters = set(values(read(folder, CONNECTIONS.current_table), "melo"))
    code_counts = Counter(values(read(folder, CUSTOMERS_TABLE), "meteringcode"))
    actual = collect_rows(customers.meter_prefilter(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(code_counts.items())
    assert all(passed for code, _, passed in actual if code in meters)
    false_positive_flags = [passed for code, _, passed in actual if code not in meters]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags)
