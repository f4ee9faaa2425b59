"""Compare queries that can be expressed in plain SQL with their reference SQL."""

import re

import pytest

from meterlink.queries.catalog import QUERIES
from meterlink.queries.statements import load_statements
from tests.support.compare import assert_matches_sql
from tests.support.frames import get_physical_plan

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow",
        get_physical_plan(result_df),
    )
    assert_matches_sql(result_df, folder, STATEMENTS[name])
