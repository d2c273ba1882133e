"""Every query with a SQL definition matches it, and every query handles an empty export."""

import re

import pytest

from regionlift.queries import catalogue, definitions
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.overlapping import run_checks_concurrently

STATEMENTS = definitions.load_statements()
INEFFICIENT_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def checks(request, spark):
    def check_query(name, data_dir):
        result_df = catalogue()[name](spark, data_dir)
        assert not re.search(
            INEFFICIENT_OPERATORS_PATTERN, get_physical_plan(result_df)
        )
        if name in STATEMENTS:
            assert_matches_sql(result_df, STATEMENTS[name], data_dir)
        else:
            result_df.collect()

    yield from run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_definition(checks, name, folder):
    checks[name, folder].result()


@pytest.mark.parametrize("folder", ["no_traffic_dir"])
@pytest.mark.parametrize("name", catalogue())
def test_query_handles_empty_export(checks, name, folder):
    checks[name, folder].result()
