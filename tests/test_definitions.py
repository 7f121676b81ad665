"""Compare each job's output with its reference SQL definition."""

import pytest

from subtally.jobs import get_sql_definitions, discover_jobs
from tests.support import assert_results_equal, run_duckdb_sql

JOBS = discover_jobs()
DEFINITIONS = get_sql_definitions()


def check(spark, job_name: str, source: str) -> None:
    result_df = JOBS[job_name](spark, source)
    assert_results_equal(result_df, run_duckdb_sql(DEFINITIONS[job_name], source))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_sql_on_sample_tables(spark, small, name):
    check(spark, name, small)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, awkward, as_if_huge, name
):
    check(spark, name, awkward)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_sql_on_empty_tables(spark, empty, name):
    check(spark, name, empty)
