"""Check each job's output against its reference SQL query, if it has one."""

import pytest

from shoptrail.jobs import get_all_jobs
from shoptrail.twins import has_reference_sql
from tests.comparing import assert_matches_reference_sql

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if has_reference_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_with_edge_cases(spark, odd_dir, name):
    assert_matches_reference_sql(JOBS[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_reference_sql(JOBS[name](spark, empty_dir), name, empty_dir)


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {*JOBS_WITH_REFERENCE_SQL, "session_ratio_report"})
)
def test_jobs_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
