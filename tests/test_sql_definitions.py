"""Every job with a SQL definition returns exactly the same result as that query."""

import pytest

from slatewise.plans.sql import list_sql_jobs, get_job_sql
from tests.helpers import assert_same_table, run_sql


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_sql_on_sample_tables(result_on, small, job):
    assert_same_table(result_on(small), run_sql(small, get_job_sql(job)))


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_sql_on_edge_cases(result_on, awkward, job):
    assert_same_table(result_on(awkward), run_sql(awkward, get_job_sql(job)))


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_sql_on_empty_tables(result_on, empty, job):
    assert_same_table(result_on(empty), run_sql(empty, get_job_sql(job)))
