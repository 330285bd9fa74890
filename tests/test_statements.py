"""Test that every job with a reference SQL statement returns the same rows as that statement."""

from functools import partial

import pytest

from shoptrail.cli import JOBS
from shoptrail.jobs.sql import list_statement_names
from tests.support import assert_matches_sql

parametrize_jobs = pytest.mark.parametrize("job", list_statement_names())


def check(spark, source: str, job: str, has_rows: bool = True) -> None:
    row_count = assert_matches_sql(JOBS[job](spark, source), job, source)
    assert row_count > 0 or not has_rows


@parametrize_jobs
def test_job_matches_sql_on_sample_data(spark, sample, side_by_side, job):
    side_by_side(partial(check, spark, sample), job)


@parametrize_jobs
def test_job_matches_sql_on_edge_cases_with_large_scale_code_paths(
    spark, awkward, at_scale, side_by_side, job
):
    side_by_side(partial(check, spark, awkward), job)


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(spark, empty, side_by_side, job):
    side_by_side(partial(check, spark, empty, has_rows=False), job)
