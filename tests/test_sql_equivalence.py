"""Tests that every job with an equivalent SQL query returns the same rows as that query."""

import pytest

from ratecraft.catalogue import get_equivalent_sql, discover_jobs
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if get_equivalent_sql(job)
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, small, job):
    assert_same_rows(job(spark, small), run_sql(get_equivalent_sql(job), small))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_data_across_partitions(spark, odd, as_if_large, job):
    assert_same_rows(job(spark, odd), run_sql(get_equivalent_sql(job), odd))
