"""Each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from fundscope.plans import jobs, reference_sql

from .compare import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001)
    expected = duckdb_frame(reference_sql.load(name), sf001)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    result = getattr(jobs, name)(spark, odd_dir)
    expected = duckdb_frame(reference_sql.load(name), odd_dir)
    assert_same_rows(result, expected)
