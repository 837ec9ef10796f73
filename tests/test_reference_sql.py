"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import compare, duck
from featurescreen.plans import jobs
from featurescreen.plans.sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, small_dir, con, name):
    df = getattr(jobs, name)(spark, small_dir)
    problem = compare(df, con, SQL[name])
    assert problem is None, problem
