"""Jobs against their reference SQL on the shared test tables and on the odd copy."""

from __future__ import annotations

import pytest

from skyvane import jobs
from skyvane.plans.oracles import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), SQL[name], odd)
