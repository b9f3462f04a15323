"""Column-function jobs against their reference SQL."""

from __future__ import annotations

import pytest

from fundmart import jobs
from fundmart.plans.oracles import oracle_sql
from tests.compare import assert_same_rows

CHECKED = ["date_functions", "string_functions", "numeric_functions", "json_functions"]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), oracle_sql(name), sf001)


@pytest.mark.parametrize("name", CHECKED)
def test_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), oracle_sql(name), odd_dir)
