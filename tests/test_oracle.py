"""Every job with a SQL statement of its result returns what the SQL states, on two table sets."""

from __future__ import annotations

import pytest

from dropwise import jobs
from dropwise.oracle import ORACLE_SQL
from tests.compare import assert_same, duck

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck(sf001), ORACLE_SQL[name], name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), ORACLE_SQL[name], name)
