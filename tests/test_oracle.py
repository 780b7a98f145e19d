"""Every job with an SQL statement of its result must match DuckDB on the same extracts."""

import pytest

from tests.oracle_compare import compare, duck
from vitalstar.plans import queries
from vitalstar.plans.oracle import all_sql

SQL = all_sql()


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_sf001(spark, sf001, duck_sf001, name):
    df = getattr(queries, name)(spark, sf001)
    compare(df, duck_sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_odd(spark, odd, duck_odd, name):
    df = getattr(queries, name)(spark, odd)
    compare(df, duck_odd, SQL[name])
