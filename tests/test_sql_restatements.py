"""Every job that has a SQL restatement returns the same rows as DuckDB over the same tables."""

import pytest

from skyfare import jobs
from skyfare.plans import sql

from compare import duck, rows_equal

NAMES = [n for n in sql.names() if hasattr(jobs, n)]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, con, name):
    ok, why = rows_equal(getattr(jobs, name)(spark, sf001), con, sql.statement(name))
    assert ok, why


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_tables(spark, odd_dir, odd_con, name):
    ok, why = rows_equal(getattr(jobs, name)(spark, odd_dir), odd_con, sql.statement(name))
    assert ok, why


def test_every_restatement_names_a_job():
    helpers = {"kept_fares"}
    assert set(sql.names()) - set(NAMES) <= helpers
