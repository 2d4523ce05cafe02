"""Every report with reference SQL gives the same rows in Spark and DuckDB."""

import pytest

from carelake.plans import jobs, merges, queries
from carelake.plans.queries_sql import REFERENCE_SQL
from carelake.streaming import jobs as streams
from tests.frames import differences, duckdb_over

MODULES = [queries, jobs, merges, streams]


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_on_small_tables(spark, small, name):
    diff = differences(_query(name)(spark, small), duckdb_over(small), REFERENCE_SQL[name])
    assert not diff, "\n".join(diff)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_on_odd_rows(spark, odd, name):
    diff = differences(_query(name)(spark, odd), duckdb_over(odd), REFERENCE_SQL[name])
    assert not diff, "\n".join(diff)
