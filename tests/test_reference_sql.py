"""Every query that has reference SQL returns exactly the rows DuckDB computes from it."""

import os

import pytest

import oracle
from postscope.plans import jobs
from postscope.plans.reference_sql import reference_sql

SQL = reference_sql()
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, tables)
    oracle.assert_same(df, oracle.duck(tables), SQL[name])
