"""Each query with reference SQL agrees with DuckDB on the tables with nulls,
repeated rows and repeated keys, and on the smallest scale."""

import os

import pytest

from gridform.plans import comparisons, conditions, form, ingest, laps, model, score, season
from gridform.sql import oracle_queries
from gridform.sql.compare import differences, duckdb_result
from tests.keys import KEYS

MODULES = [laps, ingest, form, score, model, comparisons, conditions, season]
SQL = oracle_queries()


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    return None


NAMES = sorted(n for n in SQL if job(n) is not None)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_query_matches_reference_sql(spark, data_dir, name, tables):
    root = os.path.join(data_dir, tables)
    got = job(name)(spark, root).toPandas()
    want = duckdb_result(root, SQL[name])
    assert differences(got, want, KEYS[name]) == []
