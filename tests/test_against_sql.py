"""Each query that one SQL statement describes, compared with DuckDB over
the same tables, as bags of rows."""

from __future__ import annotations

import pytest

from conftest import assert_same_bag, duck, scale_dir
from resaleflow.plans import queries as Q
from resaleflow.plans.resale_sql import QUERY_SQL


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return scale_dir(request.param)


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_matches_sql(spark, tables_dir, name):
    con = duck(tables_dir)
    assert_same_bag(getattr(Q, name)(spark, tables_dir), con.execute(QUERY_SQL[name]).fetchall())
