"""Every query with a plain-SQL statement matches it on the scale tables and on the odd copy."""

import pytest

from callpulse import jobs
from callpulse.operators import query_sql, query_sql_names
from tests.compare import assert_same_rows, duck_views

ORDERED = {"overload_rate", "tail_latency_exact", "overload_period", "busiest_api_latency"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    path = sf001 if request.param == "sf0.01" else odd_dir
    return path, duck_views(path)


@pytest.mark.parametrize("name", query_sql_names())
def test_query_matches_query_sql(spark, tables, name):
    path, con = tables
    result = getattr(jobs, name)(spark, path)
    assert_same_rows(result, con, query_sql(name), ordered=name in ORDERED)
