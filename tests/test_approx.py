"""The approximate percentiles stay within their rank-error bound of the exact order statistics."""

import math

import pytest

from callpulse import jobs
from tests.compare import duck_views

RANKS = """
WITH counted AS (
  SELECT {day} AS ts_to_date, {server} AS serverorgid, endpoint, httpmethod, processtimespan AS v
  FROM {table}
  WHERE {rule} status IS NOT NULL AND status <> 'PAIRED_INCONSISTENT'
    AND statuscode IS NOT NULL AND statuscode NOT IN ('423', '429', '529')
    AND processtimespan > 0 AND ts_to_date_gmt IS NOT NULL
)
SELECT ts_to_date, serverorgid, endpoint, httpmethod, list(v ORDER BY v) AS vs FROM counted GROUP BY ALL
"""


def _check(result, groups, accuracy=10000):
    got = {(r[0], r[1], r[2], r[3]): (r["requests_count"], r["p95_ms"]) for r in result.collect()}
    assert len(got) == len(groups)
    for key, values in groups.items():
        n, p95 = got[key]
        assert n == len(values)
        target = math.ceil(0.95 * n)
        slack = max(1, n / accuracy)
        allowed = {int(math.floor(v + 0.5)) for r, v in enumerate(values, 1) if abs(r - target) <= slack}
        assert p95 in allowed, (key, p95, sorted(allowed))


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("method", ["histogram", "sketch"])
def test_tail_latency_approx_within_bound(spark, sf001, odd_dir, where, method):
    from callpulse.operators import latency
    path = sf001 if where == "sf0.01" else odd_dir
    sql = RANKS.format(day="ts_to_date_gmt", server="organisationid", table="reports_opendata", rule="")
    groups = {tuple(r[:4]): r[4] for r in duck_views(path).sql(sql).fetchall()}
    _check(latency.tail_latency_approx(jobs.load(spark, path, ("opendata",)), method=method), groups)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("method", ["histogram", "sketch"])
def test_tail_latency_approx_clients_within_bound(spark, sf001, odd_dir, where, method):
    from callpulse.operators import latency
    path = sf001 if where == "sf0.01" else odd_dir
    rule = "(clientorgid = orgid OR (serverorgid = orgid AND status = 'UNPAIRED')) AND"
    sql = RANKS.format(day="ts_to_date_gmt", server="serverorgid", table="reports_clients", rule=rule)
    groups = {tuple(r[:4]): r[4] for r in duck_views(path).sql(sql).fetchall()}
    _check(latency.tail_latency_approx_clients(jobs.load(spark, path, ("clients",)), method=method), groups)
