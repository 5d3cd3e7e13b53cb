"""Summaries, maturity, retries, shared outages and shifts on hand-worked rows, all made up for these tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from callpulse import jobs
from callpulse.operators import availability, calls, failures, latency, latency_history, matching, maturity, partners, retries, silences, unify
from callpulse.plans.by_server import store_by_server
from callpulse.plans.exports import export_by_institution
from callpulse.sources.reports import ReportTables
from tests.compare import normalised
from tests.rows import DAY, NOON, report, tables
from tests.test_plans import plan_text


def days(n):
    return dt.timedelta(days=n)


@pytest.mark.parametrize("span", [(None, None), ("2026-03-05", "2026-03-18"), ("2026-03-07", "2026-03-07")])
def test_range_percentiles_keep_their_rank_bound(spark, sf001, span):
    open_data = jobs.load(spark, sf001, ("opendata",))
    summaries = latency_history.latency_summaries(open_data).cache()
    raw = {}
    from callpulse.functions.populations import LATENCY_APPROX
    for r in LATENCY_APPROX.select(open_data, *span).select(*latency_history.API, "day", "processtimespan").collect():
        raw.setdefault(tuple(r)[:3], []).append((r["day"], r["processtimespan"]))
    got = latency_history.latency_over_range(summaries, *span).collect()
    assert {tuple(r)[:3] for r in got} == set(raw)
    for r in got:
        values = sorted(math.floor(v + 0.5) for _, v in raw[tuple(r)[:3]])
        assert (r["days"], r["requests_count"]) == (len({d for d, _ in raw[tuple(r)[:3]]}), len(values))
        wanted = math.ceil(0.95 * len(values) - 1e-9)
        assert any(abs(k + 1 - wanted) <= max(1, len(values) / 100) for k, v in enumerate(values) if v == r["p95_ms"])


def test_large_groups_keep_their_rank_bound_with_small_summaries(spark):
    n = 60_000
    rows = spark.range(n).select(
        F.lit("opendata").alias("family"), F.lit("S").alias("serverorgid"), F.lit("/a").alias("endpoint"), F.lit("GET").alias("httpmethod"),
        F.lit("UNPAIRED").alias("status"), F.lit("200").alias("statuscode"), (F.col("id") * 7919 % n + 1).cast("double").alias("processtimespan"),
        F.date_add(F.lit(DAY), (F.col("id") % 30).cast("int")).alias("ts_to_date_gmt"))
    summaries = latency_history.latency_summaries(rows)
    assert summaries.agg(F.max(F.length("sketch"))).first()[0] < 30_000
    [row] = latency_history.latency_over_range(summaries).collect()
    assert (row["days"], row["requests_count"]) == (30, n)
    assert abs(row["p95_ms"] - 0.95 * n) <= n / 100


def test_maturity_of_a_small_triangle(spark):
    def arrived(day, delay, n):
        return [report(ts_to_date_gmt=DAY + days(day), arrived_at=NOON + days(day + delay))] * n

    rows = arrived(0, 0, 6) + arrived(0, 1, 3) + arrived(0, 2, 1) + arrived(1, 0, 4) + arrived(1, 1, 1) + arrived(2, 0, 5)
    rows += arrived(2, 3, 7) + [report(arrived_at=None), report(ts_to_date_gmt=None)]  # not seen by then
    rows += [report(ts_to_date_gmt=DAY, arrived_at=NOON - days(3))]  # before its day: no delay
    got = maturity.report_maturity(unify.unify_reports(tables(spark, clients=rows)), DAY, DAY + days(2)).collect()
    # From the day itself to the next: (7 + 3 + 4 + 1) / (7 + 4); from there on: 11 / 10.
    shares = {2: 1, 1: 10 / 11, 0: 11 / 15 * 10 / 11}
    seen = {2: 11, 1: 5, 0: 5}
    assert {r["age"]: r["reports_seen"] for r in got} == seen
    for r in got:
        assert r["share_arrived"] == pytest.approx(shares[r["age"]])
        assert r["reports_expected"] == pytest.approx(seen[r["age"]] / shares[r["age"]])


def test_retry_bursts_match_brute_force_over_hours(spark):
    rng = random.Random(11)
    at, rows = NOON + dt.timedelta(minutes=50), []
    for _ in range(900):
        at += dt.timedelta(seconds=rng.choices([0, 1, 4, 29.999999, 30], weights=[4, 8, 8, 1, 1])[0])
        rows.append(report(ts=at, statuscode=rng.choice(["200", "200", "529", "422", "404", None]), clientorgid=rng.choice("CD"), endpoint=rng.choice(["/a", None])))
    expected = []
    for client in "CD":
        for endpoint in ("/a", None):
            distinct = {(r["ts"], r["statuscode"]) for r in rows if (r["clientorgid"], r["endpoint"]) == (client, endpoint)}
            runs, last = [], None
            for ts, code in sorted(distinct, key=lambda x: x[0]):
                if last is None or ts - last >= dt.timedelta(seconds=30):
                    runs.append([])
                runs[-1].append((ts, code))
                last = ts
            for run in runs:
                first = min((ts for ts, code in run if code == "529"), default=None)
                later = [x for x in run if first and x[0] > first]
                if later:
                    ok = [ts for ts, code in later if code in ("200", "422")]
                    expected.append(("clients", client, "S", endpoint, "GET", first, later[-1][0], len(later), sum(c == "529" for _, c in later), min(ok, default=None)))
    assert any(e[5].hour < e[6].hour for e in expected) and len(expected) > 20
    table = unify.unify_reports(tables(spark, clients=rows + rows[:50]))
    assert normalised(retries.retry_bursts(table).collect()) == normalised(expected)


def test_institutions_down_together(spark):
    def down(server, first, last, **other):
        return [report(serverorgid=server, statuscode="500", ts=NOON + dt.timedelta(minutes=m), **other) for m in range(first, last + 1)]

    rows = down("B", 0, 9) + down("A", 2, 5) + down("A", 4, 7, endpoint="/b") + down("C", 6, 6) + down(None, 0, 9) + down("A", 20, 21)
    got = availability.simultaneous_outages(unify.unify_reports(tables(spark, clients=rows, payments=down("C", 20, 20)))).collect()
    minute = {(r["period_start"].minute, r["period_end"].minute, r["minutes"]): r["institutions"] for r in got}
    assert minute == {(2, 5, 4): ["A", "B"], (6, 6, 1): ["A", "B", "C"], (7, 7, 1): ["A", "B"], (20, 20, 1): ["A", "C"]}


def test_error_shift_lasts_until_its_peak(spark):
    by_day = [(90, 10), (90, 10), (60, 40), (70, 30), (95, 5), (0, 0), (99, 1), (100, 0)]
    rows = [("clients", "S", "/a", "GET", DAY + days(k), code, n) for k, x in enumerate(by_day) for code, n in zip(("200", "503"), x) if n]
    counts = spark.createDataFrame(rows + [("clients", "S", "/a", "GET", DAY, "404", 1000)],
                                   "family string, serverorgid string, endpoint string, httpmethod string, ts_to_date_gmt date, statuscode string, status_count long")
    [row] = failures.error_share_shifts(counts).collect()
    usual = 96 / 700
    assert (row["shift_start"], row["shift_end"], row["calls"], row["failures"]) == (DAY + days(2), DAY + days(3), 200, 70)
    assert row["usual_share"] == pytest.approx(usual) and row["shift_share"] > 2 * usual
    assert failures.error_share_shifts(counts, 100).count() == 0


def test_swapped_periods_swap_won_and_lost(spark, sf001):
    clients = jobs.load(spark, sf001, ("clients",))
    periods = ("2026-03-01", "2026-03-20"), ("2026-03-15", "2026-04-11")
    one = partners.partner_changes(clients, *periods)
    other = partners.partner_changes(clients, *reversed(periods)).select("orgid", "side", "kept", F.col("lost").alias("won"), F.col("won").alias("lost"))
    assert normalised(one.collect()) == normalised(other.collect())


def test_levels_add_up_to_the_whole(spark, odd_dir):
    totals = calls.valid_calls_totals(jobs.valid_calls(spark, odd_dir)).groupBy("level").agg(F.sum("total_requisicoes"), F.sum("requisicoes_validas")).collect()
    assert len(totals) == 5 and len({tuple(r)[1:] for r in totals}) == 1


def test_metrics_per_api_read_stored_buckets_without_a_shuffle(spark, sf0001, workdir):
    names = store_by_server(spark, ReportTables.from_dir(spark, sf0001, ("clients",)), workdir, "by_server_test", 4)
    try:
        stored = unify.unify_reports(ReportTables.from_locations(spark, names, fmt="table"))
        for metric in (availability.availability_daily, latency.latency_histogram, lambda r: latency.tail_latency_exact(r, ordered=False)):
            assert "Exchange" not in plan_text(metric(stored))
        expected = jobs.availability_daily(spark, sf0001)
        assert normalised(availability.availability_daily(stored).collect()) == normalised(expected.collect())
    finally:
        spark.sql(f"DROP TABLE {names['clients']}")


def test_latencies_that_no_long_or_int_can_tell(spark):
    rows = [report(processtimespan=v) for v in (1e19, 5e9, 1.0)]
    reports = unify.unify_reports(tables(spark, clients=rows, opendata=rows))
    [exact], [approximate] = latency.tail_latency_exact(reports).collect(), latency.tail_latency_approx(reports).collect()
    assert (exact["qtd"], exact["p95"]) == (2, 5 * 10 ** 9)
    assert (approximate["requests_count"], approximate["p95_ms"]) == (2, (1 << 31) - 1)


def test_silence_counts_against_usual_traffic(spark):
    """Ten calls every hour for five days, but none from 22:00 to 01:00 around the third midnight."""
    start = dt.datetime(2024, 1, 1)
    hours = [h for h in range(120) if not 70 <= h <= 73]
    rows = [report(ts=start + dt.timedelta(hours=h, minutes=m)) for h in hours for m in range(10)]
    [row] = silences.silent_periods(unify.unify_reports(tables(spark, clients=rows))).collect()
    assert (row["silent_from"], row["silent_to"], row["hours"]) == (start + dt.timedelta(hours=70), start + dt.timedelta(hours=73), 4)
    assert row["expected"] == pytest.approx(4 * 8)


def test_exports_hold_only_an_institutions_own_debts(spark, workdir):
    rows = [report(status="UNPAIRED"), report(status="UNPAIRED"), report(status="UNPAIRED", role="SERVER", endpoint="/b"), report(),
            report(status="UNPAIRED", endpoint="/c"), report(status="UNPAIRED", endpoint="/c", role="SERVER", ts=NOON + dt.timedelta(seconds=1)),
            report(status="UNPAIRED", role=None, ts=None)]
    owed = matching.owed_reports(unify.unify_reports(tables(spark, clients=rows)), NOON + days(7))
    exported = export_by_institution(owed, f"{workdir}/export")
    assert exported.columns == owed.columns
    found = {(r["orgid"], r["counterpart_id"], r["endpoint"], r["in_time"]) for r in exported.collect()}
    assert found == {("S", "C", "/a", True), ("C", "S", "/b", True), ("S", "C", "/a", None)} and exported.count() == 3
    assert {r["endpoint"] for r in spark.read.parquet(f"{workdir}/export/orgid=C").collect()} == {"/b"}
