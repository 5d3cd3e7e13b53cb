"""Matched reports, path templates, outages by family and weekly rates against plain Python and hand-worked rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from callpulse import jobs
from callpulse.operators import availability, endpoints, matching, reporting, unify
from tests.rows import NOON, report, tables

SECOND = dt.timedelta(seconds=1)
COMPARED = ("family", "serverorgid", "clientorgid", "endpoint", "httpmethod", "status")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, sf0001, odd_dir):
    return sf0001 if request.param == "sf0.001" else odd_dir


def by_call(rows):
    groups = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["role"] in ("CLIENT", "SERVER") and r["ts"] is not None and all(r[c] is not None for c in COMPARED):
            groups[tuple(r[c] for c in COMPARED)][r["role"]].append(r)
    return groups


def single_nearest(own, others):
    gaps = sorted((abs(o["ts"] - own["ts"]), k) for k, o in enumerate(others) if abs(o["ts"] - own["ts"]) <= SECOND)
    return others[gaps[0][1]] if gaps and (len(gaps) == 1 or gaps[0][0] < gaps[1][0]) else None


def expected_matches(rows):
    found = Counter()
    for key, sides in by_call(set(rows)).items():
        if key[-1] in ("PAIRED", "PAIRED_INCONSISTENT"):
            for client in sides["CLIENT"]:
                server = single_nearest(client, sides["SERVER"])
                if server is not None and single_nearest(server, sides["CLIENT"]) is client:
                    found[(*key, client["ts"], server["ts"], client["statuscode"], server["processtimespan"])] += 1
    return found


def matches(reports):
    return Counter((*(r[c] for c in COMPARED), r["client_ts"], r["server_ts"], r["client_code"], r["server_latency"])
                   for r in matching.matched_calls(reports).collect())


def test_matched_calls_equal_a_search_of_all_reports(spark, stored):
    reports = jobs.load(spark, stored, ("clients", "payments", "security"))
    expected = expected_matches(reports.collect())
    assert matches(reports) == expected and expected


def test_matches_near_a_minute_and_ties(spark):
    edge = dt.datetime(2024, 1, 1, 12, 0, 0)

    def pair(endpoint, clients, servers):
        return ([report(endpoint=endpoint, ts=edge + dt.timedelta(microseconds=t)) for t in clients]
                + [report(endpoint=endpoint, role="SERVER", ts=edge + dt.timedelta(microseconds=t)) for t in servers])

    rows = (pair("/edge", [-1], [999_999]) + pair("/far", [-1], [1_000_000]) + pair("/tie", [0], [-5, 5])
            + pair("/same", [7], [7]) + pair("/taken", [0, 400], [500]) + pair("/repeated", [0, 0], [3])
            + pair("/night", [-60_000_000], [-60_000_001]))
    reports = unify.unify_reports(tables(spark, clients=rows))
    assert matches(reports) == expected_matches(reports.collect())
    assert {r[3] for r in matches(reports)} == {"/edge", "/same", "/taken", "/repeated", "/night"}


def test_pairing_audit_equals_a_search_of_all_reports(spark, stored):
    reports = jobs.load(spark, stored, ("clients", "payments", "security"))
    rows = reports.collect()
    groups = by_call(rows)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        sides = groups.get(tuple(r[c] for c in COMPARED))
        count = expected[(r["family"], r["ts_to_date_gmt"], r["role"], r["status"])]
        count[0] += 1
        if sides is None or r["ts"] is None or r["role"] not in ("CLIENT", "SERVER"):
            count[3] += 1
        else:
            others = sides["SERVER" if r["role"] == "CLIENT" else "CLIENT"]
            count[1 if any(abs(o["ts"] - r["ts"]) <= SECOND for o in others) else 2] += 1
    got = {tuple(r)[:4]: list(tuple(r)[4:]) for r in matching.pairing_audit(reports).collect()}
    assert got == dict(expected)


def placeholder(segment):
    return segment.startswith("{") and segment.endswith("}") and len(segment) > 2


def expected_templates(counts):
    templates = [k for k in counts if any(map(placeholder, k[1].split("/")))]
    out = {}
    for family, endpoint in counts:
        own = endpoint.split("/")
        fits = [(sum(map(placeholder, t.split("/"))), t) for f, t in templates
                if f == family and len(t.split("/")) == len(own) and not any(map(placeholder, own))
                and all(a == b or placeholder(b) and a for a, b in zip(own, t.split("/")))]
        out[(family, endpoint)] = (min(fits)[1] if fits else endpoint, counts[(family, endpoint)])
    return out


def test_endpoint_templates_equal_a_search_of_all_templates(spark, stored):
    reports = jobs.load(spark, stored)
    counts = Counter((r["family"], r["endpoint"]) for r in reports.select("family", "endpoint").collect() if r["endpoint"] is not None)
    got = {(r["family"], r["endpoint"]): (r["template"], r["reports"]) for r in endpoints.endpoint_templates(reports).collect()}
    assert got == expected_templates(counts)


def test_endpoint_templates_prefer_few_placeholders(spark):
    paths = ["/a/{id}", "/a/{ID}", "/{x}/{y}", "/a/1", "/b/1", "/a/", "/a/1/", "/a/{}", "", "/A/{id}/c", "/A/2/c", "/a/2/c", "/a/{id}"]
    reports = unify.unify_reports(tables(spark, clients=[report(endpoint=p) for p in [*paths, None]]))
    got = {r["endpoint"]: r["template"] for r in endpoints.endpoint_templates(reports).collect()}
    assert got == {k[1]: v[0] for k, v in expected_templates(Counter(("clients", p) for p in paths)).items()}
    assert (got["/a/1"], got["/b/1"], got["/a/"], got["/a/2/c"]) == ("/a/{ID}", "/{x}/{y}", "/a/", "/a/2/c")


def test_outages_by_family_and_their_callers(spark, stored):
    reports = jobs.load(spark, stored, ("clients", "payments", "security"))
    windows = availability.outage_windows_by_family(reports)
    single = availability.outage_windows(reports)
    assert (Counter(tuple(r) for r in windows.where("family = 'clients'").drop("family").collect())
            == Counter(tuple(r) for r in single.collect()))
    sums = defaultdict(lambda: [0, 0])
    for r in availability.outage_impact(reports).collect():
        total = sums[(r["family"], r["serverorgid"], r["endpoint"], r["httpmethod"], r["window_start"], r["window_end"])]
        total[0] += r["calls"]
        total[1] += r["calls"] - r["failures"]
    assert sums == {tuple(r)[:6]: [r["calls"], r["successes"]] for r in windows.collect()}


def test_outage_impact_hand_worked(spark):
    minute = dt.timedelta(minutes=1)
    rows = [report(statuscode="500"), report(statuscode="200", clientorgid="D"), report(statuscode="503", ts=NOON + minute),
            report(statuscode="200", ts=NOON + 2 * minute), report(statuscode="529", serverorgid=None, clientorgid=None)]
    got = availability.outage_impact(unify.unify_reports(tables(spark, payments=rows))).collect()
    assert {(r["serverorgid"], r["clientorgid"], r["window_start"], r["window_end"], r["calls"], r["failures"]) for r in got} == {
        ("S", "C", NOON, NOON + minute, 2, 2), ("S", "D", NOON, NOON + minute, 1, 0), (None, None, NOON, NOON, 1, 1)}


def test_weekly_rates_start_on_monday(spark):
    days = [dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2025, 1, 5), dt.date(2025, 1, 6)]  # Sunday, Monday, Sunday, Monday
    rows = [report(ts_to_date_gmt=d, ts=dt.datetime.combine(d, dt.time(12)), arrived_at=dt.datetime.combine(d, dt.time(13)))
            for d in days]
    rates = reporting.report_rate(unify.unify_reports(tables(spark, clients=rows)))
    got = {r["week_start"]: (r["days"], r["paired_8h"], r["report_8h"]) for r in reporting.report_rate_weekly(rates).collect()}
    assert got == {dt.date(2024, 12, 23): (1, 1, 1.0), dt.date(2024, 12, 30): (2, 2, 1.0), dt.date(2025, 1, 6): (1, 1, 1.0)}
