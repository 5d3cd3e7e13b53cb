"""Hand-worked cases: one made-up input per rule, with values worked out by reading the rules."""

import datetime as dt

import pytest

from callpulse.operators import availability, calls, latency, overload, reporting, unify, volume
from tests.rows import DAY, NOON, report, tables


def unified(spark, **kw):
    return unify.unify_reports(tables(spark, **kw))


def as_dicts(df, key=None):
    rows = [r.asDict() for r in df.collect()]
    return {r[key]: r for r in rows} if key else rows


# Case A: one input, a different population per metric.
CASE_A = [
    report(role="CLIENT", status="PAIRED", statuscode="200"),
    report(role="SERVER", status="PAIRED", statuscode="200"),
    report(role="SERVER", status="UNPAIRED", statuscode="529"),
    report(role="CLIENT", status="PAIRED_INCONSISTENT", statuscode="200"),
    report(role="CLIENT", status="DISCARDED", statuscode="500"),
    report(role="CLIENT", status="UNPAIRED", statuscode="423"),
    report(role="CLIENT", status=None, statuscode="200"),
    report(role="CLIENT", status="PAIRED", statuscode=None),
    report(role="CLIENT", status="PAIRED", statuscode="429"),
]


def test_case_a_volume(spark):
    out = as_dicts(volume.volume_by_org(unified(spark, clients=CASE_A)), "orgid")
    assert (out["S"]["volume_as_server"], out["S"]["volume_as_client"], out["S"]["volume_total"]) == (8, 0, 8)
    assert (out["C"]["volume_as_server"], out["C"]["volume_as_client"], out["C"]["volume_total"]) == (0, 8, 8)


def test_case_a_opendata_volume_and_latency(spark):
    reports = unified(spark, opendata=CASE_A)
    [v] = as_dicts(volume.volume_opendata(reports))
    assert (v["volume_as_server"], v["volume_as_client"]) == (9, 0)
    [p] = as_dicts(latency.tail_latency_approx(reports))
    assert (p["requests_count"], p["p95_ms"]) == (3, 100)


def test_case_a_valid_calls_and_overload(spark):
    reports = unified(spark, clients=CASE_A)
    [v] = as_dicts(calls.valid_calls(reports))
    assert (v["total_requisicoes"], v["requisicoes_validas"]) == (8, 5)
    [o] = as_dicts(overload.overload_rate(reports))
    assert (o["volume_529"], o["volume_total"], o["percentual_529"]) == (1, 2, 0.5)


def test_case_a_availability_and_latency(spark):
    reports = unified(spark, clients=CASE_A)
    [a] = as_dicts(availability.availability_daily(reports))
    assert (a["minutes_disponible"], a["total_minutes"], a["volume"], a["disp_dia"]) == (0, 1, 3, 0.0)
    [p] = as_dicts(latency.tail_latency_exact(reports))
    assert (p["qtd"], p["posicao_p95_nearest_rank"], p["p95"]) == (3, 3, 100)


def test_case_a_report_rate(spark):
    out = as_dicts(reporting.report_rate(unified(spark, clients=CASE_A)), "orgid")
    c, s = out["C"], out["S"]
    assert (c["paired_8h"], c["unpaired_self_8h"], c["inconsistent_8h"], c["missing"]) == (3, 1, 1, 1)
    assert c["report_8h"] == pytest.approx(5 / 6) and c["report_7d"] == pytest.approx(4 / 6)
    assert (s["paired_8h"], s["unpaired_self_8h"], s["missing"]) == (1, 1, 1)
    assert s["report_8h"] == pytest.approx(2 / 3) and s["report_7d"] == pytest.approx(2 / 3)


def test_case_b_availability_threshold(spark):
    def at(minute, code, n):
        return [report(ts=NOON + dt.timedelta(minutes=minute, seconds=s % 60), statuscode=code)
                for s in range(n)]
    rows = (at(0, "200", 19) + at(0, "500", 1) + at(1, "200", 18) + at(1, "408", 2)
            + at(2, "422", 1) + at(3, "404", 5))
    [a] = as_dicts(availability.availability_daily(unified(spark, clients=rows)))
    assert (a["minutes_disponible"], a["total_minutes"], a["volume"]) == (2, 3, 41)
    assert a["disp_dia"] == pytest.approx(2 / 3)


@pytest.mark.parametrize("n,expected", [(1, 1), (10, 10), (11, 10), (19, 18), (20, 19), (30, 29),
                                        (31, 29), (100, 95)])
def test_case_c_rounded_rank(spark, n, expected):
    rows = [report(processtimespan=float(v)) for v in range(n, 0, -1)]
    [p] = as_dicts(latency.tail_latency_exact(unified(spark, clients=rows)))
    assert (p["qtd"], p["posicao_p95_nearest_rank"], p["p95"]) == (n, expected, expected)


@pytest.mark.parametrize("value,expected", [(0.4, 0), (2.5, 3), (2.4999, 2)])
def test_case_c_latency_rounds_half_up(spark, value, expected):
    [p] = as_dicts(latency.tail_latency_exact(unified(spark, clients=[report(processtimespan=value)])))
    assert p["p95"] == expected


@pytest.mark.parametrize("value", [0.0, -1.0, None, float("nan"), float("inf")])
def test_case_c_non_positive_latency_gives_no_row(spark, value):
    assert latency.tail_latency_exact(unified(spark, clients=[report(processtimespan=value)])).count() == 0


def _t(s):
    return dt.datetime.fromisoformat(s)


CASE_D = [
    report(status="PAIRED", arrived_at=_t("2024-01-02 11:00:00")),
    report(status="PAIRED", arrived_at=_t("2024-01-02 11:00:01")),
    report(status="PAIRED", arrived_at=_t("2024-01-08 12:00:00")),
    report(status="PAIRED", arrived_at=_t("2024-01-08 12:00:01")),
    report(status="PAIRED", arrived_at=None),
    report(status="PAIRED_INCONSISTENT", arrived_at=_t("2024-01-09 12:00:00")),
]


def test_case_d_deadline_flags(spark):
    t = reporting.report_timeliness(unified(spark, clients=CASE_D)).collect()
    flags = sorted((r["arrived_at"] is None, r["arrived_at"], r["eight_hour"], r["seven_days"]) for r in t)
    got = [(f[2], f[3]) for f in flags]
    assert got == [(1, 1), (0, 1), (0, 1), (0, 0), (0, 0), (0, 0)]


def test_case_d_report_rate(spark):
    [c] = as_dicts(reporting.report_rate(unified(spark, clients=CASE_D)))
    assert c["orgid"] == "C"
    assert (c["paired_8h"], c["paired_7d"], c["late_report"], c["inconsistent_all"]) == (1, 3, 2, 1)
    assert (c["unpaired_self_8h"], c["inconsistent_8h"], c["unpaired_self_7d"], c["missing"]) == (0, 0, 0, 0)
    assert c["report_8h"] == 1.0 and c["report_7d"] == pytest.approx(0.75)


def test_case_d_microsecond_after_eight_is_late(spark):
    rows = [report(ts_to_date_gmt=dt.date(2026, 3, 10), ts=_t("2026-03-10 12:00:00"),
                   arrived_at=_t("2026-03-11 11:00:00")),
            report(ts_to_date_gmt=dt.date(2026, 3, 10), ts=_t("2026-03-10 12:00:00"),
                   arrived_at=_t("2026-03-11 11:00:00.000001"))]
    flags = sorted(r["eight_hour"] for r in reporting.report_timeliness(unified(spark, clients=rows)).collect())
    assert flags == [0, 1]


def test_case_e_only_late_report_vanishes(spark):
    assert reporting.report_rate(unified(spark, clients=[CASE_D[3]])).count() == 0


def test_case_e_single_eight_hour_miss(spark):
    [c] = as_dicts(reporting.report_rate(unified(spark, clients=[CASE_D[1]])))
    assert c["report_8h"] is None and c["report_7d"] == 1.0


def test_case_e_unpaired_client_report(spark):
    out = as_dicts(reporting.report_rate(unified(spark, clients=[report(status="UNPAIRED")])), "orgid")
    assert out["C"]["report_8h"] == 1.0 and out["C"]["report_7d"] == 1.0
    assert out["S"]["missing"] == 1 and out["S"]["report_8h"] == 0.0 and out["S"]["report_7d"] == 0.0


def test_case_e_unpaired_server_report_without_client(spark):
    rows = [report(role="SERVER", status="UNPAIRED", clientorgid=None)]
    out = as_dicts(reporting.report_rate(unified(spark, clients=rows)), "orgid")
    assert out["S"]["report_8h"] == 1.0 and out["S"]["report_7d"] == 1.0
    assert out[None]["missing"] == 1


def test_case_e_null_role_is_credited_and_charged_to_the_server(spark):
    [s] = as_dicts(reporting.report_rate(unified(spark, clients=[report(role=None, status="UNPAIRED")])))
    assert s["orgid"] == "S" and s["report_8h"] == 0.5 and s["report_7d"] == 0.5


def test_case_e_self_call_counts_twice(spark):
    [v] = as_dicts(volume.volume_by_org(unified(spark, clients=[report(clientorgid="S")])))
    assert (v["volume_as_server"], v["volume_as_client"], v["volume_total"]) == (1, 1, 2)


def test_case_e_opendata_day_columns(spark):
    row = report(ts_to_date=dt.date(2024, 1, 2))
    reports = unified(spark, opendata=[row])
    assert volume.volume_opendata(reports, DAY, DAY).count() == 1
    assert latency.tail_latency_approx(reports, DAY, DAY).count() == 1
    assert calls.valid_calls(reports, DAY, DAY).count() == 0
    assert overload.overload_rate(reports, DAY, DAY).count() == 0


def test_reconcile_keeps_null_keys_apart(spark):
    rows = [report(role="SERVER", status="UNPAIRED", clientorgid=None),
            report(role="CLIENT", status="UNPAIRED", clientorgid=None)]
    t = reporting.report_timeliness(unified(spark, clients=rows))
    out = reporting.reconcile_reports(t)
    rows_with_null = [r for r in out.collect() if r["orgid"] is None or r["counterpart_id"] is None]
    assert len(rows_with_null) == out.count()
    assert sum(r["unpaired_counterpart_count"] for r in out.collect()) == 2


@pytest.mark.parametrize("value", [float("nan"), float("inf")])
def test_non_finite_latency_is_not_a_measurement(spark, value):
    rows = [report(processtimespan=10.0), report(processtimespan=value)]
    [p] = as_dicts(latency.tail_latency_exact(unified(spark, clients=rows)))
    assert (p["qtd"], p["p95"]) == (1, 10)
    [a] = as_dicts(latency.tail_latency_approx(unified(spark, opendata=rows)))
    assert (a["requests_count"], a["p95_ms"]) == (1, 10)


def test_metrics_retarget_to_other_families(spark):
    reports = unified(spark, security=[report(status="UNPAIRED", statuscode="529")])
    assert reporting.report_rate(reports).count() == 0
    assert reporting.report_rate(reports, families=("security",)).count() == 2
    assert latency.tail_latency_exact(reports).count() == 0
    assert overload.overload_rate(reports, families=("security",)).count() == 1
    assert overload.overload_rate(reports, families=("clients",)).count() == 0
    with pytest.raises(ValueError):
        calls.valid_calls(reports, families=("unknown",))
