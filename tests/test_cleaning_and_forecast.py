"""Cleaned report tables and the load forecast, against plain Python and tables cleaned by DuckDB."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callpulse import jobs
from callpulse.operators.forecast import DECAYS, WEEKDAY_SHARES, load_forecast
from callpulse.plans import cleaning
from callpulse.plans.cleaning import cleaned_metrics, write_cleaned_reports
from callpulse.plans.refresh import MEASURES
from tests.compare import duck_views
from tests.rows import report, tables

START, END = dt.date(2024, 1, 1), dt.date(2024, 2, 11)


def test_cleaned_reports(spark, workdir):
    concrete, template = report(endpoint="/loans/17", httpmethod="get"), report(endpoint="/loans/{id}", httpmethod="GET")
    unknown = report(endpoint=None, httpmethod=None, serverorgid=None)
    stored = tables(spark, clients=[concrete, concrete, template, unknown, unknown], payments=[concrete],
                    opendata=[concrete, concrete, template])
    cleaned = write_cleaned_reports(spark, stored, f"{workdir}/cleaned")

    def apis(family):
        return Counter((r["endpoint"], r["httpmethod"]) for r in cleaned[family].collect())

    # The concrete and the templated report are different calls, although they now look alike.
    assert apis("clients") == {("/loans/{id}", "GET"): 2, (None, None): 1}
    assert apis("payments") == {("/loans/17", "GET"): 1}  # no such template in that family
    assert apis("opendata") == {("/loans/{id}", "GET"): 3}
    assert all(cleaned[f].schema == stored[f].schema for f in stored.families)


def test_only_rows_that_may_repeat_are_compared(spark, workdir):
    at = dt.datetime(2024, 1, 1)
    rows = [report(ts=at + dt.timedelta(seconds=n), endpoint=None if n % 3 else "/x") for n in range(300)]
    zeros = [report(processtimespan=0.0), report(processtimespan=-0.0)]
    nans = [report(processtimespan=float("nan"))] * 2
    cleaned = write_cleaned_reports(spark, tables(spark, clients=rows + rows[:5] + zeros + nans), f"{workdir}/cleaned")
    assert cleaned["clients"].count() == cleaned["clients"].distinct().count() == 302
    assert spark.read.parquet(f"{workdir}/cleaned/repeated/clients").agg(F.sum(F.bit_count("bits"))).collect() == [(7,)]


def test_repeats_are_removed_where_the_bitmap_is_full(spark, workdir, monkeypatch):
    monkeypatch.setattr(cleaning, "WORDS", 1)
    at = dt.datetime(2024, 1, 1)
    rows = [report(ts=at + dt.timedelta(seconds=n)) for n in range(400)]
    cleaned = write_cleaned_reports(spark, tables(spark, clients=rows + rows[::2] + rows[:1] * 50), f"{workdir}/cleaned")
    assert cleaned["clients"].count() == cleaned["clients"].distinct().count() == 400


def template_of(path, stored):
    def is_open(segment):
        return len(segment) > 2 and segment[0] == "{" and segment[-1] == "}"

    def fits(template):
        pairs = list(zip(path.split("/"), template.split("/")))
        return path.count("/") == template.count("/") and all(a == b or a and is_open(b) for a, b in pairs)

    if any(map(is_open, path.split("/"))):
        return path
    fitting = [(sum(map(is_open, t.split("/"))), t) for t in stored if any(map(is_open, t.split("/"))) and fits(t)]
    return min(fitting)[1] if fitting else path


def test_cleaned_metrics_match_tables_cleaned_by_duckdb(spark, odd_dir, workdir):
    con = duck_views(odd_dir)
    for family in ("clients", "payments", "security", "opendata"):
        table = f"reports_{family}"
        paths = [r[0] for r in con.sql(f"SELECT DISTINCT endpoint FROM {table} WHERE endpoint IS NOT NULL").fetchall()]
        con.execute("CREATE OR REPLACE TABLE templates (path VARCHAR, template VARCHAR)")
        con.executemany("INSERT INTO templates VALUES (?, ?)", [(p, template_of(p, paths)) for p in paths])
        con.execute(f"""
            COPY (SELECT t.* REPLACE (template AS endpoint, upper(httpmethod) AS httpmethod)
                  FROM (SELECT {'' if family == 'opendata' else 'DISTINCT'} * FROM {table}) t LEFT JOIN templates ON endpoint = path)
            TO '{workdir}/{table}.parquet'""")
    expected = {}
    for side, folder in enumerate((odd_dir, workdir)):
        for metric, measure in MEASURES.items():
            rows = getattr(jobs, metric)(spark, folder).groupBy("ts_to_date").agg(F.count(F.lit(1)), F.sum(measure))
            for day, n, total in rows.collect():
                expected.setdefault((metric, day), [0] * 4)[side::2] = n, total
    got = jobs.cleaned_metrics(spark, odd_dir).collect()
    assert {(r["metric"], r["ts_to_date"]): [*r[2:]] for r in got} == expected and len(got) == len(expected)
    assert any(r["raw_measure"] != r["clean_measure"] for r in got)


def test_storing_a_report_again_changes_no_cleaned_metric(spark, workdir):
    rows = [report(), report(role="SERVER", status="UNPAIRED"), report(statuscode="529")]

    def clean(repeats, folder):
        result = cleaned_metrics(spark, tables(spark, clients=rows * repeats), os.path.join(workdir, folder))
        return {(r["metric"], r["clean_rows"], r["clean_measure"]) for r in result.collect()}

    once = clean(1, "once")
    assert once and clean(3, "thrice") == once


def daily_calls(spark, calls):
    return spark.createDataFrame([(server, day, n) for (server, day), n in calls.items()],
                                 "serverorgid string, ts_to_date date, total_requisicoes long")


def expected_forecast(calls, servers):
    """The same forecast by plain loops over days."""
    def candidates(server, known_to):
        means = {}
        for decay in DECAYS:
            for step in range(1, 8):
                day, total, weights, weight = known_to + dt.timedelta(days=step - 7), 0.0, 0.0, 1.0
                while day >= START:
                    total, weights, weight = total + weight * calls.get((server, day), 0), weights + weight, weight * decay
                    day -= dt.timedelta(days=7)
                means[decay, step] = total / weights if weights else 0.0
        return {step: [share * means[d, step] + (1 - share) * sum(means[d, s] for s in range(1, 8)) / 7
                       for d in DECAYS for share in WEEKDAY_SHARES] for step in range(1, 8)}

    out = {}
    for known_to in (END - dt.timedelta(days=7), END):
        errors = [0.0] * len(DECAYS) * len(WEEKDAY_SHARES)
        for week in (1, 2, 3):
            before = known_to - dt.timedelta(days=7 * week)
            for server in servers:
                for step, forecasts in candidates(server, before).items():
                    actual = calls.get((server, before + dt.timedelta(days=step)), 0)
                    errors = [e + abs(f - actual) for e, f in zip(errors, forecasts)]
        best = errors.index(min(errors))
        out |= {(server, known_to + dt.timedelta(days=step)): forecasts[best]
                for server in servers for step, forecasts in candidates(server, known_to).items()}
    return out


def test_forecast_matches_plain_loops_and_ignores_the_tested_week(spark):
    rng = random.Random(5)
    all_days = [START + dt.timedelta(days=n) for n in range((END - START).days + 1)]
    calls = {(server, day): int(rng.uniform(0.5, 1.5) * size * (3 if day.weekday() < 5 else 1))
             for server, size in (("A", 40), ("B", 7)) for day in all_days if rng.random() < 0.9}
    got = load_forecast(daily_calls(spark, calls | {(None, END): 5}), START, END).collect()
    forecast = {(r["serverorgid"], r["ts_to_date"]): r["forecast"] for r in got}
    assert len(got) == 28 and forecast == pytest.approx(expected_forecast(calls, "AB"))
    assert all(r["calls"] == (calls.get((r["serverorgid"], r["ts_to_date"]), 0) if r["ts_to_date"] <= END else None) for r in got)

    changed = {(s, d): n if d <= END - dt.timedelta(days=7) else n * 50 + 3 for (s, d), n in calls.items()} | {("C", END): 900}
    again = {(r["serverorgid"], r["ts_to_date"]): r["forecast"] for r in load_forecast(daily_calls(spark, changed), START, END).collect()}
    assert len(again) == 42
    assert all(again[key] == value for key, value in forecast.items() if key[1] <= END)


def test_forecast_of_a_short_or_empty_period(spark):
    calls = {("A", END): 4}
    assert {r["forecast"] for r in load_forecast(daily_calls(spark, calls), END, END).collect()} == {0.0, 4.0}
    assert load_forecast(daily_calls(spark, calls), END, END).where("forecast = 4").count() == 1
    assert load_forecast(daily_calls(spark, {}), START, END).count() == 0


def test_forecast_errs_less_than_repeating_last_week(spark, sf001):
    rows = jobs.load_forecast(spark, sf001).where("calls IS NOT NULL").collect()
    calls = {(r[0], r[1]): r[2] for r in jobs.valid_calls(spark, sf001).groupBy("serverorgid", "ts_to_date")
             .agg(F.sum("total_requisicoes")).collect()}
    repeated = sum(abs(calls.get((r["serverorgid"], r["ts_to_date"] - dt.timedelta(days=7)), 0) - r["calls"]) for r in rows)
    assert sum(abs(r["forecast"] - r["calls"]) for r in rows) < 0.9 * repeated
