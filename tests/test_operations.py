"""The daily refresh replaces exactly its days and refuses to publish broken outputs; ingest loads once."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from callpulse.operators import combined
from callpulse.plans import refresh
from callpulse.plans.ingest import ingest_reports
from callpulse.sources.reports import ReportTables
from tests.compare import normalised

DAY = dt.date(2026, 3, 10)


def published(spark, warehouse, name):
    return spark.read.parquet(os.path.join(warehouse, name))


def test_refresh_replaces_only_its_days(spark, odd_dir, workdir):
    warehouse = os.path.join(workdir, "warehouse")
    tables = ReportTables.from_dir(spark, odd_dir)
    refresh.refresh_days(spark, tables, warehouse)
    before = {n: normalised(published(spark, warehouse, n).collect()) for n in refresh.METRICS}

    # Rerun one day from tables that lost that day's customer-data SERVER reports.
    thinned = ReportTables({**tables.frames,
                            "clients": tables["clients"].where(
                                ~((F.col("ts_to_date_gmt") == F.lit(DAY)) & (F.col("role") == "SERVER")))})
    manifest = refresh.refresh_days(spark, thinned, warehouse, DAY, DAY)
    assert {r["ts_to_date"] for r in manifest.collect()} == {DAY}

    vol = published(spark, warehouse, "volume_by_org")
    other_days = normalised(vol.where(F.col("ts_to_date") != F.lit(DAY)).collect())
    assert other_days == normalised(r for r in before["volume_by_org"].elements() if r[-1] != DAY.isoformat())
    # rerunning the same range publishes the same rows again, nothing appended
    again = refresh.refresh_days(spark, thinned, warehouse, DAY, DAY)
    assert normalised(again.collect()) == normalised(manifest.collect())


def test_refresh_refuses_outputs_that_break_a_law(spark, odd_dir, workdir, monkeypatch):
    warehouse = os.path.join(workdir, "warehouse")
    real = refresh.compute_metrics

    def broken(reports, start=None, end=None, cube=None):
        out = real(reports, start, end, cube)
        out["valid_calls"] = out["valid_calls"].withColumn(
            "requisicoes_validas", F.col("total_requisicoes") + 1)
        return out

    monkeypatch.setattr(refresh, "compute_metrics", broken)
    with pytest.raises(refresh.InvariantViolation, match="valid_within_total"):
        refresh.refresh_days(spark, ReportTables.from_dir(spark, odd_dir), warehouse)
    assert not os.path.exists(os.path.join(warehouse, "valid_calls"))


def test_invariants_pass_on_real_outputs(spark, odd_dir):
    from callpulse import jobs
    rows = jobs.metric_invariants(spark, odd_dir).collect()
    assert sorted(r["check_name"] for r in rows) == sorted(
        ["volume_sides_equal", "valid_within_total", "rank_within_group", "missing_equals_unpaired",
         "ratios_in_unit_interval"])
    assert all(r["passed"] and r["violations"] == 0 for r in rows)


def test_ingest_loads_each_file_once_and_rejects_unreadable_rows(spark, workdir):
    landing = os.path.join(workdir, "landing")
    warehouse = os.path.join(workdir, "warehouse")
    folder = os.path.join(landing, "reports_opendata.json")
    os.makedirs(folder)
    good = {"organisationid": "org-1", "status": "UNPAIRED", "endpoint": "/open/v1/products",
            "httpmethod": "GET", "statuscode": "200", "processtimespan": 12.5,
            "ts_to_date_gmt": "2026-03-10", "ts_to_date": "2026-03-10"}
    with open(os.path.join(folder, "part-1.json"), "w") as fh:
        fh.write(json.dumps(good) + "\n")
        fh.write('{"organisationid": "org-2", "status": \n')  # a truncated line, made up for the test
        fh.write(json.dumps({**good, "ts_to_date_gmt": "2026-03-11", "ts_to_date": "2026-03-11"}) + "\n")
    out = ingest_reports(spark, landing, warehouse, fmt="json", families=("opendata",))
    assert sorted((str(r["ts_to_date_gmt"]), r["rows"]) for r in out.collect()) == [
        ("2026-03-10", 1), ("2026-03-11", 1)]
    rejected = spark.read.parquet(os.path.join(warehouse, "rejected_opendata")).collect()
    assert len(rejected) == 1 and rejected[0]["raw"].startswith('{"organisationid": "org-2"')

    with open(os.path.join(folder, "part-2.json"), "w") as fh:
        fh.write(json.dumps(good) + "\n")
    out = ingest_reports(spark, landing, warehouse, fmt="json", families=("opendata",))
    assert sorted((str(r["ts_to_date_gmt"]), r["rows"]) for r in out.collect()) == [
        ("2026-03-10", 2), ("2026-03-11", 1)]


def test_ingest_parquet_folder_matches_source(spark, sf0001, workdir):
    warehouse = os.path.join(workdir, "warehouse")
    out = ingest_reports(spark, sf0001, warehouse)
    totals = {r["family"]: r["n"] for r in out.groupBy("family").agg(F.sum("rows").alias("n")).collect()}
    for family, n in totals.items():
        assert n == spark.read.parquet(os.path.join(sf0001, f"reports_{family}.parquet")).count()


def test_metric_invariants_count_violations(spark):
    from pyspark.sql import Row
    valid = spark.createDataFrame([Row(requisicoes_validas=3, total_requisicoes=2)])
    vol = spark.createDataFrame([Row(volume_as_server=2, volume_as_client=1)])
    over = spark.createDataFrame([Row(percentual_529=1.5)])
    avail = spark.createDataFrame([Row(disp_dia=0.5)])
    lat = spark.createDataFrame([Row(posicao_p95_nearest_rank=4, qtd=3)])
    rates = spark.createDataFrame([Row(missing=1, report_8h=None, report_7d=-0.1)],
                                  "missing long, report_8h double, report_7d double")
    unpaired = spark.createDataFrame([Row(x=1), Row(x=2)])
    got = {r["check_name"]: r["violations"] for r in
           combined.metric_invariants(vol, valid, over, avail, lat, rates, unpaired).collect()}
    assert got == {"volume_sides_equal": 1, "valid_within_total": 1, "rank_within_group": 1,
                   "missing_equals_unpaired": 1, "ratios_in_unit_interval": 2}


def test_incremental_refresh_follows_the_high_water_mark(spark, odd_dir, workdir):
    from callpulse.plans import incremental
    state, warehouse = os.path.join(workdir, "state"), os.path.join(workdir, "warehouse")
    tables = ReportTables.from_dir(spark, odd_dir, ("clients", "payments", "security", "opendata"))
    mark = dt.datetime(2026, 4, 20)
    two_sided = ("clients", "payments", "security")
    early = ReportTables({**tables.frames, **{f: tables[f].where(F.col("arrived_at") <= F.lit(mark))
                                              for f in two_sided}})
    first = incremental.refresh_affected(spark, early, warehouse, state).collect()
    assert first and incremental.read_mark(spark, state) <= mark
    recorded = incremental.read_mark(spark, state)
    later = incremental.refresh_affected(spark, tables, warehouse, state).collect()
    for f in two_sided:
        newer = tables[f].where(F.col("arrived_at") > F.lit(recorded)).count()
        assert sum(r["new_reports"] for r in later if r["family"] == f) == newer
    assert incremental.day_runs([DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=3)]) == [
        (DAY, DAY + dt.timedelta(days=1)), (DAY + dt.timedelta(days=3), DAY + dt.timedelta(days=3))]


@pytest.mark.parametrize("start,end", [(None, None), ("2026-03-10", "2026-03-12")])
def test_call_cube_gives_the_direct_metrics(spark, odd_dir, start, end):
    from callpulse.operators import calls, overload, unify, volume
    reports = unify.unify_reports(ReportTables.from_dir(spark, odd_dir))
    cube = calls.call_cube(reports, start, end)
    pairs = [(calls.volume_from_cube(cube), volume.volume_by_org(reports, start, end)),
             (calls.valid_calls_from_cube(cube), calls.valid_calls(reports, start, end)),
             (calls.overload_from_cube(cube), overload.overload_rate(reports, start, end, ordered=False))]
    for derived, direct in pairs:
        assert derived.columns == direct.columns
        assert normalised(derived.collect()) == normalised(direct.collect())


def test_refresh_publishes_the_direct_metrics(spark, sf0001, workdir):
    from callpulse import jobs
    warehouse = os.path.join(workdir, "warehouse")
    refresh.refresh_days(spark, ReportTables.from_dir(spark, sf0001), warehouse)
    for name in refresh.METRICS:
        direct = getattr(jobs, name)(spark, sf0001)
        got = published(spark, warehouse, name).select(*direct.columns)
        assert normalised(got.collect()) == normalised(direct.collect()), name


def test_jobs_run_over_ingested_tables_and_prune_days(spark, sf0001, workdir):
    from callpulse import jobs
    warehouse = os.path.join(workdir, "warehouse")
    ingest_reports(spark, sf0001, warehouse)
    for name in ("valid_calls", "report_rate", "availability_daily"):
        got = getattr(jobs, name)(spark, warehouse, start="2026-03-10", end="2026-03-12")
        expected = getattr(jobs, name)(spark, sf0001, start="2026-03-10", end="2026-03-12")
        assert normalised(got.collect()) == normalised(expected.collect()), name
    plan = jobs.availability_daily(spark, warehouse, "2026-03-10", "2026-03-12")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ts_to_date_gmt" in plan


def test_refresh_empties_a_day_that_lost_all_its_rows(spark, odd_dir, workdir):
    warehouse = os.path.join(workdir, "warehouse")
    tables = ReportTables.from_dir(spark, odd_dir)
    refresh.refresh_days(spark, tables, warehouse, DAY, DAY + dt.timedelta(days=1))
    assert published(spark, warehouse, "volume_by_org").where(F.col("ts_to_date") == F.lit(DAY)).count() > 0
    # the day's reports are withdrawn from every family, then the range is refreshed again
    withdrawn = ReportTables({f: df.where(~(F.col("ts_to_date_gmt") == F.lit(DAY))
                                          | F.col("ts_to_date_gmt").isNull()) for f, df in tables.frames.items()})
    refresh.refresh_days(spark, withdrawn, warehouse, DAY, DAY + dt.timedelta(days=1))
    vol = published(spark, warehouse, "volume_by_org")
    assert vol.where(F.col("ts_to_date") == F.lit(DAY)).count() == 0
    assert vol.where(F.col("ts_to_date") == F.lit(DAY + dt.timedelta(days=1))).count() > 0
