"""The command line runs a job and writes its result, day-partitioned when it has days."""

import os

from callpulse import __main__ as cli
from callpulse import jobs
from tests.compare import normalised


def test_lists_jobs():
    names = cli.job_names()
    assert "availability_daily" in names and "report_rate" in names and "load" not in names


def test_writes_day_partitioned_result(spark, sf0001, workdir):
    out = os.path.join(workdir, "availability")
    assert cli.main(["availability_daily", sf0001, out, "--start", "2026-03-05", "--end", "2026-03-06"]) == 0
    written = spark.read.parquet(out)
    expected = jobs.availability_daily(spark, sf0001, "2026-03-05", "2026-03-06")
    days = sorted(d for d in os.listdir(out) if d.startswith("ts_to_date="))
    assert days == ["ts_to_date=2026-03-05", "ts_to_date=2026-03-06"]
    assert normalised(written.select(*expected.columns).collect()) == normalised(expected.collect())


def test_writes_result_without_days(spark, sf0001, workdir):
    out = os.path.join(workdir, "nulls")
    assert cli.main(["null_profile", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == 44
