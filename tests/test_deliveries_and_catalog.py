"""New report files refresh exactly the days they touch, and catalog tables read alike in every time zone."""

import datetime as dt
import os

from pyspark.sql import functions as F

from callpulse.plans.deliveries import refresh_delivered
from callpulse.sources.reports import ReportTables, table_file
from tests.rows import DAY, report, tables

NEXT = DAY + dt.timedelta(days=1)


def deliver(spark, folder, **rows):
    for family, df in tables(spark, **rows).frames.items():
        df.coalesce(1).write.mode("append").parquet(table_file(folder, family))


def test_only_new_open_data_refreshes_its_day(spark, workdir):
    folder, warehouse, state = (os.path.join(workdir, n) for n in ("tables", "metrics", "state"))
    deliver(spark, folder, clients=[report()], opendata=[report(), report(ts_to_date_gmt=NEXT)])
    first = refresh_delivered(spark, folder, warehouse, state)
    assert first["volume_by_org"] == [DAY] and first["volume_opendata"] == [DAY, NEXT]

    def days(metric):
        return {r["ts_to_date"]: r["n"] for r in spark.read.parquet(f"{warehouse}/{metric}")
                .groupBy("ts_to_date").agg(F.sum("volume_as_server").alias("n")).collect()}

    untouched = sorted(os.listdir(f"{warehouse}/volume_opendata/ts_to_date={DAY}"))
    deliver(spark, folder, opendata=[report(ts_to_date_gmt=NEXT), report(ts_to_date_gmt=None, ts_to_date=None)])
    second = refresh_delivered(spark, folder, warehouse, state)
    assert second["volume_opendata"] == [NEXT] and second["volume_by_org"] == [] and second["report_rate"] == []
    assert days("volume_opendata") == {DAY: 1, NEXT: 2}
    assert sorted(os.listdir(f"{warehouse}/volume_opendata/ts_to_date={DAY}")) == untouched
    assert not any(refresh_delivered(spark, folder, warehouse, state).values())


def test_catalog_times_keep_the_utc_wall_clock(spark, workdir):
    # 02:30 on 8 March does not exist in New York, and 01:30 on 1 November comes twice.
    times = ["2026-03-08 02:30:00.123456", "2026-11-01 01:30:00", "2026-11-01 05:30:00", "2026-11-01 06:30:00"]
    rows = [report(ts=dt.datetime.fromisoformat(t), arrived_at=None) for t in times]
    df = tables(spark, clients=rows)["clients"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        (df.withColumns({"ts": F.col("ts").cast("timestamp"), "arrived_at": F.col("arrived_at").cast("timestamp"),
                         "ts_to_date_gmt": F.col("ts_to_date_gmt").cast("string")})
         .write.option("path", f"{workdir}/clients").saveAsTable("zoned_client_reports"))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        read = ReportTables.from_locations(spark, {"clients": "zoned_client_reports"}, fmt="table")["clients"]
        assert read.schema == df.schema
        assert {r["ts"] for r in read.collect()} == {r["ts"] for r in rows}
        assert {r["ts_to_date_gmt"] for r in read.collect()} == {DAY}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.sql("DROP TABLE IF EXISTS zoned_client_reports")
