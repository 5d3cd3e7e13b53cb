"""Small report tables built in the tests; every id and value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from callpulse.schemas import OPENDATA_SCHEMA, TWO_SIDED_SCHEMA
from callpulse.sources.reports import ReportTables

DAY = dt.date(2024, 1, 1)
NOON = dt.datetime(2024, 1, 1, 12, 0, 0)

DEFAULT = dict(serverorgid="S", clientorgid="C", orgid=None, role="CLIENT", status="PAIRED", endpoint="/a",
               httpmethod="GET", statuscode="200", processtimespan=100.0, ts=NOON,
               arrived_at=NOON + dt.timedelta(minutes=5), ts_to_date_gmt=DAY)


def report(**overrides) -> dict:
    row = {**DEFAULT, **overrides}
    if "orgid" not in overrides:
        row["orgid"] = row["clientorgid"] if row["role"] == "CLIENT" else row["serverorgid"]
    return row


def two_sided_df(spark, rows):
    names = TWO_SIDED_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], TWO_SIDED_SCHEMA)


def opendata_df(spark, rows):
    out = []
    for r in rows:
        out.append((r["serverorgid"], r["status"], r["endpoint"], r["httpmethod"], r["statuscode"],
                    r["processtimespan"], r["ts_to_date_gmt"], r.get("ts_to_date", r["ts_to_date_gmt"])))
    return spark.createDataFrame(out, OPENDATA_SCHEMA)


def tables(spark, clients=(), payments=(), security=(), opendata=()) -> ReportTables:
    frames = {}
    for name, rows in (("clients", clients), ("payments", payments), ("security", security)):
        frames[name] = two_sided_df(spark, list(rows))
    frames["opendata"] = opendata_df(spark, list(opendata))
    return ReportTables(frames)
