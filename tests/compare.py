"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

REPORT_TABLES = ("reports_clients", "reports_payments", "reports_security", "reports_opendata")


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in REPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(map(_norm, v))
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    expected_rel = con.sql(sql)
    expected_cols = list(expected_rel.columns)
    expected = expected_rel.fetchall()
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    g, e = normalised(got), normalised(expected)
    if g != e:
        extra = list((g - e).items())[:5]
        missing = list((e - g).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"unexpected {extra}; missing {missing}")
