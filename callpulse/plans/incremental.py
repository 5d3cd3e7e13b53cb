"""Incremental refresh: recompute only the reporting days that received new reports.

The previous run's arrival high-water mark is kept in a one-row table. Days
with reports that arrived after it are recomputed (as contiguous day ranges)
and the new mark, the latest arrival seen, is recorded only after the refresh
succeeded, so a stopped run is simply repeated by the next one.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callpulse.operators import quality, unify
from callpulse.plans.refresh import refresh_days
from callpulse.plans.storage import read_table
from callpulse.sources.reports import ReportTables

MARK_SCHEMA = T.StructType([T.StructField("high_water_mark", T.TimestampNTZType(), True)])


def read_mark(spark: SparkSession, state_dir: str):
    rows = read_table(spark, posixpath.join(state_dir, "high_water_mark"), MARK_SCHEMA).collect()
    return rows[0]["high_water_mark"] if rows else None


def record_mark(spark: SparkSession, state_dir: str, mark) -> None:
    """Store the new high-water mark (one row, replaced as a whole)."""
    spark.createDataFrame([(mark,)], MARK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        posixpath.join(state_dir, "high_water_mark"))


def day_runs(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Contiguous runs of days, so each run is refreshed as one range."""
    runs: list[tuple[dt.date, dt.date]] = []
    for d in sorted(set(days)):
        if runs and d == runs[-1][1] + dt.timedelta(days=1):
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


def refresh_affected(spark: SparkSession, tables: ReportTables, warehouse: str, state_dir: str) -> DataFrame:
    """Refresh the metric days touched by reports newer than the recorded mark; returns those days."""
    cutoff = read_mark(spark, state_dir)
    affected = quality.affected_days(unify.unify_reports(tables), cutoff).persist()
    try:
        summary = affected.agg(F.max("latest_arrival").alias("mark"),
                               F.collect_set("ts_to_date_gmt").alias("days")).collect()[0]
        days = [d for d in summary["days"] if d is not None]
        for start, end in day_runs(days):
            refresh_days(spark, tables, warehouse, start, end)
        if summary["mark"] is not None:
            record_mark(spark, state_dir, summary["mark"])
        return affected.select("family", "ts_to_date_gmt", "new_reports", "latest_arrival")
    finally:
        affected.unpersist()
