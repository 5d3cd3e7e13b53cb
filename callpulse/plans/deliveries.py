"""Incremental refresh by delivered file: recompute only the days that new report files touch.

Open data carries no arrival time, so what has been processed is recorded as the list of
report files read. For each metric, the days of all rows in new files of the tables it
reads are computed again over all reports and replaced in its result table; other days
stay untouched. The files are recorded last, so a stopped run is simply repeated.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.functions import populations
from callpulse.operators import unify
from callpulse.plans.refresh import WRITTEN_ORDER, compute_metrics
from callpulse.plans.storage import empty_stale_days, read_table, remove_own_folder, replace_days
from callpulse.schemas import FAMILIES, schema_for
from callpulse.sources.reports import ReportTables, table_file

#: The rows each metric counts, which name its tables and their day columns.
COUNTED = {
    "volume_by_org": populations.VOLUME,
    "volume_opendata": populations.VOLUME_OPENDATA,
    "valid_calls": populations.VALID_CALLS,
    "overload_rate": populations.OVERLOAD,
    "availability_daily": populations.AVAILABILITY,
    "tail_latency_exact": populations.LATENCY_EXACT,
    "tail_latency_approx": populations.LATENCY_APPROX,
    "report_rate": populations.REPORTING,
}


def new_files(spark: SparkSession, tables: ReportTables, log: str) -> DataFrame:
    """(family, file) of the report files that no finished run has read."""
    held = [(family, file) for family in tables.families for file in tables[family].inputFiles()]
    listed = spark.createDataFrame(held, "family string, file string")
    return listed.join(read_table(spark, log, listed.schema), ["family", "file"], "left_anti")


def read_files(spark: SparkSession, tables_dir: str, files: dict[str, list[str]]) -> DataFrame:
    """The unified reports of the given files alone."""
    return unify.unify_reports(ReportTables({
        family: spark.read.schema(schema_for(family)).option("basePath", table_file(tables_dir, family))
        .parquet(*[unquote(name) for name in names]) for family, names in files.items()}))


def touched_days(new: DataFrame) -> dict[str, list[dt.date]]:
    """Per metric the days of new rows in the tables it reads, whether or not it counts the row."""
    days = {}
    for metric, counted in COUNTED.items():
        rows = new.where(F.col("family").isin(*counted.families)).select(counted.day().alias("day"))
        days[metric] = sorted(r["day"] for r in rows.where("day IS NOT NULL").distinct().collect())
    return days


def refresh_delivered(spark: SparkSession, tables_dir: str, warehouse: str, state_dir: str) -> dict[str, list[dt.date]]:
    """Bring the metric tables under ``warehouse`` up to date with the files in ``tables_dir``.

    Returns the recomputed days of each metric; without new files nothing is written.
    """
    tables = ReportTables.from_dir(spark, tables_dir)
    log = posixpath.join(state_dir, "processed_files")
    fresh = new_files(spark, tables, log).collect()
    if not fresh:
        return {metric: [] for metric in COUNTED}
    files = {f: [r["file"] for r in fresh if r["family"] == f] for f in FAMILIES}
    days = touched_days(read_files(spark, tables_dir, {f: names for f, names in files.items() if names}))
    reports = unify.unify_reports(tables)
    staging = posixpath.join(warehouse, "_staging", uuid.uuid4().hex)
    try:
        for metric, touched in days.items():
            if touched:
                _replace(spark, metric, reports.where(COUNTED[metric].day().isin(touched)), touched, warehouse, staging)
    finally:
        remove_own_folder(spark, staging)
    spark.createDataFrame(fresh, "family string, file string").coalesce(1).write.mode("append").parquet(log)
    return days


def _replace(spark: SparkSession, metric: str, reports: DataFrame, days: list[dt.date], warehouse: str, staging: str) -> None:
    """Compute one metric for ``days`` and replace exactly these in its table."""
    result = compute_metrics(reports)[metric]
    staged, target = posixpath.join(staging, metric), posixpath.join(warehouse, metric)
    replace_days(result, staged)
    rows = read_table(spark, staged, result.schema)
    empty_stale_days(spark, rows, target, F.col("ts_to_date").isin(days))
    replace_days(rows, target, order=WRITTEN_ORDER.get(metric, ()), gathered=True)
