"""The daily refresh: compute the eight metrics for a day range and publish them.

1. Every metric is computed once from the report tables and written to a
   staging folder of this run (this also cuts the lineage: the checks below
   read small written tables instead of recomputing the metrics). The metrics
   that count canonical calls (volumes, valid calls, overload) are derived
   from one staged call cube, so the four families are scanned once for them.
   Until they are published, results hold short codes for institutions and paths.
2. The laws the metrics must obey are checked on the staged outputs; if one
   fails, nothing is published.
3. Each metric's days are replaced in its published table, with names in full, by dynamic
   partition overwrite, so a rerun after a stop publishes the same days again;
   a day of the range that no longer has any rows is overwritten empty.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.functions.populations import REPORTING
from callpulse.operators import availability, calls, combined, latency, names, overload, reporting, unify, volume
from callpulse.plans.storage import empty_stale_days, path_exists, read_table, remove_own_folder, replace_days
from callpulse.sources.reports import ReportTables

#: Columns a metric's rows are written in order of, within each day.
WRITTEN_ORDER = {"overload_rate": ("orgid",), "tail_latency_exact": ("serverorgid", "endpoint", "httpmethod")}

METRICS = ("volume_by_org", "volume_opendata", "valid_calls", "overload_rate", "availability_daily",
           "tail_latency_exact", "tail_latency_approx", "report_rate")

#: The column of each metric that tells two runs apart when summed over a day.
MEASURES = {
    "volume_by_org": "volume_total", "volume_opendata": "volume_as_server", "valid_calls": "requisicoes_validas",
    "overload_rate": "volume_529", "availability_daily": "minutes_disponible", "tail_latency_exact": "p95",
    "tail_latency_approx": "requests_count", "report_rate": "paired_8h",
}


class InvariantViolation(RuntimeError):
    """A metric output broke one of its laws; the run was not published."""


def compute_metrics(reports: DataFrame, start=None, end=None, cube: DataFrame | None = None) -> dict[str, DataFrame]:
    """The eight metrics for the range; with a call ``cube`` the call counts come from it."""
    if cube is None:
        counted = {
            "volume_by_org": volume.volume_by_org(reports, start, end),
            "valid_calls": calls.valid_calls(reports, start, end),
            "overload_rate": overload.overload_rate(reports, start, end, ordered=False),
        }
    else:
        counted = {
            "volume_by_org": calls.volume_from_cube(cube),
            "valid_calls": calls.valid_calls_from_cube(cube),
            "overload_rate": calls.overload_from_cube(cube),
        }
    return {
        "volume_by_org": counted["volume_by_org"],
        "volume_opendata": volume.volume_opendata(reports, start, end),
        "valid_calls": counted["valid_calls"],
        "overload_rate": counted["overload_rate"],
        "availability_daily": availability.availability_daily(reports, start, end),
        "tail_latency_exact": latency.tail_latency_exact(reports, start, end, ordered=False),
        "tail_latency_approx": latency.tail_latency_approx(reports, start, end),
        "report_rate": reporting.report_rate(reports, start, end),
    }


def check_outputs(outputs: dict[str, DataFrame], reports: DataFrame, start=None, end=None) -> DataFrame:
    unpaired = REPORTING.select(reports, start, end).where(F.col("status") == rules.UNPAIRED)
    return combined.metric_invariants(outputs["volume_by_org"], outputs["valid_calls"],
                                      outputs["overload_rate"], outputs["availability_daily"],
                                      outputs["tail_latency_exact"], outputs["report_rate"], unpaired)


def refresh_days(spark: SparkSession, tables: ReportTables, warehouse: str, start=None, end=None,
                 run_id: str | None = None) -> DataFrame:
    """Recompute the metrics for ``start``..``end`` and replace those days under ``warehouse``.

    Returns the published rows per metric table and day of the range.
    """
    run_id = run_id or uuid.uuid4().hex
    reports = unify.unify_reports(tables)
    staging = posixpath.join(warehouse, "_staging", run_id)
    try:
        schemas = _stage_and_publish(spark, reports, warehouse, staging, start, end)
    finally:
        remove_own_folder(spark, staging)
    return published_days(spark, warehouse, schemas, start, end)


def _stage_and_publish(spark: SparkSession, reports: DataFrame, warehouse: str, staging: str, start, end) -> dict:
    """Compute, check and publish; returns the schema of each published table."""
    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(posixpath.join(staging, name))
        return read_table(spark, posixpath.join(staging, name), df.schema)

    # A name used only by open data dated outside the range merely keeps its text.
    codes = stored("names", names.common_names(reports.where(rules.day_in_range("ts_to_date_gmt", start, end))))
    short = names.shorten(reports, codes)
    cube = stored("call_cube", calls.call_cube(short, start, end))
    metrics = compute_metrics(short, start, end, cube)
    for name, df in metrics.items():
        replace_days(df, posixpath.join(staging, name))
    staged = {name: read_table(spark, posixpath.join(staging, name), metrics[name].schema) for name in METRICS}

    failed = [r for r in check_outputs(staged, reports, start, end).collect() if not r["passed"]]
    if failed:
        raise InvariantViolation("not published, failed checks: "
                                 + ", ".join(f"{r['check_name']}={r['violations']}" for r in failed))

    for name in METRICS:
        target = posixpath.join(warehouse, name)
        empty_stale_days(spark, staged[name], target, rules.day_in_range("ts_to_date", start, end))
        replace_days(names.restore(staged[name], codes), target, order=WRITTEN_ORDER.get(name, ()), gathered=True)
    return {name: df.schema for name, df in metrics.items()}


def published_days(spark: SparkSession, warehouse: str, schemas: dict, start=None, end=None) -> DataFrame:
    """Rows per published metric table and day within the range."""
    parts = []
    for name in METRICS:
        df = read_table(spark, posixpath.join(warehouse, name), schemas[name])
        parts.append(df.where(rules.day_in_range("ts_to_date", start, end))
                     .groupBy("ts_to_date").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "ts_to_date", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def measured_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows and the sum of one measure per metric table and day, to compare the results of two runs."""
    out = spark.createDataFrame([], "metric string, ts_to_date date, result_rows long, measure long")
    for metric, measure in MEASURES.items():
        path = posixpath.join(warehouse, metric)
        if path_exists(spark, path):
            rows = spark.read.schema(f"{measure} long, ts_to_date date").parquet(path)
            out = out.unionByName(rows.groupBy("ts_to_date").agg(F.count(F.lit(1)).alias("result_rows"), F.sum(measure).alias("measure"))
                                  .withColumn("metric", F.lit(metric)))
    return out
