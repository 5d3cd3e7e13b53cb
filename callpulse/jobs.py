"""Ready-to-run jobs: each reads the report tables in a folder and returns one metric.

Every job takes ``(spark, tables_dir)`` plus optional parameters; the folder
holds ``reports_clients.parquet``, ``reports_payments.parquet``,
``reports_security.parquet`` and ``reports_opendata.parquet``. Day ranges are
inclusive and default to every day present; a NULL day is never in a range.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.functions.populations import REPORTING
from callpulse.operators import (availability, calls, combined, endpoints, failures, forecast, latency, latency_history, matching,
                                 maturity, overload, partners, quality, reporting, retries, silences, unify, volume)
from callpulse.schemas import FAMILIES, TWO_SIDED_FAMILIES
from callpulse.sources.reports import ReportTables

CLIENTS = ("clients",)
REPORTING_FAMILIES = ("clients", "payments")
OPENDATA = ("opendata",)


def load(spark: SparkSession, tables_dir: str, families=FAMILIES) -> DataFrame:
    """The unified report frame of the given families."""
    return unify.unify_reports(ReportTables.from_dir(spark, tables_dir, tuple(families)))


# Core metrics --------------------------------------------------------------------------------

def volume_by_org(spark, tables_dir, start=None, end=None) -> DataFrame:
    return volume.volume_by_org(load(spark, tables_dir, CLIENTS), start, end)


def volume_opendata(spark, tables_dir, start=None, end=None) -> DataFrame:
    return volume.volume_opendata(load(spark, tables_dir, OPENDATA), start, end)


def valid_calls(spark, tables_dir, start=None, end=None) -> DataFrame:
    return calls.valid_calls(load(spark, tables_dir), start, end)


def overload_rate(spark, tables_dir, start=None, end=None) -> DataFrame:
    return overload.overload_rate(load(spark, tables_dir), start, end)


def availability_daily(spark, tables_dir, start=None, end=None, threshold=0.95) -> DataFrame:
    return availability.availability_daily(load(spark, tables_dir, CLIENTS), start, end, threshold)


def tail_latency_exact(spark, tables_dir, start=None, end=None, serverorgid=None, endpoint=None,
                       httpmethod=None) -> DataFrame:
    return latency.tail_latency_exact(load(spark, tables_dir, CLIENTS), start, end, 0.95,
                                      serverorgid, endpoint, httpmethod)


def tail_latency_approx(spark, tables_dir, start=None, end=None, accuracy=10000) -> DataFrame:
    return latency.tail_latency_approx(load(spark, tables_dir, OPENDATA), start, end, 0.95, accuracy)


def report_rate(spark, tables_dir, start=None, end=None) -> DataFrame:
    return reporting.report_rate(load(spark, tables_dir, REPORTING_FAMILIES), start, end)


# Reusable steps ------------------------------------------------------------------------------

def unify_reports(spark, tables_dir) -> DataFrame:
    return load(spark, tables_dir)


def canonical_calls(spark, tables_dir) -> DataFrame:
    return unify.canonical_calls(load(spark, tables_dir))


def classify_status(spark, tables_dir) -> DataFrame:
    return unify.classify_status(load(spark, tables_dir))


def canonical_by_reporter(spark, tables_dir) -> DataFrame:
    clients = ReportTables.from_dir(spark, tables_dir, CLIENTS)["clients"]
    return unify.canonical_by_reporter(clients)


def status_code_counts(spark, tables_dir, start=None, end=None) -> DataFrame:
    return calls.status_code_counts(load(spark, tables_dir), start, end)


def availability_by_minute(spark, tables_dir, start=None, end=None) -> DataFrame:
    return availability.availability_by_minute(load(spark, tables_dir, CLIENTS), start, end)


def ranked_latencies(spark, tables_dir, start=None, end=None) -> DataFrame:
    return latency.ranked_latencies(load(spark, tables_dir, CLIENTS), start, end)


def report_timeliness(spark, tables_dir, start=None, end=None) -> DataFrame:
    return reporting.report_timeliness(load(spark, tables_dir, REPORTING_FAMILIES), start, end)


def pairing_counts(spark, tables_dir, start=None, end=None) -> DataFrame:
    return reporting.pairing_counts(report_timeliness(spark, tables_dir, start, end))


def missing_reports(spark, tables_dir, start=None, end=None) -> DataFrame:
    return reporting.missing_reports(report_timeliness(spark, tables_dir, start, end))


def reconcile_reports(spark, tables_dir, start=None, end=None) -> DataFrame:
    return reporting.reconcile_reports(report_timeliness(spark, tables_dir, start, end))


def matched_calls(spark, tables_dir) -> DataFrame:
    return matching.matched_calls(load(spark, tables_dir, TWO_SIDED_FAMILIES))


# Variants and roll-ups -----------------------------------------------------------------------

def volume_by_family(spark, tables_dir, start=None, end=None) -> DataFrame:
    return volume.volume_by_family(load(spark, tables_dir, TWO_SIDED_FAMILIES), start, end)


def availability_by_family(spark, tables_dir, start=None, end=None, threshold=0.95) -> DataFrame:
    return availability.availability_by_family(load(spark, tables_dir, TWO_SIDED_FAMILIES), start, end,
                                               threshold)


def tail_latency_exact_by_family(spark, tables_dir, start=None, end=None) -> DataFrame:
    return latency.tail_latency_exact_by_family(load(spark, tables_dir, TWO_SIDED_FAMILIES), start, end)


def tail_latency_exact_single_api(spark, tables_dir, serverorgid, endpoint, httpmethod,
                                  start=None, end=None) -> DataFrame:
    return latency.tail_latency_exact_single_api(load(spark, tables_dir, CLIENTS), serverorgid, endpoint,
                                                 httpmethod, start, end)


def busiest_api_latency(spark, tables_dir, start=None, end=None) -> DataFrame:
    """The pinned single-API percentile for the API with the most counted calls in the range.

    The pin is read from the data (one small aggregate), so the job follows the
    tables rather than a hard-coded institution.
    """
    reports = load(spark, tables_dir, CLIENTS)
    hist = latency.latency_histogram(reports, start, end, keys=("serverorgid", "endpoint", "httpmethod"))
    top = (hist.where(F.col("serverorgid").isNotNull() & F.col("endpoint").isNotNull()
                      & F.col("httpmethod").isNotNull())
           .groupBy("serverorgid", "endpoint", "httpmethod").agg(F.sum("calls").alias("n"))
           .orderBy(F.desc("n"), "serverorgid", "endpoint", "httpmethod").limit(1).collect())
    if not top:
        return latency.tail_latency_exact(reports, start, end).limit(0)
    s, e, m = top[0]["serverorgid"], top[0]["endpoint"], top[0]["httpmethod"]
    return latency.tail_latency_exact_single_api(reports, s, e, m, start, end)


def latency_percentiles_exact(spark, tables_dir, start=None, end=None) -> DataFrame:
    return latency.latency_percentiles_exact(load(spark, tables_dir, CLIENTS), start, end)


def tail_latency_approx_clients(spark, tables_dir, start=None, end=None) -> DataFrame:
    return latency.tail_latency_approx_clients(load(spark, tables_dir, CLIENTS), start, end)


def call_matrix(spark, tables_dir, start=None, end=None) -> DataFrame:
    return calls.call_matrix(valid_calls(spark, tables_dir, start, end))


def overload_rate_by_api(spark, tables_dir, start=None, end=None) -> DataFrame:
    return overload.overload_rate_by_api(load(spark, tables_dir), start, end)


def overload_rate_by_family(spark, tables_dir, start=None, end=None) -> DataFrame:
    return overload.overload_rate_by_family(load(spark, tables_dir), start, end)


def report_rate_by_family(spark, tables_dir, start=None, end=None) -> DataFrame:
    return reporting.report_rate_by_family(load(spark, tables_dir, REPORTING_FAMILIES), start, end)


def overload_period(spark, tables_dir, start=None, end=None) -> DataFrame:
    daily = overload.overload_rate(load(spark, tables_dir), start, end, ordered=False)
    return overload.overload_period(daily)


def overload_by_minute(spark, tables_dir, start=None, end=None) -> DataFrame:
    return overload.overload_by_minute(load(spark, tables_dir, TWO_SIDED_FAMILIES), start, end)


def availability_period(spark, tables_dir, start=None, end=None) -> DataFrame:
    return availability.availability_period(availability_daily(spark, tables_dir, start, end))


def outage_windows(spark, tables_dir, start=None, end=None) -> DataFrame:
    return availability.outage_windows(load(spark, tables_dir, CLIENTS), start, end)


def outage_windows_by_family(spark, tables_dir, start=None, end=None) -> DataFrame:
    return availability.outage_windows_by_family(load(spark, tables_dir, TWO_SIDED_FAMILIES), start, end)


def outage_impact(spark, tables_dir, start=None, end=None) -> DataFrame:
    return availability.outage_impact(load(spark, tables_dir, TWO_SIDED_FAMILIES), start, end)


def simultaneous_outages(spark, tables_dir, start=None, end=None) -> DataFrame:
    return availability.simultaneous_outages(load(spark, tables_dir, TWO_SIDED_FAMILIES), start, end)


def retry_bursts(spark, tables_dir) -> DataFrame:
    return retries.retry_bursts(load(spark, tables_dir, TWO_SIDED_FAMILIES))


def silent_periods(spark, tables_dir) -> DataFrame:
    return silences.silent_periods(load(spark, tables_dir, TWO_SIDED_FAMILIES))


def owed_reports(spark, tables_dir, now="2026-04-12 03:00:00") -> DataFrame:
    """Exports what each institution owes into a folder of its own; returns all exported rows."""
    from callpulse.plans.exports import export_by_institution
    from callpulse.session import shared_path
    path = shared_path(spark, "owed_reports", uuid.uuid4().hex, per_application=True)
    return export_by_institution(matching.owed_reports(load(spark, tables_dir, REPORTING_FAMILIES), now), path)


def latency_shifts(spark, tables_dir, start=None, end=None) -> DataFrame:
    return latency_history.latency_shifts(load(spark, tables_dir, CLIENTS), start, end)


def latency_over_range(spark, tables_dir, start=None, end=None) -> DataFrame:
    """Stores a summary of every day and API, and answers the range from these."""
    from callpulse.plans.storage import read_table, replace_days
    from callpulse.session import shared_path
    path = shared_path(spark, "latency_summaries", uuid.uuid4().hex, per_application=True)
    summaries = latency_history.latency_summaries(load(spark, tables_dir, OPENDATA))
    replace_days(summaries, path)
    return latency_history.latency_over_range(read_table(spark, path, summaries.schema), start, end)


def error_share_shifts(spark, tables_dir) -> DataFrame:
    return failures.error_share_shifts(status_code_counts(spark, tables_dir))


def valid_calls_totals(spark, tables_dir, start=None, end=None) -> DataFrame:
    return calls.valid_calls_totals(valid_calls(spark, tables_dir, start, end))


def load_forecast(spark, tables_dir, start="2026-03-01", end="2026-04-11") -> DataFrame:
    """Writes the forecast as a table, a folder for each day, and returns what was written."""
    from callpulse.plans.storage import read_table, replace_days
    from callpulse.session import shared_path
    path = shared_path(spark, "load_forecast", uuid.uuid4().hex, per_application=True)
    expected = forecast.load_forecast(valid_calls(spark, tables_dir, start, end), start, end)
    replace_days(expected, path)
    return read_table(spark, path, expected.schema).select(*expected.columns)


def partner_changes(spark, tables_dir, before=("2026-03-01", "2026-03-21"), after=("2026-03-22", "2026-04-11")) -> DataFrame:
    return partners.partner_changes(load(spark, tables_dir, CLIENTS), before, after)


def report_maturity(spark, tables_dir, start="2026-03-01", today="2026-04-11") -> DataFrame:
    return maturity.report_maturity(load(spark, tables_dir, REPORTING_FAMILIES), start, today)


def report_rate_by_org(spark, tables_dir, start=None, end=None) -> DataFrame:
    return reporting.report_rate_by_org(report_rate(spark, tables_dir, start, end))


def report_rate_by_api(spark, tables_dir, start=None, end=None) -> DataFrame:
    return reporting.report_rate_by_api(report_rate(spark, tables_dir, start, end))


def report_rate_period(spark, tables_dir, start=None, end=None) -> DataFrame:
    return reporting.report_rate_period(report_rate(spark, tables_dir, start, end))


def report_rate_weekly(spark, tables_dir, start=None, end=None) -> DataFrame:
    return reporting.report_rate_weekly(report_rate(spark, tables_dir, start, end))


def arrival_compliance(spark, tables_dir, start=None, end=None) -> DataFrame:
    return reporting.arrival_compliance(report_timeliness(spark, tables_dir, start, end))


def api_daily_dashboard(spark, tables_dir, start=None, end=None) -> DataFrame:
    reports = load(spark, tables_dir, CLIENTS)
    return combined.api_daily_dashboard(
        volume.served_volume(reports, start, end),
        availability.availability_daily(reports, start, end),
        latency.tail_latency_exact(reports, start, end, ordered=False))


def _shared_cube(spark, reports, start, end) -> DataFrame:
    """The call cube of the range, computed once and written to the shared folder.

    Each metric derived from it filters on its grouping columns, which the
    optimizer would push below the aggregation, giving every metric its own
    scan; from a written cube each metric reads only the columns it needs.
    """
    from callpulse.session import shared_path
    path = shared_path(spark, "cubes", uuid.uuid4().hex, per_application=True)
    cube = calls.call_cube(reports, start, end)
    cube.write.parquet(path)
    return spark.read.schema(cube.schema).parquet(path)


def institution_daily_summary(spark, tables_dir, start=None, end=None) -> DataFrame:
    """Volumes and overload come from one call cube, scanned and aggregated once."""
    reports = load(spark, tables_dir)
    cube = _shared_cube(spark, reports, start, end)
    rates = reporting.report_rate(reports, start, end)
    return combined.institution_daily_summary(
        calls.volume_from_cube(cube),
        calls.overload_from_cube(cube),
        reporting.report_rate_by_org(rates))


def metric_invariants(spark, tables_dir, start=None, end=None) -> DataFrame:
    """The laws checked on this range's outputs; the call-count outputs share one call cube."""
    reports = load(spark, tables_dir)
    cube = _shared_cube(spark, reports, start, end)
    unpaired = REPORTING.select(reports, start, end).where(F.col("status") == rules.UNPAIRED)
    return combined.metric_invariants(
        calls.volume_from_cube(cube),
        calls.valid_calls_from_cube(cube),
        calls.overload_from_cube(cube),
        availability.availability_daily(reports, start, end),
        latency.tail_latency_exact(reports, start, end, ordered=False),
        reporting.report_rate(reports, start, end),
        unpaired)


# Data quality --------------------------------------------------------------------------------

def null_profile(spark, tables_dir) -> DataFrame:
    return quality.null_profile(ReportTables.from_dir(spark, tables_dir))


def duplicate_reports(spark, tables_dir) -> DataFrame:
    return quality.duplicate_reports(ReportTables.from_dir(spark, tables_dir))


def distinct_reports(spark, tables_dir) -> DataFrame:
    return quality.distinct_reports(load(spark, tables_dir))


def status_distribution(spark, tables_dir, start=None, end=None) -> DataFrame:
    return quality.status_distribution(load(spark, tables_dir), start, end)


def day_column_check(spark, tables_dir) -> DataFrame:
    return quality.day_column_check(load(spark, tables_dir))


def reporter_consistency(spark, tables_dir) -> DataFrame:
    return quality.reporter_consistency(load(spark, tables_dir, TWO_SIDED_FAMILIES))


def pairing_audit(spark, tables_dir) -> DataFrame:
    return matching.pairing_audit(load(spark, tables_dir, TWO_SIDED_FAMILIES))


def endpoint_templates(spark, tables_dir) -> DataFrame:
    return endpoints.endpoint_templates(load(spark, tables_dir))


def affected_days(spark, tables_dir, cutoff=None) -> DataFrame:
    return quality.affected_days(load(spark, tables_dir, TWO_SIDED_FAMILIES), cutoff)


# Streams -------------------------------------------------------------------------------------

def _catch_up(name: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run stream ``name`` over every report file delivered to ``tables_dir`` and return its table.

    State lives in the shared checkpoint folder, keyed by the source folder, so a
    second call in the same application resumes from the checkpoint instead of
    counting the files again.
    """
    from callpulse.session import location_tag, shared_path
    from callpulse.streaming.metrics import catch_up
    state_dir = shared_path(spark, "streams", f"{name}-{location_tag(tables_dir)}", per_application=True)
    return catch_up(spark, name, tables_dir, state_dir)


def volume_stream(spark, tables_dir) -> DataFrame:
    return _catch_up("volume_stream", spark, tables_dir)


def volume_opendata_stream(spark, tables_dir) -> DataFrame:
    return _catch_up("volume_opendata_stream", spark, tables_dir)


def valid_calls_stream(spark, tables_dir) -> DataFrame:
    return _catch_up("valid_calls_stream", spark, tables_dir)


def overload_stream(spark, tables_dir) -> DataFrame:
    return _catch_up("overload_stream", spark, tables_dir)


def availability_stream(spark, tables_dir) -> DataFrame:
    return _catch_up("availability_stream", spark, tables_dir)


def tail_latency_exact_stream(spark, tables_dir) -> DataFrame:
    return _catch_up("tail_latency_exact_stream", spark, tables_dir)


def tail_latency_approx_stream(spark, tables_dir) -> DataFrame:
    return _catch_up("tail_latency_approx_stream", spark, tables_dir)


def report_rate_stream(spark, tables_dir) -> DataFrame:
    return _catch_up("report_rate_stream", spark, tables_dir)


# Operational runs ----------------------------------------------------------------------------

def metrics_daily_refresh(spark, tables_dir, start=None, end=None) -> DataFrame:
    """Refresh the eight metric tables for the range; returns the published rows per table and day.

    The tables go to this application's folder under the shared checkpoint
    folder; ``callpulse.plans.refresh.refresh_days`` takes any warehouse folder.
    """
    from callpulse.plans.refresh import refresh_days
    from callpulse.session import location_tag, shared_path
    warehouse = shared_path(spark, "warehouse", location_tag(tables_dir), per_application=True)
    return refresh_days(spark, ReportTables.from_dir(spark, tables_dir), warehouse, start, end)


def cleaned_metrics(spark, tables_dir) -> DataFrame:
    """Cleans the reports into a folder of this run and compares the eight metrics over them with those over the stored reports."""
    from callpulse.plans.cleaning import cleaned_metrics as compare
    from callpulse.session import shared_path
    folder = shared_path(spark, "cleaned", uuid.uuid4().hex, per_application=True)
    return compare(spark, ReportTables.from_dir(spark, tables_dir), folder)


def ingest_reports(spark, tables_dir) -> DataFrame:
    """Load the report files delivered to ``tables_dir``; returns loaded rows per family and day.

    The tables go to this application's folder under the shared checkpoint
    folder; ``callpulse.plans.ingest.ingest_reports`` takes any warehouse folder.
    """
    from callpulse.plans.ingest import ingest_reports as ingest
    from callpulse.session import location_tag, shared_path
    warehouse = shared_path(spark, "ingested", location_tag(tables_dir), per_application=True)
    return ingest(spark, tables_dir, warehouse)


def reports_by_server(spark, tables_dir) -> DataFrame:
    """Store the reports by server and API, then compute daily availability from there without a shuffle."""
    from callpulse.plans.by_server import store_by_server
    from callpulse.session import shared_path
    run = uuid.uuid4().hex
    folder = shared_path(spark, "by_server", run, per_application=True)
    names = store_by_server(spark, ReportTables.from_dir(spark, tables_dir), folder, f"by_server_{run}")
    stored = ReportTables.from_locations(spark, {"clients": names["clients"]}, fmt="table")
    return availability.availability_daily(unify.unify_reports(stored))
