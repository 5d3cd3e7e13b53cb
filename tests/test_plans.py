"""Plan checks: no Python in any plan, day filters reach the scans, no join where none is needed."""

import pytest

from callpulse import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")

BATCH_JOBS = [
    "volume_by_org", "volume_opendata", "valid_calls", "overload_rate", "availability_daily",
    "tail_latency_exact", "tail_latency_approx", "report_rate", "unify_reports", "canonical_calls",
    "classify_status", "canonical_by_reporter", "status_code_counts", "availability_by_minute",
    "ranked_latencies", "report_timeliness", "pairing_counts", "missing_reports", "reconcile_reports",
    "volume_by_family", "availability_by_family", "tail_latency_exact_by_family",
    "latency_percentiles_exact", "tail_latency_approx_clients", "call_matrix", "overload_rate_by_api",
    "overload_period", "overload_by_minute", "availability_period", "outage_windows", "outage_windows_by_family",
    "outage_impact", "matched_calls", "pairing_audit", "endpoint_templates", "report_rate_weekly", "report_rate_by_org",
    "report_rate_by_api", "report_rate_period", "arrival_compliance", "api_daily_dashboard",
    "institution_daily_summary", "metric_invariants", "null_profile", "duplicate_reports",
    "distinct_reports", "status_distribution", "day_column_check", "reporter_consistency", "affected_days",
    "overload_rate_by_family", "report_rate_by_family", "simultaneous_outages", "retry_bursts", "latency_shifts",
    "latency_over_range", "error_share_shifts", "valid_calls_totals", "partner_changes", "report_maturity", "reports_by_server",
    "silent_periods", "owed_reports", "load_forecast",
]

RANGED = ["volume_by_org", "valid_calls", "overload_rate", "availability_daily", "tail_latency_exact",
          "report_rate", "tail_latency_approx", "volume_opendata"]


def plan_text(df) -> str:
    """The physical plan with scan details untruncated."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_and_no_cartesian_product(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["report_rate", "reconcile_reports", "api_daily_dashboard",
                                  "institution_daily_summary", "report_rate_by_org"])
def test_no_join_where_aggregation_suffices(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "Join" not in plan


@pytest.mark.parametrize("name", RANGED)
def test_day_range_is_pushed_into_every_scan(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001, start="2026-03-10", end="2026-03-12"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(ts_to_date" in scan and "LessThanOrEqual(ts_to_date" in scan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.volume_opendata(spark, sf0001))
    [scan] = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert "processtimespan" not in scan and "statuscode" not in scan


@pytest.mark.parametrize("name", ["report_rate", "tail_latency_exact", "availability_daily", "outage_windows",
                                  "ranked_latencies"])
def test_results_do_not_depend_on_partitioning(spark, sf0001, name):
    from tests.compare import normalised
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = normalised(getattr(jobs, name)(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = normalised(getattr(jobs, name)(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many



def _clients_scans(df) -> int:
    return sum(1 for line in plan_text(df).splitlines()
               if "FileScan parquet" in line and "reports_clients" in line)


def test_invariants_read_one_written_cube(spark, sf0001):
    """Volumes, valid calls and overload come from one written cube: fewer scans than direct metrics."""
    from pyspark.sql import functions as F

    from callpulse.operators import availability, calls, combined, latency, overload, reporting, volume
    reports = jobs.load(spark, sf0001)
    direct = combined.metric_invariants(
        volume.volume_by_org(reports), calls.valid_calls(reports), overload.overload_rate(reports, ordered=False),
        availability.availability_daily(reports), latency.tail_latency_exact(reports, ordered=False),
        reporting.report_rate(reports), reports.where(F.col("status") == "UNPAIRED"))
    shared = jobs.metric_invariants(spark, sf0001)
    assert any("FileScan parquet" in line and "/cubes/" in line for line in plan_text(shared).splitlines())
    assert _clients_scans(shared) < _clients_scans(direct)


def test_summary_scans_customer_data_only_for_the_report_rate(spark, sf0001):
    assert _clients_scans(jobs.institution_daily_summary(spark, sf0001)) == 1
