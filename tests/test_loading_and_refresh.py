"""Files that do not fit fail loudly, empty metrics refresh, and the reporting steps give hand-worked counts."""

import os

import pytest
from pyspark.sql import functions as F

from callpulse.__main__ import main
from callpulse.operators import names, reporting, unify
from callpulse.plans import refresh
from callpulse.plans.ingest import ingest_reports
from callpulse.sources.reports import ReportTables, read_family
from tests.rows import DAY, report, tables, two_sided_df


def test_misnamed_column_is_an_error(spark, workdir):
    two_sided_df(spark, [report()]).withColumnRenamed("statuscode", "status_code").write.parquet(f"{workdir}/clients")
    with pytest.raises(ValueError, match="statuscode"):
        read_family(spark, f"{workdir}/clients", "clients")


def test_truncated_file_stops_the_load(spark, workdir):
    landing = os.path.join(workdir, "landing", "reports_clients.parquet")
    two_sided_df(spark, [report()]).coalesce(1).write.parquet(landing)
    [name] = [f for f in os.listdir(landing) if f.startswith("part-")]
    whole = open(os.path.join(landing, name), "rb").read()
    with open(os.path.join(landing, "part-damaged.parquet"), "wb") as f:  # corrupted on purpose for this test
        f.write(whole[:len(whole) // 2])
    with pytest.raises(Exception, match="part-damaged"):
        ingest_reports(spark, os.path.join(workdir, "landing"), os.path.join(workdir, "warehouse"), families=("clients",))


def test_refresh_without_open_data_or_any_row(spark, workdir):
    result = refresh.refresh_days(spark, tables(spark, clients=[report()]), f"{workdir}/a", DAY, DAY)
    found = {r["table_name"]: r["rows"] for r in result.collect()}
    assert found["volume_by_org"] == 2 and "volume_opendata" not in found
    assert refresh.refresh_days(spark, tables(spark), f"{workdir}/b", DAY, DAY).count() == 0
    assert not os.listdir(f"{workdir}/b/_staging") if os.path.exists(f"{workdir}/b/_staging") else True


def test_pairing_missing_and_reconciled_counts(spark):
    rows = [report(status="PAIRED"), report(status="PAIRED"), report(status="UNPAIRED"),
            report(role="SERVER", status="PAIRED"), report(role="SERVER", status="UNPAIRED"),
            report(role="SERVER", status="PAIRED_INCONSISTENT"), report(endpoint=None, status="UNPAIRED")]
    timeliness = reporting.report_timeliness(unify.unify_reports(tables(spark, clients=rows)))

    def counts(df, *names):
        return {(r["orgid"], r["endpoint"]): tuple(r[n] for n in names) for r in df.collect()}

    own = reporting.pairing_counts(timeliness)
    names = ("paired_count", "unpaired_self_count", "inconsisten_count")
    assert counts(own, *names) == {("C", "/a"): (2, 1, 0), ("S", "/a"): (1, 1, 1), ("C", None): (0, 1, 0)}
    missing = reporting.missing_reports(timeliness)
    # The client is charged for the server's unpaired report, the server for the client's two.
    charged = counts(missing.where("unpaired_counterpart_count > 0"), "unpaired_counterpart_count")
    assert charged == {("C", "/a"): (1,), ("S", "/a"): (1,), ("S", None): (1,)}
    aligned = reporting.reconcile_reports(timeliness).where(F.col("endpoint").isNotNull())
    assert counts(aligned, *names, "unpaired_counterpart_count") == {("C", "/a"): (2, 1, 0, 1), ("S", "/a"): (1, 1, 1, 1)}
