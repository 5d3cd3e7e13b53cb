"""Report tables stored by serving institution and API, for the metrics that group by them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from callpulse.schemas import OPENDATA_FAMILY
from callpulse.sources.reports import ReportTables

BUCKETS = 16


def store_by_server(spark: SparkSession, tables: ReportTables, folder: str, prefix: str, buckets: int = BUCKETS) -> dict[str, str]:
    """Write each family as a bucketed catalog table under ``folder``; returns the tables' names by family.

    Reports of one server, endpoint and method share a bucket, so metrics per API read them from
    there without a shuffle. The API is part of the key because one institution can serve a tenth
    of all calls. Within a bucket reports lie by day, so that a day range skips most of it.
    On a large cluster choose ``buckets`` so that one holds a few hundred megabytes.
    """
    names = {}
    for family in tables.families:
        server = "organisationid" if family == OPENDATA_FAMILY else "serverorgid"
        api = (server, "endpoint", "httpmethod")
        names[family] = f"{prefix}_{family}"
        # Each task writes whole buckets, so a bucket is one file.
        (tables[family].repartition(buckets, *api).write.bucketBy(buckets, *api).sortBy("ts_to_date_gmt")
         .option("path", f"{folder}/{family}").saveAsTable(names[family]))
    return names
