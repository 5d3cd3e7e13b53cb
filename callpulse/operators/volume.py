"""Daily call volumes per institution and API, as server and as client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.functions.populations import TWO_SIDED, VOLUME, VOLUME_OPENDATA

API_DAY = ("endpoint", "httpmethod", "ts_to_date")


def _both_sides(calls: DataFrame, extra=()) -> DataFrame:
    """One row per call and side: the server gets (1, 0), the client (0, 1).

    Emitting both sides from one scan and aggregating once replaces two
    groupings and a union; ``volume_total`` then counts a self-call twice.
    """
    def side(org, as_server):
        return F.struct(*[F.col(c) for c in extra],
                        F.col(org).alias("orgid"), F.col("endpoint"), F.col("httpmethod"),
                        F.col("day").alias("ts_to_date"),
                        F.lit(as_server).alias("s"), F.lit(1 - as_server).alias("c"))
    return calls.select(F.inline(F.array(side("serverorgid", 1), side("clientorgid", 0))))


def with_total(volumes: DataFrame) -> DataFrame:
    return volumes.withColumn("volume_total", F.col("volume_as_server") + F.col("volume_as_client"))


def without_clients(volumes: DataFrame) -> DataFrame:
    """Nobody is a client of open data."""
    return volumes.withColumn("volume_as_client", F.lit(0).cast("int"))


def _sum_sides(sides: DataFrame, keys) -> DataFrame:
    return with_total(sides.groupBy(*keys).agg(F.sum("s").alias("volume_as_server"), F.sum("c").alias("volume_as_client")))


def volume_by_org(reports: DataFrame, start=None, end=None, families=("clients",)) -> DataFrame:
    """Calls each institution served and made per API and day, each call counted once.

    Columns: orgid, endpoint, httpmethod, ts_to_date, volume_as_server,
    volume_as_client, volume_total. The absent side is 0, never NULL.
    """
    calls = VOLUME.with_families(families).select(reports, start, end)
    return _sum_sides(_both_sides(calls), ("orgid",) + API_DAY)


def served_volume(reports: DataFrame, start=None, end=None, families=("clients",)) -> DataFrame:
    """The served side of ``volume_by_org`` alone: calls per server, API and day."""
    calls = VOLUME.with_families(families).select(reports, start, end)
    return (calls.groupBy("serverorgid", "endpoint", "httpmethod", F.col("day").alias("ts_to_date"))
            .agg(F.count(F.lit(1)).alias("volume_as_server")))


def volume_by_family(reports: DataFrame, start=None, end=None, families=TWO_SIDED) -> DataFrame:
    """``volume_by_org`` for each two-sided family on its own rows, with a ``family`` column."""
    calls = VOLUME.with_families(families).select(reports, start, end)
    return _sum_sides(_both_sides(calls, extra=("family",)), ("family", "orgid") + API_DAY)


def volume_opendata(reports: DataFrame, start=None, end=None) -> DataFrame:
    """Open-data calls served per institution, API and day; nobody is a client.

    Columns: orgid, endpoint, httpmethod, ts_to_date, volume_as_server,
    volume_as_client (the int constant 0).
    """
    calls = VOLUME_OPENDATA.select(reports, start, end)
    return without_clients(calls.groupBy(F.col("serverorgid").alias("orgid"), "endpoint", "httpmethod", F.col("day").alias("ts_to_date"))
                           .agg(F.count(F.lit(1)).alias("volume_as_server")))
