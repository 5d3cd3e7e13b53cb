"""Clients that keep calling an API after it has answered that it is overloaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.schemas import TWO_SIDED_FAMILIES

CALLER_API = ("family", "clientorgid", "serverorgid", "endpoint", "httpmethod")


def retry_bursts(reports: DataFrame, gap_seconds: int = 30, families=TWO_SIDED_FAMILIES) -> DataFrame:
    """Runs of calls of one client to one API that go on after a 529, each call within ``gap_seconds`` of the one before.

    Exact repeats of a report count once. ``overload_at`` is the run's first 529, ``retries`` are the
    calls after it, ``recovered_at`` is the first of them that succeeded. NULL keys group together.

    Runs are first found hour by hour, so that a client that never pauses is spread over many
    tasks; what is left of each hour, one row per run, is then joined over the hours' ends.
    """
    gap = F.lit(dt.timedelta(seconds=gap_seconds))
    calls = (reports.where(F.col("family").isin(*families) & rules.is_canonical_call() & F.col("clientorgid").isNotNull()
                           & F.col("ts").isNotNull()).distinct()
             .select(*CALLER_API, "ts", "statuscode", F.floor(rules.minute_index(F.col("ts")) / 60).alias("hour")))

    def numbered(begin, end, line):
        """The number of each row's run: a row starts one unless it begins within the gap after the row before ends."""
        return F.sum(F.when(F.col(begin) - F.lag(end).over(line) < gap, 0).otherwise(1)).over(line)

    hour = Window.partitionBy(*CALLER_API, "hour").orderBy("ts")
    is_529, ok = rules.is_overload_code(), rules.is_success_code()
    found = calls.withColumn("part", numbered("ts", "ts", hour))
    found = found.withColumn("first_529", F.min(F.when(is_529, F.col("ts"))).over(Window.partitionBy(*CALLER_API, "hour", "part")))
    later = F.col("ts") > F.col("first_529")
    parts = found.groupBy(*CALLER_API, "hour", "part").agg(
        F.min("ts").alias("begin"), F.max("ts").alias("end"), F.min("first_529").alias("first_529"),
        F.struct(F.count_if(later).alias("n"), F.count_if(later & is_529).alias("n_529"), F.min(F.when(later & ok, F.col("ts"))).alias("ok")).alias("after"),
        F.struct(F.count(F.lit(1)).alias("n"), F.count_if(is_529).alias("n_529"), F.min(F.when(ok, F.col("ts"))).alias("ok")).alias("whole"))

    runs = parts.withColumn("run", numbered("begin", "end", Window.partitionBy(*CALLER_API).orderBy("begin")))
    runs = runs.withColumn("overload_at", F.min("first_529").over(Window.partitionBy(*CALLER_API, "run")))
    # All calls of a part that begins after the run's first 529 are retries; parts before it have none.
    counted = F.when(F.col("begin") > F.col("overload_at"), F.col("whole")).when(F.col("first_529") == F.col("overload_at"), F.col("after"))
    return (runs.withColumn("counted", counted).where("counted.n > 0").groupBy(*CALLER_API, "run", "overload_at")
            .agg(F.max("end").alias("last_retry_at"), F.sum("counted.n").alias("retries"), F.sum("counted.n_529").alias("retries_529"),
                 F.min("counted.ok").alias("recovered_at")).drop("run"))
