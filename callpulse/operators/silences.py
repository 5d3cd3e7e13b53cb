"""Periods without any call where the usual traffic would have brought many."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.schemas import TWO_SIDED_FAMILIES


def silent_periods(reports: DataFrame, least_expected: float = 20, families=TWO_SIDED_FAMILIES) -> DataFrame:
    """Runs of hours in which a serving institution got no call, although at least ``least_expected`` were usual.

    An outage can keep calls from being reported at all, so availability does not see it. The usual
    number for an hour of the day is its mean over all hours between the institution's first
    and last call, silent ones included. After the first aggregation there is one row per
    institution and hour, however many calls there are.
    """
    hour_of = F.floor(rules.minute_index(F.col("ts")) / 60)
    calls = reports.where(F.col("family").isin(*families) & rules.is_canonical_call() & F.col("serverorgid").isNotNull() & F.col("ts").isNotNull())
    server = Window.partitionBy("serverorgid")
    busy = calls.groupBy("serverorgid", hour_of.alias("hour")).agg(F.count(F.lit(1)).alias("n")).withColumns({
        "first": F.min("hour").over(server), "last": F.max("hour").over(server), "next": F.lead("hour").over(server.orderBy("hour")),
        "of_day": F.pmod("hour", F.lit(24))})
    observed = F.floor((F.col("last") - F.col("of_day")) / 24) - F.floor((F.col("first") - 1 - F.col("of_day")) / 24)
    usual = busy.groupBy("serverorgid", "of_day", observed.alias("observed")).agg((F.sum("n") / F.col("observed")).alias("usual")).drop("observed")
    silent = busy.where("next > hour + 1").select("serverorgid", F.col("hour").alias("after"), F.explode(F.expr("sequence(hour + 1, next - 1)")).alias("hour"))

    def clock(hour):
        return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=hour.cast("int"))

    return (silent.withColumn("of_day", F.pmod("hour", F.lit(24))).join(usual, ["serverorgid", "of_day"], "left")
            .groupBy("serverorgid", "after").agg(F.min("hour").alias("from"), F.max("hour").alias("to"), F.coalesce(F.sum("usual"), F.lit(0.0)).alias("expected"))
            .where(F.col("expected") >= least_expected)
            .select("serverorgid", clock(F.col("from")).alias("silent_from"), clock(F.col("to")).alias("silent_to"),
                    (F.col("to") - F.col("from") + 1).alias("hours"), "expected"))
