"""How complete young days are: reports keep arriving for weeks, at a pace that earlier days show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.functions.populations import REPORTING


def report_maturity(reports: DataFrame, start, today, utc_offset_hours: int = -3) -> DataFrame:
    """Share of its final reports that each day from ``start`` to ``today`` has received by ``today``.

    Reports are counted by day and by delay in whole days, which gives a run-off triangle: old days
    are known at every delay, young ones only at short delays. The chain-ladder method takes from
    it the growth from each delay to the next, over all days old enough to show both, and applies to
    every day the growth that is still ahead of it. Only the triangle, with at most one row per
    pair of days, is handled beyond the first aggregation.
    """
    start, today = rules.as_date(start), rules.as_date(today)
    arrival = F.to_date(rules.local_time(F.col("arrived_at"), utc_offset_hours))
    seen = REPORTING.select(reports, start, today).where(arrival <= F.lit(today))
    cells = (seen.groupBy(F.col("day").alias("ts_to_date"), F.greatest(F.datediff(arrival, "day"), F.lit(0)).alias("delay"))
             .agg(F.count(F.lit(1)).alias("n")))
    age = F.datediff(F.lit(today), F.col("ts_to_date"))
    # Every delay that a day can show by today has a cell, also without reports.
    cells = cells.unionByName(cells.select("ts_to_date").distinct().select(
        "ts_to_date", F.explode(F.sequence(F.lit(0), age)).alias("delay"), F.lit(0).cast("long").alias("n")))
    by_day = Window.partitionBy("ts_to_date").orderBy("delay")
    triangle = (cells.groupBy("ts_to_date", "delay").agg(F.sum("n").alias("n"))
                .withColumn("so_far", F.sum("n").over(by_day)).withColumn("next", F.lead("so_far").over(by_day)))
    growth = (triangle.where(F.col("next").isNotNull()).groupBy("delay")
              .agg(F.coalesce(F.try_divide(F.sum("next"), F.sum("so_far")), F.lit(1.0)).alias("growth")))
    ahead = growth.select(F.col("delay").alias("age"), F.product("growth").over(Window.orderBy(F.desc("delay"))).alias("ahead"))
    days = triangle.where(F.col("next").isNull()).select("ts_to_date", age.alias("age"), F.col("so_far").alias("reports_seen"))
    share = 1 / F.coalesce("ahead", F.lit(1.0))
    return (days.join(ahead, "age", "left").select("ts_to_date", "age", "reports_seen", share.alias("share_arrived"))
            .withColumn("reports_expected", F.col("reports_seen") / F.col("share_arrived")))
