"""How many calls each serving institution will get in the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions import rules

#: How much each week counts against the one after it; 0 looks at the last week alone.
DECAYS = (0.0, 0.3, 0.6, 0.8, 1.0)
#: How much a day follows its own weekday; the rest follows the mean of all weekdays.
WEEKDAY_SHARES = (1.0, 0.75, 0.5, 0.25, 0.0)


def _weighted_mean(newest_last: Column, decay: float) -> Column:
    total = F.reduce(newest_last, F.lit(0.0), lambda sum_, calls: sum_ * decay + calls)
    weights = F.reduce(newest_last, F.lit(0.0), lambda sum_, _: sum_ * decay + 1)
    return F.coalesce(F.try_divide(total, weights), F.lit(0.0))


def load_forecast(valid_calls: DataFrame, start, end, trials: int = 3) -> DataFrame:
    """Calls and forecast per institution for the last seven days up to ``end`` and the seven after it.

    The last seven days are a back-test: their forecast knows only the days before them. Each week
    is forecast by one of several weighted means of earlier weeks, the one that erred least, over all
    institutions, on the ``trials`` weeks before it. If none was better, that is each day's number
    seven days earlier. Days without calls count as 0; a NULL institution is left out.

    After the first aggregation there is one row per institution, which holds its calls by day.
    """
    start, end = rules.as_date(start), rules.as_date(end)
    daily = (valid_calls.where(F.col("serverorgid").isNotNull() & rules.day_in_range("ts_to_date", start, end))
             .groupBy("serverorgid", "ts_to_date").agg(F.sum("total_requisicoes").alias("calls")))
    institutions = daily.groupBy("serverorgid").agg(F.map_from_entries(F.collect_list(F.struct("ts_to_date", "calls"))).alias("by_day"))

    def calls_on(day: Column) -> Column:
        return F.coalesce(F.try_element_at("by_day", day), F.lit(0).cast("long"))

    # A week is named by the last day known to its forecast.
    weeks = [end - dt.timedelta(days=7 * n) for n in range(trials + 2)]
    days = (institutions.withColumn("known_to", F.explode(F.array(*map(F.lit, weeks))))
            .withColumn("day", F.explode(F.sequence(F.date_add("known_to", 1), F.date_add("known_to", 7)))))
    earlier = F.floor(F.datediff("day", F.lit(start)) / 7).cast("int")
    same_weekday = F.when(earlier > 0, F.transform(F.sequence(earlier, F.lit(1)), lambda n: calls_on(F.date_sub("day", n * 7))))
    days = days.select("serverorgid", "known_to", "day", F.when(F.col("day") <= F.lit(end), calls_on(F.col("day"))).alias("calls"),
                       F.coalesce(same_weekday, F.array().cast("array<bigint>")).alias("past"))
    days = days.select("*", *(_weighted_mean(F.col("past"), decay).alias(f"mean_{n}") for n, decay in enumerate(DECAYS)))
    week = Window.partitionBy("serverorgid", "known_to")
    days = days.select("serverorgid", "known_to", "day", "calls", F.array(*(
        share * F.col(f"mean_{n}") + (1 - share) * F.avg(f"mean_{n}").over(week)
        for n in range(len(DECAYS)) for share in WEEKDAY_SHARES)).alias("forecasts"))

    later = F.filter(F.array(*map(F.lit, weeks[:2])), lambda known_to: (known_to > F.col("known_to"))
                     & (known_to <= F.date_add("known_to", 7 * trials)))
    errors = (days.where(F.col("known_to") < F.lit(end)).select(F.explode(later).alias("known_to"), "calls", "forecasts")
              .select("known_to", "calls", F.posexplode("forecasts").alias("model", "forecast"))
              .groupBy("known_to", "model").agg(F.sum(F.abs(F.col("forecast") - F.col("calls"))).alias("error")))
    best = errors.groupBy("known_to").agg(F.min(F.struct("error", "model")).alias("best"))
    return (days.where(F.col("known_to").isin(weeks[:2])).join(F.broadcast(best), "known_to", "left")  # two rows at most
            .select("serverorgid", F.col("day").alias("ts_to_date"), "calls",
                    F.get("forecasts", F.coalesce("best.model", F.lit(0))).alias("forecast")))
