"""Minute-based availability: the share of active minutes in which enough valid calls succeeded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.functions.populations import AVAILABILITY, TWO_SIDED

API = ("serverorgid", "endpoint", "httpmethod")


def _meets(successes: Column, calls: Column, threshold: float) -> Column:
    """successes / calls >= threshold, in exact integer arithmetic (0.95 passes at 19 of 20)."""
    q = rules.quantile_parts(threshold)
    return successes * F.lit(rules.QUANTILE_PARTS) >= calls * F.lit(q)


def minute_counts(calls: DataFrame, keys) -> DataFrame:
    """Successful and total valid calls per key and minute; NULL times form one minute."""
    return (calls.groupBy(*keys, rules.minute_of("ts").alias("minute"))
            .agg(F.count_if(rules.is_success_code()).alias("successes"),
                 F.count(F.lit(1)).alias("calls")))


def availability_by_minute(reports: DataFrame, start=None, end=None) -> DataFrame:
    """Successful and total valid calls per server, API, reporting day and minute.

    ``minute_ts`` is the call time truncated to the minute as text
    'yyyy-MM-dd HH:mm:00' on the stored UTC clock; ``sucess`` is a double.
    """
    calls = AVAILABILITY.select(reports, start, end)
    counts = minute_counts(calls, API + (F.col("day").alias("ts_to_date"),))
    return counts.select(*API, "ts_to_date",
                         rules.minute_text(F.col("minute")).alias("minute_ts"),
                         F.col("successes").cast("double").alias("sucess"),
                         F.col("calls").alias("total_requests"))


def daily_from_minutes(minutes: DataFrame, keys, threshold: float) -> DataFrame:
    """Day rows from per-minute ``successes`` and ``calls``: available, active minutes and their ratio."""
    return (minutes.groupBy(*keys)
            .agg(F.count_if(_meets(F.col("successes"), F.col("calls"), threshold)).alias("minutes_disponible"),
                 F.count(F.lit(1)).alias("total_minutes"),
                 F.sum("calls").alias("volume"))
            .withColumn("disp_dia", F.col("minutes_disponible") / F.col("total_minutes")))


def availability_daily(reports: DataFrame, start=None, end=None, threshold: float = 0.95,
                       families=("clients",)) -> DataFrame:
    """Daily availability per server and API: available minutes over active minutes.

    A minute is available when at least ``threshold`` of its valid calls succeeded
    (2xx or 422). Only minutes with a counted call are active, so a quiet day is
    not diluted by 1,440 minutes; minutes are not weighted by traffic.
    """
    calls = AVAILABILITY.with_families(families).select(reports, start, end)
    minutes = minute_counts(calls, API + (F.col("day").alias("ts_to_date"),))
    return daily_from_minutes(minutes, API + ("ts_to_date",), threshold)


def availability_by_family(reports: DataFrame, start=None, end=None, threshold: float = 0.95,
                           families=TWO_SIDED) -> DataFrame:
    """``availability_daily`` for each two-sided family on its own rows, with a ``family`` column."""
    calls = AVAILABILITY.with_families(families).select(reports, start, end)
    minutes = minute_counts(calls, ("family",) + API + (F.col("day").alias("ts_to_date"),))
    return daily_from_minutes(minutes, ("family",) + API + ("ts_to_date",), threshold)


def availability_period(daily: DataFrame) -> DataFrame:
    """Availability per server and API over a whole range, every active minute weighing the same."""
    return (daily.groupBy(*API)
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("minutes_disponible").alias("minutes_disponible"),
                 F.sum("total_minutes").alias("total_minutes"),
                 F.sum("volume").alias("volume"))
            .withColumn("disp_period", F.col("minutes_disponible") / F.col("total_minutes")))


def _down_minutes(calls: DataFrame, keys, threshold: float) -> DataFrame:
    """The unavailable minutes of each API, with ``island``, which is constant exactly along a run of them."""
    minutes = minute_counts(calls, keys)
    down = minutes.where(~_meets(F.col("successes"), F.col("calls"), threshold))
    w = Window.partitionBy(*keys).orderBy("minute")
    return down.withColumn("island", rules.minute_index(F.col("minute")) - F.row_number().over(w))


def _windows(down: DataFrame, keys) -> DataFrame:
    return (down.groupBy(*keys, "island")
            .agg(F.min("minute").alias("window_start"),
                 F.max("minute").alias("window_end"),
                 F.count(F.lit(1)).alias("minutes"),
                 F.sum("calls").alias("calls"),
                 F.sum("successes").alias("successes"))
            .drop("island"))


def _timed_calls(reports: DataFrame, start, end, families) -> DataFrame:
    return AVAILABILITY.with_families(families).select(reports, start, end).where(F.col("ts").isNotNull())


def outage_windows(reports: DataFrame, start=None, end=None, threshold: float = 0.95) -> DataFrame:
    """Maximal runs of consecutive unavailable minutes per server and API.

    Minutes are counted on the call time across reporting days; an available
    minute or a minute without counted calls ends a run. Runs are found as
    islands: among unavailable minutes of one API, minute index minus row number
    is constant exactly along a run. The window sees at most one row per minute
    of the range for each API, however busy the API is.
    """
    return _windows(_down_minutes(_timed_calls(reports, start, end, ("clients",)), API, threshold), API)


def outage_windows_by_family(reports: DataFrame, start=None, end=None, threshold: float = 0.95,
                             families=TWO_SIDED) -> DataFrame:
    """``outage_windows`` for each two-sided family on its own rows, with a ``family`` column."""
    keys = ("family",) + API
    return _windows(_down_minutes(_timed_calls(reports, start, end, families), keys, threshold), keys)


def outage_impact(reports: DataFrame, start=None, end=None, threshold: float = 0.95, families=TWO_SIDED) -> DataFrame:
    """Which calling institutions each outage hit: their calls during it, and how many failed.

    Calls are counted per caller and minute first; these counts meet the unavailable
    minutes by equality, so no range join is needed. NULL keys agree with NULL.
    """
    keys = ("family",) + API
    calls = _timed_calls(reports, start, end, families)
    run = Window.partitionBy(*keys, "island")
    down = _down_minutes(calls, keys, threshold).select(
        *[F.col(k).alias(f"down_{k}") for k in keys], F.col("minute").alias("down_minute"),
        F.min("minute").over(run).alias("window_start"), F.max("minute").over(run).alias("window_end"))
    callers = minute_counts(calls, keys + ("clientorgid",))
    same = F.col("minute") == F.col("down_minute")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"down_{k}"))
    return (callers.join(down, same).groupBy(*keys, "window_start", "window_end", "clientorgid")
            .agg(F.sum("calls").alias("calls"), F.sum(F.col("calls") - F.col("successes")).alias("failures")))


def simultaneous_outages(reports: DataFrame, start=None, end=None, threshold: float = 0.95, families=TWO_SIDED) -> DataFrame:
    """Periods in which exactly the same two or more institutions were down, whichever of their APIs failed.

    Institutions meet by minute, not by comparing outages with one another. Minutes with the same
    set of institutions form runs, found as islands; these are spread over tasks by the set.
    """
    down = (_down_minutes(_timed_calls(reports, start, end, families), ("family",) + API, threshold)
            .where(F.col("serverorgid").isNotNull()).select("serverorgid", "minute").distinct())
    minutes = (down.groupBy("minute").agg(F.sort_array(F.collect_list("serverorgid")).alias("institutions"))
               .where(F.size("institutions") > 1))
    run = rules.minute_index(F.col("minute")) - F.row_number().over(Window.partitionBy("institutions").orderBy("minute"))
    return (minutes.withColumn("run", run).groupBy("institutions", "run")
            .agg(F.min("minute").alias("period_start"), F.max("minute").alias("period_end"), F.count(F.lit(1)).alias("minutes"))
            .select("period_start", "period_end", "minutes", F.size("institutions").cast("long").alias("institution_count"), "institutions"))
