"""Latency over time: percentiles of any range from stored daily summaries, and days whose distribution changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.functions.populations import LATENCY_APPROX
from callpulse.operators.latency import latency_histogram

API = ("serverorgid", "endpoint", "httpmethod")
SKETCH_SIZE = 1000  # keeps a rank within 0.4% of the calls at 99% confidence, in at most about 25 kB
ALERT_FACTOR = 1.358  # of the two-sample Kolmogorov-Smirnov test at 5%


def latency_summaries(reports: DataFrame, start=None, end=None, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per API and day of open data: its counted calls, and a quantile sketch of bounded size.

    Sketches of different days can be merged without losing accuracy, which percentiles cannot.
    """
    calls = LATENCY_APPROX.select(reports, start, end)
    return (calls.groupBy(F.col("day").alias("ts_to_date"), *API)
            .agg(F.count(F.lit(1)).alias("requests_count"), F.kll_sketch_agg_double("processtimespan", size).alias("sketch")))


def latency_over_range(summaries: DataFrame, start=None, end=None, p: float = 0.95) -> DataFrame:
    """A latency percentile per API over all calls of a day range, answered from daily summaries alone.

    ``days`` and ``requests_count`` are exact. ``p95_ms`` is the rounded latency of a call whose
    rank is near the wanted one; a group that fits into its sketch gives the exact nearest rank.
    """
    merged = (summaries.where(rules.day_in_range("ts_to_date", start, end)).groupBy(*API)
              .agg(F.count(F.lit(1)).alias("days"), F.sum("requests_count").alias("requests_count"),
                   F.kll_merge_agg_double("sketch").alias("sketch")))
    latency = F.kll_sketch_get_quantile_double("sketch", F.lit(float(p)))
    return merged.select(*API, "days", "requests_count", rules.whole_ms_int(F.round(latency)).alias("p95_ms"))


def latency_shifts(reports: DataFrame, start=None, end=None, families=("clients",)) -> DataFrame:
    """How far each API's latency distribution moved from one day to the next.

    ``distance`` is the two-sample Kolmogorov-Smirnov distance of the two days' whole-millisecond
    latencies; ``shifted`` tells whether it exceeds the test's usual 5% bound. Both days'
    histograms are laid on top of each other and read off in one pass, so calls are never
    sorted one by one. Days without a counted call the day before give no row.
    """
    histogram = latency_histogram(reports, start, end, families)
    none = F.lit(0).cast("long")
    both = F.array(F.struct("ts_to_date", F.col("calls").alias("now"), none.alias("before")),
                   F.struct(F.date_add("ts_to_date", 1).alias("ts_to_date"), none.alias("now"), F.col("calls").alias("before")))
    laid = (histogram.select(*API, "latency", F.inline(both)).groupBy(*API, "ts_to_date", "latency")
            .agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    day = Window.partitionBy(*API, "ts_to_date")
    upto = day.orderBy("latency").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = laid.select(*API, "ts_to_date", F.sum("now").over(day).alias("calls"), F.sum("before").over(day).alias("calls_before"),
                         F.sum("now").over(upto).alias("now"), F.sum("before").over(upto).alias("before"))
    n, m = F.col("calls"), F.col("calls_before")
    return (shares.where((n > 0) & (m > 0)).groupBy(*API, "ts_to_date", "calls_before", "calls")
            .agg(F.max(F.abs(F.col("now") / n - F.col("before") / m)).alias("distance"))
            .withColumn("shifted", F.col("distance") > ALERT_FACTOR * F.sqrt((n + m) / (n.cast("double") * m))))
