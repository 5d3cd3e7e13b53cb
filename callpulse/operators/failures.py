"""When an API began to fail clearly more often than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions import rules

API = ("family", "serverorgid", "endpoint", "httpmethod")


def error_share_shifts(code_counts: DataFrame, least_excess: int = 5) -> DataFrame:
    """Periods in which an API's failures piled up beyond twice its usual share.

    ``code_counts`` are rows of ``status_code_counts``. A cumulative sum goes through each API's
    days: it grows by the failures above twice the usual share and never falls below 0. A period lasts while the
    sum is positive, counts if it reaches ``least_excess``, and ends for the result on the day of
    its peak. The sum is kept in whole numbers, multiplied by the API's calls, so it is exact.
    It needs no step-by-step fold: it is the plain running sum less that sum's lowest value so far.
    """
    failed = F.col("statuscode").startswith("5") | (F.col("statuscode") == "408")
    n = F.col("status_count")
    days = (code_counts.groupBy(*API, F.col("ts_to_date_gmt").alias("day"))
            .agg(F.sum(F.when(failed, n).otherwise(0)).alias("failures"),
                 F.sum(F.when(failed | rules.is_success_code(), n).otherwise(0)).alias("calls")).where("calls > 0"))
    api = Window.partitionBy(*API)
    upto = api.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def exact(c):
        return F.col(c).cast("decimal(18,0)")

    step = exact("failures") * exact("all_calls") - 2 * exact("all_failures") * exact("calls")
    summed = (days.withColumns({"all_failures": F.sum("failures").over(api), "all_calls": F.sum("calls").over(api)})
              .withColumn("sum", F.sum(step.cast("decimal(38,0)")).over(upto))
              .withColumn("excess", F.col("sum") - F.least(F.min("sum").over(upto), F.lit(0)))
              .withColumn("period", F.count_if(F.col("excess") == 0).over(upto)).where("excess > 0"))
    period = Window.partitionBy(*API, "period")
    peaks = (summed.withColumn("peak", F.max("excess").over(period)).where(F.col("peak") >= least_excess * exact("all_calls"))
             .withColumn("shift_end", F.min(F.when(F.col("excess") == F.col("peak"), F.col("day"))).over(period)))
    return (peaks.where(F.col("day") <= F.col("shift_end")).groupBy(*API, "period", "shift_end", "all_failures", "all_calls")
            .agg(F.min("day").alias("shift_start"), F.sum("calls").alias("calls"), F.sum("failures").alias("failures"))
            .select(*API, "shift_start", "shift_end", "calls", "failures", (F.col("failures") / F.col("calls")).alias("shift_share"),
                    (F.col("all_failures") / F.col("all_calls")).alias("usual_share")))
