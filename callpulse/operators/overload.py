"""Share of valid calls answered with 529 (server overloaded)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.functions.populations import OVERLOAD, TWO_SIDED
from callpulse.schemas import FAMILIES


def with_share(volumes: DataFrame) -> DataFrame:
    return volumes.withColumn("percentual_529", F.col("volume_529") / F.col("volume_total"))


def _overload_counts(calls: DataFrame, keys) -> DataFrame:
    return with_share(calls.groupBy(*keys).agg(F.count_if(rules.is_overload_code()).alias("volume_529"),
                                               F.count(F.lit(1)).alias("volume_total")))


def overload_rate(reports: DataFrame, start=None, end=None, ordered: bool = True,
                  families=FAMILIES) -> DataFrame:
    """Daily share of valid calls each server answered with 529, all families together.

    ``percentual_529`` is a fraction in [0, 1]. Rows are ordered by orgid and day,
    NULLs last, unless ``ordered`` is False (for callers that aggregate further).
    """
    calls = OVERLOAD.with_families(families).select(reports, start, end)
    out = _overload_counts(calls, (F.col("serverorgid").alias("orgid"), F.col("day").alias("ts_to_date")))
    return out.orderBy(F.asc_nulls_last("orgid"), F.asc_nulls_last("ts_to_date")) if ordered else out


def overload_rate_by_api(reports: DataFrame, start=None, end=None, families=FAMILIES) -> DataFrame:
    """Daily 529 share per server and API, locating which endpoint is overloaded."""
    calls = OVERLOAD.with_families(families).select(reports, start, end)
    return _overload_counts(calls, (F.col("serverorgid").alias("orgid"), "endpoint", "httpmethod",
                                    F.col("day").alias("ts_to_date")))


def overload_rate_by_family(reports: DataFrame, start=None, end=None) -> DataFrame:
    """Daily 529 share per family and server: the per-product view of ``overload_rate``.

    Columns: family, orgid, ts_to_date, volume_529, volume_total, percentual_529.
    Summed over families the two volumes equal ``overload_rate``'s.
    """
    calls = OVERLOAD.select(reports, start, end)
    return _overload_counts(calls, ("family", F.col("serverorgid").alias("orgid"), F.col("day").alias("ts_to_date")))


def overload_by_minute(reports: DataFrame, start=None, end=None) -> DataFrame:
    """529 share per server and minute of call time, over the two-sided families.

    Open data has no call time and is left out; NULL times form one NULL minute.
    """
    calls = OVERLOAD.with_families(TWO_SIDED).select(reports, start, end)
    return _overload_counts(calls, ("serverorgid", rules.minute_of("ts").alias("minute_ts")))


def overload_period(daily: DataFrame) -> DataFrame:
    """Call-weighted 529 share per server over the days of ``overload_rate`` rows."""
    return (daily.groupBy("orgid")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("volume_529").alias("volume_529"),
                 F.sum("volume_total").alias("volume_total"))
            .withColumn("percentual_529", F.col("volume_529") / F.col("volume_total"))
            .orderBy(F.asc_nulls_last("orgid")))
