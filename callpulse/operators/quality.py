"""Data-quality views of the stored reports: completeness, repeats, pairing health, day columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.schemas import OPENDATA_FAMILY, UNIFIED_COLUMNS
from callpulse.sources.reports import ReportTables


def _stack(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(tables: ReportTables) -> DataFrame:
    """NULLs in every stored column of every report table, with the table's row count.

    One pass per table: a single global aggregate counts rows and NULLs of all
    columns at once (partial counts per task), then the one-row result is turned
    into one row per column. An empty string, a zero or a NaN is not NULL.
    """
    frames = []
    for family in tables.families:
        df = tables[family]
        names = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(names)])
        long = wide.select(F.inline(F.array(*[
            F.struct(F.lit(f"reports_{family}").alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("rows").alias("rows"), F.col(f"n{i}").alias("nulls"))
            for i, c in enumerate(names)])))
        frames.append(long)
    return _stack(frames)


def _copies(df: DataFrame) -> DataFrame:
    """Each distinct row value of ``df`` with its number of stored copies (NULL equals NULL)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_reports(tables: ReportTables) -> DataFrame:
    """How many distinct reports each family stores two, three or more times."""
    frames = []
    for family in tables.families:
        repeated = _copies(tables[family]).where(F.col("copies") >= 2)
        frames.append(repeated.groupBy("copies")
                      .agg(F.count(F.lit(1)).alias("distinct_rows"))
                      .select(F.lit(family).alias("family"), "copies", "distinct_rows",
                              (F.col("distinct_rows") * (F.col("copies") - 1)).alias("extra_rows")))
    return _stack(frames)


def distinct_reports(reports: DataFrame) -> DataFrame:
    """Exact repeated reports of the unified frame collapsed to one row with ``copies``."""
    return _copies(reports.select(*UNIFIED_COLUMNS))


def status_distribution(reports: DataFrame, start=None, end=None) -> DataFrame:
    """Reports per family, reporting day, role and pairing status, with their share of the day.

    Without a range every row counts, NULL days included.
    """
    if start is not None or end is not None:
        reports = reports.where(rules.day_in_range("ts_to_date_gmt", start, end))
    counts = (reports.groupBy("family", "ts_to_date_gmt", "role", "status")
              .agg(F.count(F.lit(1)).alias("reports")))
    day_total = F.sum("reports").over(Window.partitionBy("family", "ts_to_date_gmt"))
    return counts.withColumn("share", F.col("reports") / day_total)


def day_column_check(reports: DataFrame, utc_offset_hours: int = -3) -> DataFrame:
    """Compare the stored reporting day with the call time's local date (or open data's second day).

    Nothing is corrected; ``next_day`` is normal for open data called between
    00:00 and 03:00 UTC.
    """
    local_date = F.to_date(rules.local_time(F.col("ts"), utc_offset_hours))
    other = F.when(F.col("family") == OPENDATA_FAMILY, F.col("ts_to_date")).otherwise(local_date)
    day = F.col("ts_to_date_gmt")
    return (reports.withColumn("other", other)
            .groupBy("family", "ts_to_date_gmt")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("other") == day).alias("agree"),
                 F.count_if(F.col("other") == F.date_add(day, 1)).alias("next_day"),
                 F.count_if(day.isNull() | F.col("other").isNull()).alias("unknown"))
            .withColumn("differ", F.col("rows") - F.col("agree") - F.col("next_day") - F.col("unknown"))
            .select("family", "ts_to_date_gmt", "rows", "agree", "next_day", "differ", "unknown"))


def reporter_consistency(reports: DataFrame) -> DataFrame:
    """Reports whose reporter id disagrees with the party their role names, per family and day.

    These are the rows where choosing calls by role and by reporter id part ways.
    """
    named = (F.when(F.col("role") == rules.CLIENT, F.col("clientorgid"))
             .when(F.col("role") == rules.SERVER, F.col("serverorgid")))
    org = F.col("orgid")
    known_role = F.coalesce(F.col("role").isin(rules.CLIENT, rules.SERVER), F.lit(False))
    return (reports.withColumn("named", named)
            .groupBy("family", "ts_to_date_gmt")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(known_role & (org == F.col("named"))).alias("consistent"),
                 F.count_if(known_role & (org != F.col("named"))).alias("inconsistent"),
                 F.count_if(~known_role | org.isNull() | F.col("named").isNull()).alias("unknown"),
                 F.count_if(F.col("clientorgid") == F.col("serverorgid")).alias("self_calls")))


def affected_days(reports: DataFrame, cutoff=None) -> DataFrame:
    """Reporting days that received reports after ``cutoff`` (strictly), per family.

    Without a cutoff every report with an arrival time is new. Open data has
    no arrival time and is not covered.
    """
    arrived = F.col("arrived_at")
    new = arrived > rules.timestamp_literal(cutoff) if cutoff is not None else arrived.isNotNull()
    return (reports.where((F.col("family") != OPENDATA_FAMILY) & new)
            .groupBy("family", "ts_to_date_gmt")
            .agg(F.count(F.lit(1)).alias("new_reports"), F.max("arrived_at").alias("latest_arrival")))
