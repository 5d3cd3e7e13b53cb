"""Total and valid calls between institutions, and their HTTP status codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.functions.populations import OVERLOAD, VALID_CALLS
from callpulse.schemas import FAMILIES

PAIR_API = ("serverorgid", "clientorgid", "endpoint", "httpmethod")


def valid_calls(reports: DataFrame, start=None, end=None, families=FAMILIES) -> DataFrame:
    """Total and valid calls per day, serving and calling institution and API, all families.

    Open data is dated by ``ts_to_date`` and has a NULL client. ``requisicoes_validas``
    counts 2xx, 5xx, 408 and 422 answers; a NULL or empty code is a call but not valid.
    """
    calls = VALID_CALLS.with_families(families).select(reports, start, end)
    return (calls.groupBy(F.col("day").alias("ts_to_date"), *PAIR_API)
            .agg(F.count(F.lit(1)).alias("total_requisicoes"),
                 F.count_if(rules.is_valid_code()).alias("requisicoes_validas")))


def status_code_counts(reports: DataFrame, start=None, end=None, families=FAMILIES) -> DataFrame:
    """Calls per family, day, institution pair, API and HTTP status code.

    ``ts_to_date_gmt`` holds the day used (``ts_to_date`` for open data).
    """
    calls = VALID_CALLS.with_families(families).select(reports, start, end)
    return (calls.groupBy("family", F.col("day").alias("ts_to_date_gmt"), *PAIR_API, "statuscode")
            .agg(F.count(F.lit(1)).alias("status_count")))


#: What the rows of each level of ``valid_calls_totals`` are grouped by.
LEVELS = {"all": (), "day": ("ts_to_date",), "server": ("ts_to_date", "serverorgid"), "client": ("ts_to_date", "clientorgid"),
          "api": ("ts_to_date", "endpoint", "httpmethod")}


def valid_calls_totals(valid: DataFrame) -> DataFrame:
    """``valid_calls`` rows summed at every level of a report in one pass, with the institutions behind each sum.

    ``level`` tells a total from a group whose key is NULL. Institutions are counted once per row,
    so their numbers do not add up across groups.
    """
    keys = ("ts_to_date", "serverorgid", "clientorgid", "endpoint", "httpmethod")
    rows = valid.withColumns({"server": F.col("serverorgid"), "client": F.col("clientorgid")})
    # One bit for each key, the first key's the highest, is set where a level does not group by it.
    left_out = {level: sum(1 << k for k, key in enumerate(reversed(keys)) if key not in by) for level, by in LEVELS.items()}
    level = F.element_at(F.create_map(*[F.lit(x) for level, bits in left_out.items() for x in (bits, level)]), F.grouping_id().cast("int"))
    return (rows.groupingSets([[F.col(c) for c in by] for by in LEVELS.values()], *keys)
            .agg(level.alias("level"), F.sum("total_requisicoes").alias("total_requisicoes"), F.sum("requisicoes_validas").alias("requisicoes_validas"),
                 F.count_distinct("server").alias("servers"), F.count_distinct("client").alias("clients"))
            .select("level", *keys, "total_requisicoes", "requisicoes_validas", "servers", "clients"))


def call_matrix(valid: DataFrame) -> DataFrame:
    """Who calls whom: ``valid_calls`` rows summed over APIs per day and institution pair."""
    return (valid.groupBy("ts_to_date", "serverorgid", "clientorgid")
            .agg(F.count(F.lit(1)).alias("apis"),
                 F.sum("total_requisicoes").alias("total_requisicoes"),
                 F.sum("requisicoes_validas").alias("requisicoes_validas")))


def call_cube(reports: DataFrame, start=None, end=None) -> DataFrame:
    """Canonical calls counted per family, day, institution pair, API, status code and settledness.

    One scan of the four families feeds every metric that counts canonical
    calls: volumes, valid calls, overload and status codes. ``settled`` marks
    the pairing statuses the overload share keeps. Open data is dated by
    ``ts_to_date`` as in valid calls. The cube is far smaller than the reports
    (calls collapse per code and API), so the metrics derived from it are cheap.
    """
    calls = VALID_CALLS.select(reports, start, end)
    settled = rules.status_not_in(OVERLOAD.dropped_statuses)
    return (calls.groupBy("family", F.col("day").alias("ts_to_date"), *PAIR_API, "statuscode",
                          F.coalesce(settled, F.lit(False)).alias("settled"))
            .agg(F.count(F.lit(1)).alias("calls")))


def valid_calls_from_cube(cube: DataFrame) -> DataFrame:
    """``valid_calls`` re-aggregated from the call cube."""
    return (cube.groupBy("ts_to_date", *PAIR_API)
            .agg(F.sum("calls").alias("total_requisicoes"),
                 F.sum(F.when(rules.is_valid_code(), F.col("calls")).otherwise(0)).alias("requisicoes_validas")))


def volume_from_cube(cube: DataFrame, families=("clients",)) -> DataFrame:
    """``volume_by_org`` re-aggregated from the call cube (two-sided families only)."""
    rows = cube.where(F.col("family").isin(*families))

    def side(org, as_server):
        n = F.col("calls")
        return F.struct(F.col(org).alias("orgid"), F.col("endpoint"), F.col("httpmethod"), F.col("ts_to_date"),
                        (n if as_server else F.lit(0).cast("long")).alias("s"),
                        (F.lit(0).cast("long") if as_server else n).alias("c"))
    sides = rows.select(F.inline(F.array(side("serverorgid", True), side("clientorgid", False))))
    return (sides.groupBy("orgid", "endpoint", "httpmethod", "ts_to_date")
            .agg(F.sum("s").alias("volume_as_server"), F.sum("c").alias("volume_as_client"))
            .withColumn("volume_total", F.col("volume_as_server") + F.col("volume_as_client")))


def overload_from_cube(cube: DataFrame) -> DataFrame:
    """``overload_rate`` (unordered) re-aggregated from the call cube."""
    rows = cube.where(F.col("settled") & rules.is_valid_code())
    return (rows.groupBy(F.col("serverorgid").alias("orgid"), "ts_to_date")
            .agg(F.sum(F.when(rules.is_overload_code(), F.col("calls")).otherwise(0)).alias("volume_529"),
                 F.sum("calls").alias("volume_total"))
            .withColumn("percentual_529", F.col("volume_529") / F.col("volume_total")))
