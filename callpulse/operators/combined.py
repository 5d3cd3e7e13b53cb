"""Views that put several metrics side by side, and the laws their outputs must obey."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _side_by_side(keys, parts) -> DataFrame:
    """Outer-combine inputs that are each unique on ``keys``, NULL keys equal to NULL keys.

    Each input contributes its own columns, the others are NULL; stacking the
    inputs and taking per key the one value present is the full outer join with
    null-safe keys, done as a single aggregation.
    """
    columns = []  # (name, type) of every value column, in order
    for df in parts:
        for f in df.schema.fields:
            if f.name not in keys:
                columns.append((f.name, f.dataType))
    aligned = []
    for df in parts:
        own = set(df.columns)
        aligned.append(df.select(*keys, *[F.col(n) if n in own else F.lit(None).cast(t).alias(n)
                                          for n, t in columns]))
    stacked = reduce(lambda a, b: a.unionByName(b), aligned)
    return stacked.groupBy(*keys).agg(*[F.max(n).alias(n) for n, _ in columns])


def api_daily_dashboard(served: DataFrame, availability: DataFrame, latency: DataFrame) -> DataFrame:
    """Served volume, availability and exact tail latency per server, API and day.

    Each metric keeps its own population: ``volume``, ``volume_as_server`` and
    ``qtd`` count different sets of calls and are never recombined.
    """
    keys = ("serverorgid", "endpoint", "httpmethod", "ts_to_date")
    avail = availability.select(*keys, "minutes_disponible", "total_minutes", "volume", "disp_dia")
    lat = latency.select(*keys, "qtd", "p95")
    return _side_by_side(keys, [served, avail, lat])


def institution_daily_summary(volume: DataFrame, overload: DataFrame, rates_by_org: DataFrame) -> DataFrame:
    """Calls served and made, overload share and report rates per institution and day."""
    keys = ("orgid", "ts_to_date")
    traffic = (volume.groupBy(*keys)
               .agg(F.sum("volume_as_server").alias("served"), F.sum("volume_as_client").alias("made")))
    load = overload.select(*keys, "volume_529", "volume_total", "percentual_529")
    rates = rates_by_org.select(*keys, "report_8h", "report_7d")
    return _side_by_side(keys, [traffic, load, rates])


INVARIANT_SCHEMA = T.StructType([T.StructField("check_name", T.StringType()),
                                 T.StructField("violations", T.LongType()),
                                 T.StructField("passed", T.BooleanType())])


def _check(name: str, violations: F.Column, df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(violations, F.lit(0)).cast("long").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations")


def _out_of_unit(c: str) -> F.Column:
    return F.count_if(F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 1)))


def metric_invariants(volume: DataFrame, valid: DataFrame, overload: DataFrame, availability: DataFrame,
                      latency: DataFrame, rates: DataFrame, unpaired_reports: DataFrame) -> DataFrame:
    """Five laws a run's outputs must obey, one row each with its violation count.

    ``unpaired_reports`` is the UNPAIRED rows of the reporting families in the
    run's range, which the charged ``missing`` reports must add up to.
    """
    sides = F.coalesce(F.sum("volume_as_server"), F.lit(0)) != F.coalesce(F.sum("volume_as_client"), F.lit(0))
    totals = (rates.select(F.col("missing").alias("m"), F.lit(0).cast("long").alias("u"))
              .unionByName(unpaired_reports.select(F.lit(0).cast("long").alias("m"),
                                                   F.lit(1).cast("long").alias("u"))))
    missing_check = _check("missing_equals_unpaired",
                           F.when(F.coalesce(F.sum("m"), F.lit(0)) != F.coalesce(F.sum("u"), F.lit(0)), 1)
                           .otherwise(0), totals)
    ratios = reduce(lambda a, b: a.unionByName(b), [
        overload.select(F.col("percentual_529").alias("r")),
        availability.select(F.col("disp_dia").alias("r")),
        rates.select(F.col("report_8h").alias("r")),
        rates.select(F.col("report_7d").alias("r")),
    ])
    checks = [
        _check("volume_sides_equal", F.when(sides, 1).otherwise(0), volume),
        _check("valid_within_total",
               F.count_if(F.col("requisicoes_validas") > F.col("total_requisicoes")), valid),
        _check("rank_within_group",
               F.count_if((F.col("posicao_p95_nearest_rank") < 1)
                          | (F.col("posicao_p95_nearest_rank") > F.col("qtd"))), latency),
        missing_check,
        _check("ratios_in_unit_interval", _out_of_unit("r"), ratios),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b), checks)
    return stacked.withColumn("passed", F.col("violations") == 0)
