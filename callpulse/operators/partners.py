"""Which institutions call one another, and how that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.functions.populations import VOLUME


def partner_changes(reports: DataFrame, before: tuple, after: tuple, families=("clients",)) -> DataFrame:
    """Partners that each institution kept, won and lost between two day ranges, as server and as client.

    A pair of institutions counts once, however many calls they exchange, so calls are reduced to
    pairs before anything else. Calls to itself give an institution no partner.
    """
    first, second = (rules.day_in_range(F.col("day"), *period) for period in (before, after))
    calls = VOLUME.with_families(families).select(reports).where((first | second) & (F.col("serverorgid") != F.col("clientorgid")))
    pairs = calls.groupBy("serverorgid", "clientorgid").agg(F.bool_or(first).alias("was"), F.bool_or(second).alias("is"))
    sides = F.array(F.struct(F.col("serverorgid").alias("orgid"), F.lit(rules.SERVER).alias("side")),
                    F.struct(F.col("clientorgid").alias("orgid"), F.lit(rules.CLIENT).alias("side")))
    was, now = F.col("was"), F.col("is")
    return pairs.select("was", "is", F.inline(sides)).groupBy("orgid", "side").agg(
        F.count_if(was & now).alias("kept"), F.count_if(now & ~was).alias("won"), F.count_if(was & ~now).alias("lost"))
