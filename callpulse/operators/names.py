"""Short codes for the texts that reports repeat most, so that counting by them moves less data.

Institution ids and paths make up most of a report's keys. Counts only need to tell them
apart, so they can be grouped by code and given their texts again at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns of the reports that take codes.
CODED = ("serverorgid", "clientorgid", "endpoint")
#: Columns of counts that hold such codes.
NAMED = (*CODED, "orgid", "counterpart_id")
#: Every task holds the table of codes, so only so many texts take one.
MOST_CODES = 1 << 16


def common_names(reports: DataFrame) -> DataFrame:
    """The most frequent institution ids and paths, up to ``MOST_CODES``, each with a code of a few digits.

    Codes differ from run to run: write the table before using it on both ends.
    """
    return (reports.select(F.explode(F.array(*CODED)).alias("name")).where("name IS NOT NULL")
            .groupBy("name").agg(F.count(F.lit(1)).alias("uses"))
            .orderBy(F.desc("uses"), "name").limit(MOST_CODES)
            .select("name", F.monotonically_increasing_id().cast("string").alias("code")))


def shorten(reports: DataFrame, names: DataFrame) -> DataFrame:
    """Reports with codes for names. A text without a code stays, marked by a leading '='; NULL stays NULL."""
    out = reports
    for column in CODED:
        out = out.join(F.broadcast(names.select(F.col("name").alias(column), F.col("code").alias(f"{column}_code"))), column, "left")
    return out.select(*[F.coalesce(f"{c}_code", F.concat(F.lit("="), c)).alias(c) if c in CODED else c for c in reports.columns])


def restore(counts: DataFrame, names: DataFrame) -> DataFrame:
    """Counts over shortened reports with the texts that the reports had."""
    coded, out = [c for c in counts.columns if c in NAMED], counts
    for column in coded:
        out = out.join(F.broadcast(names.select(F.col("code").alias(column), F.col("name").alias(f"{column}_name"))), column, "left")
    return out.select(*[F.coalesce(f"{c}_name", F.substring(c, 2, 2**31 - 1)).alias(c) if c in coded else c for c in counts.columns])
