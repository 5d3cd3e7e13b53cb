"""Report tables without stored repeats and with one spelling per API, and what that changes in the metrics."""

from __future__ import annotations

import posixpath
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.operators import unify
from callpulse.operators.endpoints import endpoint_templates
from callpulse.plans.refresh import measured_days, refresh_days
from callpulse.schemas import TWO_SIDED_FAMILIES
from callpulse.sources.reports import ReportTables, table_file

#: Bitmap of row hashes: 64 bits in each of so many words at most, whatever the number of reports.
WORDS = 1 << 20


def _without_repeats(spark: SparkSession, stored: DataFrame, folder: str) -> DataFrame:
    """The distinct rows of ``stored``, comparing only rows whose hash may occur more than once.

    Few reports are stored twice, so first only hashes are moved. Those that occur again are
    marked in a bitmap, written to ``folder``; a row that it doesn't mark equals no other and stays in place.
    """
    row_hash = F.xxhash64(*stored.columns)
    word, bit = F.pmod("row_hash", F.lit(WORDS)), F.shiftright("row_hash", 58).bitwiseAND(F.lit(63)).cast("int")
    (stored.groupBy(row_hash.alias("row_hash")).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
     .groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
     .write.parquet(folder))
    bitmap = spark.read.schema("word long, bits long").parquet(folder)
    rows = stored.withColumn("row_hash", row_hash).withColumns({"word": word, "bit": bit}).join(F.broadcast(bitmap), "word", "left")
    marked = F.coalesce(F.call_function("shiftright", F.col("bits"), F.col("bit")).bitwiseAND(F.lit(1)) == 1, F.lit(False))
    return (rows.where(~marked).select(*stored.columns)
            .unionByName(rows.where(marked).select(*stored.columns).distinct()))


def write_cleaned_reports(spark: SparkSession, tables: ReportTables, folder: str) -> ReportTables:
    """Write a cleaned copy of every family to ``folder``, which must be new, and read it back.

    A two-sided report stored several times stays once; NULLs count as equal. Open data has no
    call time, so equal rows there can be different calls and all stay. Then endpoints take their
    template and methods upper case. Reports that become equal only by that are different calls.
    """
    templates = posixpath.join(folder, "templates")
    # Written first, so that Spark knows how many paths change and picks the join by that.
    (endpoint_templates(unify.unify_reports(tables)).where("template != endpoint")
     .select("family", "endpoint", "template").write.parquet(templates))
    templates = spark.read.schema("family string, endpoint string, template string").parquet(templates)
    for family in tables.families:
        stored = tables[family]
        distinct = (_without_repeats(spark, stored, posixpath.join(folder, "repeated", family))
                    if family in TWO_SIDED_FAMILIES else stored)
        (distinct.join(templates.where(F.col("family") == family).drop("family"), "endpoint", "left")
         .withColumns({"endpoint": F.coalesce("template", "endpoint"),
                       "httpmethod": F.translate("httpmethod", ascii_lowercase, ascii_uppercase)})
         .select(*stored.columns).write.parquet(table_file(folder, family)))
    return ReportTables.from_dir(spark, folder, tables.families)


def cleaned_metrics(spark: SparkSession, tables: ReportTables, folder: str) -> DataFrame:
    """Rows and one summed measure per metric and day, over the stored reports and over cleaned ones.

    Cleaned reports and both sets of result tables go to ``folder``, which must be new; the stored reports stay as they are.
    """
    cleaned = write_cleaned_reports(spark, tables, posixpath.join(folder, "reports"))
    sides = []
    for side, reports in (("raw", tables), ("clean", cleaned)):
        results = posixpath.join(folder, f"{side}_metrics")
        refresh_days(spark, reports, results)
        sides.append(measured_days(spark, results).withColumn("side", F.lit(side)))

    def of(side: str, column: str):
        return F.sum(F.when(F.col("side") == side, F.col(column)).otherwise(0)).alias(f"{side}_{column.removeprefix('result_')}")

    return (sides[0].unionByName(sides[1]).groupBy("metric", "ts_to_date")
            .agg(of("raw", "result_rows"), of("clean", "result_rows"), of("raw", "measure"), of("clean", "measure")))
