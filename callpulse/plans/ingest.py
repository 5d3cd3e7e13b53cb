"""Loading delivered report files into day-partitioned tables, exactly once.

Each family's landing folder is read as a file stream with the family's
declared schema and processed with an available-now trigger: every file not
yet loaded is loaded once, then the run stops. The checkpoint records which
files were loaded, so a rerun after a stop neither loses nor repeats a file.

The loaded tables sit at ``reports_<family>.parquet`` under the warehouse,
partitioned by reporting day, so every job runs over them directly and a day
range reads only its day folders.

Rows a text format cannot parse (JSON or CSV) are routed to a rejects table
with their raw text. A file that cannot be read at all stops the load with an
error that names it; nothing of that batch counts as loaded, so the next run
loads it once the file is delivered anew or taken away.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callpulse.schemas import FAMILIES, schema_for
from callpulse.sources.reports import table_file

CORRUPT = "_corrupt_record"
TEXT_FORMATS = ("json", "csv")


def _landing_stream(spark: SparkSession, location: str, family: str, fmt: str) -> DataFrame:
    schema = schema_for(family)
    reader = spark.readStream.format(fmt).option("ignoreCorruptFiles", "false")
    if fmt in TEXT_FORMATS:
        schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
        reader = (reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT))
        if fmt == "csv":
            reader = reader.option("header", "true")
    return reader.schema(schema).load(location)


def _checkpoint_for(table: str) -> str:
    """The load's checkpoint sits beside its table and is named after it, so a new table starts fresh."""
    parent, name = posixpath.split(table.rstrip("/"))
    return posixpath.join(parent, "_checkpoints", name)


def ingest_family(spark: SparkSession, landing: str, warehouse: str, family: str, fmt: str = "parquet"):
    """Start loading one family's delivered files; returns the started streaming queries."""
    stream = _landing_stream(spark, landing, family, fmt)
    table = table_file(warehouse, family)
    queries = []
    good = stream
    if fmt in TEXT_FORMATS:
        good = stream.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
        # the raw text plus whatever fields did parse, for the audit of the delivery
        bad = (stream.where(F.col(CORRUPT).isNotNull())
               .select(F.lit(family).alias("family"), F.col(CORRUPT).alias("raw"),
                       *[c for c in stream.columns if c != CORRUPT]))
        rejected = posixpath.join(warehouse, f"rejected_{family}")
        queries.append(bad.writeStream.format("parquet").trigger(availableNow=True)
                       .option("checkpointLocation", _checkpoint_for(rejected))
                       .start(rejected))
    queries.append(good.writeStream.format("parquet").partitionBy("ts_to_date_gmt").trigger(availableNow=True)
                   .option("checkpointLocation", _checkpoint_for(table))
                   .start(table))
    return queries


def ingest_reports(spark: SparkSession, landing_dir: str, warehouse: str, fmt: str = "parquet",
                   families=FAMILIES) -> DataFrame:
    """Load every newly delivered file of each family, then report rows per family and day.

    Landing files of a family are found at ``reports_<family>.<ext>`` under
    ``landing_dir`` (a file, a folder of files, or a glob).
    """
    queries = []
    for family in families:
        location = table_file(landing_dir, family)
        if fmt != "parquet":
            location = posixpath.join(landing_dir, f"reports_{family}.{fmt}")
        if posixpath.isfile(location):
            location = location + "*"
        queries += ingest_family(spark, location, warehouse, family, fmt)
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return loaded_days(spark, warehouse, families)


def loaded_days(spark: SparkSession, warehouse: str, families=FAMILIES) -> DataFrame:
    """Rows per family and reporting day in the loaded tables."""
    out = None
    for family in families:
        df = spark.read.schema(schema_for(family)).parquet(table_file(warehouse, family))
        part = (df.groupBy("ts_to_date_gmt").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(family).alias("family"), "ts_to_date_gmt", "rows"))
        out = part if out is None else out.unionByName(part)
    return out
