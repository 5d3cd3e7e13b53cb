"""Read the four report families with their declared schemas.

Table locations are configuration: the same job runs over a folder of Parquet
tables (``reports_<family>.parquet``), over catalog tables, or over any mapping
from family to path. Reading with the declared schema skips schema inference
and fails early when a file does not match.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from typing import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from callpulse.schemas import FAMILIES, schema_for


def table_file(tables_dir: str, family: str) -> str:
    """Path of one family's Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"reports_{family}.parquet")


def _declared(df: DataFrame, declared: StructField) -> Column:
    """A catalog column in its declared type. Zoned times become UTC wall clock.

    A cast would give the wall clock of the session's time zone, so the instant is added to 1970 as an interval.
    """
    column = df[declared.name]
    if isinstance(df.schema[declared.name].dataType, TimestampType) and isinstance(declared.dataType, TimestampNTZType):
        seconds = (F.unix_micros(column).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
        return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return column.cast(declared.dataType)


def read_family(spark: SparkSession, location: str, family: str, fmt: str = "parquet") -> DataFrame:
    """Read one family from a file location, or from the catalog when ``fmt`` is 'table'."""
    schema = schema_for(family)
    if fmt == "table":
        df = spark.table(location)
        return df.select(*[_declared(df, f).alias(f.name) for f in schema.fields])
    if fmt == "parquet":
        check_columns(spark, location, schema.names)
    return spark.read.schema(schema).format(fmt).load(location)


_checked: set[tuple[str, str]] = set()


def check_columns(spark: SparkSession, location: str, wanted: list[str]) -> None:
    """Raise an error if the files lack a declared column, which would otherwise read as NULL.

    A location that passed is not looked at again by the same application.
    """
    key = (spark.sparkContext.applicationId, location)
    if key in _checked:
        return
    try:
        found = spark.read.parquet(location).columns
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a table without files yet
            return
        raise
    missing = [c for c in wanted if c not in found]
    if missing:
        raise ValueError(f"{location} lacks the columns {', '.join(missing)}; it has {', '.join(found)}")
    _checked.add(key)


def stream_family(spark: SparkSession, location: str, family: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one family as a stream of appended files, with its declared schema.

    ``location`` may be a folder or a glob; a single file is turned into a glob
    that matches only it, since a file stream source watches a folder.
    """
    reader = spark.readStream.schema(schema_for(family)).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(location):
        location = location + "*"
    return reader.load(location)


@dataclass
class ReportTables:
    """The report tables of one run, one DataFrame per family.

    Missing families are allowed: a metric over clients only needs only that one.
    """

    frames: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str,
                 families: tuple[str, ...] = FAMILIES) -> "ReportTables":
        return cls({f: read_family(spark, table_file(tables_dir, f), f) for f in families})

    @classmethod
    def from_locations(cls, spark: SparkSession, locations: Mapping[str, str],
                       fmt: str = "parquet") -> "ReportTables":
        return cls({f: read_family(spark, loc, f, fmt) for f, loc in locations.items()})

    @classmethod
    def stream_from_dir(cls, spark: SparkSession, tables_dir: str,
                        families: tuple[str, ...] = FAMILIES,
                        max_files_per_trigger: int | None = None) -> "ReportTables":
        return cls({f: stream_family(spark, table_file(tables_dir, f), f,
                                     max_files_per_trigger=max_files_per_trigger)
                    for f in families})

    def __getitem__(self, family: str) -> DataFrame:
        try:
            return self.frames[family]
        except KeyError:
            raise KeyError(f"report family {family!r} was not loaded") from None

    @property
    def families(self) -> tuple[str, ...]:
        return tuple(f for f in FAMILIES if f in self.frames)

    def only(self, *families: str) -> "ReportTables":
        return ReportTables({f: self[f] for f in families})
