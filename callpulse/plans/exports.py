"""Exports with one folder per institution, each holding that institution's rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_by_institution(df: DataFrame, path: str, column: str = "orgid") -> DataFrame:
    """Write ``df`` to ``path/<column>=<id>/`` and return what was written. The folder must be new.

    Rows of small institutions are gathered into one file each, those of large ones split over several tasks.
    """
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
