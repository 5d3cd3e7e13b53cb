"""Mapping concrete paths back to the templated path of their API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_placeholder(segment: Column) -> Column:
    return segment.startswith("{") & segment.endswith("}") & (F.length(segment) > 2)


def _outline(segments: Column, shape: Column) -> Column:
    """The path with the segments that ``shape`` marks '1' left open."""
    return F.array_join(F.transform(
        segments, lambda s, k: F.when(F.substring(shape, k + 1, F.lit(1)) == "1", F.lit("{}")).otherwise(s)), "/")


def endpoint_templates(reports: DataFrame) -> DataFrame:
    """Every stored endpoint of each family with its template and its number of reports.

    A template is a stored endpoint with a placeholder segment such as ``{id}``. A path
    without placeholders takes the template that equals it in all other segments: of
    several the one with fewest placeholders, then the first in code-point order. Templates
    and paths that fit none keep their own text. NULL endpoints are left out.

    Paths meet templates by equality: for each distinct shape (which segments are
    placeholders) of its length, a path leaves those segments open and looks its outline up.
    """
    paths = (reports.where(F.col("endpoint").isNotNull()).groupBy("family", "endpoint")
             .agg(F.count(F.lit(1)).alias("reports"))
             .withColumn("segments", F.split("endpoint", "/"))
             .withColumn("shape", F.array_join(F.transform(
                 "segments", lambda s: F.when(_is_placeholder(s), F.lit("1")).otherwise(F.lit("0"))), "")))
    is_template = F.col("shape").contains("1")
    templates = (paths.where(is_template)
                 .groupBy("family", "shape", _outline(F.col("segments"), F.col("shape")).alias("outline"))
                 .agg(F.min("endpoint").alias("template")))
    shapes = templates.select("family", F.length("shape").alias("n"), F.col("shape").alias("open")).distinct()
    open_segments = F.filter("segments", lambda s, k: F.substring(F.col("open"), k + 1, F.lit(1)) == "1")
    outlines = (paths.where(~is_template).withColumn("n", F.size("segments")).join(shapes, ["family", "n"])
                .where(~F.array_contains(open_segments, ""))
                .select("family", "endpoint", F.col("open").alias("shape"),
                        _outline(F.col("segments"), F.col("open")).alias("outline")))
    placeholders = F.length(F.replace(F.col("shape"), F.lit("0"), F.lit("")))
    fitting = (outlines.join(templates, ["family", "shape", "outline"]).groupBy("family", "endpoint")
               .agg(F.min(F.struct(placeholders.alias("placeholders"), "template")).alias("best")))
    return (paths.join(fitting, ["family", "endpoint"], "left")
            .select("family", "endpoint", F.coalesce("best.template", "endpoint").alias("template"), "reports"))
