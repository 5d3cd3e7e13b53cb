"""Stacking the report families and choosing one report per call."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.schemas import OPENDATA_FAMILY, TWO_SIDED_SCHEMA, UNIFIED_SCHEMA
from callpulse.sources.reports import ReportTables


def _null(name: str) -> F.Column:
    return F.lit(None).cast(UNIFIED_SCHEMA[name].dataType).alias(name)


def _unified_two_sided(df: DataFrame, family: str) -> DataFrame:
    cols = []
    for f in UNIFIED_SCHEMA.fields:
        if f.name == "family":
            cols.append(F.lit(family).alias("family"))
        elif f.name in TWO_SIDED_SCHEMA.fieldNames():
            cols.append(F.col(f.name))
        else:
            cols.append(_null(f.name))
    return df.select(*cols)


def _unified_opendata(df: DataFrame) -> DataFrame:
    present = {"status", "endpoint", "httpmethod", "statuscode", "processtimespan",
               "ts_to_date_gmt", "ts_to_date"}
    cols = []
    for f in UNIFIED_SCHEMA.fields:
        if f.name == "family":
            cols.append(F.lit(OPENDATA_FAMILY).alias("family"))
        elif f.name == "serverorgid":
            cols.append(F.col("organisationid").alias("serverorgid"))
        elif f.name in present:
            cols.append(F.col(f.name))
        else:
            cols.append(_null(f.name))
    return df.select(*cols)


def unify_reports(tables: ReportTables) -> DataFrame:
    """Stack the families into one frame with a ``family`` label (no filter, repeats kept).

    Open data maps ``organisationid`` onto the server and has no client, reporter,
    role or times; two-sided rows have no second day column. The family label is
    a literal per branch, so a later filter on it prunes whole branches and a day
    filter reaches each family's Parquet scan.
    """
    parts = []
    for family in tables.families:
        df = tables[family]
        parts.append(_unified_opendata(df) if family == OPENDATA_FAMILY
                     else _unified_two_sided(df, family))
    if not parts:
        raise ValueError("no report family loaded")
    return reduce(lambda a, b: a.unionByName(b), parts)


def canonical_calls(reports: DataFrame) -> DataFrame:
    """Keep one report per call: CLIENT reports, UNPAIRED SERVER reports and all open data.

    Nothing is deduplicated: no call id exists, so repeated rows stay.
    """
    return reports.where(rules.is_canonical_call())


def classify_status(reports: DataFrame) -> DataFrame:
    """Add never-NULL flags ``is_valid``, ``is_success`` and ``is_overload`` from the stored code."""
    code = F.col("statuscode")
    return reports.withColumns({
        "is_valid": F.coalesce(rules.is_valid_code(code), F.lit(False)),
        "is_success": F.coalesce(rules.is_success_code(code), F.lit(False)),
        "is_overload": F.coalesce(rules.is_overload_code(code), F.lit(False)),
    })


def canonical_by_reporter(reports: DataFrame) -> DataFrame:
    """One report per call judged by the reporter id (``orgid``) rather than the role.

    Takes a two-sided table as stored; a NULL among the compared ids drops the row.
    """
    return reports.where(rules.is_canonical_by_reporter())
