"""Declared schemas of the report tables and of the unified report frame.

Every column is nullable: the collector stores whatever the reporters send.
"""

from pyspark.sql import types as T

TWO_SIDED_FAMILIES = ("clients", "payments", "security")
OPENDATA_FAMILY = "opendata"
FAMILIES = TWO_SIDED_FAMILIES + (OPENDATA_FAMILY,)


def _fields(*pairs):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


# Two-sided families: both the calling (CLIENT) and serving (SERVER) end report.
TWO_SIDED_SCHEMA = _fields(
    ("serverorgid", T.StringType()),
    ("clientorgid", T.StringType()),
    ("orgid", T.StringType()),
    ("role", T.StringType()),
    ("status", T.StringType()),
    ("endpoint", T.StringType()),
    ("httpmethod", T.StringType()),
    ("statuscode", T.StringType()),
    ("processtimespan", T.DoubleType()),
    ("ts", T.TimestampNTZType()),
    ("arrived_at", T.TimestampNTZType()),
    ("ts_to_date_gmt", T.DateType()),
)

# Open data: public APIs, only the serving institution reports.
OPENDATA_SCHEMA = _fields(
    ("organisationid", T.StringType()),
    ("status", T.StringType()),
    ("endpoint", T.StringType()),
    ("httpmethod", T.StringType()),
    ("statuscode", T.StringType()),
    ("processtimespan", T.DoubleType()),
    ("ts_to_date_gmt", T.DateType()),
    ("ts_to_date", T.DateType()),
)

# All families stacked, open data mapped onto the two-sided columns.
UNIFIED_SCHEMA = _fields(
    ("family", T.StringType()),
    ("serverorgid", T.StringType()),
    ("clientorgid", T.StringType()),
    ("orgid", T.StringType()),
    ("role", T.StringType()),
    ("status", T.StringType()),
    ("endpoint", T.StringType()),
    ("httpmethod", T.StringType()),
    ("statuscode", T.StringType()),
    ("processtimespan", T.DoubleType()),
    ("ts", T.TimestampNTZType()),
    ("arrived_at", T.TimestampNTZType()),
    ("ts_to_date_gmt", T.DateType()),
    ("ts_to_date", T.DateType()),
)

UNIFIED_COLUMNS = tuple(f.name for f in UNIFIED_SCHEMA.fields)


def schema_for(family: str) -> T.StructType:
    """Declared schema of one family's table."""
    if family == OPENDATA_FAMILY:
        return OPENDATA_SCHEMA
    if family in TWO_SIDED_FAMILIES:
        return TWO_SIDED_SCHEMA
    raise ValueError(f"unknown report family {family!r}; expected one of {FAMILIES}")
