"""Row rules of the metrics, as Spark column expressions.

All comparisons are on the stored text, exact and case-sensitive. A NULL in a
compared column makes the comparison NULL, which a filter drops, exactly as a
SQL ``=``/``<>``/``NOT IN`` would; no null-safe comparison is used on purpose.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from callpulse.schemas import OPENDATA_FAMILY

# Pairing outcomes written by the collector.
PAIRED = "PAIRED"
UNPAIRED = "UNPAIRED"
INCONSISTENT = "PAIRED_INCONSISTENT"
DISCARDED = "DISCARDED"

# Which end wrote a report.
CLIENT = "CLIENT"
SERVER = "SERVER"

# HTTP status codes with a meaning of their own in the metrics.
OVERLOAD_CODE = "529"          # server overloaded
VALID_EXTRA_CODES = ("408", "422")   # counted as valid besides 2xx and 5xx
SUCCESS_EXTRA_CODES = ("422",)       # counted as success besides 2xx


def is_valid_code(code: Column | str = "statuscode") -> Column:
    """Valid for availability: 2xx, 5xx, 408 or 422. NULL for a NULL code."""
    c = F.col(code) if isinstance(code, str) else code
    return c.startswith("2") | c.startswith("5") | c.isin(*VALID_EXTRA_CODES)


def is_success_code(code: Column | str = "statuscode") -> Column:
    """Successful call: 2xx or 422. NULL for a NULL code."""
    c = F.col(code) if isinstance(code, str) else code
    return c.startswith("2") | c.isin(*SUCCESS_EXTRA_CODES)


def is_overload_code(code: Column | str = "statuscode") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return c == OVERLOAD_CODE


def is_canonical_call() -> Column:
    """One report per call: every CLIENT report, SERVER reports left UNPAIRED, all open data.

    Open data is recognised by its family, since it carries no role.
    """
    return ((F.col("family") == OPENDATA_FAMILY)
            | (F.col("role") == CLIENT)
            | ((F.col("role") == SERVER) & (F.col("status") == UNPAIRED)))


def is_canonical_by_reporter() -> Column:
    """One report per call judged by the reporter id instead of the role.

    Keeps both reports of a call an institution makes to itself.
    """
    return ((F.col("clientorgid") == F.col("orgid"))
            | ((F.col("serverorgid") == F.col("orgid")) & (F.col("status") == UNPAIRED)))


def status_not_in(statuses: Iterable[str]) -> Column:
    """Status present and outside ``statuses``; a NULL status fails."""
    statuses = tuple(statuses)
    s = F.col("status")
    return s.isNotNull() & ~s.isin(*statuses) if statuses else s.isNotNull()


def code_not_in(codes: Iterable[str]) -> Column:
    """Status code present and outside ``codes``; a NULL code fails."""
    codes = tuple(codes)
    c = F.col("statuscode")
    return c.isNotNull() & ~c.isin(*codes) if codes else c.isNotNull()


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def day_in_range(day: Column | str, start=None, end=None) -> Column:
    """Inclusive day range; a missing bound is open. A NULL day never passes."""
    d = F.col(day) if isinstance(day, str) else day
    start, end = as_date(start), as_date(end)
    if start is not None and end is not None:
        return d.between(F.lit(start), F.lit(end))
    if start is not None:
        return d >= F.lit(start)
    if end is not None:
        return d <= F.lit(end)
    return d.isNotNull()


def is_positive_latency(col: str = "processtimespan") -> Column:
    """A measured, positive latency: NULL fails, and so do NaN, infinity and 2**63 or more.

    Such a value has no whole number of milliseconds that a long can hold, so it is no measurement.
    """
    v = F.col(col)
    return (v > 0) & (v < F.lit(float(1 << 63)))


def latency_ms(col: str = "processtimespan") -> Column:
    """Latency in whole milliseconds, rounded half up (0.4 -> 0, 2.5 -> 3)."""
    return F.round(F.col(col)).cast("long")


def whole_ms_int(latency: Column) -> Column:
    """A latency of whole milliseconds as an int; longer ones than an int can tell (24 days) give its largest."""
    return F.least(latency, F.lit((1 << 31) - 1).cast("long")).cast("int")


QUANTILE_PARTS = 10 ** 8  # keeps n * parts within a long for groups of up to 90 billion calls


def quantile_parts(p: float) -> int:
    """A quantile as a whole number of ``QUANTILE_PARTS``, so that ranks need no floating point."""
    q = round(p * QUANTILE_PARTS)
    if not 0 < q <= QUANTILE_PARTS:
        raise ValueError(f"quantile must lie in (0, 1], got {p}")
    return q


def whole_quotient(value: Column, divisor: int) -> Column:
    """Integer division of a non-negative long; ``/`` would go through a double."""
    return F.call_function("div", value, F.lit(divisor))


def rounded_rank(n: Column, p: float) -> Column:
    """Rank k = round(p * n) with halves up, clamped to [1, n], in exact integer arithmetic.

    For p = 0.95 this is floor((19 n + 10) / 20). It is not the textbook nearest
    rank ceil(p * n): n = 11 gives 10, n = 19 gives 18.
    """
    q = quantile_parts(p)
    k = whole_quotient(n.cast("long") * F.lit(q) + F.lit(QUANTILE_PARTS // 2), QUANTILE_PARTS)
    return F.least(F.greatest(k, F.lit(1).cast("long")), n.cast("long"))


def nearest_rank(n: Column, p: float) -> Column:
    """Textbook nearest rank ceil(p * n), clamped to [1, n]."""
    q = quantile_parts(p)
    k = whole_quotient(n.cast("long") * F.lit(q) + F.lit(QUANTILE_PARTS - 1), QUANTILE_PARTS)
    return F.least(F.greatest(k, F.lit(1).cast("long")), n.cast("long"))


def minute_of(ts: str = "ts") -> Column:
    """The call time truncated to the minute, on the stored UTC wall clock.

    Built from the clock fields so that no session time zone is involved:
    ``date_trunc`` would turn a zone-less timestamp into a zoned one.
    """
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t),
                                F.hour(t), F.minute(t), F.lit(0))


def minute_text(minute: Column) -> Column:
    """A zone-less minute as text 'yyyy-MM-dd HH:mm:00'.

    Casting a zone-less timestamp to text involves no session time zone, unlike
    ``date_format``, which would shift wall-clock times in a daylight-saving gap.
    """
    return minute.cast("string")


def minute_index(minute: Column) -> Column:
    """Minutes since 1970-01-01 00:00 on the wall clock, so consecutive minutes differ by 1."""
    days = F.datediff(F.to_date(minute), F.lit(dt.date(1970, 1, 1))).cast("long")
    return days * 1440 + F.hour(minute) * 60 + F.minute(minute)


def local_time(ts: Column, utc_offset_hours: int) -> Column:
    """Shift a UTC wall-clock timestamp to a fixed-offset local wall clock."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(utc_offset_hours), F.lit(0), F.lit(0))


def timestamp_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime or ISO text, on the stored UTC clock."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
