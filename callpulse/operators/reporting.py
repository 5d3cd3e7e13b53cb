"""How completely and promptly each institution reports its calls.

Both ends of a call are expected to report it. A report counts for its own
writer (the reporter); an UNPAIRED report also charges one missing report to
the other party, who stayed silent. Reports are timed against two deadlines:
08:00 local time on the day after the reporting day, and seven days after the
call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.functions.populations import REPORTING

PARTY_API_DAY = ("ts_to_date", "orgid", "counterpart_id", "endpoint", "httpmethod")
FLAGS = ("eight_hour", "seven_days")
COUNTERS = ("paired_8h", "unpaired_self_8h", "inconsistent_8h", "paired_7d", "unpaired_self_7d",
            "late_report", "inconsistent_all", "missing")


def _hours(h: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(h), F.lit(0), F.lit(0))


def _days(d: int) -> Column:
    return F.make_dt_interval(F.lit(d), F.lit(0), F.lit(0), F.lit(0))


def report_timeliness(reports: DataFrame, start=None, end=None, utc_offset_hours: int = -3,
                      grace_hours: int = 8, limit_days: int = 7,
                      families=("clients", "payments")) -> DataFrame:
    """Reports of customer data and payments on local time, flagged against both deadlines.

    ``eight_hour`` is 1 when the local arrival is at or before the reporting day's
    midnight plus one day and ``grace_hours``; ``seven_days`` when it is at or
    before the local call time plus ``limit_days``. A NULL time gives 0.
    """
    rows = REPORTING.with_families(families).select(reports, start, end)
    arrived = rules.local_time(F.col("arrived_at"), utc_offset_hours)
    called = rules.local_time(F.col("ts"), utc_offset_hours)
    deadline_8h = F.col("day").cast("timestamp_ntz") + _days(1) + _hours(grace_hours)
    return rows.select(
        "family", F.col("day").alias("ts_to_date"), "serverorgid", "clientorgid", "role",
        "endpoint", "httpmethod", "status",
        arrived.alias("arrived_at"), called.alias("ts"),
        F.coalesce(arrived <= deadline_8h, F.lit(False)).cast("int").alias("eight_hour"),
        F.coalesce(arrived <= called + _days(limit_days), F.lit(False)).cast("int").alias("seven_days"),
    )


def _own_party() -> tuple[Column, Column]:
    """The reporter and its counterpart: the client if role is CLIENT, else the server."""
    is_client = F.col("role") == rules.CLIENT
    return (F.when(is_client, F.col("clientorgid")).otherwise(F.col("serverorgid")),
            F.when(is_client, F.col("serverorgid")).otherwise(F.col("clientorgid")))


def _silent_party() -> tuple[Column, Column]:
    """Who is charged for an unpaired report: the client if role is SERVER, else the server."""
    is_server = F.col("role") == rules.SERVER
    return (F.when(is_server, F.col("clientorgid")).otherwise(F.col("serverorgid")),
            F.when(is_server, F.col("serverorgid")).otherwise(F.col("clientorgid")))


def pairing_counts(timeliness: DataFrame) -> DataFrame:
    """Paired, unpaired and inconsistent own reports per reporter, counterpart, API, day and flags."""
    org, counterpart = _own_party()
    status = F.col("status")
    return (timeliness.groupBy("ts_to_date", org.alias("orgid"), counterpart.alias("counterpart_id"),
                               "endpoint", "httpmethod", *FLAGS)
            .agg(F.count_if(status == rules.PAIRED).alias("paired_count"),
                 F.count_if(status == rules.UNPAIRED).alias("unpaired_self_count"),
                 F.count_if(status == rules.INCONSISTENT).alias("inconsisten_count")))


def missing_reports(timeliness: DataFrame) -> DataFrame:
    """Unpaired reports charged to the silent party, per counterpart, API and day; flags fixed at 1."""
    org, counterpart = _silent_party()
    return (timeliness.groupBy("ts_to_date", org.alias("orgid"), counterpart.alias("counterpart_id"),
                               "endpoint", "httpmethod")
            .agg(F.count_if(F.col("status") == rules.UNPAIRED).alias("unpaired_counterpart_count"))
            .select(*PARTY_API_DAY, F.lit(1).alias("eight_hour"), F.lit(1).alias("seven_days"),
                    "unpaired_counterpart_count"))


def reconcile_reports(timeliness: DataFrame) -> DataFrame:
    """``pairing_counts`` aligned with ``missing_reports`` on all seven keys, absent counts 0.

    Every report gives a row for its writer and one for the silent party, and both are
    counted in one aggregation. Groups with a NULL key match nothing, so there the two
    sides stay rows of their own: ``alone`` keeps them apart.
    """
    def side(parties, flags, charged: bool) -> Column:
        org, counterpart = parties
        return F.struct(org.alias("orgid"), counterpart.alias("counterpart_id"),
                        *[f.cast("int").alias(n) for f, n in zip(flags, FLAGS)], F.lit(charged).alias("charged"))

    both = F.array(side(_own_party(), [F.col(f) for f in FLAGS], False),
                   side(_silent_party(), [F.lit(1) for _ in FLAGS], True))
    rows = timeliness.select("ts_to_date", "endpoint", "httpmethod", "status", F.inline(both))
    unkeyed = F.lit(False)
    for k in PARTY_API_DAY:
        unkeyed = unkeyed | F.col(k).isNull()
    own, unpaired = ~F.col("charged"), F.col("status") == rules.UNPAIRED
    return (rows.groupBy(*PARTY_API_DAY, *FLAGS, F.when(unkeyed, F.col("charged")).alias("alone"))
            .agg(F.count_if(own & (F.col("status") == rules.PAIRED)).alias("paired_count"),
                 F.count_if(own & unpaired).alias("unpaired_self_count"),
                 F.count_if(F.col("charged") & unpaired).alias("unpaired_counterpart_count"),
                 F.count_if(own & (F.col("status") == rules.INCONSISTENT)).alias("inconsisten_count"))
            .drop("alone"))


def _contributions(timeliness: DataFrame, extra=()) -> DataFrame:
    """Every report credited to its writer, and each UNPAIRED one also charged to the silent party.

    One ``inline`` emits both contributions from a single scan, so all eight
    counters come from one aggregation instead of two aggregations and a join.
    """
    status = F.col("status")
    on8, on7 = F.col("eight_hour") == 1, F.col("seven_days") == 1
    paired, unpaired, inconsistent = (status == rules.PAIRED, status == rules.UNPAIRED,
                                      status == rules.INCONSISTENT)

    def flag(c):
        return F.coalesce(c, F.lit(False)).cast("int")

    own_org, own_cp = _own_party()
    own = F.struct(own_org.alias("orgid"), own_cp.alias("counterpart_id"),
                   flag(paired & on8).alias("paired_8h"),
                   flag(unpaired & on8).alias("unpaired_self_8h"),
                   flag(inconsistent & on8).alias("inconsistent_8h"),
                   flag(paired & on7).alias("paired_7d"),
                   flag(unpaired & on7).alias("unpaired_self_7d"),
                   flag((paired | unpaired) & ~on7).alias("late_report"),
                   flag(inconsistent).alias("inconsistent_all"),
                   F.lit(0).alias("missing"))
    silent_org, silent_cp = _silent_party()
    zero = F.lit(0)
    charge = F.struct(silent_org.alias("orgid"), silent_cp.alias("counterpart_id"),
                      *[zero.alias(c) for c in COUNTERS[:-1]], F.lit(1).alias("missing"))
    parts = F.when(F.coalesce(unpaired, F.lit(False)), F.array(own, charge)).otherwise(F.array(own))
    return timeliness.select(*extra, "ts_to_date", "endpoint", "httpmethod", F.inline(parts))


def with_report_rates(counts: DataFrame) -> DataFrame:
    """Add ``report_8h`` and ``report_7d`` from the eight counters; NULL on a zero denominator."""
    a = F.col("paired_8h") + F.col("unpaired_self_8h") + F.col("inconsistent_8h")
    b = F.col("paired_7d") + F.col("unpaired_self_7d")
    return counts.withColumns({
        "report_8h": F.try_divide(a, a + F.col("missing")),
        "report_7d": F.try_divide(b, b + F.col("inconsistent_all") + F.col("missing")),
    })


def _nonempty(counts: DataFrame) -> DataFrame:
    c = {n: F.col(n) for n in COUNTERS}
    weight = (c["paired_8h"] + c["unpaired_self_8h"] + c["inconsistent_8h"] + c["paired_7d"]
              + c["unpaired_self_7d"] + c["inconsistent_all"] + c["missing"])
    return counts.where(weight > 0)


def report_counters(timeliness: DataFrame) -> DataFrame:
    """The eight counters per day, party pair and API, before empty groups are dropped.

    Counts only grow as reports arrive, so this is also the state a stream keeps.
    """
    return (_contributions(timeliness).groupBy(*PARTY_API_DAY)
            .agg(*[F.sum(c).alias(c) for c in COUNTERS]))


def finish_report_rate(counters: DataFrame) -> DataFrame:
    """Drop groups with nothing but late reports and add both rates."""
    return with_report_rates(_nonempty(counters))


def report_rate_by_family(reports: DataFrame, start=None, end=None, utc_offset_hours: int = -3,
                          grace_hours: int = 8, limit_days: int = 7) -> DataFrame:
    """``report_rate`` for each reporting family (customer data, payments) on its own reports.

    The per-product view: an institution may report one API family promptly and
    another late. Columns: family, then ``report_rate``'s columns.
    """
    t = report_timeliness(reports, start, end, utc_offset_hours, grace_hours, limit_days)
    counts = (_contributions(t, extra=("family",)).groupBy("family", *PARTY_API_DAY)
              .agg(*[F.sum(c).alias(c) for c in COUNTERS]))
    return with_report_rates(_nonempty(counts))


def report_rate_from_timeliness(timeliness: DataFrame) -> DataFrame:
    return finish_report_rate(report_counters(timeliness))


def report_rate(reports: DataFrame, start=None, end=None, utc_offset_hours: int = -3,
                grace_hours: int = 8, limit_days: int = 7, families=("clients", "payments")) -> DataFrame:
    """Share of expected reports each institution delivered by each deadline, per counterpart and API.

    ``report_8h = a / (a + missing)`` with a the paired, unpaired and inconsistent
    reports in by 08:00 next day; ``report_7d = b / (b + inconsistent_all + missing)``
    with b the paired and unpaired reports in within seven days. Inconsistent
    reports count for the first rate and against the second. Groups whose only
    reports are late ones are dropped.
    """
    t = report_timeliness(reports, start, end, utc_offset_hours, grace_hours, limit_days, families)
    return report_rate_from_timeliness(t)


def _rollup(rates: DataFrame, keys, count_name: str) -> DataFrame:
    counts = (rates.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias(count_name), *[F.sum(c).alias(c) for c in COUNTERS]))
    return with_report_rates(counts)


def report_rate_by_org(rates: DataFrame) -> DataFrame:
    """``report_rate`` rows summed per institution and day; rates are ratios of the sums."""
    return _rollup(rates, ("ts_to_date", "orgid"), "counterparts")


def report_rate_by_api(rates: DataFrame) -> DataFrame:
    """``report_rate`` rows summed per API and day over all institutions."""
    return _rollup(rates, ("ts_to_date", "endpoint", "httpmethod"), "institutions")


def report_rate_period(rates: DataFrame) -> DataFrame:
    """``report_rate`` rows summed per institution over the whole range."""
    counts = (rates.groupBy("orgid")
              .agg(F.count_distinct("ts_to_date").alias("days"), *[F.sum(c).alias(c) for c in COUNTERS]))
    return with_report_rates(counts)


def report_rate_weekly(rates: DataFrame) -> DataFrame:
    """``report_rate`` rows summed per institution and week; ``week_start`` is the week's Monday.

    A week partly outside the range counts only its days inside.
    """
    week = F.date_sub("ts_to_date", F.weekday("ts_to_date")).alias("week_start")
    counts = (rates.groupBy(week, "orgid")
              .agg(F.count_distinct("ts_to_date").alias("days"), *[F.sum(c).alias(c) for c in COUNTERS]))
    return with_report_rates(counts)


def arrival_compliance(timeliness: DataFrame) -> DataFrame:
    """Per reporter and day: own reports, and how many met each deadline."""
    org, _ = _own_party()
    return (timeliness.groupBy("ts_to_date", org.alias("orgid"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.sum("eight_hour").cast("long").alias("on_time_8h"),
                 F.sum("seven_days").cast("long").alias("on_time_7d"),
                 F.count_if(F.col("arrived_at").isNull()).alias("no_arrival"))
            .withColumns({"share_8h": F.col("on_time_8h") / F.col("reports"),
                          "share_7d": F.col("on_time_7d") / F.col("reports")}))
