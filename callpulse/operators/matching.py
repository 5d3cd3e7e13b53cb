"""Finding the two reports of one call again, by their parties, API, status and time.

No id links the two reports of a call. They name the same parties, API and pairing
status, and their times differ by at most a second. Each report looks along one
timeline for the nearest times of the other role. Timelines are cut into minutes, with
reports near a cut copied to both sides, so a busy API is spread over many tasks and no
two reports are ever joined pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.schemas import TWO_SIDED_FAMILIES

PARTIES_API_STATUS = ("serverorgid", "clientorgid", "endpoint", "httpmethod", "status")
TOLERANCE = 1_000_000  # microseconds
_SLICE = 60 * TOLERANCE


def microseconds(ts: str) -> Column:
    """Microseconds since 1970 on the wall clock, whatever the session's time zone."""
    seconds = F.date_part(F.lit("SECOND"), F.col(ts))
    return rules.minute_index(F.col(ts)) * F.lit(_SLICE) + (seconds * TOLERANCE).cast("long")


def is_searchable() -> Column:
    """Whether a report has all it takes to look for its partner. Never NULL."""
    known = F.coalesce(F.col("role").isin(rules.CLIENT, rules.SERVER), F.lit(False)) & F.col("ts").isNotNull()
    for name in PARTIES_API_STATUS:
        known = known & F.col(name).isNotNull()
    return known


def with_nearest_times(reports: DataFrame) -> DataFrame:
    """Add ``earlier`` and ``later``: the other role's nearest times up to and from each report's own ``at``.

    Both are NULL where the other role has no report within the tolerance. Takes family,
    role, the parties, API and status, and ``at`` in microseconds, none of them NULL.
    """
    at = F.col("at")
    home = F.floor(at / F.lit(_SLICE))
    near = F.array_distinct(F.array(*[F.floor((at + F.lit(d)) / F.lit(_SLICE)) for d in (-TOLERANCE, 0, TOLERANCE)]))
    placed = reports.withColumn("home", home).withColumn("slice", F.explode(near))
    timeline = Window.partitionBy("family", *PARTIES_API_STATUS, "slice")

    def nearest(of_role: str, order: Column, pick) -> Column:
        # A range frame up to the current row includes reports of the same microsecond.
        frame = timeline.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return pick(F.when(F.col("role") == of_role, at)).over(frame)

    is_client = F.col("role") == rules.CLIENT
    earlier = F.when(is_client, nearest(rules.SERVER, at.asc(), F.max)).otherwise(nearest(rules.CLIENT, at.asc(), F.max))
    later = F.when(is_client, nearest(rules.SERVER, at.desc(), F.min)).otherwise(nearest(rules.CLIENT, at.desc(), F.min))
    found = placed.withColumns({"earlier": earlier, "later": later}).where(F.col("home") == F.col("slice"))
    return found.withColumns({
        "earlier": F.when(at - F.col("earlier") <= TOLERANCE, F.col("earlier")),
        "later": F.when(F.col("later") - at <= TOLERANCE, F.col("later")),
    }).drop("home", "slice")


def matched_calls(reports: DataFrame, families=TWO_SIDED_FAMILIES) -> DataFrame:
    """The client's and the server's report of each paired call side by side.

    Exact repeats count as one report. Two reports match when each is the other's single
    nearest candidate in time; a tie for the nearest matches nothing, so no report appears
    twice. ``latency_gap`` is the client's latency less the server's.
    """
    paired = reports.where(F.col("family").isin(*families) & is_searchable()
                           & F.col("status").isin(rules.PAIRED, rules.INCONSISTENT)).distinct()
    seen = F.struct("ts", "ts_to_date_gmt", "statuscode", "processtimespan")
    keys = ("family", *PARTIES_API_STATUS)
    moments = (paired.groupBy(*keys, "role", microseconds("ts").alias("at"))
               .agg(F.count(F.lit(1)).alias("reports"), F.min(seen).alias("seen")))
    before, after = F.col("at") - F.col("earlier"), F.col("later") - F.col("at")
    partner = (F.when(F.col("later").isNull() | (before < after), F.col("earlier"))
               .when(F.col("earlier").isNull() | (after < before), F.col("later"))
               .when(F.col("earlier") == F.col("later"), F.col("earlier")))
    is_client = F.col("role") == rules.CLIENT
    # Both reports of a match name the same two times; one whose partner prefers another stays alone.
    chosen = (with_nearest_times(moments).withColumn("partner", partner)
              .where((F.col("reports") == 1) & F.col("partner").isNotNull()))
    pairs = (chosen.groupBy(*keys, F.when(is_client, F.col("at")).otherwise(F.col("partner")).alias("client_at"),
                            F.when(is_client, F.col("partner")).otherwise(F.col("at")).alias("server_at"))
             .agg(F.max(F.when(is_client, F.col("seen"))).alias("client"),
                  F.max(F.when(~is_client, F.col("seen"))).alias("server"))
             .where(F.col("client").isNotNull() & F.col("server").isNotNull()))
    return pairs.select(
        "family", F.col("client.ts_to_date_gmt").alias("ts_to_date"), *PARTIES_API_STATUS,
        F.col("client.ts").alias("client_ts"), F.col("server.ts").alias("server_ts"),
        F.col("client.statuscode").alias("client_code"), F.col("server.statuscode").alias("server_code"),
        F.col("client.processtimespan").alias("client_latency"), F.col("server.processtimespan").alias("server_latency"),
        (F.col("client.processtimespan") - F.col("server.processtimespan")).alias("latency_gap"))


def pairing_audit(reports: DataFrame, families=TWO_SIDED_FAMILIES) -> DataFrame:
    """How many reports of each family, day, role and status have a partner among the stored reports.

    Every stored row counts, repeats included. A report may be partner to several.
    ``unsearchable`` reports lack a time or a compared value, or have another role.
    """
    group = ("family", "ts_to_date_gmt", "role", "status")
    rows = reports.where(F.col("family").isin(*families))
    moments = (rows.where(is_searchable())
               .groupBy("family", "ts_to_date_gmt", "role", *PARTIES_API_STATUS, microseconds("ts").alias("at"))
               .agg(F.count(F.lit(1)).alias("reports")))
    has_partner = F.col("earlier").isNotNull() | F.col("later").isNotNull()
    none = F.lit(0).cast("long")
    searched = with_nearest_times(moments).select(
        *group, "reports", F.when(has_partner, F.col("reports")).otherwise(none).alias("with_partner"),
        F.when(has_partner, none).otherwise(F.col("reports")).alias("without_partner"), none.alias("unsearchable"))
    one = F.lit(1).cast("long")
    others = rows.where(~is_searchable()).select(*group, one.alias("reports"), none.alias("with_partner"),
                                                 none.alias("without_partner"), one.alias("unsearchable"))
    return searched.unionByName(others).groupBy(*group).agg(
        *[F.sum(c).alias(c) for c in ("reports", "with_partner", "without_partner", "unsearchable")])


def owed_reports(reports: DataFrame, now, limit_days: int = 7, families=("clients", "payments")) -> DataFrame:
    """The reports that institutions still owe, one row for each report of a call whose other end stayed silent.

    ``orgid`` owes the report, ``deadline`` is ``limit_days`` after the call and ``in_time`` tells whether it
    can still be met at ``now`` (UTC). Exact repeats count once. A report whose partner is stored after all,
    as ``pairing_audit`` finds it, shows no debt.
    """
    unpaired = reports.where(F.col("family").isin(*families) & (F.col("status") == rules.UNPAIRED)).distinct()
    searched = with_nearest_times(unpaired.where(is_searchable()).withColumn("at", microseconds("ts")))
    alone = searched.where(F.col("earlier").isNull() & F.col("later").isNull()).select(*unpaired.columns)
    is_server = F.coalesce(F.col("role") == rules.SERVER, F.lit(False))
    deadline = F.col("ts") + F.make_dt_interval(days=F.lit(limit_days))
    return (alone.unionByName(unpaired.where(~is_searchable()))
            .select("family", F.when(is_server, F.col("clientorgid")).otherwise(F.col("serverorgid")).alias("orgid"),
                    F.when(is_server, F.col("serverorgid")).otherwise(F.col("clientorgid")).alias("counterpart_id"),
                    "endpoint", "httpmethod", "ts", deadline.alias("deadline"), (rules.timestamp_literal(now) <= deadline).alias("in_time"))
            .where(F.col("orgid").isNotNull()))
