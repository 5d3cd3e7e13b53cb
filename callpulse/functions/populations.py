"""Which reports each metric counts, held as data.

The metrics deliberately differ in their row filters: the families read, whether
one report per call is chosen, which pairing statuses and HTTP codes are dropped,
whether latency must be positive, and which day column open data is dated by.
Keeping one record per metric makes those differences visible side by side
instead of hiding them in a shared "clean calls" view.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.schemas import FAMILIES, OPENDATA_FAMILY, TWO_SIDED_FAMILIES

# How a call is chosen among its reports.
ROLE_RULE = "role"          # CLIENT reports plus UNPAIRED SERVER reports; all open data
REPORTER_RULE = "reporter"  # the same, judged by the reporter id instead of the role
EVERY_REPORT = "all"        # no choice: every stored report


@dataclass(frozen=True)
class Population:
    """The rows one metric counts."""

    families: tuple[str, ...]
    call_rule: str = ROLE_RULE
    dropped_statuses: tuple[str, ...] | None = None  # None: no status filter; otherwise NULL is dropped too
    valid_codes_only: bool = False                   # keep 2xx, 5xx, 408, 422
    excluded_codes: tuple[str, ...] | None = None    # None: no code filter; otherwise NULL is dropped too
    positive_latency: bool = False
    opendata_day: str = "ts_to_date_gmt"

    def with_families(self, families) -> "Population":
        families = tuple(families)
        unknown = set(families) - set(FAMILIES)
        if unknown:
            raise ValueError(f"unknown families {sorted(unknown)}")
        return Population(families, self.call_rule, self.dropped_statuses, self.valid_codes_only,
                          self.excluded_codes, self.positive_latency, self.opendata_day)

    def day(self) -> Column:
        """The day a row is dated by: open data may use its second day column."""
        if self.opendata_day == "ts_to_date_gmt":
            return F.col("ts_to_date_gmt")
        return (F.when(F.col("family") == OPENDATA_FAMILY, F.col(self.opendata_day))
                .otherwise(F.col("ts_to_date_gmt")))

    def condition(self, start=None, end=None) -> Column:
        cond = F.col("family").isin(*self.families) & rules.day_in_range(self.day(), start, end)
        if self.call_rule == ROLE_RULE:
            cond = cond & rules.is_canonical_call()
        elif self.call_rule == REPORTER_RULE:
            cond = cond & rules.is_canonical_by_reporter()
        if self.dropped_statuses is not None:
            cond = cond & rules.status_not_in(self.dropped_statuses)
        if self.valid_codes_only:
            cond = cond & rules.is_valid_code()
        if self.excluded_codes is not None:
            cond = cond & rules.code_not_in(self.excluded_codes)
        if self.positive_latency:
            cond = cond & rules.is_positive_latency()
        return cond

    def select(self, reports: DataFrame, start=None, end=None) -> DataFrame:
        """Rows of the unified report frame that count, with their ``day``."""
        return reports.where(self.condition(start, end)).withColumn("day", self.day())


# Daily volumes: every call once, whatever its status or code.
VOLUME = Population(families=("clients",))
VOLUME_OPENDATA = Population(families=(OPENDATA_FAMILY,), call_rule=EVERY_REPORT)

# Total and valid calls: all families; open data is dated by its second day column.
VALID_CALLS = Population(families=FAMILIES, opendata_day="ts_to_date")

# Overload share: valid calls of settled reports only (inconsistent and discarded dropped).
OVERLOAD = Population(families=FAMILIES, dropped_statuses=(rules.INCONSISTENT, rules.DISCARDED),
                      valid_codes_only=True, opendata_day="ts_to_date")

# Availability: valid calls; inconsistent reports dropped, discarded ones kept.
AVAILABILITY = Population(families=("clients",), dropped_statuses=(rules.INCONSISTENT,),
                          valid_codes_only=True)

# Exact latency percentile: rate-limited and overloaded answers left out.
LATENCY_EXACT = Population(families=("clients",), dropped_statuses=(rules.INCONSISTENT,),
                           excluded_codes=("429", "529"), positive_latency=True)

# Approximate latency percentile over open data: 423 is left out as well.
LATENCY_APPROX = Population(families=(OPENDATA_FAMILY,), call_rule=EVERY_REPORT,
                            dropped_statuses=(rules.INCONSISTENT,),
                            excluded_codes=("423", "429", "529"), positive_latency=True)

# The same over customer data, choosing calls by the reporter id.
LATENCY_APPROX_CLIENTS = Population(families=("clients",), call_rule=REPORTER_RULE,
                                    dropped_statuses=(rules.INCONSISTENT,),
                                    excluded_codes=("423", "429", "529"), positive_latency=True)

# Reporting completeness: both reports of every call, any status or code.
REPORTING = Population(families=("clients", "payments"), call_rule=EVERY_REPORT)

TWO_SIDED = TWO_SIDED_FAMILIES
