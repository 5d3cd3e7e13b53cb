"""Metrics kept current as reports keep arriving, with Structured Streaming.

Late reports are the norm here (some arrive more than a week after the call),
so no watermark is used: every report, however late, updates its day. Each
stream keeps running totals in Spark's state store. The totals are read from
there as a table, and the days that changed replace their old rows in the
result table.
"""
