"""callpulse: monitoring metrics for API calls between institutions, on Spark.

Both ends of a call (the calling institution and the serving one) report it to a
central collector, which pairs the two reports and stores them with a pairing
status. The functions here turn those stored reports into the monitoring metrics:
call volumes, valid calls, overload share, minute-based availability, tail latency
and how completely and promptly each institution reports.

Every metric is a plain ``DataFrame -> DataFrame`` function made of Spark
built-ins, so Catalyst prunes columns, pushes day filters into the Parquet scan
and plans partial (map-side) aggregation. ``callpulse.jobs`` wires them to the
four report tables.
"""

__version__ = "0.1.0"
