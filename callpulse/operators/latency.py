"""Tail latency per day and API: exact by a rounded-rank rule, and approximate by a sketch.

The exact percentile never ranks individual calls. Calls are first counted per
distinct whole-millisecond latency (a histogram, aggregated map-side), and the
running count over that histogram locates the k-th smallest latency. A busy
API's day thus reaches the window as at most one row per distinct latency
instead of one row per call, so one hot group cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions import rules
from callpulse.functions.populations import (LATENCY_APPROX, LATENCY_APPROX_CLIENTS, LATENCY_EXACT,
                                             TWO_SIDED)

GROUP = ("ts_to_date", "serverorgid", "endpoint", "httpmethod")
DEFAULT_PERCENTILES = (0.5, 0.9, 0.95, 0.99)


def _ordered(df: DataFrame, keys) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def _pinned(calls: DataFrame, serverorgid=None, endpoint=None, httpmethod=None) -> DataFrame:
    for name, value in (("serverorgid", serverorgid), ("endpoint", endpoint), ("httpmethod", httpmethod)):
        if value is not None:
            calls = calls.where(F.col(name) == F.lit(value))
    return calls


def latency_histogram(reports: DataFrame, start=None, end=None, families=("clients",),
                      keys=GROUP, serverorgid=None, endpoint=None, httpmethod=None) -> DataFrame:
    """Counted calls per group and whole-millisecond latency: columns keys..., latency, calls."""
    calls = LATENCY_EXACT.with_families(families).select(reports, start, end)
    calls = _pinned(calls, serverorgid, endpoint, httpmethod).withColumn("ts_to_date", F.col("day"))
    return (calls.groupBy(*keys, rules.latency_ms().alias("latency"))
            .agg(F.count(F.lit(1)).alias("calls")))


def cumulative(histogram: DataFrame, keys=GROUP) -> DataFrame:
    """Add ``upto`` (calls at or below the latency) and ``total`` (calls in the group)."""
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy("latency").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return histogram.withColumns({"upto": F.sum("calls").over(running),
                                  "total": F.sum("calls").over(by_group)})


def exact_from_histogram(histogram: DataFrame, p: float, keys=GROUP) -> DataFrame:
    """Per group: its size, the rank round(p * n) and the latency at that rank."""
    cum = cumulative(histogram, keys).withColumn("k", rules.rounded_rank(F.col("total"), p))
    hit = cum.where((F.col("upto") - F.col("calls") < F.col("k")) & (F.col("k") <= F.col("upto")))
    return hit.select(*keys, F.col("total").alias("qtd"),
                      F.col("k").alias("posicao_p95_nearest_rank"),
                      F.col("latency").alias("p95"))


def tail_latency_exact(reports: DataFrame, start=None, end=None, p: float = 0.95,
                       serverorgid=None, endpoint=None, httpmethod=None, ordered: bool = True,
                       families=("clients",)) -> DataFrame:
    """Exact percentile latency per day and API at rank k = round(p * n), halves up.

    Counts calls that are one per call by role, settled (not inconsistent, status
    present), not answered 429 or 529 and with a positive latency, rounded to
    whole milliseconds. The optional server, endpoint and method filters pin
    groups without changing any group's values. Columns: ts_to_date,
    serverorgid, endpoint, httpmethod, qtd, posicao_p95_nearest_rank, p95.
    """
    hist = latency_histogram(reports, start, end, families=families, serverorgid=serverorgid,
                             endpoint=endpoint, httpmethod=httpmethod)
    out = exact_from_histogram(hist, p)
    return _ordered(out, GROUP) if ordered else out


def tail_latency_exact_single_api(reports: DataFrame, serverorgid: str, endpoint: str, httpmethod: str,
                                  start=None, end=None, p: float = 0.95) -> DataFrame:
    """The percentile for one pinned server, endpoint and method: at most one row per day."""
    out = tail_latency_exact(reports, start, end, p, serverorgid, endpoint, httpmethod, ordered=False)
    return out.orderBy(F.asc_nulls_last("ts_to_date"))


def tail_latency_exact_by_family(reports: DataFrame, start=None, end=None, p: float = 0.95,
                                 families=TWO_SIDED) -> DataFrame:
    """``tail_latency_exact`` for each two-sided family on its own rows, with a ``family`` column."""
    keys = ("family",) + GROUP
    hist = latency_histogram(reports, start, end, families=families, keys=keys)
    return exact_from_histogram(hist, p, keys)


def latency_percentiles_exact(reports: DataFrame, start=None, end=None,
                              percentiles=DEFAULT_PERCENTILES) -> DataFrame:
    """Several exact percentiles per day and API from one histogram pass.

    Columns: ts_to_date, serverorgid, endpoint, httpmethod, p, qtd, k, latency;
    k = round(p * n) with halves up, clamped to [1, n].
    """
    cum = cumulative(latency_histogram(reports, start, end))
    wanted = F.array(*[F.struct(F.lit(float(p)).alias("p"),
                                rules.rounded_rank(F.col("total"), p).alias("k"))
                       for p in percentiles])
    below = F.col("upto") - F.col("calls")
    hits = F.filter(wanted, lambda e: (below < e["k"]) & (e["k"] <= F.col("upto")))
    return (cum.select(*GROUP, "latency", "total", F.inline(hits))
            .select(*GROUP, "p", F.col("total").alias("qtd"), "k", "latency"))


def ranked_latencies(reports: DataFrame, start=None, end=None, chunk_rows: int = 1_000_000) -> DataFrame:
    """Each counted call's latency with its ascending position ``rn`` and group size ``total``.

    Calls of equal latency take consecutive positions; since they are
    indistinguishable in the output, the rows are regenerated from the
    histogram: each latency's run of positions is cut into chunks of at most
    ``chunk_rows``, the chunks are spread over tasks, and each task expands its
    chunks. No task ever holds a whole group.
    """
    cum = cumulative(latency_histogram(reports, start, end))
    first = F.col("upto") - F.col("calls") + 1
    chunks = cum.select(*GROUP, "latency", "total", "upto",
                        F.explode(F.sequence(first, F.col("upto"), F.lit(chunk_rows).cast("long")))
                        .alias("chunk_start"))
    chunk_end = F.least(F.col("chunk_start") + F.lit(chunk_rows - 1), F.col("upto"))
    # A given number of tasks is kept, whereas adaptive execution would merge them by the histogram's small size.
    tasks = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(tasks, "chunk_start", *GROUP)
    return spread.select(*GROUP, F.col("latency").alias("processtimespan"),
                         F.explode(F.sequence(F.col("chunk_start"), chunk_end)).alias("rn"),
                         "total")


def nearest_rank_latency(histogram: DataFrame, p: float = 0.95, keys=GROUP) -> DataFrame:
    """Per group: its call count and the latency at the nearest rank ceil(p * n) of the histogram.

    Columns: keys..., requests_count, p95_ms (int).
    """
    cum = cumulative(histogram, keys).withColumn("k", rules.nearest_rank(F.col("total"), p))
    hit = cum.where((F.col("upto") - F.col("calls") < F.col("k")) & (F.col("k") <= F.col("upto")))
    return hit.select(*keys, F.col("total").alias("requests_count"), rules.whole_ms_int(F.col("latency")).alias("p95_ms"))


def _approx(calls: DataFrame, p: float, accuracy: int, method: str) -> DataFrame:
    """The tail latency of counted calls per day and API, by histogram (default) or sketch.

    ``histogram`` counts calls per whole millisecond and reads the latency at
    rank ceil(p * n): rounding is monotone, so this is the rounded raw latency
    at that rank, exact, from a hash aggregation that combines map-side.
    ``sketch`` uses Spark's mergeable quantile sketch with rank error at most
    n / accuracy and rounds its answer afterwards.
    """
    calls = calls.withColumn("ts_to_date", F.col("day"))
    if method == "histogram":
        hist = (calls.groupBy(*GROUP, rules.latency_ms().alias("latency"))
                .agg(F.count(F.lit(1)).alias("calls")))
        return nearest_rank_latency(hist, p)
    if method != "sketch":
        raise ValueError(f"method must be 'histogram' or 'sketch', got {method!r}")
    return (calls.groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("requests_count"),
                 F.percentile_approx("processtimespan", p, accuracy).alias("q"))
            .withColumn("p95_ms", rules.whole_ms_int(F.round("q")))
            .drop("q"))


def tail_latency_approx(reports: DataFrame, start=None, end=None, p: float = 0.95,
                        accuracy: int = 10000, method: str = "histogram",
                        families=("opendata",)) -> DataFrame:
    """Tail latency in whole milliseconds per day and open-data API, within rank error n / accuracy.

    Columns: ts_to_date, serverorgid, endpoint, httpmethod, requests_count, p95_ms.
    """
    return _approx(LATENCY_APPROX.with_families(families).select(reports, start, end), p, accuracy, method)


def tail_latency_approx_clients(reports: DataFrame, start=None, end=None, p: float = 0.95,
                                accuracy: int = 10000, method: str = "histogram") -> DataFrame:
    """The same over customer data, choosing calls by the reporter id."""
    return _approx(LATENCY_APPROX_CLIENTS.select(reports, start, end), p, accuracy, method)
