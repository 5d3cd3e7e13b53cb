"""Mixing sources to target weights by a low-discrepancy schedule.

Training reads a stream of blocks of words. The documents of a source are shuffled by hash
and laid end to end, then cut into blocks of one size, smaller for a small source. Slot i of
the stream is the point i * golden ratio (modulo 1); the numbers of blocks that the sources'
targets take map it to a source, so that every stretch of the stream holds each source close
to its share. A source's r-th slot takes its r-th block, starting over at the end, at most
three times in all.

Running sums and ranks are taken in two steps, within bounded buckets and over the
buckets' totals, so that a source with a third of all documents is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 256
LEAST_BLOCKS = 64  # of a source with as many words: a slot more or less then hardly changes its share
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
_BUCKET_ROWS = 2_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio's fraction, times 2**64


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target exceeds ``max_repeats`` times its size, others take the excess."""
    targets, free = [0.0] * len(sizes), [k for k, n in enumerate(sizes) if n]
    left = float(sum(sizes))
    while free:
        unit = left / sum(weights[k] for k in free)
        full = [k for k in free if unit * weights[k] > max_repeats * sizes[k]]
        for k in full or free:
            targets[k] = float(max_repeats * sizes[k]) if full else unit * weights[k]
        if not full:
            break
        left -= sum(targets[k] for k in full)
        free = [k for k in free if k not in set(full)]
    return targets


def cut_blocks(size: int, block_words: int = BLOCK_WORDS) -> tuple[int, int, int]:
    """How many blocks a source of ``size`` words has, their words, and how many of them, the first ones, have a word more."""
    count = max(-(-size // min(block_words, max(size // LEAST_BLOCKS, 1))), 1)
    return count, max(size // count, 1), size % count


def schedule(spark, slots: Sequence[float]) -> DataFrame:
    """The stream of slots: (slot, source number), with about ``slots[k]`` slots for source k."""
    numbers = np.flatnonzero(slots)  # a last source without slots would have its lower bound at 2**64, which no uint64 holds
    ends = np.cumsum(np.array(slots, float)[numbers])
    total = ends[-1] if len(ends) else 0
    bounds = (ends[:-1] / total * 2.0 ** 64).astype(np.uint64)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().astype(np.uint64) * _GOLDEN
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers[np.searchsorted(bounds, points, "right")])], ["slot", "number"])

    return spark.range(int(np.ceil(total))).mapInArrow(fill, "slot long, number long")


def ranked_slots(slots: DataFrame) -> DataFrame:
    """``slots`` with each slot's rank among those of its source."""
    chunk = F.expr(f"slot div {1 << 16}")
    counts = slots.groupBy("number", chunk.alias("chunk")).count()
    before = F.sum("count").over(Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("number", "chunk", F.coalesce(before, F.lit(0)).alias("before"))
    inner = F.row_number().over(Window.partitionBy("number", "chunk").orderBy("slot"))
    return (slots.withColumn("chunk", chunk).join(offsets, ["number", "chunk"])
            .select("slot", "number", (F.col("before") + inner - 1).alias("rank")))


def word_count(text="text"):
    """Words separated by blanks and line ends; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shuffle_key():
    """63 bits that order a source's documents at random, but alike in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 1)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of every row: doc_id, source, size, source_size, target, taken, and its shuffle key.

    ``weights`` repeat over the sources in code point order, a NULL source last. Rows
    without words take nothing. Repeated rows are separate stretches of their source. One
    row per source comes to the driver.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "source", word_count().alias("size"), shuffle_key().alias("key"))
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sources = sorted(found, key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in sources]
    targets = target_sizes(sizes, [weights[k % len(weights)] for k in range(len(sources))])
    table = spark.createDataFrame([(r["source"], k, n, t) for k, (r, n, t) in enumerate(zip(sources, sizes, targets))],
                                  "named string, number long, source_size long, target double")
    bits = max([0, *(int(np.ceil(np.log2(r["rows"] / _BUCKET_ROWS))) for r in sources)])
    rows = (rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("named"))).drop("named")
            .withColumn("bucket", F.shiftright("key", 63 - bits)))
    totals = rows.groupBy("number", "bucket").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("number", "bucket", F.coalesce(before, F.lit(0)).alias("before"))
    inner = Window.partitionBy("number", "bucket").orderBy("key", "doc_id", "size")
    placed = (rows.withColumns({"place": F.row_number().over(inner), "until": F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, 0))})
              .join(totals, ["number", "bucket"]).withColumn("end", F.col("before") + F.col("until"))
              .withColumn("start", F.col("end") - F.col("size")).drop("before", "until"))

    cuts = [cut_blocks(n, block_words) for n in sizes]
    blocks = F.broadcast(spark.createDataFrame([(k, *cut) for k, cut in enumerate(cuts)], "number long, n long, words long, longer long"))
    slots = schedule(spark, [t * cut[0] / n if n else 0.0 for t, n, cut in zip(targets, sizes, cuts)])
    uses = (ranked_slots(slots).join(blocks, "number").where(f"rank < {MAX_REPEATS} * n")
            .groupBy("number", F.expr("rank % n").alias("block")).agg(F.count("*").alias("uses")))
    block_of = "if({0} < longer * (words + 1), {0} div (words + 1), ({0} - longer) div words)".format
    pieces = (placed.join(blocks, "number")
              .withColumn("block", F.explode(F.expr(f"sequence({block_of('start')}, {block_of('greatest(start, end - 1)')})"))))
    overlap = F.expr("least(end, (block + 1) * words + least(block + 1, longer)) - greatest(start, block * words + least(block, longer))")
    return (pieces.join(uses, ["number", "block"], "left").groupBy("number", "bucket", "place")
            .agg(*(F.first(c).alias(c) for c in ("doc_id", "source", "size", "source_size", "target", "key")),
                 F.coalesce(F.sum(overlap * F.col("uses")), F.lit(0)).cast("long").alias("taken"))
            .drop("number", "bucket", "place"))


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes of every document."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def repeat_to_weights(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``docs`` with every row repeated, or left out, as often as the mix takes most of it; columns unchanged.

    Rows without words are left out.

    A source's documents up to some place of its shuffled order are taken once more than
    the rest, so the place's shuffle key is all that the texts need to be joined with.
    """
    copies = F.expr("(2 * taken + size) div (2 * size)").alias("copies")
    plan = (mix_sources(docs, weights).where("size > 0").select("source", "key", copies).groupBy("source")
            .agg(F.min("copies").alias("rest"), F.max(F.struct("copies", "key")).alias("first")))
    named = plan.select(F.struct("source", "rest", "first").alias("mix plan"))
    times = F.when(~F.coalesce(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False)), 0).when(shuffle_key() <= F.col("mix plan.first.key"), F.col("mix plan.first.copies")).otherwise(F.col("mix plan.rest"))
    repeated = (docs.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("mix plan.source")))
                .withColumn("mix copy", F.explode(F.sequence(F.lit(0), times))).where("`mix copy` > 0"))
    return repeated.select(*docs.columns)
