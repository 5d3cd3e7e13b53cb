"""Sharding by extendible hashing: shards are prefixes of a document's hash.

All documents start in one bucket. A bucket above the byte limit splits on the next hash
bit, and only such buckets do, until every shard fits. The directory maps each prefix of
the longest shard's length to its shard, so that a document finds its shard by one lookup.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.llm.components import checkpointed

SHARD_BYTES = 64 << 20
_STEP = 20  # hash bits examined at a time, so that a directory has at most 2**21 entries for each bucket that must split
BROADCAST_ENTRIES = 1 << 21  # a larger directory, of a corpus beyond 2**20 shards, is joined by a shuffle


def overfull(rows: DataFrame, limit: int, depth: int) -> DataFrame:
    """The buckets above the limit whose rows still differ in their hash, by shard, and length and value of the next bits."""
    cells = (rows.groupBy("shard", F.shiftrightunsigned(F.shiftleft("hash", depth), 64 - _STEP).alias("cell"))
             .agg(F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")))
    buckets = (cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(_STEP))).alias("up"))
               .groupBy("shard", (F.lit(_STEP) - F.col("up")).alias("length"), F.expr("shiftright(cell, up)").alias("prefix"))
               .agg(F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high")))
    return buckets.where((F.col("bytes") > limit) & (F.col("low") != F.col("high"))).select("shard", "length", "prefix")


def directory(split: DataFrame, bits: int) -> DataFrame:
    """(shard, entry, new shard) for every value of the next ``bits`` bits, from the buckets that split."""
    halves = split.select("shard", (F.col("length") + 1).alias("length"),
                          F.explode(F.array(F.expr("2 * prefix"), F.expr("2 * prefix + 1"))).alias("prefix"))
    final = halves.join(split, ["shard", "length", "prefix"], "left_anti")
    name = F.concat("shard", F.lpad(F.bin("prefix"), F.col("length"), F.lit("0")))
    spread = F.expr(f"sequence(shiftleft(prefix, {bits} - length), shiftleft(prefix + 1, {bits} - length) - 1)")
    return final.select("shard", name.alias("name"), F.explode(spread).alias("entry")).select(F.struct("*").alias("found"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, column: str = "shard") -> DataFrame:
    """``docs`` with its shard in ``column``: the hash prefix, as text of 0 and 1, that the shard's documents share.

    A shard's texts hold at most ``limit`` bytes, unless it is a single text above the
    limit, or rows that repeat both doc_id and text, which no hash can part. NULL texts
    hold no bytes. A column of the same name, in any case, is replaced. An empty table gives an empty one.
    """
    own = [c for c in docs.columns if c.lower() != column.lower()]
    rows = docs.select(F.struct(*own).alias("row"), F.xxhash64("doc_id", "text").alias("hash"), F.lit("").alias("shard"))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("bytes")
    for depth in range(0, 63, _STEP + 1):
        split = checkpointed(overfull(rows.select("shard", "hash", size), limit, depth))
        longest, n_buckets = split.agg(F.max("length"), F.count_distinct("shard")).first()
        if longest is None:
            break
        bits = longest + 1
        entry = F.shiftrightunsigned(F.shiftleft("hash", depth), 64 - bits)
        known = directory(split, bits)
        if n_buckets << bits <= BROADCAST_ENTRIES:
            known = F.broadcast(known)
        rows = (rows.join(known, (F.col("shard") == F.col("found.shard")) & (entry == F.col("found.entry")), "left")
                .select("row", "hash", F.coalesce("found.name", "shard").alias("shard")))
        if longest < _STEP:
            break
    return rows.select("row.*", F.col("shard").alias(column))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """The shard and the size in bytes of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
