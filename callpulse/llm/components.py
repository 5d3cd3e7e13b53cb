"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.session import shared_path, shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` kept in the shared checkpoint folder, so that a lost executor does not undo it."""
    spark = df.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """``df`` written to a new Parquet table in the shared folder and read again; smaller than a checkpoint."""
    path = shared_path(df.sparkSession, "staged", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_among(rows: DataFrame, key: str, wanted: DataFrame, bits: int = 26) -> DataFrame:
    """The ``rows`` whose 64-bit hash ``key`` may occur in the column ``key`` of ``wanted``; none that does goes missing.

    A bitmap travels to the rows, of ``2**bits`` bits at most (8 MB) however many hashes are wanted.
    Other rows pass by chance, more of them the fuller it is, so a join must still decide.
    """
    word = f"shiftrightunsigned(`{key}`, {70 - bits})"
    bit = f"shiftleft(1L, CAST(shiftrightunsigned(`{key}`, {64 - bits}) & 63 AS INT))"
    bitmap = wanted.groupBy(F.expr(word).alias("bitmap word")).agg(F.expr(f"bit_or({bit})").alias("bitmap bits"))
    return (rows.join(F.broadcast(bitmap), F.expr(f"{word} = `bitmap word`"))
            .where(f"`bitmap bits` & {bit} != 0").select(*(F.col(f"`{c}`") for c in rows.columns)))


def roots_of(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest reachable number for each of ``n`` nodes linked pairwise, within one task's memory."""
    root = np.arange(n)
    while len(left):
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        apart = low != high
        if not apart.any():
            break
        left, right, low, high = left[apart], right[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b), root being the component's smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. Every step is one aggregation
    and one join on narrow rows, whose hot keys Spark splits.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())

    def signature(edges):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    before = signature(links)
    while before[0]:
        both = links.select("a", "b").union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a != b").distinct())
        links = checkpointed(small)
        after = signature(links)
        if after == before:
            break
        before = after
    # A star at the end: every node but the root links to the root.
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
