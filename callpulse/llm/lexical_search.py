"""Ranked lexical search: the documents that share the most, and the rarest, terms with each query text.

A document's score is the inner product of two vectors over terms: the query's weights (rarer
terms weigh more) and the document's impacts (how much of the document a term makes up). All
numbers are whole, so equal documents score exactly equal.

Queries are cut into tiles, each with a compact vocabulary of its own. A tile of documents becomes a
dense matrix of impacts over that vocabulary, and one matrix product in doubles scores all pairs of
the two tiles. Sums stay below 2**53 because a product covers a bounded number of terms; the sums
of several products are added as 64-bit integers. Each task keeps the best documents of every query
only, equal scores included until their order is settled.

Queries travel to the documents in blocks of bounded size, each of which reads all documents twice:
to count terms, and to score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from callpulse.llm.components import staged
from callpulse.llm.textbatch import ALPHANUMERIC, LOWER, Texts, mix, pieces, slices, small_batches

BEST = 10
BLOCK_CHARACTERS = 2_000_000  # query text in one block
TILE_QUERIES = 32
TILE_TERMS = 4096  # weights below 2**16 times impacts below 10**6: sums stay below 2**12 * 2**36 = 2**48
TILE_DOCUMENTS = 1024
SATURATION, LENGTH_SHARE = 8, 90  # how soon repeats stop counting; how much of it follows the document's length, in percent


def term_counts(texts: Texts, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number in ``wanted`` (sorted hashes) and occurrences of each wanted term in each text; and all terms per text."""
    total, keys, counts = np.zeros(texts.n, np.int64), [], []
    for piece, text in pieces(texts, ALPHANUMERIC):
        lowered = Texts(LOWER[piece.data], piece.bounds)
        words = lowered.words(ALPHANUMERIC)
        total[text:text + piece.n] += words.counts
        hashes = mix(lowered.byte_hash().of(words.starts, words.ends))
        at = np.minimum(np.searchsorted(wanted, hashes), max(len(wanted) - 1, 0))
        found = wanted[at] == hashes if len(wanted) else np.zeros(len(hashes), bool)
        key, n = np.unique((words.text_of()[found] + text) * max(len(wanted), 1) + at[found], return_counts=True)
        keys.append(key)
        counts.append(n)
    if len(keys) > 1:
        key, back = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(back, np.concatenate(counts), len(key)).astype(np.int64)
    else:
        key, n = (keys[0], counts[0]) if keys else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    return key // max(len(wanted), 1), key % max(len(wanted), 1), n, total


@dataclass(frozen=True)
class Collection:
    """What the scores need to know of all documents: how many hold a term, their terms, and how many hold each wanted term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * self.holding + 1)))

    def impacts(self, occurrences: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The impact of terms that occur so often in documents of ``length`` terms."""
        fits = LENGTH_SHARE * int(length.max(initial=0)) * self.documents < 1 << 63
        scaled = (length if fits else length.astype(object)) * LENGTH_SHARE * self.documents // max(self.terms, 1)
        return 10 ** 9 * occurrences // (1000 * occurrences + SATURATION * (100 - LENGTH_SHARE + scaled.astype(np.int64)))


def count_collection(docs: DataFrame, wanted: np.ndarray) -> Collection:
    """One pass over all documents; every task sends one row for each wanted term it has met."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)  # bounded by BLOCK_CHARACTERS
    n = len(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n + 2, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                _, term, _, total = term_counts(part, shared.value)
                sums[:n] += np.bincount(term, minlength=n)[:n]
                sums[n:] += (total > 0).sum(), total.sum()
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["term", "n"])

    sums = np.zeros(n + 2, np.int64)
    for term, count_ in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        sums[term] = count_
    return Collection(int(sums[n]), int(sums[n + 1]), sums[:n])


class Best:
    """The best documents of every query so far: higher scores first, equal ones by document id."""

    def __init__(self, k: int):
        self.k = k
        self.query = self.doc = self.score = np.zeros(0, np.int64)

    def least(self, n: int) -> np.ndarray:
        """The score that a document must reach to count for each of ``n`` queries."""
        least = np.ones(n, np.int64)
        full = np.bincount(self.query, minlength=n) >= self.k
        lowest = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(lowest, self.query, self.score)
        return np.where(full, lowest, least)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = (np.concatenate(x) for x in ((self.query, query), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.doc, self.score = (v[rank < self.k] for v in (query, doc, score))


@dataclass(frozen=True)
class Queries:
    """A block of queries: their terms as sorted hashes, and which terms each has (``bounds`` into ``terms``)."""

    vocabulary: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        held = Texts.of(texts)
        lowered = Texts(LOWER[held.data], held.bounds)
        words = lowered.words(ALPHANUMERIC)
        vocabulary, at = np.unique(mix(lowered.byte_hash().of(words.starts, words.ends)), return_inverse=True)
        key = np.unique(words.text_of() * max(len(vocabulary), 1) + at)
        query, term = key // max(len(vocabulary), 1), key % max(len(vocabulary), 1)
        return cls(vocabulary, term, np.searchsorted(query, np.arange(len(texts) + 1)))

    def tiles(self, weights: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(first query, terms, weights of each query for these terms), several tiles where a few queries have very many terms."""
        made = []
        for first in range(0, len(self.bounds) - 1, TILE_QUERIES):
            last = min(first + TILE_QUERIES, len(self.bounds) - 1)
            own = self.terms[self.bounds[first]:self.bounds[last]]
            query = np.repeat(np.arange(last - first), np.diff(self.bounds[first:last + 1]))
            every = np.unique(own)
            for at in range(0, len(every), TILE_TERMS):
                terms = every[at:at + TILE_TERMS]
                inside = np.isin(own, terms)
                matrix = np.zeros((last - first, len(terms)))
                matrix[query[inside], np.searchsorted(terms, own[inside])] = weights[own[inside]]
                made.append((first, terms, matrix))
        return made


def score_texts(texts: Texts, doc: np.ndarray, queries: Queries, tiles, collection: Collection, best: Best) -> None:
    """Score a slice of documents, whose ids are ``doc``, against all queries, and keep the best."""
    text, term, occurrences, total = term_counts(texts, queries.vocabulary)
    impact = collection.impacts(occurrences, total[text]).astype(np.float64)
    for low in range(0, texts.n, TILE_DOCUMENTS):
        n = min(TILE_DOCUMENTS, texts.n - low)
        begin, end = np.searchsorted(text, (low, low + n))
        own_text, own_term, own_impact = text[begin:end] - low, term[begin:end], impact[begin:end]
        scores = np.zeros((len(queries.bounds) - 1, n), np.int64)
        column = np.full(len(queries.vocabulary), -1)
        for first, terms, weights in tiles:
            column[terms] = np.arange(len(terms))
            inside = column[own_term] >= 0
            dense = np.zeros((len(terms), n))
            dense[column[own_term[inside]], own_text[inside]] = own_impact[inside]
            column[terms] = -1
            scores[first:first + len(weights)] += (weights @ dense).astype(np.int64)
        least = best.least(len(scores))
        if n > best.k:  # scores below the tile's own k-th cannot be among the best; those equal to it can
            least = np.maximum(least, np.partition(scores, n - best.k, axis=1)[:, n - best.k])
        query, at = np.nonzero(scores >= least[:, None])
        if len(query):
            best.add(query, doc[low + at], scores[query, at])


def search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """(query, rank, doc_id, score) of the ``k`` best documents for each of ``texts``, numbered from 0."""
    queries = Queries.of(texts)
    collection = count_collection(docs, queries.vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((queries, queries.tiles(collection.weights()), collection))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(k)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                score_texts(part, ids[part.first_row:part.first_row + part.n], *shared.value, best)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (best.query, best.doc, best.score)], ["query", "doc_id", "score"])

    kind = StructType([StructField(name, LongType()) for name in ("query", "doc_id", "score")])
    found = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(score, kind)
    order = F.desc("score"), F.asc("doc_id")
    # Tasks' results meet in groups first, so that no query gathers those of very many tasks at once.
    grouped = found.withColumn("part", F.spark_partition_id() % 256)
    some = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(
        F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` documents that fit the text of each item best.

    Only scores above 0 count, and equal ones go by ascending doc_id. NULL and empty texts
    have no terms: such documents are never found, such items find nothing. Items that repeat
    id and text are one, other items that share an id are ranked one by one. Documents
    without an id, which is a whole number, only count towards the rarity of terms. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    made = []

    def search(block: list, more: bool) -> None:
        ids = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(block)], f"query long, item_id {kind}")
        found = search_block(docs, [text for _, text in block], k).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
        made.append(staged(found) if more or made else found)

    block, size = [], 0
    for item in items.select("item_id", "text").where("text IS NOT NULL").distinct().toLocalIterator():
        if size >= block_characters:
            search(block, True)
            block, size = [], 0
        block.append(tuple(item))
        size += len(item["text"]) + 1
    search(block, False)
    result = made[0]
    for other in made[1:]:
        result = result.unionByName(other)
    return result


def benchmark_neighbours(spark, sf_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item by their terms."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
