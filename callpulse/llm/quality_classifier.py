"""Quality classifier: logistic regression over hashed word n-grams.

A text becomes a sparse vector: each word, pair of neighbouring words, and run of one to
three word forms falls into one of 2**18 buckets by its hash, and a bucket holds its
share of the text's n-grams. A word's form notes which kinds of characters it has and
whether it repeats the word before it, so that unseen words are judged by their looks.
Weights come from follow-the-regularised-leader updates (per-coordinate steps, L1 and L2
penalties) over a bounded sample of labelled texts; a score is the sparse dot product
with these weights, passed through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.llm.textbatch import BLANK_SEPARATED, LOWER, Texts, Words, mix, slices, small_batches

BUCKET_BITS = 18
TRAINING_DOCUMENTS = 4000
HELD_OUT_FOLD, FOLDS = 1, 3

# The kinds of characters a word can have, one bit each; bytes of other characters keep bits of their own value.
_KIND = np.zeros(256, np.int64)
for _bit, _characters in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", ".,;:?'\"()-",
                                    "|", "#$%&*<>=+~^@", "{}[]/\\_`")):
    _KIND[[ord(c) for c in _characters]] = 1 << _bit
_KIND[0xC0:] = 1 << 8
_REPEATS = 1 << 9


@dataclass(frozen=True)
class Weights:
    bias: float
    buckets: np.ndarray  # one weight per bucket


def ngram_buckets(texts: Texts, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """(number of the n-gram's first word, bucket) for every n-gram, one pair of arrays per kind of n-gram."""
    if not words.n:
        return []
    lowered = Texts(LOWER[texts.data], texts.bounds)
    spelling = mix(lowered.byte_hash().of(words.starts, words.ends))
    form = np.bitwise_or.reduceat(_KIND[texts.data], words.starts)
    form[1:] |= _REPEATS * (spelling[1:] == spelling[:-1])
    form = form.astype(np.uint64) + np.uint64(1)
    shift = np.uint64(64 - BUCKET_BITS)
    everywhere = np.arange(words.n)
    pairs, triples = words.window_starts(2), words.window_starts(3)
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    return [
        (everywhere, spelling >> shift),
        (pairs, mix(spelling[pairs] * multiplier + spelling[pairs + 1]) >> shift),
        (everywhere, mix(form) >> shift),
        (pairs, mix(form[pairs] + (form[pairs + 1] << np.uint64(12))) >> shift),
        (triples, mix(form[triples] + (form[triples + 1] << np.uint64(12)) + (form[triples + 2] << np.uint64(24))) >> shift),
    ]


def score_texts(texts: Texts, weights: Weights) -> np.ndarray:
    """The probability that each text is good; a text without words scores by the bias alone."""
    words = texts.words(BLANK_SEPARATED)
    total, n = np.zeros(texts.n), np.zeros(texts.n)
    text = words.text_of()
    for first, bucket in ngram_buckets(texts, words):
        at = text[first]
        total += np.bincount(at, weights.buckets[bucket.astype(np.int64)], texts.n)
        n += np.bincount(at, minlength=texts.n)
    return 1 / (1 + np.exp(-np.clip(weights.bias + total / np.maximum(n, 1), -35, 35)))


def train_ftrl(vectors: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 4, alpha: float = 2.0, beta: float = 1.0,
               l1: float = 1e-3, l2: float = 1e-3) -> Weights:
    """Follow-the-regularised-leader over (buckets, shares, label) vectors; bucket numbers are distinct within one."""
    z, n = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)
    bias = len(z) - 1

    def weights_at(at):
        return np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(5)
    for _ in range(rounds):
        for k in order.permutation(len(vectors)):
            buckets, shares, label = vectors[k]
            at, x = np.append(buckets, bias), np.append(shares, 1.0)
            w = weights_at(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            squares = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
    w = weights_at(np.arange(len(z)))
    return Weights(float(w[-1]), w[:-1])


def fold(doc_id="doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def train_classifier(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> Weights:
    """Weights from the ``size`` labelled documents (``doc_id``, ``quality``) whose ids hash lowest."""
    small_batches(docs.sparkSession)
    sample = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")

    def vectors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                words = part.words(BLANK_SEPARATED)
                grams = ngram_buckets(part, words)
                text = words.text_of()
                keys = np.sort(np.concatenate([np.zeros(0, np.int64), *(
                    (text[first] << BUCKET_BITS) + bucket.astype(np.int64) for first, bucket in grams)]))
                distinct, counts = np.unique(keys, return_counts=True)
                cuts = np.searchsorted(distinct, np.arange(part.n + 1) << BUCKET_BITS)
                buckets = (distinct & ((1 << BUCKET_BITS) - 1)).astype(np.int32)
                rows = [(buckets[a:b].tobytes(), counts[a:b].astype(np.int32).tobytes()) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first_row, part.n), *(pa.array(list(x), pa.binary()) for x in zip(*rows))],
                    ["quality", "buckets", "counts"])

    rows = (texts.mapInArrow(vectors_of, "quality int, buckets binary, counts binary")
            .orderBy(F.xxhash64("buckets", "counts"), "quality").limit(size).collect())
    vectors = []
    for quality, buckets, counts in rows:
        shares = np.frombuffer(counts, np.int32)
        vectors.append((np.frombuffer(buckets, np.int32), shares / max(shares.sum(), 1), quality))
    return train_ftrl(vectors)


def with_score(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id`` and ``score`` of every row.

    NULL and empty texts get the score of a text without words; without labelled rows
    every score is one half. Repeated rows score alike.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 2 MB, fixed by BUCKET_BITS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first_row, part.n),
                                                  pa.array(score_texts(part, shared.value))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents outside the held-out third."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = with_score(docs, train_classifier(docs, labels.where(fold() != HELD_OUT_FOLD)))
    return scored.select("doc_id", F.coalesce(fold() == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
