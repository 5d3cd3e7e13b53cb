"""Benchmark decontamination: words of documents that lie in a passage of a benchmark item.

Every item is cut into windows of 13 words (a shorter item is one window). Finding the
windows in documents is a set-containment join with a prefix filter: a window can only
occur where its rarest shingle occurs, so that shingle alone is its necessary prefix.
Rarity is the shingle's count over all documents. A document's shingle that equals some
window's prefix is a candidate; its position bounds where the window would start, the
window's length must fit into the document there, and a comparison of all the words
decides.

The index of windows travels to the documents in blocks of bounded size, so a benchmark
of any size works: each block takes one pass over all documents, which adds to the word
ranges and items found before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from callpulse.llm.components import checkpointed
from callpulse.llm.textbatch import ALPHANUMERIC, LOWER, PrefixHash, Texts, Words, mix, slices, small_batches

WINDOW = 13
SHINGLE = 3
BLOCK_WORDS = 500_000  # words of benchmark text in one block of the index
MIN_SHARE = 20  # contaminated if at least one word in so many is hit

MATCH = StructType([StructField("n_words", LongType()), StructField("hits", ArrayType(LongType())),
                    StructField("items", ArrayType(StringType()))])


@dataclass(frozen=True)
class WindowIndex:
    """Windows of a block of items, grouped by (shingle length, window length), sorted by prefix shingle."""

    items: np.ndarray  # item_id texts
    words: np.ndarray  # hashes of the items' words, end to end
    groups: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _hashed_words(texts: Texts) -> tuple[Texts, Words, np.ndarray]:
    lowered = Texts(LOWER[texts.data], texts.bounds, texts.first_row)
    words = lowered.words(ALPHANUMERIC)
    return lowered, words, mix(lowered.byte_hash().of(words.starts, words.ends))


def _item_windows(words: Words) -> dict[int, np.ndarray]:
    """First words of the windows, by window length."""
    windows = {WINDOW: words.window_starts(WINDOW)}
    for size in range(1, WINDOW):
        windows[size] = words.bounds[:-1][words.counts == size]
    return {size: first for size, first in windows.items() if len(first)}


def _shingles(values: PrefixHash, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    first = words.window_starts(size)
    return first, mix(values.of(first, first + size))


def count_shingles(docs: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each wanted shingle (sorted hashes, by shingle length) occurs over all documents."""
    small_batches(docs.sparkSession)
    offsets = dict(zip(wanted, np.cumsum([0, *(len(v) for v in wanted.values())])))
    total = sum(len(v) for v in wanted.values())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(total, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                _, words, hashes = _hashed_words(part)
                values = PrefixHash(hashes)
                for size, sought in wanted.items():
                    shingles = _shingles(values, words, size)[1]
                    at = np.minimum(np.searchsorted(sought, shingles), len(sought) - 1)
                    found = at[sought[at] == shingles]
                    sums[offsets[size]:offsets[size] + len(sought)] += np.bincount(found, minlength=len(sought))
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["shingle", "n"])

    sums = np.zeros(total, np.int64)
    for shingle, n in docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n")).collect():
        sums[shingle] = n
    return {size: sums[offsets[size]:offsets[size] + len(v)] for size, v in wanted.items()}


def build_index(docs: DataFrame, items: list[tuple[str, str]]) -> WindowIndex:
    """Index the windows of ``items`` (item_id, text) by their rarest shingle among ``docs``."""
    texts = Texts.of([text for _, text in items])
    _, words, hashes = _hashed_words(texts)
    values = PrefixHash(hashes)
    windows = _item_windows(words)
    sizes = sorted({min(SHINGLE, size) for size in windows})
    counts = count_shingles(docs, wanted := {size: np.unique(_shingles(values, words, size)[1]) for size in sizes}) if sizes else {}
    text_of = words.text_of()
    groups = []
    for size, first in windows.items():
        shingle = min(SHINGLE, size)
        inner = first[:, None] + np.arange(size - shingle + 1)
        hashed = mix(values.of(inner.ravel(), inner.ravel() + shingle)).reshape(inner.shape)
        offset = counts[shingle][np.searchsorted(wanted[shingle], hashed)].argmin(axis=1)
        prefix = hashed[np.arange(len(first)), offset]
        order = np.argsort(prefix, kind="stable")
        groups.append((shingle, size, prefix[order], offset[order], first[order], text_of[first][order],
                       values.of(first, first + size)[order]))
    return WindowIndex(np.array([item or "" for item, _ in items], object), hashes, groups)


def match_texts(texts: Texts, index: WindowIndex) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray]:
    """(flags of hit words, words, text and item number of each match) of a slice of documents."""
    _, words, hashes = _hashed_words(texts)
    values = PrefixHash(hashes)
    change = np.zeros(words.n + 1, np.int64)
    text_of, matches = words.text_of(), []
    shingled = {size: _shingles(values, words, size) for size in {g[0] for g in index.groups}}
    for shingle, size, prefix, offset, origin, item, whole in index.groups:
        first, shingles = shingled[shingle]
        low = np.searchsorted(prefix, shingles)
        candidate = prefix[np.minimum(low, len(prefix) - 1)] == shingles
        first, low = first[candidate], low[candidate]
        runs = np.searchsorted(prefix, shingles[candidate], "right") - low
        # Many windows can share a prefix; each step tries one more of them for every shingle that has so many.
        for step in range(int(runs.max(initial=0))):
            more = runs > step
            window = low[more] + step
            start = first[more] - offset[window]
            fits = start >= 0
            start, window = start[fits], window[fits]
            text = text_of[start]
            fits = start + size <= words.bounds[text + 1]
            start, window = start[fits], window[fits]
            equal = values.of(start, start + size) == whole[window]
            start, window = start[equal], window[equal]
            inner = np.arange(size)
            equal = (hashes[start[:, None] + inner] == index.words[origin[window][:, None] + inner]).all(axis=1)
            start, window = start[equal], window[equal]
            np.add.at(change, start, 1)
            np.add.at(change, start + size, -1)
            matches.append(np.unique(np.stack([text_of[start], item[window]], axis=1), axis=0))
    pairs = np.unique(np.concatenate(matches), axis=0) if matches else np.zeros((0, 2), np.int64)
    return np.cumsum(change[:-1]) > 0, words, pairs[:, 0], pairs[:, 1]


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str, str]]]:
    """Distinct items that hold a word, in blocks of about ``block_words`` words; only one block is in memory at a time."""
    block, n = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").distinct()
    for item, text in items.toLocalIterator():
        block.append((item, text))
        n += len(text) // 5
        if n >= block_words:
            yield block
            block, n = [], 0
    if block:
        yield block


def match_block(docs: DataFrame, index: WindowIndex, columns: list[str], found: str) -> DataFrame:
    """One pass: the matches of one block, merged into those that column ``found`` may already hold."""
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by BLOCK_WORDS
    rows = docs.select(*(c for c in docs.columns if c in {*columns, "text", found}))
    text_at, found_at = rows.columns.index("text"), rows.columns.index(found) if found in rows.columns else None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(text_at)):
                own = batch.slice(part.first_row, part.n)
                hit, words, text, item = match_texts(part, shared.value)
                items = [set() for _ in range(part.n)]
                for t, i in zip(text.tolist(), item.tolist()):
                    items[t].add(shared.value.items[i])
                if found_at is not None:
                    for k, before in enumerate(own.column(found_at).to_pylist()):
                        items[k].update(before["items"])
                        for a, b in zip(before["hits"][::2], before["hits"][1::2]):
                            hit[words.bounds[k] + a:words.bounds[k] + b] = True
                # Ranges of hit words: where the flag changes, and at the ends of texts.
                changes = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
                ends = words.bounds[1:-1]
                inner = ends[(ends > 0) & (ends < words.n)]
                inner = np.unique(inner)[hit[np.unique(inner)] & hit[np.unique(inner) - 1]] if len(inner) else inner
                edges = np.sort(np.concatenate((changes, inner, inner)))
                text = words.text_of()[edges[::2]]
                cuts = 2 * np.searchsorted(text, np.arange(part.n + 1))
                ranges = edges - np.repeat(words.bounds[text], 2)
                struct = pa.StructArray.from_arrays(
                    [pa.array(words.counts), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ranges, pa.int64())),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string()))], ["n_words", "hits", "items"])
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in columns), struct], [*columns, found])

    return rows.mapInArrow(judge, StructType([*(docs.schema[c] for c in columns), StructField(found, MATCH)]))


def with_matches(docs: DataFrame, benchmark: DataFrame, columns: list[str], found: str = "benchmark_match") -> DataFrame:
    """The named columns of ``docs`` and the struct ``found``: n_words, hits and items.

    ``hits`` lists the hit word ranges (first word and end, in turn), ``items`` the item ids
    found, sorted as strings; an item without an id counts as the id ''. NULL and empty
    texts have no words, items without words match nothing, and an empty benchmark leaves
    every document clean. Repeated rows are judged alike.
    """
    small_batches(docs.sparkSession)
    blocks = item_blocks(benchmark)
    block = next(blocks, [])
    while True:
        following = next(blocks, None)
        index = build_index(docs, block)
        if following is None:
            return match_block(docs, index, columns, found)
        docs, block = checkpointed(match_block(docs, index, list(dict.fromkeys([*columns, "text"])), found)), following


def hit_words(found: str = "benchmark_match"):
    """The number of hit words: ends of the ranges less their starts."""
    return F.expr(f"aggregate({found}.hits, struct(0L AS n, -1L AS sign), (s, x) -> struct(s.n + s.sign * x AS n, -s.sign AS sign)).n")


def is_contaminated(found: str = "benchmark_match"):
    n_hit = hit_words(found)
    return (n_hit > 0) & (MIN_SHARE * n_hit >= F.col(f"{found}.n_words"))


def benchmark_matches(spark, sf_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and a digest of the items found in it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    matched = with_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ["doc_id"])
    return matched.select("doc_id", "benchmark_match.n_words", hit_words().alias("n_hit"),
                          F.size("benchmark_match.items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("benchmark_match.items", ","), 256).alias("items_sha256"),
                          is_contaminated().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that do not repeat the benchmark, with their columns unchanged."""
    found = "benchmark match of this row"
    return with_matches(docs, benchmark, docs.columns, found).where(~is_contaminated(f"`{found}`")).select(*docs.columns)
