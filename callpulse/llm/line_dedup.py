"""Removal of repeated and nearly repeated lines by an exact set-similarity join.

A line is the set of its five-word shingles (all its words, if it has fewer). Two lines match
at a Jaccard similarity of 0.8 or more, and a line that matches an earlier one is removed.

All lines order their shingles by rarity. Two sets of n shingles can only match if they share
one of their rarest 0.2 n + 1, so lines meet by these prefixes alone; common passages stand at
the end of the order and bring few lines together. Lengths and the shingle's positions bound
how much two lines can share, and lines without a possible partner are dropped. Lines that
meet over several shingles meet once. Their texts are then fetched and all their shingles compared,
as 64-bit hashes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.llm.components import likely_among, staged
from callpulse.llm.textbatch import BLANK_SEPARATED, PrefixHash, Texts, mix, slices, small_batches

SHINGLE = 5
SIMILARITY = (4, 5)  # 0.8 as a fraction, so that bounds are exact
_RARITY_BITS = 16
_DENSE = 1 << 22  # sets times different shingles of a group that is compared by one matrix
_LINE_FEED = np.arange(256) == 0x0A


def line_shingles(texts: Texts) -> tuple[np.ndarray, ...]:
    """Hash and line of every shingle; then text, number in the text, first byte and end of every line that holds a word."""
    words = texts.words(BLANK_SEPARATED)
    starts, ends, text = texts.lines()
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    held = last > first
    starts, ends, text, first, last = (v[held] for v in (starts, ends, text, first, last))
    number = texts.count_between(_LINE_FEED, texts.bounds[text], starts)
    counts = np.maximum(last - first - SHINGLE + 1, 1)
    line = np.repeat(np.arange(len(text)), counts)
    begin = first[line] + np.arange(len(line)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = mix(PrefixHash(mix(texts.byte_hash().of(words.starts, words.ends))).of(begin, np.minimum(begin + SHINGLE, last[line])))
    return hashes, line, text, number, starts - texts.bounds[text], ends - texts.bounds[text]


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each of 2**16 classes of shingles (by hash) by their count over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << _RARITY_BITS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                sums += np.bincount((line_shingles(part)[0] >> np.uint64(64 - _RARITY_BITS)).astype(np.int64), minlength=len(sums))
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["class", "n"])

    sums = np.zeros(1 << _RARITY_BITS, np.int64)
    for k, n in docs.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n")).collect():
        sums[k] = n
    rank = np.empty(len(sums), np.uint64)
    rank[np.argsort(sums, kind="stable")] = np.arange(len(sums), dtype=np.uint64)
    return rank


def find_lines(docs: DataFrame) -> DataFrame:
    """Every line that holds a word: its text's key and place there, its set's hash and size, and its rarest shingles."""
    rarity = shingle_rarity(docs)
    share, whole = SIMILARITY

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in batches:
            for part in slices(batch.column(2)):
                hashes, line, text, number, start, end = line_shingles(part)
                # Rarity in the upper bits, the hash itself below: sorting the tokens sorts by rarity.
                token = rarity[(hashes >> np.uint64(64 - _RARITY_BITS)).astype(np.int64)] << np.uint64(64 - _RARITY_BITS)
                token |= hashes & np.uint64((1 << (64 - _RARITY_BITS)) - 1)
                order = np.lexsort((token, line))
                token, line = token[order], line[order]
                new = np.append(True, (token[1:] != token[:-1]) | (line[1:] != line[:-1]))[:len(token)]
                token, line = token[new], line[new]
                begin = np.searchsorted(line, np.arange(len(text)))
                size = np.diff(np.append(begin, len(line)))
                position = np.arange(len(line)) - begin[line]
                in_prefix = position < (size - -(-share * size // whole) + 1)[line]
                sets = np.add.reduceat(mix(token), begin) if len(begin) else token
                # A task sends a set's prefix once, so that a very common line stays small.
                distinct, at = np.unique(sets, return_index=True)
                fresh = np.zeros(len(text), bool)
                fresh[at] = ~np.isin(distinct, known)
                known = np.union1d(known, distinct)
                in_prefix &= fresh[line]
                offsets = np.concatenate(([0], np.cumsum(np.bincount(line[in_prefix], minlength=len(text)))))
                own = batch.slice(part.first_row, part.n)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0).take(pa.array(text)), own.column(1).take(pa.array(text)),
                     *(pa.array(v.astype(np.int32)) for v in (number, start, end, size)), pa.array(sets.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(token[in_prefix].view(np.int64)))],
                    ["doc_id", "text_key", "line", "start", "end", "size", "set", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text_key", "text").mapInArrow(
        cut, f"doc_id {kind}, text_key long, line int, start int, end int, size int, set long, prefix array<long>")


def meeting_sets(lines: DataFrame) -> DataFrame:
    """(meeting, set): different sets that share a prefix shingle and may match by length and position."""
    share, whole = SIMILARITY

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)  # one shuffle partition of narrow rows
        if not held:
            return
        table = pa.Table.from_batches(held)
        token, sets, size, position = (table.column(k).to_numpy() for k in ("token", "set", "size", "position"))
        order = np.lexsort((sets, size, token))
        token, sets, size, position = (v[order] for v in (token, sets, size, position))
        new = np.append(True, (token[1:] != token[:-1]) | (sets[1:] != sets[:-1]))[:len(token)]
        token, sets, size, rest = (v[new] for v in (token, sets, size, size - position))
        # Among sets sorted by size, the next one above is the likeliest partner by length: without it there is none.
        near = (token[1:] == token[:-1]) & (whole * size[:-1] >= share * size[1:])
        linked = np.append(near, False) | np.append(False, near)[:len(token)]
        group = np.cumsum(~np.append(False, near)[:len(token)])
        # The sets still share at most what follows the shingle in each; the group's longest rest bounds it for all its pairs.
        begin = np.flatnonzero(np.append(True, group[1:] != group[:-1]))[:len(token)]
        most = np.maximum.reduceat(rest, begin)[group - group[0]] if len(token) else rest
        linked &= (share + whole) * np.minimum(rest, most) >= share * (size + -(-share * size // whole))
        linked &= np.bincount(group[linked], minlength=len(token) + 1)[group] > 1
        sets, group = sets[linked], group[linked]
        if len(sets):
            begin = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            members = np.add.reduceat(mix(sets.view(np.uint64)), begin)
            meeting = np.repeat(members, np.diff(np.append(begin, len(sets))))
            pairs = np.unique(np.stack([meeting.view(np.int64), sets], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["meeting", "set"])

    return (lines.select("set", "size", F.posexplode("prefix").alias("position", "token")).repartition("token")
            .select("token", "set", "size", "position").mapInArrow(meet, "meeting long, set long").distinct())


def later_matches(sets: list[np.ndarray]) -> list[bool]:
    """Whether each set of hashes matches one before it. Repeated hashes count once.

    The overlaps of all pairs come from one matrix product. In a group too large for that,
    sets are only compared if they share one of their rarest shingles here.
    """
    share, whole = SIMILARITY
    distinct, at = np.unique(np.concatenate(sets), return_inverse=True)
    if len(sets) * len(distinct) <= _DENSE:
        held = np.zeros((len(sets), len(distinct)), np.float32)
        held[np.repeat(np.arange(len(sets)), [len(x) for x in sets]), at] = 1
        common = (held @ held.T).astype(np.int64)
        size = common.diagonal()
        return np.tril((share + whole) * common >= share * (size[:, None] + size), -1).any(axis=1).tolist()
    often = np.bincount(at)
    before: dict[int, list[frozenset[int]]] = {}
    found = []
    for numbers in np.split(at, np.cumsum([len(x) for x in sets])[:-1]):
        numbers = np.unique(numbers)
        own = frozenset(numbers.tolist())
        prefix = numbers[np.argsort(often[numbers], kind="stable")][:len(own) - -(-share * len(own) // whole) + 1].tolist()
        found.append(any(whole * min(len(own), len(other)) >= share * max(len(own), len(other))
                         and (whole + share) * len(own & other) >= share * (len(own) + len(other))
                         for shingle in prefix for other in before.get(shingle, ())))
        for shingle in prefix:
            before.setdefault(shingle, []).append(own)
    return found


def matched_sets(pieces: DataFrame) -> DataFrame:
    """The sets whose first line matches an earlier line, from (meeting, set, first, raw)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, int, np.ndarray]]:
            for batch in batches:
                meeting, names = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for part in slices(batch.column(2)):
                    hashes, line, *_ = line_shingles(part)
                    cuts = np.searchsorted(line, np.arange(part.n + 1)).tolist()
                    for k in range(part.n):
                        yield meeting[part.first_row + k], names[part.first_row + k], hashes[cuts[k]:cuts[k + 1]]

        for _, group in itertools.groupby(rows(), key=lambda row: row[0]):
            sets = {name: shingles for _, name, shingles in group}  # in order; repeated rows of the documents bring a line again
            found = list(itertools.compress(sets, later_matches(list(sets.values()))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["set"])

    ordered = pieces.repartition("meeting").sortWithinPartitions("meeting", "first")
    return ordered.select("meeting", "set", "raw").mapInArrow(compare, "set long").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (a hash of the text), line and ``removed`` of every line that holds a word.

    ``line`` counts line feeds from 0. Lines are ordered by doc_id (NULL last), text hash and
    place. NULL and empty texts have no lines. Rows that repeat both doc_id and text are one
    document: their lines are kept or removed alike.
    """
    small_batches(docs.sparkSession)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    lines = staged(find_lines(keyed))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "line", "start", "end")
    firsts = lines.groupBy("set").agg(F.min(place).alias("first"))
    wanted = staged(meeting_sets(lines).join(firsts, "set").select("meeting", "set", "first", F.col("first.text_key").alias("text_key"),
                                                                   F.xxhash64("first.text_key", "first.line").alias("line_key")))
    # Of all texts only the lines to compare are shuffled, and of a set's copies only the first line.
    holding = likely_among(keyed.where("text IS NOT NULL"), "text_key", wanted)
    cut = holding.select("doc_id", "text_key", F.posexplode(F.split("text", "\n", -1)).alias("line", "raw"))
    cut = likely_among(cut.withColumn("line_key", F.xxhash64("text_key", "line")), "line_key", wanted)
    pieces = wanted.drop("text_key").join(cut, "line_key").where(
        F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key")) & (F.col("first.line") == F.col("line")))
    decided = firsts.join(matched_sets(pieces).withColumn("matched", F.lit(True)), "set", "left")
    is_first = (F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key"))
                & (F.col("first.line") == F.col("line")))
    return lines.select("doc_id", "text_key", "line", "set").join(decided, "set").select(
        "doc_id", "text_key", "line", (F.col("matched").isNotNull() | ~is_first).alias("removed"))


def with_removed_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``line dedup``: how many lines hold a word (n_lines), and the numbers of those removed."""
    found = repeated_lines(docs).groupBy("doc_id", "text_key").agg(
        F.size(F.collect_set("line")).alias("n_lines"), F.sort_array(F.collect_set(F.when(F.col("removed"), F.col("line")))).alias("removed"))
    named = found.select(F.col("text_key").alias("line dedup found"), F.struct("doc_id", "n_lines", "removed").alias("line dedup"))
    # The key is a column of its own, so that the texts are only shuffled where the caller uses them.
    keyed = docs.withColumn("line dedup key", F.xxhash64("text"))
    same = (F.col("line dedup key") == F.col("line dedup found")) & docs["doc_id"].eqNullSafe(F.col("line dedup.doc_id"))
    return keyed.join(named, same, "left").drop("line dedup key", "line dedup found")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated lines in its texts; columns unchanged."""
    kept = F.expr("array_join(filter(split(text, '\n', -1), (x, k) -> NOT array_contains(`line dedup`.removed, k)), '\n')")
    text = F.when(F.size("line dedup.removed") > 0, kept).otherwise(F.col("text"))
    return with_removed_lines(docs).withColumn("text", text).select(*docs.columns)


def document_lines(spark, sf_dir: str) -> DataFrame:
    """How many lines every document has, and which of them repeat earlier lines."""
    found = with_removed_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    removed = F.coalesce("line dedup.removed", F.array().cast("array<int>"))
    return found.select("doc_id", F.coalesce("line dedup.n_lines", F.lit(0)).cast("long").alias("n_lines"),
                        F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines"))
