"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are joined with themselves on a binary trie: pairs of trie nodes are
followed downwards together, counting the bits in which their prefixes differ, and a
pair is dropped as soon as the count passes the allowed distance. The top of the trie is
cut into subtries of bounded size; each pair of subtries still within the distance is one
task, which walks the rest of the trie in memory. Tasks report the groups they find as
stars (each member linked to its group's smallest fingerprint), never as all pairs, so
the links stay in proportion to the fingerprints however large a group of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse.llm.components import checkpointed, connected_components, roots_of
from callpulse.llm.textbatch import BLANK_SEPARATED, LOWER, Texts, slices, small_batches

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SUBTRIES, _LARGEST_SUBTRIE = 16, 4 << 20
_FRONTIER = 1 << 18


def fingerprints(texts: Texts, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text: bit b is set if it is set in over half the XXH64 hashes of its word shingles.

    A text of fewer words has one shingle, all its words; one without words gets zero.
    """
    words = texts.words(BLANK_SEPARATED)
    # The words of a text again, lower-cased and one blank apart, so that a shingle is one range of bytes.
    inside = BLANK_SEPARATED[texts.data]
    after_word = np.zeros(len(inside), bool)
    after_word[words.ends[words.ends < len(inside)]] = True
    held = inside | after_word
    plain = np.where(inside, LOWER[texts.data], np.uint8(0x20))[held].tobytes()
    place = np.concatenate(([0], np.cumsum(held)))
    first = np.concatenate((words.window_starts(shingle), words.bounds[:-1][(words.counts > 0) & (words.counts < shingle)]))
    first.sort()
    text = words.text_of()[first]
    last = np.minimum(first + shingle, words.bounds[text + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(plain[a:b], 42) for a, b in zip(place[words.starts[first]].tolist(), place[words.ends[last]].tolist())], np.uint64)
    result = np.zeros(texts.n, np.uint64)
    numbers, cuts = np.unique(text, return_index=True)
    for k, a, b in zip(numbers, cuts, np.append(cuts[1:], len(text))):
        ones = np.unpackbits(hashes[a:b].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        result[k] = np.packbits(2 * ones > b - a).view(">u8")[0]
    return result


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint, and two hashes (id_key, text_key) that find the row again."""
    small_batches(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(3)):
                own = batch.slice(part.first_row, part.n).columns[:3]
                yield pa.RecordBatch.from_arrays([*own, pa.array(fingerprints(part, shingle).view(np.int64))],
                                                 ["doc_id", "id_key", "text_key", "fp"])

    rows = docs.select("doc_id", F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, id_key long, text_key long, fp long")


def walk_trie(a: np.ndarray, b: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs from two sorted arrays of distinct uint64 that differ in at most ``max_distance`` bits.

    A node is a range of an array whose values share their upper bits. ``a`` may be ``b``
    itself; then each pair comes once.
    """
    alone = a is b
    one = np.ones(1, np.int64)
    stack = [(63, 0 * one, len(a) * one, 0 * one, len(b) * one, 0 * one)] if len(a) and len(b) else []
    while stack:
        bit, a0, a1, b0, b1, spent = stack.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any() or bit < 0:
            x, y = a0[single], b0[single]
            near = (np.bitwise_count(a[x] ^ b[y]) <= max_distance) & ((x < y) | (not alone))
            yield x[near], y[near]
            a0, a1, b0, b1, spent = (v[~single] for v in (a0, a1, b0, b1, spent))
        if not len(a0):
            continue
        if len(a0) > _FRONTIER:
            half = len(a0) // 2
            stack += [(bit, *(v[half:] for v in (a0, a1, b0, b1, spent))), (bit, *(v[:half] for v in (a0, a1, b0, b1, spent)))]
            continue
        upper = np.uint64((1 << 64) - (1 << bit))
        level = np.uint64(1 << bit)
        a_cut = np.clip(np.searchsorted(a, (a[a0] & upper) | level), a0, a1)
        b_cut = np.clip(np.searchsorted(b, (b[b0] & upper) | level), b0, b1)
        children = [(a0, a_cut, b0, b_cut, spent), (a_cut, a1, b_cut, b1, spent), (a0, a_cut, b_cut, b1, spent + 1)]
        # Within one trie the crossed pair of equal nodes is met once, that of different nodes twice.
        crossed = (a_cut, a1, b0, b_cut, spent + 1)
        children.append(tuple(v[a0 != b0] for v in crossed) if alone else crossed)
        a0, a1, b0, b1, spent = (np.concatenate(v) for v in zip(*children))
        held = (a1 > a0) & (b1 > b0) & (spent <= max_distance)
        stack.append((bit - 1, *(v[held] for v in (a0, a1, b0, b1, spent))))


def cut_trie(fps: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the trie of distinct fingerprints into subtries of bounded size: their first values and depths in bits.

    Only counts by prefix reach the driver: 256 for the top, and 256 for each node that is still too large.
    """
    capacity = min(max(n // _SUBTRIES, 64), _LARGEST_SUBTRIE)
    cells, large, depth = [], None, 0
    while depth < 64:
        depth += 8
        prefix = F.shiftrightunsigned("fp", 64 - depth) if depth < 64 else F.col("fp")
        rows = fps if large is None else fps.where(F.shiftrightunsigned("fp", 72 - depth).isin(large))
        counts = [(r[0] % (1 << depth), r[1]) for r in rows.groupBy(prefix).count().collect()]
        cells += [(p << (64 - depth), c) for p, c in counts if c <= capacity or depth == 64]
        large = [p for p, c in counts if c > capacity]
        if not large:
            break
    cells.sort()
    starts = [c[0] for c in cells]
    sums = np.concatenate(([0], np.cumsum([c[1] for c in cells])))
    leaves = []

    def split(start: int, depth: int, low: int, high: int) -> None:
        if low == high:
            return
        if high - low == 1 or sums[high] - sums[low] <= capacity:
            leaves.append((start, depth))
            return
        half = start + (1 << (63 - depth))
        middle = int(np.searchsorted(np.array(starts[low:high], np.uint64), np.uint64(half))) + low
        split(start, depth + 1, low, middle)
        split(half, depth + 1, middle, high)

    split(0, 0, 0, len(cells))
    return np.array([x[0] for x in leaves], np.uint64), np.array([x[1] for x in leaves], np.int64)


def near_subtries(starts: np.ndarray, depths: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """For each subtrie, those whose prefixes differ from its own in at most ``max_distance`` bits."""
    masks = np.array([((1 << int(d)) - 1) << (64 - int(d)) for d in depths], np.uint64)
    return [np.flatnonzero(np.bitwise_count((starts ^ starts[k]) & masks & masks[k]) <= max_distance) for k in range(len(starts))]


def linked_fingerprints(fps: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect every two of the distinct values ``fp`` within ``max_distance`` bits, directly or by others."""
    n = fps.count()
    starts, depths = cut_trie(fps, n)
    near = near_subtries(starts, depths, max_distance)
    width = max(len(starts), 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy().view(np.uint64)
            home = np.searchsorted(starts, fp, "right") - 1
            order = np.argsort(home, kind="stable")
            numbers, cuts = np.unique(home[order], return_index=True)
            for k, own in zip(numbers, np.split(fp[order], cuts[1:])):
                pairs = np.minimum(near[k], k) * width + np.maximum(near[k], k)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(pairs, len(own))), pa.array(np.tile(own, len(pairs)).view(np.int64))],
                                                 ["pair", "fp"])

    def join(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        first, second = divmod(key[0].as_py(), width)
        fp = np.sort(table.column("fp").to_numpy().view(np.uint64))
        if first == second:
            a = b = fp
            offset = 0
        else:
            offset = int(np.searchsorted(fp, starts[second]))
            a, b = fp[:offset], fp[offset:]
        left, right = np.zeros(0, np.int64), np.zeros(0, np.int64)
        found, waiting = [], 0

        def merged():
            root = roots_of(len(fp), np.concatenate([left, *(x for x, _ in found)]), np.concatenate([right, *(y for _, y in found)]))
            member = np.flatnonzero(root != np.arange(len(fp)))
            return member, root[member]

        for x, y in walk_trie(a, b, max_distance):
            found.append((x, y + offset))
            waiting += len(x)
            if waiting > 4 * _FRONTIER:
                left, right = merged()
                found, waiting = [], 0
        left, right = merged()
        return pa.table({"a": fp[left].view(np.int64), "b": fp[right].view(np.int64)})

    return fps.mapInArrow(deal, "pair long, fp long").groupBy("pair").applyInArrow(join, "a long, b long")


def similar_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's doc_id, fingerprint (fp), group and component_id, the smallest doc_id reachable over near fingerprints.

    NULL and empty texts have fingerprint zero and link like any other. Repeated rows fall
    into one group. A NULL doc_id never names a component unless all its ids are NULL.
    """
    rows = checkpointed(with_fingerprint(docs, shingle))
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    groups = connected_components(linked_fingerprints(distinct.select("fp"), max_distance))
    grouped = (distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
               .select("fp", "least_id", F.coalesce("root", "fp").alias("group")))
    least = grouped.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return rows.join(grouped.select("fp", "group").join(least, "group"), "fp")


def simhash_components(spark, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, with its columns unchanged.

    Where several rows share that doc_id, the text with the smallest hash stays, and once only.
    """
    kept = (similar_groups(docs).groupBy("group")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "id_key")).alias("row")).select("row.id_key", "row.text_key"))
    keys = ["kept id key", "kept text key"]
    matched = docs.withColumns({keys[0]: F.xxhash64("doc_id"), keys[1]: F.xxhash64("text")}).join(kept.toDF(*keys), keys)
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return matched.withColumn("kept copy", copy).where("`kept copy` = 1").select(*docs.columns)
