"""Removal of repeated passages: every byte covered by a 200-byte string that also starts elsewhere.

Sorting all suffixes of a corpus would move each byte many times, so only suffixes that can
have an equal are sorted. Each 200-byte window is known by its anchor, the 24 bytes inside it
with the smallest hash; equal windows have equal anchors at equal places. Neighbouring windows
with one anchor form a run. Anchors that occur once are done with, and runs whose whole text
occurs again are repeated throughout. What remains are the edges of repeated passages.

There the text from each anchor on is sorted as a suffix, once for all windows of a run. Windows
that begin some bytes before the anchor are equal if those bytes are, and if the suffixes agree
over the rest. So the sorted suffixes are split by the preceding byte, again and again, and in
each part only neighbours are compared. A suffix left alone in its part needs no further look.
All comparisons are of the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse.llm.components import staged
from callpulse.llm.textbatch import Texts, mix, slices, small_batches

LENGTH = 200
ANCHOR = 24
_STEP = 16  # bytes of two suffixes compared at once
_SORTED_AT_ONCE = 1 << 20  # bytes of run text sorted together, rounded up to whole groups


def _window_minima(values: np.ndarray, span: int) -> np.ndarray:
    size = 1
    while 2 * size <= span:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - span + size], values[span - size:])


def first_least(keys: np.ndarray, span: int) -> np.ndarray:
    """Where the first of the smallest keys lies, for every ``span`` neighbouring keys."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    # The place takes the key's low bits, so that a minimum carries it along.
    places = (_window_minima((keys & ~low) | np.arange(len(keys), dtype=np.uint64), span) & low).astype(np.int64)
    # Keys that differ in these bits alone are looked at again; there are hardly any.
    unsure = np.flatnonzero(keys[places] != _window_minima(keys, span))
    for part in np.array_split(unsure, len(unsure) // 20_000 + 1):
        places[part] = part + np.argmin(keys[part[:, None] + np.arange(span)], axis=1)
    return places


def anchored_runs(texts: Texts, length: int = LENGTH, anchor: int = ANCHOR) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: text, first window, number of windows, anchor's place, and hashes of anchor and run."""
    n = len(texts.data)
    names = ("text", "start", "windows", "place", "anchor", "content")
    if n < length:
        return {k: np.zeros(0, np.int64) for k in names}
    byte_hash = texts.byte_hash()
    at = np.arange(n - anchor + 1)
    keys = mix(byte_hash.of(at, at + anchor))
    least = first_least(keys, length - anchor + 1)
    changes = np.flatnonzero(least[1:] != least[:-1]) + 1
    start = np.unique(np.concatenate(([0], changes, texts.bounds[:-1][texts.bounds[:-1] < len(least)])))
    text = np.searchsorted(texts.bounds, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(least)), texts.bounds[text + 1] - length + 1)
    held = end > start
    start, end, text = start[held], end[held], text[held]
    place = least[start]
    return dict(zip(names, (text, start - texts.bounds[text], end - start, place - start,
                            mix(byte_hash.of(place, place + anchor)), mix(byte_hash.of(start, end + length - 1)))))


class Suffixes:
    """Suffixes of a buffer, known by where they begin and compared over their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int = LENGTH):
        self.length = length
        data = np.append(data, np.zeros(length + _STEP, np.uint8))
        self.heads, self.steps = (np.lib.stride_tricks.sliding_window_view(data, n) for n in (length, _STEP))

    def sort(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The suffixes in order within each group (adjacent and numbered upwards); equal ones keep theirs."""
        heads = np.zeros((len(suffixes), -(-self.length // 8) * 8), np.uint8)
        heads[:, :self.length] = self.heads[suffixes]
        words = heads.view(">u8").astype(np.uint64)
        return suffixes[np.lexsort((*words.T[::-1], group))]

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes each pair of suffixes has in common."""
        common = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        while len(going):
            differ = self.steps[a[going] + common[going]] != self.steps[b[going] + common[going]]
            equal = np.where(differ.any(axis=1), differ.argmax(axis=1), _STEP)
            common[going] += equal
            going = going[(equal == _STEP) & (common[going] < self.length)]
        return np.minimum(common, self.length)


def repeated_windows(runs: Texts, anchor: np.ndarray, place: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Flags per byte of ``runs``: whether a window that starts there equals another one with the same anchor.

    Runs with one anchor are neighbours.
    """
    repeated = np.zeros(len(runs.data), bool)
    suffixes = Suffixes(runs.data, length)
    part = np.cumsum(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
    at = suffixes.sort(runs.bounds[:-1] + place, part)
    run = np.searchsorted(runs.bounds, at, "right") - 1
    before, after = at - runs.bounds[run], runs.bounds[run + 1] - at
    common = np.full(len(at), -1)  # bytes shared with the suffix in front; none across parts
    new = np.flatnonzero(part[1:] == part[:-1]) + 1
    offset = 0
    while len(at):
        common[new] = suffixes.agreement(at[new - 1], at[new])
        window = np.flatnonzero(after + offset >= length)
        if len(window) > 1:
            # Suffixes that are too short for a window here may stand between two others.
            shared = np.minimum.reduceat(common[:window[-1] + 1], window[:-1] + 1)
            equal = np.flatnonzero(shared >= length - offset)
            repeated[at[window[equal]] - offset] = repeated[at[window[equal + 1]] - offset] = True
        offset += 1
        kept = np.flatnonzero(before >= offset)
        key = part[kept] << 8 | runs.data[at[kept] - offset]
        order = np.argsort(key, kind="stable")
        kept, key = kept[order], key[order]
        same = key[1:] == key[:-1]
        company = np.append(False, same) | np.append(same, False) if len(key) else np.zeros(0, bool)
        kept, key = kept[company], key[company]
        first = np.append(True, key[1:] != key[:-1])[:len(key)]
        at, before, after, common, part = at[kept], before[kept], after[kept], np.where(first, -1, common[kept]), np.cumsum(first)
        new = np.flatnonzero(~first[1:] & (np.diff(kept) != 1)) + 1
    return repeated


def _ranges(flags: np.ndarray) -> np.ndarray:
    """Starts and ends, in turn, of the runs of set flags."""
    return np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs whose anchor occurs again, with their text's key: ``whole`` if the run itself does, ``sorted`` if others must be compared."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                runs = anchored_runs(part)
                keys = batch.column(0).slice(part.first_row, part.n).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs["anchor"].view(np.int64)), pa.array(runs["content"].view(np.int64)), pa.array(keys[runs["text"]]),
                     *(pa.array(runs[k].astype(np.int32)) for k in ("start", "windows", "place"))],
                    ["anchor", "content", "text_key", "start", "windows", "place"])

    runs = docs.select("text_key", "text").mapInArrow(
        cut, "anchor long, content long, text_key long, start int, windows int, place int")
    # One shuffle and one sort by anchor tell all there is to know of a run, from its neighbours with the same anchor.
    same_anchor = Window.partitionBy("anchor").orderBy("content", "text_key", "start")
    everywhere = same_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    again = F.lag("content").over(same_anchor).eqNullSafe(F.col("content"))
    return (runs.withColumns({"again": again, "followed": F.lead("content").over(same_anchor).eqNullSafe(F.col("content")),
                              "varies": F.min("content").over(everywhere) != F.max("content").over(everywhere)})
            .select("anchor", "text_key", "start", "windows", "place", F.expr("again OR followed").alias("whole"),
                    F.expr("varies AND NOT again").alias("sorted"))
            .where("whole OR sorted"))


def sort_edges(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """(text_key, start, windows) of the repeated windows among the runs that must be compared."""
    wanted = runs.where("sorted").groupBy("text_key").agg(F.collect_set(F.struct("anchor", "start", "windows", "place")).alias("runs"))

    kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for key, text, runs in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                if key != last:  # copies of a text follow one another, and one of them is enough
                    raw = text.encode()
                    rows += ((r["anchor"], key, r["start"], r["place"], raw[r["start"]:r["start"] + r["windows"] + LENGTH - 1]) for r in runs)
                last = key
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                                 ["anchor", "text_key", "start", "place", "raw"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(table: pa.Table) -> pa.RecordBatch:
            part = next(slices(table.column("raw"), 1 << 62))
            flags = repeated_windows(part, table.column("anchor").to_numpy(), table.column("place").to_numpy())
            edges = _ranges(flags)
            # Windows cannot start in a run's last bytes, so no range of flags spans two runs.
            run = np.searchsorted(part.bounds, edges[::2], "right") - 1
            start = table.column("start").to_numpy()[run] + edges[::2] - part.bounds[run]
            return pa.RecordBatch.from_arrays([pa.array(table.column("text_key").to_numpy()[run]), pa.array(start.astype(np.int32)),
                                               pa.array((edges[1::2] - edges[::2]).astype(np.int32))], ["text_key", "start", "windows"])

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= _SORTED_AT_ONCE and held[0].column(0)[0] != batch.column(0)[-1]:
                table = pa.Table.from_batches(held)
                anchors = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on
                yield results(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield results(pa.Table.from_batches(held))

    # With doc_id, this shuffle of the texts is the one that removal needs too, so Spark runs it once.
    pieces = (docs.join(wanted, "text_key").select("doc_id", "text_key", "text", "runs")
              .mapInArrow(texts_of, "anchor long, text_key long, start int, place int, raw binary"))
    return (pieces.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "text_key long, start int, windows int"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, the remaining bytes (``kept``), n_bytes, n_removed and n_spans of every row.

    Passages never run across documents. A NULL text is empty; texts under 200 bytes stay
    whole. Repeated rows repeat each other, so what they share of 200 bytes or more goes.
    """
    small_batches(docs.sparkSession)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    runs = staged(find_runs(keyed))
    repeats = (runs.where("whole").select("text_key", "start", "windows").union(sort_edges(keyed, runs))
               .groupBy("text_key").agg(F.collect_set(F.struct("start", "windows")).alias("repeats")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, repeats in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = text.encode()
                if not repeats:
                    rows.append((raw, len(raw), 0, 0))
                    continue
                change = np.zeros(len(raw) + 1, np.int64)
                start = np.array([r["start"] for r in repeats])
                np.add.at(change, start, 1)
                np.add.at(change, start + [r["windows"] + LENGTH - 1 for r in repeats], -1)
                covered = np.cumsum(change[:-1]) > 0
                rows.append((np.frombuffer(raw, np.uint8)[~covered].tobytes(), len(raw), int(covered.sum()), len(_ranges(covered)) // 2))
            kept, *numbers = zip(*rows) if rows else ([],) * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(repeats, "text_key", "left").select("doc_id", "text", "repeats").mapInArrow(
        remove, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """How much of every document repeats passages found elsewhere, and a digest of what remains."""
    result = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
