"""Quality rules: base counts of each text, and a line labeller that tells content from boilerplate.

A linear-chain conditional random field labels the lines of a text as content or
boilerplate. Its features describe a line's form (capitals, symbols, repeated words,
length, repetition of an earlier line), its transitions link neighbouring lines, and
Viterbi decoding finds the likeliest labelling. A text is kept if it passes the base
limits and at least half of its words stand in content lines.

The field is fitted on a bounded sample of documents with a quality label: lines of
good documents count as content, lines of bad ones as boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from callpulse.llm.textbatch import BLANK_SEPARATED, PrefixHash, Texts, Words, mix, slices, small_batches

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 4000
_SEGMENT = 32  # lines; longer training texts are cut into segments of so many


def _bytes_of(*ranges: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for r in ranges for c in r]] = True
    return table


_UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWERCASE = _bytes_of("abcdefghijklmnopqrstuvwxyz")
_DIGITS = _bytes_of("0123456789")
_SYMBOLS = _bytes_of("#*$%&|<>")
_BANGS = _bytes_of("!")
_CODE = _bytes_of("{}()[];=_\\/")
_STOPS = _bytes_of(".!?:;\"')")
_CONTINUED = np.zeros(256, bool)
_CONTINUED[0x80:0xC0] = True

LINE_FEATURES = ("always", "capitals", "symbols", "exclamations", "repeated words", "under 4 words", "under 10 words",
                 "digits", "ends a sentence", "long words", "short words", "seen above", "code")


@dataclass(frozen=True)
class LineField:
    """Weights of the random field; a positive sum favours content."""

    emission: np.ndarray  # one weight per line feature
    transition: np.ndarray  # [previous label, label], labels 0 boilerplate and 1 content


#: Calls every line content; used where the labels do not hold both kinds.
ALL_CONTENT = LineField(np.eye(1, len(LINE_FEATURES))[0], np.zeros((2, 2)))


def _word_lines(texts: Texts, words: Words) -> tuple[np.ndarray, ...]:
    """Lines that hold a word: their byte range, text, and range of words."""
    starts, ends, text = texts.lines()
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    held = last > first
    return starts[held], ends[held], text[held], first[held], last[held]


def line_features(texts: Texts, words: Words, word_hash: np.ndarray, byte_hash: PrefixHash):
    """0/1 features of each line that holds a word, its text, its word count, and whether it repeats an earlier line."""
    starts, ends, text, first, last = _word_lines(texts, words)
    n_words = last - first
    n_bytes = words.ends[last - 1] - starts if len(last) else n_words
    line_hash = mix(byte_hash.of(starts, ends) + text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    seen = np.ones(len(starts), bool)
    seen[np.unique(line_hash, return_index=True)[1]] = False

    def count(table):
        return texts.count_between(table, starts, ends)

    same = np.zeros(words.n + 1, np.int64)
    if words.n > 1:
        same[2:] = np.cumsum(word_hash[1:] == word_hash[:-1])
    again = same[last] - same[np.minimum(first + 1, last)]
    upper, lower = count(_UPPER), count(_LOWERCASE)
    features = np.stack([
        np.ones(len(starts), bool), upper > lower, 4 * count(_SYMBOLS) >= n_words, 4 * count(_BANGS) >= n_words,
        (10 * again >= 3 * n_words) & (again > 0), n_words < 4, n_words < 10, 5 * count(_DIGITS) > n_bytes,
        _STOPS[texts.data[words.ends[last - 1] - 1]] if len(last) else np.zeros(0, bool),
        n_bytes > 13 * n_words, n_bytes < 3 * n_words, seen, 4 * count(_CODE) >= n_words], axis=1)
    return features, text, n_words, seen


def _log_sum(a: np.ndarray) -> np.ndarray:
    return np.logaddexp(a[..., 0], a[..., 1])


def fit_line_field(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, rounds: int = 120) -> LineField:
    """Maximum-likelihood weights (with a small penalty) from labelled line sequences laid end to end."""
    if not len(labels) or labels.min() == labels.max():
        return ALL_CONTENT
    cut = [min(_SEGMENT, n - k) for n in lengths for k in range(0, n, _SEGMENT)]
    n, steps = len(cut), max(cut)
    inside = np.arange(steps) < np.array(cut)[:, None]
    x = np.zeros((n, steps, features.shape[1]))
    y = np.zeros((n, steps), np.int64)
    x[inside], y[inside] = features, labels
    pairs = inside[:, 1:]
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    seen_features = features[labels == 1].sum(0)
    weights = np.zeros(features.shape[1] + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        emission, transition = weights[:-4], weights[-4:].reshape(2, 2)
        local = np.stack([np.zeros((n, steps)), x @ emission], axis=2)
        forward, backward = local.copy(), np.zeros_like(local)
        for t in range(1, steps):
            forward[:, t] += _log_sum((forward[:, t - 1, :, None] + transition).swapaxes(1, 2)) * inside[:, t, None]
        for t in range(steps - 2, -1, -1):
            ahead = transition + (local[:, t + 1] + backward[:, t + 1])[:, None, :]
            backward[:, t] = _log_sum(ahead) * inside[:, t + 1, None]
        total = _log_sum(forward + backward)
        is_content = np.exp(forward[..., 1] + backward[..., 1] - total) * inside
        both = np.exp(forward[:, :-1, :, None] + transition + (local + backward)[:, 1:, None, :] - total[:, 1:, None, None])
        expected = np.concatenate((np.einsum("nt,ntf->f", is_content, x), (both * pairs[..., None, None]).sum((0, 1)).ravel()))
        gradient = (np.concatenate((seen_features, seen_pairs.ravel())) - expected) / len(labels) - 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        weights = weights + 0.2 * (mean / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.99 ** k)) + 1e-8)
    return LineField(weights[:-4], weights[-4:].reshape(2, 2))


def decode(field: LineField, features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Viterbi labels (True: content) of lines given in text order; all texts advance line by line together."""
    n = len(text)
    if not n:
        return np.zeros(0, bool)
    emission = features @ field.emission
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    lengths = np.diff(np.append(first, n))
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    steps = int(lengths[0])
    active = np.searchsorted(-lengths, -np.arange(steps), "left")  # texts with more than t lines
    best = np.stack([np.zeros(len(first)), emission[first]], axis=1)
    came_from = np.zeros((n, 2), np.int8)
    for t in range(1, steps):
        k = active[t]
        options = best[:k, :, None] + field.transition
        came_from[first[:k] + t] = options[:, 1] > options[:, 0]
        best[:k] = options.max(axis=1)
        best[:k, 1] += emission[first[:k] + t]
    labels = np.zeros(n, bool)
    state = (best[:, 1] >= best[:, 0]).astype(np.int8)
    for t in range(steps - 1, -1, -1):
        k = active[t]
        at = first[:k] + t
        labels[at] = state[:k]
        state[:k] = came_from[at, state[:k]]
    return labels


def repeated_words(words: Words, word_hash: np.ndarray, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words inside windows of ``window`` words that occur twice or more in that text."""
    starts = words.window_starts(window)
    text = words.text_of()
    keys = mix(PrefixHash(word_hash).of(starts, starts + window) + text[starts].astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(words.n + 1, np.int64)
    if len(twice):
        repeated = starts[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + window, -1)
    return words.per_text(np.cumsum(change[:-1]) > 0)


def judge_texts(texts: Texts, field: LineField) -> dict[str, np.ndarray]:
    """The counts and the verdict of each text of a slice."""
    words = texts.words(BLANK_SEPARATED)
    byte_hash = texts.byte_hash()
    word_hash = mix(byte_hash.of(words.starts, words.ends))
    features, text, line_words, seen = line_features(texts, words, word_hash, byte_hash)
    content = decode(field, features, text)

    def by_text(values):
        return np.bincount(text, values, texts.n).astype(np.int64)

    edges = texts.bounds[:-1], texts.bounds[1:]
    n_words, n_repeated, n_content = words.counts, repeated_words(words, word_hash), by_text(line_words * content)
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": texts.count_between(BLANK_SEPARATED & ~_CONTINUED, *edges),
        "n_symbols": texts.count_between(_SYMBOLS, *edges),
        "n_dup_lines": by_text(seen),
        "n_repeat_words": n_repeated,
        "base_failed": failed,
        "kept": ~failed & (n_content >= MIN_CONTENT_SHARE * n_words),
        "n_content_words": n_content,
    }


MEASURES = StructType([*(StructField(name, LongType()) for name in
                         ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_content_words")),
                       StructField("base_failed", BooleanType()), StructField("kept", BooleanType())])


def train_line_field(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field on the ``size`` labelled documents whose ids hash lowest."""
    small_batches(docs.sparkSession)
    sample = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                words = part.words(BLANK_SEPARATED)
                byte_hash = part.byte_hash()
                features, text, *_ = line_features(part, words, mix(byte_hash.of(words.starts, words.ends)), byte_hash)
                rows = np.split(features.astype(np.uint8), np.searchsorted(text, np.arange(1, part.n)))
                quality = batch.column(0).slice(part.first_row, part.n)
                yield pa.RecordBatch.from_arrays([quality, pa.array([r.tobytes() for r in rows], pa.binary())], ["quality", "lines"])

    # Repeated ids can add rows beyond the sample, so the rows are bounded once more.
    rows = (texts.mapInArrow(features_of, "quality int, lines binary").where("length(lines) > 0")
            .orderBy(F.xxhash64("lines"), "quality").limit(size).collect())
    if not rows:
        return ALL_CONTENT
    lines = [np.frombuffer(r["lines"], np.uint8).reshape(-1, len(LINE_FEATURES)) for r in rows]
    lengths = np.array([len(x) for x in lines])
    return fit_line_field(np.concatenate(lines).astype(float), np.repeat([r["quality"] for r in rows], lengths), lengths)


def with_quality(docs: DataFrame, field: LineField, columns: list[str], found: str = "quality_rules") -> DataFrame:
    """The named columns of ``docs`` and a struct ``found`` with the fields of ``MEASURES``.

    A NULL or empty text has no words and fails. Every row is judged by itself, so
    repeated rows get equal results; an empty table gives an empty one.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(*columns, *({"text"} - {*columns}))
    text_at, names = rows.columns.index("text"), MEASURES.names

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(text_at)):
                measures = judge_texts(part, field)
                struct = pa.StructArray.from_arrays([pa.array(measures[n]) for n in names], names)
                own = batch.slice(part.first_row, part.n).columns[:len(columns)]
                yield pa.RecordBatch.from_arrays([*own, struct], [*columns, found])

    return rows.mapInArrow(judge, StructType([*(docs.schema[c] for c in columns), StructField(found, MEASURES)]))


def quality_rules(spark, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document: which ones the base limits and the line labeller keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    field = train_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_quality(docs, field, ["doc_id"]).select(
        "doc_id", *(f"quality_rules.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                   "base_failed", "kept", "n_content_words")))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    found = "quality of this row"  # a name that no column of the documents has
    judged = with_quality(docs, train_line_field(docs, labels), docs.columns, found)
    return judged.where(f"`{found}`.kept").select(*docs.columns)
