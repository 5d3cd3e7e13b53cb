"""Words, lines and hashes of many texts at once, as numpy arrays over the Arrow buffers.

Texts arrive from Spark as Arrow string columns, whose values lie end to end in one
buffer. The helpers here find words and hash any byte range of that buffer with a few
array operations, so no Python code runs per word. Work is cut into slices of a few
megabytes to bound memory; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# One fixed random 64-bit value per byte value, so that hashes of short words differ in all bits.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words separated by blanks and line ends.
BLANK_SEPARATED = ~WHITESPACE
#: Bytes of words made of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Send at most ``rows`` rows per Arrow batch in this session, since texts can be very long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[name] = table = np.cumprod(table, dtype=np.uint64)
    return table


class PrefixHash:
    """Polynomial hashes (modulo 2**64) of any range of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _power_table("up", _BASE, n + 1)[:n], out=self.sums[1:])
        self.down = _power_table("down", _BASE_INVERSE, n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits, so that any of their bits can pick a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """A slice of texts: their bytes end to end, and where each begins (``bounds``, one more than texts)."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int = 0):
        self.data, self.bounds, self.first_row = data, bounds, first_row
        self.n = len(bounds) - 1

    @classmethod
    def of(cls, texts: list[str | None]) -> Texts:
        return next(slices(pa.array(texts, pa.string()), 1 << 40), cls(np.zeros(0, np.uint8), np.zeros(1, np.int64)))

    def words(self, word_bytes: np.ndarray) -> Words:
        return Words(self, word_bytes)

    def byte_hash(self) -> PrefixHash:
        return PrefixHash(_BYTE_VALUES[self.data])

    def count_between(self, byte_set: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many bytes of ``byte_set`` each range holds."""
        places = np.flatnonzero(byte_set[self.data])
        return np.searchsorted(places, ends) - np.searchsorted(places, starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends (without the line feed) and text numbers of all lines that hold a byte."""
        feeds = np.flatnonzero(self.data == 0x0A)
        starts = np.unique(np.concatenate((self.bounds[:-1], feeds + 1)))
        starts = starts[starts < len(self.data)]
        ends = np.append(starts[1:], len(self.data))[:len(starts)]
        ends = ends - (self.data[ends - 1] == 0x0A)
        text = np.searchsorted(self.bounds, starts, "right") - 1
        held = ends > starts
        return starts[held], ends[held], text[held]


class Words:
    """The words of a slice: byte ranges, and the range of words of each text (``bounds``)."""

    def __init__(self, texts: Texts, word_bytes: np.ndarray):
        inside = word_bytes[texts.data]
        edges = np.empty(len(inside) + 1, bool)
        edges[1:-1] = inside[1:] & inside[:-1]
        edges[0] = edges[-1] = False
        edges[texts.bounds] = False  # a word never runs on into the next text
        self.starts = np.flatnonzero(inside & ~edges[:-1])
        self.ends = np.flatnonzero(inside & ~edges[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        self.n = len(self.starts)

    def text_of(self) -> np.ndarray:
        """The number of each word's text within the slice."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-word array within each text."""
        sums = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(
            values, dtype=None if values.dtype.kind == "f" else np.int64)))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def window_starts(self, size: int) -> np.ndarray:
        """First words of all windows of ``size`` words that stay inside one text."""
        last = np.repeat(self.bounds[1:], self.counts)
        first = np.arange(self.n)
        return first[first + size <= last]


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of about ``limit`` bytes; a NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = column.buffers()[2] if n else None
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first)
        first = last


def pieces(texts: Texts, word_bytes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[Texts, int]]:
    """The slice itself or, if it is one very long text, cuts of it between words; with the number of each one's first text."""
    if texts.n > 1 or len(texts.data) <= 2 * limit:
        yield texts, 0
        return
    at, size = 0, len(texts.data)
    while at < size:
        end = at + limit
        while end < size and word_bytes[texts.data[end - 1]]:
            gap = np.flatnonzero(~word_bytes[texts.data[end:end + limit]])
            end = end + int(gap[0]) + 1 if len(gap) else end + limit
        end = min(end, size)
        yield Texts(texts.data[at:end], np.array([0, end - at])), 0
        at = end
