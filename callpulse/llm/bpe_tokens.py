"""Byte-level BPE token ids of texts, and bytes back from ids.

The tiktoken library does the merging, with a local file of ranks that the driver reads and
broadcasts. Texts are first cut wherever white space follows another character: the split
pattern always ends a match there, so the pieces' ids, end to end, are those of the whole text.
That keeps memory small on long texts, lets common pieces be encoded once, and spares the
library very long runs of white space, on which its pattern matcher overflows its stack.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from callpulse.llm.textbatch import small_batches

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How a text is split before the merges; the rank files were made with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 1 << 20  # characters cut into pieces at once
LONG_SPACE = 5000  # characters of white space from which a run is encoded by itself
REMEMBERED = 1 << 19  # short pieces whose ids a worker keeps, about 100 MB
# What \s stands for in the split pattern; Python's own has a few control characters more.
_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")


class Encoder(dict):
    """Token ids, as bytes of 32-bit numbers, of pieces of text; the ids of short pieces are kept."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.library = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self.single = tiktoken.Encoding("single", pat_str="(?s:.+)", mergeable_ranks=merges, special_tokens={})  # a text is one match
        self.known = np.zeros(self.library.max_token_value + 1, bool)
        self.known[list(merges.values())] = True

    def __missing__(self, piece: str) -> bytes:
        space = len(piece) - len(piece.lstrip(_SPACE))
        if space < LONG_SPACE:
            ids = self.library.encode_ordinary(piece)
        else:
            # A run of white space is one match, but for the last character before a word.
            cut = space - (space < len(piece))
            ids = self.single.encode_ordinary(piece[:cut]) + self.library.encode_ordinary(piece[cut:])
        made = np.array(ids, np.int32).tobytes()
        if len(piece) <= 50:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = made
        return made

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text, as the library gives them without special tokens."""
        parts, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + BLOCK)
            end = cut.start() if cut else len(text)
            parts += map(self.__getitem__, _PIECES.findall(text, at, end))
            parts, at = [b"".join(parts)], end
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the known ids among ``ids``, end to end."""
        ids = ids[(ids >= 0) & (ids < len(self.known))]
        return self.library.decode_bytes(ids[self.known[ids]].tolist())


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """The encoder of a file of ranks, built once in each process."""
    return Encoder(ranks)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file ``name`` of a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _with_column(docs: DataFrame, column: str, into: str, kind: DataType, convert) -> DataFrame:
    """``docs`` with ``into``, made by ``convert`` (an Arrow array to Arrow arrays, end to end) from ``column``."""
    small_batches(docs.sparkSession)
    own = [c for c in docs.columns if c.lower() != into.lower()]
    source = "source of the converted column"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for made in convert(batch.column(len(own))):
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(first, len(made)) for k in range(len(own))), made], [*own, into])
                first += len(made)

    rows = docs.select(*(F.col(f"`{c}`") for c in own), F.col(f"`{column}`").alias(source))
    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField(into, kind)]))


def encode_texts(docs: DataFrame, ranks: bytes, column: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``into``, which replaces a column of that name.

    NULL and empty texts get an empty list, repeated rows equal ones. Bytes that are no UTF-8
    are read as U+FFFD. Give ``into`` the name of the text column to put the ids in its place.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one file of ranks, about a megabyte

    def convert(texts: pa.Array) -> Iterator[pa.Array]:
        for text in texts.cast(pa.binary()):
            ids = encoder(shared.value).encode((text.as_py() or b"").decode("utf-8", "replace"))
            yield pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids))

    return _with_column(docs, column, into, ArrayType(IntegerType()), functools.partial(_gathered, convert))


def decode_ids(docs: DataFrame, ranks: bytes, column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each list of token ids stands for in ``into``.

    The bytes are those of the tokens end to end, also where a token ends inside a character.
    A NULL list gives no bytes, and neither do NULL or unknown ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def convert(lists: pa.Array) -> Iterator[pa.Array]:
        for ids in lists:
            ids = ids.values.drop_null().to_numpy() if ids.is_valid else np.zeros(0, np.int32)
            yield pa.array([encoder(shared.value).decode(ids)], pa.binary())

    return _with_column(docs, column, into, BinaryType(), functools.partial(_gathered, convert))


def _gathered(convert, column: pa.Array, limit: int = 8 << 20) -> Iterator[pa.Array]:
    """The arrays of ``convert``, joined to arrays of about ``limit`` bytes."""
    held, size = [], 0
    for made in convert(column):
        held.append(made)
        size += made.nbytes
        if size >= limit:
            yield pa.concat_arrays(held)
            held, size = [], 0
    if held:
        yield pa.concat_arrays(held)


def token_digests(spark, sf_dir: str) -> DataFrame:
    """How many tokens every document has, with digests of their ids and of the bytes they decode to."""
    ranks = read_ranks()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, ranks, into="text").select(
        "doc_id", F.size("text").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("text").cast("array<string>"), " "), 256).alias("ids_sha256"), "text")
    return decode_ids(encoded, ranks, "text", "text").select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
