"""Byte-level BPE encoding and decoding as a monoid tree reduction.

The encoding of a text is reduced from the encodings of its halves.  Halves
are encoded on their own, and a join re-encodes a window around the seam that
grows until both its ends are places where the split pattern always starts a
new piece, whatever surrounds them: between a non-blank and a blank
character, or between a letter or digit and a following symbol.  Pieces are
encoded separately, so all tokens outside that window are final.  Decoding
concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The character before such a position always ends a piece of SPLIT.
SEAM = regex.compile(r"(?<=\S)(?=\s)|(?<=[\p{L}\p{N}])(?=[^\s\p{L}\p{N}])")
LEAF_CHARS = 512  # shorter than most documents


class BytePairCodec:
    """Encodes and decodes whole texts with one vocabulary of byte-string ranks."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self._leaf = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str, leaf: int = LEAF_CHARS) -> list[int]:
        """The token ids of ``text``, pieces of the split pattern encoded separately."""
        return self._encode(text, 0, len(text), max(1, leaf))

    def _encode(self, text: str, start: int, end: int, leaf: int) -> list[int]:
        if end - start <= leaf:
            return self._leaf.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle, leaf), self._encode(text, middle, end, leaf)
        low, high = self._window(text, start, middle, end)
        return [*self._without(left, text[low:middle], -1), *self._leaf.encode_ordinary(text[low:high]),
                *self._without(right, text[middle:high], 0)]

    @staticmethod
    def _window(text: str, start: int, middle: int, end: int) -> tuple[int, int]:
        """The stretch around ``middle`` to encode again, from seam to seam or the stretch's ends."""
        reach = 16
        while True:
            low = max(start, middle - reach)
            seams = [m.start() for m in SEAM.finditer(text, low, middle) if low < m.start() < middle]
            if seams or low == start:
                low = seams[-1] if seams else start
                break
            reach *= 2
        reach = 16
        while True:
            high = min(end, middle + reach)
            found = next((m.start() for m in SEAM.finditer(text, middle, high) if middle < m.start() < high), None)
            if found is not None or high == end:
                return low, end if found is None else found
            reach *= 2

    def _without(self, ids: list[int], text: str, side: int) -> list[int]:
        """``ids`` less the tokens at one side that spell ``text``."""
        left, taken = len(text.encode()), 0
        while left > 0:
            left -= len(self._bytes[ids[side - taken if side else taken]])
            taken += 1
        if not taken:
            return ids
        return ids[:-taken] if side else ids[taken:]

    def decode(self, ids, leaf: int = LEAF_CHARS) -> bytes:
        """The bytes that ``ids`` spell."""
        if len(ids) <= max(1, leaf):
            return b"".join(map(self._bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle], leaf) + self.decode(ids[middle:], leaf)


@lru_cache(maxsize=2)
def codec(ranks_file: bytes) -> BytePairCodec:
    """One codec per worker process and vocabulary."""
    return BytePairCodec(ranks_file)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file (under 1 MB for 50,000 tokens) from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_column(text: Column, ranks_file: bytes) -> Column:
    """The token ids of each text; a null text counts as empty."""
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = codec(ranks_file)
        return pd.Series([np.array(encoder.encode(t or ""), dtype=np.int32) for t in texts])

    return encode(text)


def decode_column(ids: Column, ranks_file: bytes) -> Column:
    """The bytes that each array of token ids spells; null for null."""
    @F.pandas_udf("binary")
    def decode(arrays: pd.Series) -> pd.Series:
        decoder = codec(ranks_file)
        return pd.Series([None if a is None else decoder.decode(a.tolist()) for a in arrays])

    return decode(ids)


def encode_documents(docs: DataFrame, ranks_file: bytes, text: str = "text", name: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every text in a new column ``name``, which must be free."""
    if name.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the table already has a column {name}")
    place = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(ranks_file)
        for batch in batches:
            # Small parts, so that a worker holds the ids of few texts at once.
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                ids = [np.array(encoder.encode(t.as_py() or ""), dtype=np.int32) for t in part.column(place)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, np.concatenate(ids))], names=[*part.schema.names, "ids"])

    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    schema = StructType([*numbered.schema.fields, StructField("ids", ArrayType(IntegerType()))])
    return numbered.mapInArrow(encode, schema).toDF(*docs.columns, name)


def token_digests(ids: Column, ranks_file: bytes) -> Column:
    """(n_tokens, ids_sha256, decoded_sha256): digests of the ids as little-endian
    unsigned 32-bit integers and of the bytes they decode to."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(arrays: pd.Series) -> pd.DataFrame:
        decoder = codec(ranks_file)
        return pd.DataFrame([(len(a), hashlib.sha256(np.asarray(a, dtype="<u4").tobytes()).hexdigest(),
                              hashlib.sha256(decoder.decode(a.tolist())).hexdigest()) for a in arrays],
                            columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(ids)
