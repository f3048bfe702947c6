"""Mixing sources to target weights with packed blocks.

The words of each source are laid end to end in a pseudorandom document order
and packed into blocks of fixed length.  Output shards have equally many
slots; how many go to each source is a multinomial draw, taken without
replacement from the whole mix so that every source meets its target exactly
(a multivariate hypergeometric draw).  Each shard derives its own draw by halving
the mix down to itself, so nothing is listed per shard.  The slots of a source are mapped
through a pseudorandom permutation of its block indexes, a new one for each
pass over the source, and joined with the blocks by index.  All draws follow
from a seed, so reruns agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from paddock.llm.common import columns_of, free_names
from paddock.session import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MOST_DRAWN = 10 ** 9  # NumPy draws without replacement from fewer than this


@F.pandas_udf(LongType())
def word_count(text: pd.Series) -> pd.Series:
    """Words of a text given as UTF-8 bytes; none for null."""
    return text.map(lambda t: 0 if t is None else len(t.split())).astype("int64")


def share_out(sizes: Sequence[int], weights: Sequence[float], limit: float = 3.0) -> list[float]:
    """Targets that share out the sum of ``sizes`` by weight.

    No target exceeds ``limit`` times its source's size; what is above goes to
    the other sources by weight, until none is above.
    """
    targets, total, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        above = {i for i in open_ if total * weights[i] / weight > limit * sizes[i]}
        for i in above or open_:
            targets[i] = limit * sizes[i] if above else total * weights[i] / weight
        if not above:
            break
        total -= sum(targets[i] for i in above)
        open_ -= above
    return targets


def _version(source: Column, text: Column) -> Column:
    """Tells rows with the same id apart; a null counts differently from an empty text."""
    return F.xxhash64(source.isNull(), source.cast("string"), text.isNull(), text)


@dataclass(frozen=True)
class Mix:
    """sizes: (doc_id, version, source, size) per document; sources: one row per source
    with its size and target; pieces: the mixed corpus as (shard, source, slot, doc_id,
    version, start, words), one row per part of a document in a block.  The version
    is a hash of source and text, which tells rows with the same id apart."""

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame


def _scramble(value: np.ndarray, key: np.ndarray) -> np.ndarray:
    mixed = (value.astype(np.uint64) + key) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The image of each index in a pseudorandom permutation of range(count) chosen by ``key``.

    A four-round Feistel network permutes the next even power of two; values
    outside the range walk on until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(count, 2)) / 2)).astype(np.uint64)
    mask, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    left = np.ones(len(out), dtype=bool)
    while left.any():
        h, m = half[left], mask[left]
        a, b = out[left] >> h, out[left] & m
        for step in range(4):
            a, b = b, a ^ (_scramble(b, key[left] + np.uint64(step)) & m)
        out[left] = (a << h) | b
        left[left] = out[left] >= count[left].astype(np.uint64)
    return out.astype(np.int64)


def blocks_at(slots: np.ndarray, blocks: int, key: int) -> np.ndarray:
    """The block in each slot: slots beyond the number of blocks start another pass over them."""
    keys = _scramble(np.full(len(slots), key, dtype=np.uint64), (slots // blocks).astype(np.uint64))
    return permuted(slots % blocks, np.full(len(slots), blocks), keys)


def drawn_slots(slots: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(first slot, number of slots) that each source has in ``shard``, of ``slots`` per source in all.

    The shards are halved until one is left.  Each half's share of every source is
    drawn without replacement, seeded by the half's place, so that all shards agree.
    Mixes too large for one draw are halved evenly.
    """
    first, left, low, high = np.zeros_like(slots), slots, 0, shards
    while high - low > 1:
        middle, total = (low + high) // 2, int(left.sum())
        if total < MOST_DRAWN:
            rng = np.random.default_rng([seed, low, high])
            part = rng.multivariate_hypergeometric(left, total * (middle - low) // (high - low), method="marginals")
        else:
            part = left * (middle - low) // (high - low)
        if shard < middle:
            left, high = part, middle
        else:
            first, left, low = first + part, left - part, middle
    return first, left


def _filled_slots(spark: SparkSession, names: Sequence[str | None], slots: Sequence[int], blocks: Sequence[int],
                  slots_per_shard: int, seed: int) -> DataFrame:
    """(shard, source, slot, block) of all slots; every shard is filled on its own."""
    shards = -(-sum(slots) // slots_per_shard)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(number) for batch in batches for number in batch["id"]):
            first, count = drawn_slots(np.array(slots, dtype=np.int64), shards, shard, seed)
            for i in np.flatnonzero(count):
                for start in range(first[i], first[i] + count[i], 8192):
                    run = np.arange(start, min(start + 8192, first[i] + count[i]))
                    yield pd.DataFrame({"shard": shard, "source": pd.Series([names[i]] * len(run), dtype=object),
                                        "slot": run, "block": blocks_at(run, blocks[i], int(i) + seed)})

    numbers = spark.range(0, shards, 1, max(1, min(shards, 20_000)))
    return numbers.mapInPandas(fill, "shard long, source string, slot long, block long")


def _packed(sizes: DataFrame, block_words: int, seed: int, rows_per_chunk: int = 50_000) -> DataFrame:
    """(source, block, doc_id, version, start, words): which words of which documents each block holds."""
    chunks = max(1, sizes.count() // rows_per_chunk)
    rows = sizes.where("size > 0").withColumn("chunk", F.pmod(F.xxhash64("doc_id", "version", F.lit(seed)), F.lit(chunks)))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "chunk").agg(F.sum("size").alias("sum"))
              .select(F.col("source").alias("source_"), F.col("chunk").alias("chunk_"),
                      F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset")))
    inside = (Window.partitionBy("source", "chunk").orderBy("doc_id", "version")
              .rowsBetween(Window.unboundedPreceding, 0))
    laid = (rows.withColumn("upto", F.sum("size").over(inside))
            .join(starts, F.col("source").eqNullSafe(F.col("source_")) & (F.col("chunk") == F.col("chunk_")))
            .withColumn("first", F.col("offset") + F.col("upto") - F.col("size")))
    last = F.col("first") + F.col("size")
    blocks = F.sequence(F.floor(F.col("first") / block_words), F.floor((last - 1) / block_words))
    begin = F.greatest(F.col("first"), F.col("block") * block_words)
    return (laid.select("source", "doc_id", "version", "size", "first", F.explode(blocks).alias("block"))
            .select("source", "block", "doc_id", "version", (begin - F.col("first")).alias("start"),
                    (F.least(last, (F.col("block") + 1) * block_words) - begin).alias("words")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: float = 3.0, block_words: int = 64,
                slots_per_shard: int = 1 << 16, seed: int = 17, key: str = "doc_id", text: str = "text",
                source: str = "source") -> Mix:
    """Mix ``docs`` so that each source makes up its target share of the words.

    Sources ordered by code point (null last) take ``weights`` in turn.  The
    mix is as long as the corpus, and no document is used more than ``limit``
    times (a whole number).  Documents without words take no part.  Rows that
    repeat id, source and text are packed once, and the mix takes the same words of each.
    Only sizes per source pass through the driver.
    """
    sizes = stored(docs.select(docs[key].alias("doc_id"), _version(docs[source], docs[text]).alias("version"),
                               docs[source].cast("string").alias("source"),
                               word_count(docs[text].cast("binary")).alias("size")), "mix-sizes")
    packed_once = stored(sizes.groupBy(*sizes.columns).agg(F.count(F.lit(1)).alias("copies")), "mix-documents")
    sums = {r["source"]: r for r in packed_once.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("size"), F.sum("size").alias("packed")).collect()}
    names = sorted(n for n in sums if n is not None) + ([None] if None in sums else [])
    size = [sums[n]["size"] for n in names]
    target = share_out(size, [weights[i % len(weights)] for i in range(len(names))], limit)
    blocks = [-(-sums[n]["packed"] // block_words) for n in names]
    slots = [min(int(limit) * b, round(t / s * b)) if s else 0 for t, s, b in zip(target, size, blocks)]

    spark = docs.sparkSession
    taken = _filled_slots(spark, names, slots, blocks, slots_per_shard, seed)
    packed = _packed(packed_once, block_words, seed).withColumnRenamed("source", "source_").withColumnRenamed("block", "block_")
    # Spark takes the slots for as few as the shards they unfold from, so it is told not to broadcast them.
    pieces = (taken.hint("merge").join(packed, F.col("source").eqNullSafe(F.col("source_")) & (F.col("block") == F.col("block_")))
              .select("shard", "source", "slot", "doc_id", "version", "start", "words"))
    table = spark.createDataFrame(list(zip(names, size, target)), "source string, source_size long, target double")
    return Mix(sizes, table, pieces)


def words_taken(mix: Mix) -> DataFrame:
    """(doc_id, size, source_size, target, taken) per document: how many of its words the mix takes."""
    used = (mix.pieces.groupBy(F.col("doc_id").alias("used_id"), F.col("version").alias("used_version"))
            .agg(F.sum("words").alias("taken")))
    sources = mix.sources.withColumnRenamed("source", "source_")
    return (mix.sizes.join(used, F.col("doc_id").eqNullSafe(F.col("used_id")) & (F.col("version") == F.col("used_version")), "left")
            .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("source_")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


@F.pandas_udf(ArrayType(StringType()))
def _cut(texts: pd.Series, parts: pd.Series) -> pd.Series:
    out = []
    for text, wanted in zip(texts, parts):
        spans = [m.span() for m in WORD.finditer(text)]
        out.append([text if p["words"] == len(spans) else
                    text[spans[p["start"]][0]:spans[p["start"] + p["words"] - 1][1]] for p in wanted])
    return pd.Series(out)


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    length: str = "n_chars", **options) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: one row per piece of a
    document in a block, whose text is that piece (the whole text where a block
    holds all of it) and whose ``length`` column, if there is one, its code points.

    Options are those of ``mix_sources``.
    """
    owner, version, parts, piece = free_names(docs, "owner", "version", "parts", "piece")
    pieces = mix_sources(docs, key=key, text=text, source=source, **options).pieces
    per_document = (pieces.groupBy(F.col("doc_id").alias(owner), F.col("version").alias(version))
                    .agg(F.array_sort(F.collect_list(F.struct("shard", "slot", "start", "words"))).alias(parts)))
    same = docs[key].eqNullSafe(F.col(owner)) & (_version(docs[source], docs[text]) == F.col(version))
    cut = (docs.join(per_document, same)
           .withColumn(piece, F.explode(_cut(F.col(text), F.col(parts)))))
    values: dict[str, Column] = {text: F.col(piece), length: F.length(piece).cast("long")}
    return cut.select(*[values[c].alias(c) if c in values else kept for c, kept in zip(docs.columns, columns_of(docs))])
