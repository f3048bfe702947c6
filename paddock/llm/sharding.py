"""Weighted rendezvous hashing of record keys over shards.

Every (key, shard) pair has a pseudorandom score, -weight / ln(u) with u drawn
from the hash of both, and a record goes to the shard with the highest score.
A shard's score does not depend on the other shards, so a new shard takes
records only into itself, and each shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import free_names


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of ``key``.  Null keys share one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        # The negated shard number settles equal scores in favour of the lower shard.
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(-shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights)]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best["shard"]).cast("int")


def shard_slots(rows: DataFrame, shard: str, order: Sequence[str], name: str,
                rows_per_chunk: int = 100_000) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is cut into hashed chunks that are numbered side by side: each
    chunk starts where the chunks before it end, so no task holds a whole
    shard.  ``order`` must tell rows apart for a repeatable numbering.
    """
    chunk, count, start = free_names(rows, "chunk", "count", "start")
    chunks = max(1, rows.count() // rows_per_chunk)
    cut = rows.withColumn(chunk, F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(shard).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(shard, chunk).agg(F.count(F.lit(1)).alias(count))
              .select(shard, chunk, F.coalesce(F.sum(count).over(before), F.lit(0)).alias(start)))
    inside = Window.partitionBy(shard, chunk).orderBy(*order)
    return (cut.join(starts, [shard, chunk])
            .withColumn(name, F.col(start) + F.row_number().over(inside) - 1)
            .select(*rows.columns, name))


def shard_documents(docs: DataFrame, shards: int = 24, weights: Sequence[float] | None = None,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 length plus 8 bytes for the id (a null text
    counts as empty), ``slot`` the row's place in its shard, and
    ``grown_shard`` the shard after one more of average weight is added.
    Repeated rows get slots of their own.  Other columns are ignored.
    """
    weights = list(weights or [1.0] * shards)
    if len(weights) != shards:
        raise ValueError("one weight per shard is needed")
    body = F.coalesce(docs[text], F.lit(""))
    placed = docs.select(docs[key].alias("doc_id"), (F.octet_length(body) + 8).cast("long").alias("size"),
                         F.crc32(body.cast("binary")).alias("text_crc32"),
                         rendezvous_shard(docs[key], weights).alias("shard"),
                         rendezvous_shard(docs[key], [*weights, sum(weights) / shards]).alias("grown_shard"))
    numbered = shard_slots(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
