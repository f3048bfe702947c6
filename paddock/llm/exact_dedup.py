"""Exact deduplication with a Bloom filter of repeated hashes.

The first pass counts how many rows hit each cell of a hash table and packs
the cells hit more than once into a blocked Bloom filter.  The second pass
tests every row against that filter: a row with a cell of its own is unique
and passes straight through, and only the possibly repeated rows are shuffled
and compared by their full digest.  A false positive costs a little
shuffling and never changes a result.

Texts are equal when they are identical after lower-casing A-Z.  A null text
equals the empty text.  Of equal texts the row with the largest id stays;
rows without an id lose to rows with one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import columns_of, free_names, lower_ascii
from paddock.session import stored

BLOCK_BITS = 32768  # bits in one bitmap of Spark's bitmap aggregation
PROBES = 2


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text after lower-casing A-Z; null counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


def _block(digest: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(blocks))


def _bit(digest: Column, probe: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(probe)), F.lit(BLOCK_BITS))


def repeat_filter(digests: DataFrame, digest: str, bits_per_row: int = 16,
                  max_bits: int = 1 << 28) -> tuple[DataFrame, int]:
    """(block, bitmap) rows of the cells that two or more rows hit, and the number of blocks.

    The filter has ``bits_per_row`` bits per row and never more than
    ``max_bits`` (32 MB), so it can always be broadcast.  With more rows than
    that suits, more rows count as possibly repeated and results stay exact.
    """
    blocks = max(1, min(max_bits, digests.count() * bits_per_row) // BLOCK_BITS)
    name = F.col(digest)
    cells = digests.select(_block(name, blocks).alias("block"),
                           F.explode(F.array(*[_bit(name, p) for p in range(PROBES)])).alias("bit"))
    return (cells.groupBy("block", "bit").agg(F.count(F.lit(1)).alias("hits"))
            .where("hits > 1")
            .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))), blocks


def mark_possible_repeats(rows: DataFrame, digest: str, repeats: DataFrame, blocks: int,
                          name: str) -> DataFrame:
    """Add ``name``: whether another row may have the same digest."""
    block, bitmap = free_names(rows, "block", "bitmap")
    looked_up = F.broadcast(repeats.select(F.col("block").alias(block), F.col("bitmap").alias(bitmap)))

    def is_set(probe: int) -> Column:
        bit = _bit(F.col(digest), probe)
        byte = F.substring(F.col(bitmap), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(bit, F.lit(8)).cast("int")) == 1

    hit = F.lit(True)
    for probe in range(PROBES):
        hit = hit & is_set(probe)
    return (rows.withColumn(block, _block(F.col(digest), blocks)).join(looked_up, block, "left")
            .withColumn(name, F.col(bitmap).isNotNull() & F.coalesce(hit, F.lit(False)))
            .drop(block, bitmap))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the id of the row that stays for this text.  Rows that
    repeat both id and text carry the same decision.  An empty table gives an
    empty result; other columns are ignored.
    """
    digests = stored(docs.select(docs[key].alias("doc_id"), text_digest(docs[text]).alias("text_sha256")),
                     "text-digests")
    repeats, blocks = repeat_filter(digests, "text_sha256")
    marked = mark_possible_repeats(digests, "text_sha256", repeats, blocks, "possible")
    alone = marked.where("NOT possible").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    possible = marked.where("possible").select("doc_id", "text_sha256")
    groups = possible.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                                 F.count(F.lit(1)).alias("group_size"))
    together = possible.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return alone.unionByName(together).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged.

    Unique rows are never shuffled: possible repeats are stored apart before
    they are compared.  Of rows that repeat both id and text one stays.
    """
    digest, possible, keep, of = free_names(docs, "digest", "possible", "keep", "digest_of")
    hashed = docs.withColumn(digest, text_digest(docs[text]))
    repeats, blocks = repeat_filter(stored(hashed.select(digest), "text-digests"), digest)
    marked = mark_possible_repeats(hashed, digest, repeats, blocks, possible)
    # Without this the optimizer would move the join below the filter, to all rows.
    again = stored(marked.where(F.col(possible)), "possible-repeats")
    keepers = again.groupBy(F.col(digest).alias(of)).agg(F.max(again[key]).alias(keep))
    stays = (again.join(keepers, (F.col(digest) == F.col(of)) & again[key].eqNullSafe(F.col(keep)), "left_semi")
             .dropDuplicates([digest]))
    return marked.where(~F.col(possible)).select(*columns_of(docs)).unionByName(stays.select(*columns_of(docs)))
