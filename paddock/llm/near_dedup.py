"""Near-duplicate detection with circulant MinHash.

One permutation scatters a document's word shingles over a table of slots, and
one second permutation, shifted circularly by k, gives the k-th signature
coordinate.  Bands of coordinates put similar documents into common buckets.
In each bucket every document is compared with the bucket's smallest id.  Where
that leaves members in different groups, all are compared with the likely
original among them, and pairs that these overlaps do not rule out are compared
too.  So groups of thousands of copies never expand into all pairs, and no pair
of a bucket that could still join two groups is left out.  Links are confirmed on the full
shingle sets; connected documents form one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import columns_of
from paddock.operators.graph import min_label_components
from paddock.session import stored

SLOTS = 1 << 20  # table size of the two permutations; much larger than a document's shingle set
BANDS, BAND_ROWS = 30, 5  # finds a pair of similarity 0.8 with probability 0.99999
SEED = 20


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and every circular run of BANDS * BAND_ROWS values of the shifted one."""
    rng = np.random.default_rng(SEED)
    scatter, shifted = rng.permutation(SLOTS), rng.permutation(SLOTS).astype(np.int32)
    width = BANDS * BAND_ROWS
    runs = np.lib.stride_tricks.sliding_window_view(np.concatenate([shifted, shifted[:width - 1]]), width)
    return scatter, runs


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words of a UTF-8 text.

    A-Z count as a-z and words are separated by ASCII white space.  A shorter
    text is one shingle; a text without words has none.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), dtype=np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    runs = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        runs = _mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count])
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of a non-empty shingle set."""
    scatter, runs = _permutations()
    places = scatter[(shingles % np.uint64(SLOTS)).astype(np.int64)]
    best = runs[places[:4096]].min(axis=0)
    for start in range(4096, len(places), 4096):
        best = np.minimum(best, runs[places[start:start + 4096]].min(axis=0))
    return best


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    multipliers = _mixed(np.arange(1, BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    for batch in batches:
        sizes, digests, bands = [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py(), words)
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None)
                bands.append(None)
                continue
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            rows = signature(shingles).reshape(BANDS, BAND_ROWS).astype(np.uint64)
            bands.append(_mixed((rows * multipliers).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "bands"])


def _compared(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Pairs (a, n_a, b, n_b) with what their full shingle sets share: ``common``
    counts the shared shingles and ``other`` holds those of b that a lacks."""
    @F.pandas_udf("common long, other array<long>")
    def compare(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        out, last, shingles = [], None, None
        for a, b in zip(left, right):
            if last is None or a != last:
                last, shingles = a, shingle_set(a, words)
            theirs = shingle_set(b, words)
            other = np.setdiff1d(theirs, shingles, assume_unique=True)
            out.append((len(theirs) - len(other), other.view(np.int64)))
        return pd.DataFrame(out, columns=["common", "other"])

    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "n_a", "b", "n_b", compare("text_a", "text_b").alias("both")).select(
        "a", "n_a", "b", "n_b", "both.*")


def _similar(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether ``common`` shingles are at least ``percent`` % of the union of two sets."""
    return (100 + percent) * common >= percent * (n_a + n_b)


def _links(compared: DataFrame, percent: int) -> DataFrame:
    return compared.where(_similar(F.col("common"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _groups(links: DataFrame) -> DataFrame:
    """(node, component) of all linked documents."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("group"))
    return min_label_components(ends)


def _still_split(rows: DataFrame, within: str, groups: DataFrame) -> DataFrame:
    """``rows`` of each ``within`` whose documents are not all in one group yet, with their ``component``."""
    labelled = (rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    split = (labelled.groupBy(within).agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select(within))
    return labelled.join(split, within, "left_semi")


def _popularity(texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, popularity): in how many of ``texts`` the shingles of each text are found, summed up."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shingles = shingle_set(batch.column(1)[i].as_py(), words).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(shingles), i))), pa.array(shingles)],
                    names=["doc_id", "shingle"])

    key = texts.schema["doc_id"].dataType.simpleString()
    shingles = texts.select("doc_id", "text").mapInArrow(explode, f"doc_id {key}, shingle long")
    spread = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    return shingles.join(spread, "shingle").groupBy("doc_id").agg(F.sum("texts").alias("popularity"))


def _possible_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, n_a, b, n_b) of ungrouped ``members`` of one original that can still be similar enough.

    Two members share at most the smaller of their overlaps with the original,
    plus what they have in common outside it.  Most pairs have nothing in common
    there, and only those with large overlaps remain of them; the others are
    found by the rarest shingles that they share.
    """
    apart = ((F.col("x.original") == F.col("y.original")) & (F.col("x.doc_id") < F.col("y.doc_id"))
             & (F.col("x.component") != F.col("y.component")))
    overlap = F.least("x.common", "y.common")
    pair = [F.col("x.doc_id").alias("a"), F.col("x.n").alias("n_a"), F.col("y.doc_id").alias("b"), F.col("y.n").alias("n_b")]
    smallest = members.groupBy("original").agg(F.min("n").alias("least"))
    large = members.join(smallest, "original").where(_similar(F.col("common"), F.col("n"), F.col("least"), percent))
    inside = (large.alias("x").join(large.alias("y"), apart & _similar(overlap, F.col("x.n"), F.col("y.n"), percent))
              .select(*pair))
    outside = members.select("original", "doc_id", "n", "common", "component", F.explode("other").alias("shingle"))
    shared = (outside.groupBy("original", "shingle")
              .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("holders"))
              .where("low != high").select("original", "shingle", "holders"))
    # Rarest first; ``left`` counts a member's shingles from this one on.  Two members first meet at the rarest
    # shingle that they share, and share no more than either has left there.  So a member's most common shingles,
    # where too few are left for any partner, need no comparison.
    rarest_last = Window.partitionBy("original", "doc_id").orderBy(F.desc("holders"), F.desc("shingle"))
    ranked = (outside.join(shared, ["original", "shingle"]).withColumn("left", F.row_number().over(rarest_last))
              .where(100 * (F.col("common") + F.col("left")) >= percent * F.col("n")))
    enough = _similar(overlap + F.least("x.left", "y.left"), F.col("x.n"), F.col("y.n"), percent)
    x, y = ranked.alias("x"), ranked.alias("y")
    meeting = x.join(y, apart & (F.col("x.shingle") == F.col("y.shingle")) & enough).select(*pair)
    return inside.unionByName(meeting).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents whose sets of ``words``-word shingles are ``percent`` % similar
    (intersection over union) are linked; ``component_id`` is the smallest id
    that links lead to, and that document is kept.  Null and empty texts are
    linked with nothing.  Ids must tell documents apart: the links of rows that
    repeat an id count for all of them.  Rows
    without an id are kept and have no component.  Other columns are ignored.
    """
    schema = f"doc_id {docs.schema[key].dataType.simpleString()}, n_shingles long, digest binary, bands array<long>"
    body = docs.select(docs[key].alias("doc_id"), docs[text].cast("binary").alias("text"))
    sketches = stored(body.mapInArrow(lambda batches: _sketches(batches, words), schema), "near-sketches")

    # Equal shingle sets are one class, represented by its smallest id.
    has_id = sketches.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    classes = has_id.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    heads = stored(has_id.join(classes, ["digest", "doc_id"], "left_semi")
                   .select("doc_id", "n_shingles", F.explode("bands").alias("bucket")), "near-buckets")
    hubs = (heads.groupBy("bucket").agg(F.min(F.struct("doc_id", "n_shingles")).alias("hub"),
                                        F.count(F.lit(1)).alias("members")).where("members > 1"))
    in_bucket = stored(heads.join(hubs, "bucket").where("doc_id != hub.doc_id"), "near-members")
    with_hub = in_bucket.select(F.col("hub.doc_id").alias("a"), F.col("hub.n_shingles").alias("n_a"),
                                F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b")).distinct()
    sizes_fit = _similar(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b"), percent)
    involved = in_bucket.select(F.explode(F.array("doc_id", "hub.doc_id")).alias("doc_id")).distinct()
    texts = stored(body.join(involved, "doc_id"), "near-texts")
    links = stored(_links(_compared(with_hub.where(sizes_fit), texts, words), percent), "near-links")
    groups = _groups(links)

    # Buckets whose members are in different groups after that: compare all with
    # the likely original, the one whose shingles are the most common among them.
    crowded = in_bucket.where("members > 2")
    everyone = crowded.select("bucket", "doc_id", "n_shingles").unionByName(
        crowded.select("bucket", "hub.doc_id", "hub.n_shingles").distinct())
    open_ = stored(_still_split(everyone, "bucket", groups), "near-open")
    if not open_.isEmpty():
        popularity = _popularity(texts.join(open_.select("doc_id").distinct(), "doc_id", "left_semi"), words)
        ranked = open_.join(popularity, "doc_id")
        best = ranked.groupBy("bucket").agg(F.min(F.struct(
            (-F.col("popularity")).alias("order"), "doc_id", "n_shingles")).alias("hub"))
        # The original need not be in every bucket: take the best that any member has met elsewhere.
        met = ranked.join(best, "bucket").groupBy("doc_id").agg(F.min("hub").alias("hub"))
        originals = ranked.join(met, "doc_id").groupBy("bucket").agg(F.min("hub").alias("hub"))
        pairs = (ranked.join(originals, "bucket").where("doc_id != hub.doc_id")
                 .select(F.col("hub.doc_id").alias("a"), F.col("hub.n_shingles").alias("n_a"),
                         F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b")).distinct())
        compared = stored(_compared(pairs, texts, words), "near-compared")
        links = links.unionByName(_links(compared, percent))
        groups = _groups(links)
        members = compared.select(F.col("a").alias("original"), F.col("b").alias("doc_id"), F.col("n_b").alias("n"),
                                  "common", "other")
        possible = _possible_pairs(stored(_still_split(members, "original", groups), "near-open"), percent)
        more = stored(_links(_compared(possible, texts, words), percent), "near-links")
        if not more.isEmpty():
            groups = _groups(links.unionByName(more))

    members = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("class_component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "digest").join(members, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the near-duplicates that another document stands for, columns unchanged.

    Of rows that repeat an id, all stay if one of them does.
    """
    dropped = (near_duplicates(docs, key=key, **options).groupBy(F.col("doc_id").alias(key))
               .agg(F.max("kept").alias("stays")).where("NOT stays").select(key))
    return docs.join(dropped, key, "left_anti").select(*columns_of(docs))
