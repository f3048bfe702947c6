"""Vector compression: every vector becomes one codebook index per part.

Vectors are cut into equal parts, and each part position gets a codebook by
Lloyd's algorithm.  The parts live with their owners: rows are partitioned by
(position, entry, salt), so that the members of one codebook entry sit
together and a crowded entry is spread over its salts.  Owners sum up the
members that live with them, which gives the next codebook, and find the
entries that the members belong to then.  Only parts that change their entry
are shuffled to a new owner; all others stay in the file that they are in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.integer_vectors import matrix, usable_vectors, whole_components
from paddock.session import stored

MEMBER = "position INT, owner INT, salt INT, entry INT, part ARRAY<BIGINT>"


def nearest_entries(parts: np.ndarray, positions: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part in its position's codebook and the squared distance to it.

    ``books`` has the shape (positions, entries, width); of equally near
    entries the lowest index counts.
    """
    best = np.zeros(len(parts), dtype=np.int32)
    least = np.full(len(parts), np.iinfo(np.int64).max)
    for entry in range(books.shape[1]):
        distance = ((parts - books[positions, entry]) ** 2).sum(axis=1)
        closer = distance < least
        best[closer] = entry
        least[closer] = distance[closer]
    return best, least


def _first_books(vectors: DataFrame, dimensions: int, positions: int, entries: int) -> np.ndarray:
    """Codebooks made of the parts of the vectors with the smallest ids."""
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "whole").limit(entries).collect()
    whole = np.array([row["whole"] for row in first], dtype=np.int64).reshape(len(first), dimensions)
    return whole.reshape(len(first), positions, dimensions // positions).transpose(1, 0, 2)


def _dealt_to_owners(vectors: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """Every part of every vector with the entry it starts at, in one shuffle."""
    positions, _, width = books.shape

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = matrix(batch["whole"], positions * width).reshape(-1, width)
            position = np.tile(np.arange(positions, dtype=np.int32), len(batch))
            entry, _ = nearest_entries(parts, position, books)
            yield pd.DataFrame({"position": position, "owner": entry, "salt": np.repeat(batch["salt"], positions),
                                "entry": entry, "part": list(parts)})

    salted = vectors.select("whole", F.pmod(F.hash("id", "whole"), F.lit(salts)).alias("salt"))
    return salted.mapInPandas(cut, MEMBER).repartition("position", "owner", "salt")


def _reassigned(members: DataFrame, books: np.ndarray) -> DataFrame:
    """Members with the entry nearest to them now; each stays in its task."""
    width = books.shape[2]

    def reassign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["entry"], _ = nearest_entries(matrix(batch["part"], width), batch["position"].to_numpy(), books)
            yield batch

    return members.mapInPandas(reassign, MEMBER)


def _moved_to_owners(members: DataFrame) -> DataFrame:
    """Members at the owner of their entry; only those that changed entry are shuffled."""
    stay = members.where(F.col("owner") == F.col("entry"))
    leave = members.where(F.col("owner") != F.col("entry")).withColumn("owner", F.col("entry"))
    return stay.unionByName(leave.repartition("position", "owner", "salt"))


def _updated_books(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the rounded-down mean of its members; entries without members stay."""
    sums = [F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(books.shape[2])]
    updated = books.copy()
    # One row per codebook entry reaches the driver.
    for position, entry, count, *total in (
            members.groupBy("position", "entry").agg(F.count(F.lit(1)), *sums).collect()):
        updated[position, entry] = [s // count for s in total]
    return updated


def fit_codebooks(vectors: DataFrame, dimensions: int = 64, positions: int = 8, entries: int = 16,
                  rounds: int = 6, salts: int = 64) -> np.ndarray:
    """Codebooks of shape (positions, entries, width) from rows of (id, whole), the vector in whole numbers.

    They start as the parts of the ``entries`` vectors with the smallest ids
    (fewer vectors give fewer entries).  Each round assigns every part to the
    nearest entry and replaces entries by the mean of their members.
    """
    books = _first_books(vectors, dimensions, positions, entries)
    if books.size == 0:
        return books
    members = stored(_dealt_to_owners(vectors, books, salts), "codebook-members")
    for remaining in reversed(range(rounds)):
        updated = _updated_books(members, books)
        if np.array_equal(updated, books):  # no later round can change anything
            break
        books = updated
        if remaining:
            members = stored(_reassigned(_moved_to_owners(members), books), "codebook-members")
    return books


def compress_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     scale: int = 4096, dimensions: int = 64, positions: int = 8, entries: int = 16,
                     rounds: int = 6) -> DataFrame:
    """(key, code, error, label_error, codebooks_sha256) of every usable vector.

    Components become whole numbers, floor(scale * x).  ``code`` has two hex
    digits per part, ``error`` is the squared distance to the coded vector and
    ``label_error`` its sum over the rows with the same label (nulls count as
    one label).  Vectors that are null, of another length or hold a null or
    non-finite component are left out.  Rows with repeated ids or vectors each
    get their own result; an empty table gives an empty one.  Other columns
    are ignored.
    """
    kept = usable_vectors(rows, vector, dimensions)
    kept = stored(kept.select(kept[key].alias("id"), kept[label].alias("group"),
                              whole_components(kept[vector], scale).alias("whole")), "whole-vectors")
    books = fit_codebooks(kept.select("id", "whole"), dimensions, positions, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = matrix(batch["whole"], dimensions).reshape(-1, dimensions // positions)
            entry, distance = nearest_entries(parts, np.tile(np.arange(positions), len(batch)), books)
            batch["code"] = [row.astype(np.uint8).tobytes().hex() for row in entry.reshape(-1, positions)]
            batch["error"] = distance.reshape(-1, positions).sum(axis=1)
            yield batch[["id", "group", "code", "error"]]

    types = dict(kept.dtypes)
    coded = stored(kept.mapInPandas(
        encode, f"id {types['id']}, group {types['group']}, code STRING, error BIGINT"), "vector-codes")
    totals = coded.groupBy(F.col("group").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("group").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
