"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by a few Gaussian projections, each cut into slots of
equal width.  A query visits the cells of every table in the order in which
its near neighbours are expected there, until the expected share of them is
covered; candidates from all tables are merged and ranked by exact distance.
How far neighbours stray from a query's projection is measured on a bounded
sample.  The number of cells follows the number of vectors, from 16 cells on.

Vectors that meet in a cell are compared in blocks, so neither a crowded cell
nor many queries end up in one task.  Queries that met too few vectors search again
in coarser cells, which ignore half of the projections each time, and in the
end among all vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import stored

SLOTS = 4  # slots per projection; outlying values fall into the outermost ones
LEAST_PROJECTIONS = 2  # small tables are hashed too


@dataclass(frozen=True)
class HashTables:
    """Projections and offsets of all tables, and how a near neighbour's projection follows from a query's."""

    centre: np.ndarray
    projections: list[np.ndarray]
    offsets: list[np.ndarray]
    width: float
    slope: float
    spread: float

    def slots(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        values = (vectors - self.centre) @ self.projections[table] + self.offsets[table]
        return values, np.clip(np.floor(values / self.width), -SLOTS // 2, SLOTS // 2 - 1).astype(np.int64) + SLOTS // 2

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        slots = self.slots(vectors, table)[1]
        return slots @ (SLOTS ** np.arange(slots.shape[1], dtype=np.int64))

    def probes(self, vector: np.ndarray, table: int, share: float) -> np.ndarray:
        """The cells to visit for ``vector``, likeliest first, that together cover ``share`` of its neighbours."""
        values = self.slots(vector[None, :], table)[0][0]
        edges = np.arange(1, SLOTS) * self.width - SLOTS // 2 * self.width
        cells, chances = np.zeros(1, dtype=np.int64), np.ones(1)
        lost = (1 - share) / max(1, len(values))
        for i, value in enumerate(values):
            expected = self.slope * (value - self.offsets[table][i]) + self.offsets[table][i]
            below = [0.5 * (1 + math.erf((e - expected) / (self.spread * math.sqrt(2)))) for e in edges]
            chance = np.diff([0.0, *below, 1.0])
            cells = (cells[:, None] + np.arange(SLOTS) * SLOTS ** i).ravel()
            chances = (chances[:, None] * chance).ravel()
            order = np.argsort(-chances, kind="stable")
            covered = np.cumsum(chances[order]) / chances.sum()
            keep = order[:np.searchsorted(covered, 1 - lost) + 1]
            cells, chances = cells[keep], chances[keep]
        return cells


def fit_tables(sample: np.ndarray, vectors: int, tables: int, rows_per_cell: int, neighbours: int,
               seed: int) -> HashTables:
    """Draw the hash functions for ``vectors`` vectors like those of ``sample``."""
    rng, centre = np.random.default_rng(seed), sample.mean(axis=0)
    x = sample - centre
    scale = math.sqrt(max(float((x * x).sum(axis=1).mean()), 1e-300))
    dots, squares = x @ x.T, (x * x).sum(axis=1)
    distance = squares[:, None] + squares[None, :] - 2 * dots
    np.fill_diagonal(distance, np.inf)
    near = np.argsort(distance, axis=1)[:, :max(1, min(neighbours, len(x) - 1))]
    slope = float(np.take_along_axis(dots, near, 1).mean() / scale ** 2)
    strays = x[near] - slope * x[:, None, :]
    spread = max(math.sqrt(float((strays ** 2).sum(axis=2).mean())), 1e-9 * scale)
    count = max(LEAST_PROJECTIONS, round(math.log(max(1, vectors / rows_per_cell), SLOTS)))
    width = 1.2 * scale
    return HashTables(centre, [rng.normal(size=(x.shape[1], count)) for _ in range(tables)],
                      [rng.uniform(-width / 2, width / 2, count) for _ in range(tables)], width, slope, spread)


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, vector) without ids or vectors that are null, zero, or hold null or non-finite components.

    Vectors of another length than most are left out too.
    """
    cast = rows.select(rows[key].alias("vec_id"), rows[vector].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = cast.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(
        finite & F.exists("vector", lambda v: v != 0))
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest_neighbours(rows: DataFrame, is_query, k: int = 10, share: float = 0.97, tables: int = 2,
                       rows_per_cell: int = 1024, sample_rows: int = 2000, block_rows: int = 8192,
                       block_queries: int = 1024, seed: int = 3, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows found for every query.

    ``is_query`` maps the id column to a condition.  ``score`` is the exact
    Euclidean distance in double precision; ties go to the smaller id.  Ids
    must be unique; columns other than id and vector are ignored.
    """
    vectors = stored(usable_vectors(rows, key, vector), "vectors")
    total = vectors.count()
    sample = np.array([r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id")).limit(sample_rows).collect()])
    if total < 2:
        return vectors.where("false").select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                                             F.lit(0.0).alias("score"))
    hashing = fit_tables(sample, total, tables, rows_per_cell, k, seed)
    per_table = 1 - (1 - share) ** (1 / tables)

    @F.pandas_udf("array<long>")
    def cells_of(values: pd.Series) -> pd.Series:
        stacked = np.stack(values.to_numpy())
        return pd.Series(list(np.stack([hashing.cells(stacked, t) for t in range(tables)], axis=1)))

    placed = vectors.select("vec_id", "vector", F.posexplode(cells_of("vector")).alias("table", "cell"))

    def search(queries: DataFrame, depth: int) -> DataFrame:
        """The nearest vectors in cells by the first ``depth`` projections; without any, one table holds all."""
        cells, used = SLOTS ** depth, tables if depth else 1

        @F.pandas_udf("array<struct<table:int,cell:long>>")
        def probes_of(values: pd.Series) -> pd.Series:
            return pd.Series([[{"table": t, "cell": int(c)} for t in range(used)
                               for c in np.unique(hashing.probes(v, t, per_table) % cells)] for v in values])

        asked = (queries.select("vec_id", "vector", F.explode(probes_of("vector")).alias("probe"))
                 .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "probe.table", "probe.cell"))
        rows = placed.where(F.col("table") < used).withColumn("cell", F.col("cell") % cells)
        return _compare_in_cells(rows, asked, k, block_rows, block_queries)

    queries, depth = vectors.where(is_query(F.col("vec_id"))), hashing.projections[0].shape[1]
    found = search(queries, depth)
    while depth:
        found = stored(found, "neighbours")
        served = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= min(k, total - 1))
        queries = stored(queries.join(served, "vec_id", "left_anti"), "queries-left")
        if queries.isEmpty():
            break
        depth //= 2
        kept = found.join(queries.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
        found = kept.unionByName(search(queries, depth))
    return found


def _compare_in_cells(placed: DataFrame, asked: DataFrame, k: int, block_rows: int, block_queries: int) -> DataFrame:
    """The ``k`` nearest rows of ``placed`` for each query, among those that share a cell with it."""

    def blocks(side: DataFrame, size: int, name: str) -> DataFrame:
        return side.groupBy("table", "cell").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    grid = stored(blocks(placed, block_rows, "row_blocks").join(
        blocks(asked, block_queries, "query_blocks"), ["table", "cell"]), "search-grid")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    stored_side = (placed.join(grid, ["table", "cell"])
                   .withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.col("row_blocks")).cast("int"))
                   .withColumn("query_block", every("query_blocks")))
    query_side = (asked.join(grid, ["table", "cell"])
                  .withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.col("query_blocks")).cast("int"))
                  .withColumn("row_block", every("row_blocks")))

    def compare(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(queries):
            ids, matrix = found["vec_id"].to_numpy(), np.stack(found["vector"].to_numpy())
            for query_id, query in zip(queries["query_id"], queries["query"]):
                away = matrix - query
                score = np.sqrt(np.einsum("ij,ij->i", away, away))
                score[ids == query_id] = np.inf
                cut = np.partition(score, k - 1)[k - 1] if len(score) > k else np.inf
                close = np.flatnonzero((score <= cut) & (score < np.inf))
                best = close[np.lexsort((ids[close], score[close]))[:k]]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    group = ["table", "cell", "row_block", "query_block"]
    id_type = placed.schema["vec_id"].dataType.simpleString()
    found = (stored_side.select(*group, "vec_id", "vector").groupBy(*group)
             .cogroup(query_side.select(*group, "query_id", "query").groupBy(*group))
             .applyInPandas(compare, f"query_id {id_type}, vec_id {id_type}, score double"))
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (merged.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
