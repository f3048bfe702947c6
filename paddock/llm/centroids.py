"""Centroid clustering over a vector-approximation file.

Next to every vector lies a small approximation: the number of the cell that
each component falls into, one byte per component.  For given centroids a
lookup table turns cells into an interval that holds the vector's distance to
each centroid.  Where one interval ends below all others, the cluster is known
without the vector.  Full vectors are fetched only where intervals overlap or
where the vector has moved and the centroids' sums must follow.

All distances are counted relative to the distance from a common reference
point.  That changes no comparison, but makes the intervals much narrower.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.integer_vectors import matrix, usable_vectors, whole_components
from paddock.session import new_work_dir, stored

SUMS = "cluster INT, component INT, change BIGINT"


@dataclass(frozen=True)
class CellGrid:
    """The smallest and largest whole number of every cell, as matrices of (component, cell)."""

    low: np.ndarray
    high: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component, one byte each."""
        return np.stack([np.searchsorted(self.low[d], vectors[:, d], side="right") - 1
                         for d in range(vectors.shape[1])], axis=1).astype(np.uint8)

    def intervals(self, cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the relative squared distance of every vector to every centroid."""
        reference = centroids.sum(axis=0) // len(centroids)
        component = np.arange(cells.shape[1])
        bounds = []
        for centroid in centroids:
            # The difference of two squared distances is linear in x, so a cell's ends bound it.
            ends = [(x - centroid[:, None]) ** 2 - (x - reference[:, None]) ** 2 for x in (self.low, self.high)]
            bounds.append([limit(*ends)[component, cells].sum(axis=1) for limit in (np.minimum, np.maximum)])
        lower, upper = np.moveaxis(np.array(bounds), 0, 2)
        return lower, upper

    def certain_cluster(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """The cluster where one interval lies below all others, else -1."""
        lower, upper = self.intervals(cells, centroids)
        best = upper.argmin(axis=1)
        overlapping = (lower <= upper.min(axis=1)[:, None]).sum(axis=1)
        return np.where(overlapping == 1, best, -1)


def fit_grid(vectors: DataFrame, dimensions: int, bits: int = 8) -> CellGrid:
    """Cells that hold about equally many components each, from approximate quantiles of all vectors.

    Only the marks between cells, at most 2 ** bits per component, reach the driver.
    """
    cells = 2 ** bits
    shares = F.array(*[F.lit(i / (cells - 1)) for i in range(1, cells - 1)])
    marks = []
    for d in range(dimensions):
        x = F.get("whole", F.lit(d))
        marks.append(F.array_union(F.array(F.min(x), F.max(x)), F.percentile_approx(x, shares, 2000)).alias(f"m{d}"))
    starts = [sorted(m) for m in vectors.agg(*marks).first()]
    # Components with fewer different values leave their last cells empty, above the largest value.
    low = np.array([m + [m[-1] + 1] * (cells - len(m)) for m in starts], dtype=np.int64)
    following = np.concatenate([low[:, 1:], low[:, -1:] + 1], axis=1)
    return CellGrid(low, np.maximum(following - 1, low))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and the squared distance to it; ties go to the smaller number."""
    distance = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    return distance.argmin(axis=1), distance.min(axis=1)


def store_cells(vectors: DataFrame, grid: CellGrid, table: str, rows_per_bucket: int = 4096) -> DataFrame:
    """``vectors`` with their cells as the new table ``table``, in buckets by a hash of the row.

    Fetching some vectors by that hash then needs no shuffle.  Equal hashes
    only fetch a vector too many.
    """
    spark = vectors.sparkSession
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + vectors.count() // rows_per_bucket)
    dimensions = len(grid.low)

    @F.pandas_udf("binary")
    def cells(whole: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in grid.cells(matrix(whole, dimensions))], dtype=object)

    path = f"{new_work_dir(spark, 'vector-cells')}/rows"
    (vectors.withColumn("row", F.xxhash64("id", "whole")).withColumn("cells", cells("whole"))
     .repartition(buckets, "row").write.bucketBy(buckets, "row").option("path", path).saveAsTable(table))
    return spark.table(table)


def _undecided(cells: Column, grid: CellGrid, before: np.ndarray, after: np.ndarray) -> Column:
    """Whether the full vector is needed to follow it from the ``before`` to the ``after`` centroids."""
    dimensions = len(grid.low)

    @F.pandas_udf("boolean")
    def undecided(packed: pd.Series) -> pd.Series:
        numbers = np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(-1, dimensions)
        was, now = grid.certain_cluster(numbers, before), grid.certain_cluster(numbers, after)
        return pd.Series((was < 0) | (was != now))

    return undecided(cells)


def _moved_sums(vectors: DataFrame, before: np.ndarray | None, after: np.ndarray) -> DataFrame:
    """What vectors that change cluster add to and take from the clusters' sums.

    Component -1 is the number of vectors.  Without ``before`` all vectors are new.
    """
    clusters, dimensions = after.shape

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.insert(matrix(batch["whole"], dimensions), 0, 1, axis=1)
            now, _ = nearest_centroids(vectors[:, 1:], after)
            was = np.full(len(now), -1) if before is None else nearest_centroids(vectors[:, 1:], before)[0]
            moved = now != was
            for c in range(clusters):
                change = vectors[moved & (now == c)].sum(axis=0) - vectors[moved & (was == c)].sum(axis=0)
                yield pd.DataFrame({"cluster": c, "component": np.arange(-1, dimensions), "change": change})

    return vectors.select("whole").mapInPandas(changes, SUMS).groupBy("cluster", "component").agg(
        F.sum("change").alias("change"))


def fit_centroids(table: DataFrame, grid: CellGrid, centroids: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Move ``centroids`` to the rounded-down mean of their vectors, ``rounds`` times; empty ones stay.

    ``table`` has the vectors and cells that ``store_cells`` writes.
    """
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
    before = None
    for _ in range(rounds):
        if before is None:
            fetched = table
        else:
            wanted = table.where(_undecided(F.col("cells"), grid, before, centroids)).select("row")
            fetched = table.join(wanted.hint("shuffle_hash"), "row", "leftsemi")
        # One row per cluster and component reaches the driver.
        for cluster, component, change in _moved_sums(fetched, before, centroids).collect():
            sums[cluster, component + 1] += change
        before = centroids.copy()
        filled = sums[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled, 1:] // sums[filled, :1]
        if np.array_equal(before, centroids):  # no later round can change anything
            break
    return centroids


def cluster_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 8,
                    rounds: int = 10, scale: int = 1024, dimensions: int = 64, seed: int = 3) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    Components become whole numbers, floor(scale * x).  The first centroids
    are the vectors with the smallest SHA-256 of "seed:id", and ties between
    centroids go to the smaller number.  Vectors that are null, of another
    length or hold a null or non-finite component are left out.  Fewer vectors
    than ``clusters`` give fewer clusters, an empty table an empty result.
    Rows with repeated ids or vectors each count; other columns are ignored.
    """
    spark = rows.sparkSession
    kept = usable_vectors(rows, vector, dimensions)
    kept = stored(kept.select(kept[key].alias("id"), whole_components(kept[vector], scale).alias("whole")),
                  "whole-vectors")
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(),
                         "whole").limit(clusters).collect()
    centroids = np.array([row["whole"] for row in first], dtype=np.int64).reshape(len(first), dimensions)
    if first:
        grid = fit_grid(kept, dimensions)
        table = f"vector_cells_{uuid.uuid4().hex}"
        try:
            centroids = fit_centroids(store_cells(kept, grid, table), grid, centroids, rounds)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["cluster"], batch["distance"] = nearest_centroids(matrix(batch["whole"], dimensions), centroids)
            yield batch[["id", "cluster", "distance"]]

    assigned = stored(kept.mapInPandas(assign, f"id {dict(kept.dtypes)['id']}, cluster INT, distance BIGINT"),
                      "vector-clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    summary = [(c, inertia.get(c, 0), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for c, centroid in enumerate(centroids.tolist())]
    # One row per cluster.
    of_cluster = F.broadcast(spark.createDataFrame(
        summary, "cluster INT, cluster_inertia BIGINT, centroid_sha256 STRING"))
    return assigned.join(of_cluster, "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia",
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), "centroid_sha256")
