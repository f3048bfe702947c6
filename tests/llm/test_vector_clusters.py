"""Vector codes and centroid clusters against direct computations; all vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from paddock.llm import centroids, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, `id.x` int"


def table(spark, vectors, labels=lambda i: i % 3 or None):
    """Vectors numbered from 0, with extra columns whose names clash or hold a dot."""
    rows = [(i, v, labels(i), "extra", 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Loose groups, one far larger than the others, with ties, repeats and unusable vectors."""
    rng = random.Random(11)
    centres = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(12)]
    out = [[c + rng.gauss(0, 0.05) for c in centres[0 if i % 3 else i % 12]] for i in range(400)]
    out += [out[5]] * 40 + [[0.0] * 64] * 3
    out += [None, [], [0.5] * 63, [None] + [0.1] * 63, [math.nan] * 64, [math.inf] + [0.0] * 63]
    return out


def usable(vectors, scale):
    kept = [i for i, v in enumerate(vectors) if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    values = np.array([vectors[i] for i in kept], dtype=np.float32).astype(float)
    return kept, np.floor(scale * values).astype(np.int64)


def digest(values):
    return hashlib.sha256(",".join(map(str, np.ravel(values).tolist())).encode()).hexdigest()


def test_codes_equal_plain_lloyd(spark, vectors):
    kept, whole = usable(vectors, 4096)
    parts = whole.reshape(-1, 8, 8)
    books = parts[:16].transpose(1, 0, 2).copy()

    def assign():
        distance = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)

    for _ in range(6):
        entry, _ = assign()
        for p in range(8):
            for e in range(16):
                if (entry[:, p] == e).any():
                    books[p, e] = parts[entry[:, p] == e, p].sum(axis=0) // (entry[:, p] == e).sum()
    entry, error = assign()
    label_error = {}
    for i, e in zip(kept, error):
        label_error[i % 3 or None] = label_error.get(i % 3 or None, 0) + int(e)
    want = [(i, bytes(c.tolist()).hex(), int(e), label_error[i % 3 or None], digest(books))
            for i, c, e in zip(kept, entry, error)]
    assert sorted(map(tuple, vector_codes.compress_vectors(table(spark, vectors)).collect())) == want


def test_only_moving_parts_are_shuffled(spark):
    members = spark.createDataFrame([(0, 1, 0, 1, [1]), (0, 1, 0, 2, [5])], vector_codes.MEMBER)
    moved = vector_codes._moved_to_owners(members)
    plan = moved._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Union") < plan.index("Exchange")
    assert sorted((r["owner"], r["entry"]) for r in moved.collect()) == [(1, 1), (2, 2)]


def test_clusters_equal_plain_lloyd(spark, vectors):
    kept, whole = usable(vectors, 1024)
    order = sorted(range(len(kept)), key=lambda n: hashlib.sha256(f"3:{kept[n]}".encode()).hexdigest())
    centres = whole[order[:8]].copy()

    def assign():
        distance = ((whole[:, None] - centres[None]) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(10):
        cluster, _ = assign()
        for c in range(8):
            if (cluster == c).any():
                centres[c] = whole[cluster == c].sum(axis=0) // (cluster == c).sum()
    cluster, distance = assign()
    want = [(i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), digest(centres[c]))
            for i, c, d in zip(kept, cluster, distance)]
    assert sorted(map(tuple, centroids.cluster_vectors(table(spark, vectors)).collect())) == want


def test_cells_decide_most_vectors_and_never_wrongly(spark, vectors):
    _, whole = usable(vectors, 1024)
    rows = spark.createDataFrame([(v,) for v in whole.tolist()], "whole array<bigint>")
    grid = centroids.fit_grid(rows, 64)
    cells = grid.cells(whole)
    assert cells.dtype == np.uint8
    component = np.arange(64)
    assert (grid.low[component, cells] <= whole).all() and (whole <= grid.high[component, cells]).all()
    centres = whole[[0, 3, 6, 9, 15, 18]]
    certain = grid.certain_cluster(cells, centres)
    nearest, _ = centroids.nearest_centroids(whole, centres)
    assert (certain == nearest)[certain >= 0].all()
    assert (certain >= 0).mean() > 0.5


@pytest.mark.parametrize("operator", [vector_codes.compress_vectors, centroids.cluster_vectors])
def test_few_or_no_vectors(spark, vectors, operator):
    assert operator(table(spark, [])).collect() == []
    assert operator(table(spark, [None])).collect() == []
    few = operator(table(spark, vectors[:2])).collect()
    assert [r[2] for r in few] == [0, 0]  # each vector is its own codebook entry or centroid
    repeated = table(spark, vectors[:30])
    assert operator(repeated.union(repeated)).count() == 60


def test_huge_components_stop_the_job(spark):
    with pytest.raises(Exception, match="beyond"):
        centroids.cluster_vectors(table(spark, [[1e30] * 64]))
