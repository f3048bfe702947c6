"""Approximate, sampling and nearest-neighbour jobs against exact brute-force answers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from paddock.operators.geo import nearest_neighbours
from paddock.plans import circuits


def test_drivers_per_circuit_within_tolerance(spark, data_dir):
    raw_root = f"{data_dir}/sf0.01"
    est = circuits.approx_drivers_per_circuit(spark, raw_root)
    results = spark.read.parquet(f"{raw_root}/results.parquet")
    races = spark.read.parquet(f"{raw_root}/races.parquet")
    exact = (results.join(races, "raceId").groupBy(F.col("circuitId").alias("circuit_id"))
             .agg(F.countDistinct("driverId").alias("exact")))
    rows = est.join(exact, "circuit_id", "full").collect()
    errors = [abs(r.drivers_est - r.exact) / r.exact for r in rows]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nearest_circuits_match_all_pairs(spark, data_dir, scale):
    raw_root = f"{data_dir}/{scale}"
    assert_same_rows(circuits.nearest_circuits(spark, raw_root), circuits.NEAREST_CIRCUITS_SQL,
                     raw_root)


def test_nearest_neighbours_near_poles_and_date_line(spark):
    rnd = random.Random(3)
    # Made-up points: clusters at both poles, across the date line, a duplicate, a lone point.
    pts = [(1, 89.9, 10.0), (2, 89.8, -170.0), (3, -89.5, 45.0), (4, -88.0, -135.0),
           (5, 10.0, 179.9), (6, 10.5, -179.8), (7, 0.0, 0.0), (8, 0.0, 0.0), (9, -45.0, 100.0)]
    pts += [(100 + i, rnd.uniform(-80, 80), rnd.uniform(-180, 180)) for i in range(60)]
    df = spark.createDataFrame(pts, "id BIGINT, lat DOUBLE, lng DOUBLE")
    got = {r.id: (r.nearest_id, r.distance_km) for r in nearest_neighbours(df).collect()}

    def dist(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    for p in pts:
        want = min((dist(p, q), q[0]) for q in pts if q[0] != p[0])
        assert got[p[0]][0] == want[1]
        assert got[p[0]][1] == pytest.approx(want[0], abs=1e-6)


def test_points_pivot_matches_direct_sums(spark, data_dir):
    from paddock.plans import standings

    raw_root = f"{data_dir}/odd"
    pivot = standings.season_points_pivot(spark, raw_root)
    results = spark.read.parquet(f"{raw_root}/results.parquet").distinct()
    races = spark.read.parquet(f"{raw_root}/races.parquet")
    want = {}
    for r in (results.join(races.select("raceId", "year", "round"), "raceId")
              .select("year", "driverId", "round", "points").collect()):
        name = "unknown" if r.round is None else str(int(r.round)) if r.round.isdigit() else r.round
        key = (r.year, r.driverId, name)
        if r.points is not None:
            want[key] = (want.get(key) or 0.0) + r.points
        else:
            want.setdefault(key, None)
    got = {(row.race_year, row.driver_id, name): points
           for row in pivot.collect() for name, points in row.points_by_round.items()}
    assert any(not name.isdigit() for _, _, name in got)
    assert got == {k: v if v is None else pytest.approx(v) for k, v in want.items()}
