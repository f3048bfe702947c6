"""Exact nearest neighbours on the sphere without comparing every pair.

Points are bucketed into latitude/longitude cells.  Each pass compares a
point only with points in the block of cells around it and accepts the
best candidate when it is provably closer than anything outside the block;
the rest go to the next pass with a doubled block.  A pass is one join on
cell keys, so the work grows with the points near each point, not with the
square of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    a = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2))
    return 2 * radius * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_neighbours(points: DataFrame, cell_deg: float = 5.0,
                       radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """For each (id, lat, lng) point, the closest other point (lowest id on a
    tie) and the distance to it.  Points without any other point are left out."""
    checkpoint_root(points.sparkSession)
    n_lat, n_lng = math.ceil(180 / cell_deg), math.ceil(360 / cell_deg)
    cells = _checkpoint(points.select(
        "id", "lat", "lng",
        F.least(F.floor((F.col("lat") + 90) / cell_deg), F.lit(n_lat - 1)).cast("int").alias("i"),
        F.pmod(F.floor((F.col("lng") + 180) / cell_deg), F.lit(n_lng)).cast("int").alias("j")))
    others = cells.select(F.col("id").alias("other"), F.col("lat").alias("olat"),
                          F.col("lng").alias("olng"), F.col("i").alias("ci"),
                          F.col("j").alias("cj"))
    pending, found, r = cells, [], 1
    while True:
        whole_lat = 2 * r + 1 >= n_lat
        whole_lng = 2 * r + 1 >= n_lng
        lat_steps = F.sequence(F.lit(-r), F.lit(r))
        lng_cells = (F.sequence(F.lit(0), F.lit(n_lng - 1)) if whole_lng
                     else F.transform(F.sequence(F.lit(-r), F.lit(r)),
                                      lambda d: F.pmod(F.col("j") + d, F.lit(n_lng))))
        block = (pending.withColumn("ci", F.explode(F.transform(lat_steps, lambda d: F.col("i") + d)))
                 .where(F.col("ci").between(0, n_lat - 1))
                 .withColumn("cj", F.explode(lng_cells)))
        candidates = (block.join(others, ["ci", "cj"]).where(F.col("other") != F.col("id"))
                      .withColumn("d", haversine_km(F.col("lat"), F.col("lng"), F.col("olat"),
                                                    F.col("olng"), radius)))
        best = (candidates.groupBy("id", "lat", "lng", "i", "j")
                .agg(F.min(F.struct("d", "other")).alias("b"))
                .select("id", "lat", "lng", "i", "j", F.col("b.d").alias("distance_km"),
                        F.col("b.other").alias("nearest_id")))
        # Lower bound on the distance to any point outside the searched block.
        lat_lo = F.when(F.col("i") - r > 0, F.col("lat") - ((F.col("i") - r) * cell_deg - 90))
        lat_hi = F.when(F.col("i") + r + 1 < n_lat,
                        (F.col("i") + r + 1) * cell_deg - 90 - F.col("lat"))
        lat_gap = F.least(lat_lo, lat_hi)
        lng_offset = F.col("lng") + 180 - F.col("j") * cell_deg
        lng_gap = F.least(F.lit(r * cell_deg) + lng_offset,
                          F.lit((r + 1) * cell_deg) - lng_offset)
        lng_bound = F.asin(F.cos(F.radians("lat")) * F.sin(F.radians(F.least(lng_gap, F.lit(90.0)))))
        bounds = [radius * F.radians(lat_gap)]
        if not whole_lng:
            bounds.append(radius * lng_bound)
        safe = F.least(*bounds) if len(bounds) > 1 else bounds[0]
        accepted = F.col("distance_km") < F.coalesce(safe, F.lit(float("inf")))
        if whole_lat and whole_lng:
            found.append(best)
            break
        best = _checkpoint(best.withColumn("ok", accepted))
        found.append(best.where("ok").drop("ok"))
        pending = _checkpoint(pending.join(best.where("ok").select("id"), "id", "left_anti"))
        if pending.limit(1).count() == 0:
            break
        r *= 2
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select("id", "nearest_id", "distance_km")


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)
