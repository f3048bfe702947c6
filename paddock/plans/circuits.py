"""Circuit-level views: nearest neighbouring circuit and distinct drivers per circuit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.geo import nearest_neighbours
from paddock.sources.feeds import RawFeeds


def nearest_circuits(spark: SparkSession, raw_root: str) -> DataFrame:
    """For every circuit with coordinates, the closest other circuit by great-circle distance."""
    points = (RawFeeds(spark, raw_root).circuits
              .where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
              .select(F.col("circuitId").alias("id"), "lat", "lng"))
    return nearest_neighbours(points).select(F.col("id").alias("circuit_id"), "nearest_id",
                                             "distance_km")


def approx_drivers_per_circuit(spark: SparkSession, raw_root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers with results at each circuit (HyperLogLog++,
    relative standard deviation ``rsd``); the sketches merge map-side, so no
    circuit's driver list is ever gathered."""
    raw = RawFeeds(spark, raw_root)
    rows = raw.results.select("raceId", "driverId").join(
        raw.races.select("raceId", F.col("circuitId").alias("circuit_id")), "raceId")
    return rows.groupBy("circuit_id").agg(
        F.approx_count_distinct("driverId", rsd).alias("drivers_est"))


NEAREST_CIRCUITS_SQL = r"""
WITH p AS (SELECT circuitId AS id, lat, lng FROM circuits WHERE lat IS NOT NULL AND lng IS NOT NULL),
d AS (SELECT a.id, b.id AS other,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
                 * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS distance_km
      FROM p a JOIN p b ON a.id <> b.id)
SELECT id AS circuit_id, arg_min(other, (distance_km, other)) AS nearest_id,
       min(distance_km) AS distance_km
FROM d GROUP BY id
"""
