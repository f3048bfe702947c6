"""Driver ratings from race outcomes: PageRank, Plackett-Luce strengths and
teammate networks.

All three run as iterative DataFrame jobs (see ``paddock.operators.graph``)
over one row per placed driver per race, never over driver pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.graph import min_label_components, pagerank_over_places, plackett_luce
from paddock.plans.careers import known_results
from paddock.sources.feeds import RawFeeds


def placed_entries(raw: RawFeeds) -> DataFrame:
    """(race, node, place): each driver's smallest non-null position in each
    dated, known race, from deduplicated results."""
    return (known_results(raw, with_date=True).where(F.col("position").isNotNull())
            .groupBy(F.col("raceId").alias("race"), F.col("driverId").alias("node"))
            .agg(F.min("position").alias("place")))


def driver_pagerank(spark: SparkSession, raw_root: str) -> DataFrame:
    """PageRank of drivers where every beaten driver links to each driver who beat them."""
    scores = pagerank_over_places(placed_entries(RawFeeds(spark, raw_root)))
    return scores.select(F.col("node").alias("driver_id"), "score")


def driver_strength_model(spark: SparkSession, raw_root: str) -> DataFrame:
    """Plackett-Luce strength per driver fitted to every race's finishing order.

    ``strength`` is on a ratio scale (a driver of strength 2 is expected to
    finish ahead of one of strength 1 two times in three); ``log_strength``
    is its natural log and ``races`` the placed races it rests on.
    """
    fitted = plackett_luce(placed_entries(RawFeeds(spark, raw_root)))
    return fitted.select(F.col("node").alias("driver_id"), "strength",
                         F.log("strength").alias("log_strength"), "races")


def teammate_components(spark: SparkSession, raw_root: str) -> DataFrame:
    """Networks of drivers linked by having shared a team in a race."""
    raw = RawFeeds(spark, raw_root)
    membership = (raw.results.where(F.col("raceId").isNotNull())
                  .select(F.col("driverId").alias("node"),
                          F.struct("raceId", "constructorId").alias("group")))
    components = min_label_components(membership)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (components.join(sizes, "component")
            .select(F.col("node").alias("driver_id"), "component", "size"))


TEAMMATE_COMPONENTS_SQL = r"""
WITH RECURSIVE e AS (
  SELECT DISTINCT a.driverId AS s, b.driverId AS t
  FROM results a JOIN results b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
  WHERE a.raceId IS NOT NULL),
reach(s, t) AS (SELECT s, t FROM e UNION SELECT r.s, e.t FROM reach r JOIN e ON r.t = e.s),
c AS (SELECT s AS driver_id, min(t) AS component FROM reach GROUP BY s)
SELECT driver_id, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""
