"""Pit-stop analytics: per-driver summaries, quickest stops and race stints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.dedup import best_lap_times, distinct_rows
from paddock.operators.ranking import rank_by_value
from paddock.operators.running import running_sum
from paddock.sources.feeds import RawFeeds


def pit_stop_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stops, total and longest stationary time and first pit lap per race and driver."""
    stops = distinct_rows(RawFeeds(spark, raw_root).pit_stops)
    return (stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
            .agg(F.countDistinct("stop").alias("stops"),
                 F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
                 F.max("milliseconds").alias("longest_ms"), F.min("lap").alias("first_lap")))


def fastest_pit_stops(spark: SparkSession, raw_root: str, top: int = 3) -> DataFrame:
    """The ``top`` quickest stops of each race, ties at the cut included.

    Ranks come from a per-race histogram of stop times, so a race with very
    many stops still ranks over its distinct times only.
    """
    stops = (distinct_rows(RawFeeds(spark, raw_root).pit_stops)
             .where(F.col("milliseconds").isNotNull()))
    ranked = rank_by_value(stops, "milliseconds", descending=False, name="stop_rank",
                           within=["raceId"])
    return (ranked.where(F.col("stop_rank") <= top)
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "stop", "lap", "milliseconds", "stop_rank"))


def stint_laps(raw: RawFeeds) -> DataFrame:
    """Timed lap rows (raceId, driverId, lap, milliseconds) with their stint number.

    A lap's stint is 1 + the number of the driver's pit laps strictly before
    it, so a pit lap closes the stint it ends.  Lap rows and pit laps are
    merged into one ordered stream per (race, driver) and the pit count is a
    chunked running sum over it; no lap is paired with every pit stop.
    """
    laps = (best_lap_times(raw.lap_times)
            .select("raceId", "driverId", "lap", "milliseconds", F.lit(0).alias("is_pit")))
    pits = (raw.pit_stops.select("raceId", "driverId", "lap").distinct()
            .select("raceId", "driverId", "lap", F.lit(None).cast("int").alias("milliseconds"),
                    F.lit(1).alias("is_pit")))
    # Pit rows sort after the lap rows of the same lap, so a lap's inclusive
    # count of pit rows is the number of pit laps strictly before it.
    stream = running_sum(laps.unionByName(pits).withColumn("_seq", F.col("lap") * 2 + F.col("is_pit")),
                         ["raceId", "driverId"], "_seq", "is_pit", "_pits_before")
    return (stream.where(F.col("is_pit") == 0)
            .select("raceId", "driverId", "lap", "milliseconds",
                    (F.col("_pits_before") + 1).cast("int").alias("stint")))


def race_stints(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each driver's race split into stints between pit stops, with length and pace."""
    return (stint_laps(RawFeeds(spark, raw_root))
            .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stint")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms")))


def stint_degradation(spark: SparkSession, raw_root: str) -> DataFrame:
    """How much slower each lap of a stint gets: the least-squares slope of lap
    time against lap number, in ms per lap.

    The in-lap (a pit lap) and the out-lap (the lap after one) are left out,
    since their time is pit work rather than pace.  ``laps_used`` counts the
    laps in the fit; the slope is NULL with fewer than two, or when they all
    share one lap number.
    """
    raw = RawFeeds(spark, raw_root)
    pits = raw.pit_stops.select("raceId", "driverId", "lap").distinct()
    after = pits.select("raceId", "driverId", (F.col("lap") + 1).alias("lap"))
    laps = (stint_laps(raw)
            .join(pits, ["raceId", "driverId", "lap"], "left_anti")
            .join(after, ["raceId", "driverId", "lap"], "left_anti"))
    return (laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                         "stint")
            .agg(F.count(F.lit(1)).alias("laps_used"),
                 F.regr_slope("milliseconds", "lap").alias("degradation_ms_per_lap")))


# DuckDB statements over the raw feeds that state the same results.
PIT_STOP_SUMMARY_SQL = r"""
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, max(milliseconds) AS longest_ms,
       min(lap) AS first_lap
FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY ALL
"""

FASTEST_PIT_STOPS_SQL = r"""
SELECT * FROM (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, milliseconds,
         CAST(rank() OVER (PARTITION BY raceId ORDER BY milliseconds) AS INT) AS stop_rank
  FROM (SELECT DISTINCT * FROM pit_stops) WHERE milliseconds IS NOT NULL)
WHERE stop_rank <= 3
"""

RACE_STINTS_SQL = r"""
WITH l AS (SELECT raceId, driverId, lap, milliseconds FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap
                                 ORDER BY milliseconds NULLS LAST, position NULLS LAST,
                                          time NULLS LAST) AS pick
    FROM lap_times) WHERE pick = 1 AND milliseconds IS NOT NULL),
p AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
s AS (SELECT l.*, 1 + (SELECT count(*) FROM p WHERE p.raceId = l.raceId
                         AND p.driverId = l.driverId AND p.lap < l.lap) AS stint FROM l)
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INT) AS stint,
       min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps, avg(milliseconds) AS mean_ms
FROM s GROUP BY ALL
"""

STINT_DEGRADATION_SQL = r"""
WITH l AS (SELECT raceId, driverId, lap, min(milliseconds) AS milliseconds FROM lap_times
           WHERE milliseconds IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
s AS (SELECT l.*, 1 + (SELECT count(*) FROM p WHERE p.raceId = l.raceId
                         AND p.driverId = l.driverId AND p.lap < l.lap) AS stint FROM l
      WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId
                          AND (p.lap = l.lap OR p.lap + 1 = l.lap)))
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INT) AS stint,
       count(*) AS laps_used,
       CASE WHEN count(*) > 1 THEN regr_slope(milliseconds, lap) END AS degradation_ms_per_lap
FROM s GROUP BY ALL
"""
