"""A driver's whole season from five feeds at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.standings import driver_names, seasonal_results
from paddock.sources.feeds import RawFeeds


def driver_season_report(spark: SparkSession, raw_root: str, layout: str = "parquet") -> DataFrame:
    """Starts, points, wins, poles, laps, laps led and pit stops per season and driver.

    Reads the feeds where they were delivered, as Parquet or as the original
    text files, with their declared schemas.  Seasons come from the known
    races.  A driver needs a result in the season; laps, poles and stops count
    even in races where the driver has none.
    """
    raw = RawFeeds(spark, raw_root, layout)
    seasons = raw.races.select("raceId", F.col("year").alias("race_year"))
    season = ["race_year", "driverId"]

    report = (seasonal_results(raw, ["raceId", "driverId", "points", "position"]).groupBy(*season)
              .agg(F.countDistinct("raceId").alias("starts"), F.sum("points").alias("points"),
                   F.count(F.when(F.col("position") == 1, True)).alias("wins")))

    def per_season(rows: DataFrame, once: list[str], **totals: Column) -> DataFrame:
        """Totals per season and driver over rows reduced to one per ``once``."""
        reduced = rows.groupBy("raceId", "driverId", *once).agg(F.max(F.col("position") == 1).alias("first"))
        return (reduced.join(seasons, "raceId").groupBy(*season)
                .agg(*[total.alias(name) for name, total in totals.items()]))

    first = F.count(F.when(F.col("first"), True))
    stops = raw.pit_stops.select("raceId", "driverId", "stop", F.lit(None).cast("int").alias("position"))
    counted = [per_season(raw.qualifying, [], poles=first),
               per_season(raw.lap_times, ["lap"], laps=F.count(F.lit(1)), laps_led=first),
               per_season(stops, ["stop"], stops=F.count(F.lit(1)))]
    for totals in counted:
        report = report.join(totals, season, "left")
    return (report.join(driver_names(raw), "driverId", "left")
            .select("race_year", F.col("driverId").alias("driver_id"), "driver_name", "starts",
                    F.col("points").cast("double").alias("points"), "wins",
                    *[F.coalesce(name, F.lit(0)).alias(name) for name in ("poles", "laps", "laps_led", "stops")]))


DRIVER_SEASON_REPORT_SQL = r"""
WITH res AS (SELECT ra.year, r.* FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON r.raceId = ra.raceId),
poles AS (SELECT ra.year, q.driverId, count(DISTINCT q.raceId) AS n FROM qualifying q
          JOIN races ra ON q.raceId = ra.raceId WHERE q.position = 1 GROUP BY ALL),
laps AS (SELECT ra.year, l.driverId, count(DISTINCT (l.raceId, l.lap)) AS n,
                count(DISTINCT (l.raceId, l.lap)) FILTER (l.position = 1) AS led
         FROM lap_times l JOIN races ra ON l.raceId = ra.raceId GROUP BY ALL),
stops AS (SELECT ra.year, p.driverId, count(DISTINCT (p.raceId, p.stop)) AS n FROM pit_stops p
          JOIN races ra ON p.raceId = ra.raceId GROUP BY ALL)
SELECT r.year AS race_year, r.driverId AS driver_id, any_value(d.name.forename || ' ' || d.name.surname) AS driver_name,
       count(DISTINCT r.raceId) AS starts, CAST(sum(r.points) AS DOUBLE) AS points,
       count(*) FILTER (r.position = 1) AS wins, coalesce(any_value(p.n), 0) AS poles,
       coalesce(any_value(l.n), 0) AS laps, coalesce(any_value(l.led), 0) AS laps_led,
       coalesce(any_value(s.n), 0) AS stops
FROM res r LEFT JOIN drivers d ON r.driverId = d.driverId
LEFT JOIN poles p ON p.year = r.year AND p.driverId = r.driverId
LEFT JOIN laps l ON l.year = r.year AND l.driverId = r.driverId
LEFT JOIN stops s ON s.year = r.year AND s.driverId = r.driverId
GROUP BY r.year, r.driverId
"""
