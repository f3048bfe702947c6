"""The wide race-results table and the checks around its joins.

``race_results`` joins every result to its race, the race's circuit, the
driver and the constructor with inner joins, so rows whose references do not
resolve drop out silently.  ``orphan_results`` lists exactly those rows and
``race_results_keep_orphans`` keeps them with NULL fields instead.

The two fixed-size dimensions (circuits, constructors) and the growing ones
(races, drivers) are joined by key; Spark chooses broadcast or sort-merge
from their measured size, and adaptive execution splits skewed join keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import audit_stamp
from paddock.plans.ingest import processed_frames, read_processed, run_ingest
from paddock.session import new_work_dir
from paddock.sources import files
from paddock.sources.feeds import RawFeeds

WIDE_COLUMNS = ["race_year", "race_name", "race_date", "circuit_location", "driver_name",
                "driver_number", "driver_nationality", "team", "grid", "fastest_lap",
                "race_time", "points", "position"]

FINAL_RESULTS = ("race_year INT, race_name STRING, race_date TIMESTAMP, "
                 "circuit_location STRING, driver_name STRING, driver_number INT, "
                 "driver_nationality STRING, team STRING, grid INT, fastest_lap INT, "
                 "race_time STRING, points FLOAT, position INT, created_date TIMESTAMP")


def _dimensions(races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                constructors: DataFrame, how: str):
    race_site = (races.select("race_id", "race_year", F.col("name").alias("race_name"),
                              F.col("race_timestamp").alias("race_date"), "circuit_id")
                 .join(circuits.select("circuit_id",
                                       F.col("location").alias("circuit_location")),
                       "circuit_id", how)
                 .drop("circuit_id"))
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"),
                            F.col("number").alias("driver_number"),
                            F.col("nationality").alias("driver_nationality"))
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    return race_site, driver, team


def wide_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                 drivers: DataFrame, constructors: DataFrame, keep_orphans: bool = False) -> DataFrame:
    """One row per result joined to race, circuit, driver and constructor.

    Inputs are processed (snake_case) tables.  With ``keep_orphans`` every
    result row is kept and unresolved references leave NULL fields.
    """
    how = "left" if keep_orphans else "inner"
    race_site, driver, team = _dimensions(races, circuits, drivers, constructors, how)
    fact = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                          F.col("time").alias("race_time"), "points", "position")
    joined = (fact.join(race_site, "race_id", how)
                  .join(driver, "driver_id", how)
                  .join(team, "constructor_id", how))
    return joined.select(*WIDE_COLUMNS)


def race_results_frame(raw: RawFeeds, at: dt.datetime | None = None) -> DataFrame:
    """The wide results with ``created_date``, straight from the raw feeds."""
    p = processed_frames(raw, at)
    wide = wide_results(p["results"], p["races"], p["circuits"], p["drivers"], p["constructor"])
    return wide.withColumn("created_date", audit_stamp(at))


def write_race_results(spark: SparkSession, raw_root: str, presentation_root: str,
                       at: dt.datetime | None = None) -> str:
    """Write the wide results table as ``final_results`` below ``presentation_root``."""
    path = f"{presentation_root.rstrip('/')}/final_results"
    files.write_parquet(race_results_frame(RawFeeds(spark, raw_root), at), path)
    return path


def read_final_results(spark: SparkSession, path: str) -> DataFrame:
    """Read a written wide results table with its declared schema."""
    return files.read_parquet(spark, path, FINAL_RESULTS)


def race_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build the wide race-results table, write it as ``final_results`` and read it back."""
    path = write_race_results(spark, raw_root, new_work_dir(spark, "presentation"))
    return read_final_results(spark, path)


def race_results_keep_orphans(spark: SparkSession, raw_root: str) -> DataFrame:
    """The wide results with every result row kept; unresolved references give NULLs."""
    p = processed_frames(RawFeeds(spark, raw_root))
    return wide_results(p["results"], p["races"], p["circuits"], p["drivers"],
                        p["constructor"], keep_orphans=True)


def orphan_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Result rows that the wide table drops, with one flag per unresolved reference."""
    raw = RawFeeds(spark, raw_root)
    races = raw.races.select("raceId", "circuitId", F.lit(True).alias("_race"))
    circuits = raw.circuits.select(F.col("circuitId"), F.lit(True).alias("_circuit"))
    drivers = raw.drivers.select("driverId", F.lit(True).alias("_driver"))
    teams = raw.constructors.select("constructorId", F.lit(True).alias("_team"))
    flagged = (raw.results.select("resultId", "raceId", "driverId", "constructorId")
               .join(races, "raceId", "left")
               .join(circuits, "circuitId", "left")
               .join(drivers, "driverId", "left")
               .join(teams, "constructorId", "left")
               .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                       F.col("driverId").alias("driver_id"),
                       F.col("constructorId").alias("constructor_id"),
                       F.col("_race").isNull().alias("no_race"),
                       (F.col("_race").isNotNull() & F.col("_circuit").isNull()).alias("no_circuit"),
                       F.col("_driver").isNull().alias("no_driver"),
                       F.col("_team").isNull().alias("no_constructor")))
    return flagged.where("no_race OR no_circuit OR no_driver OR no_constructor")


def season_results_slice(spark: SparkSession, raw_root: str, season: int = 2024) -> DataFrame:
    """One season's wide results, reading only that season's partition of the
    processed races table (partition pruning on ``race_year``)."""
    processed_root = new_work_dir(spark, "season-slice")
    races_path = run_ingest(spark, raw_root, "races", processed_root)
    races = read_processed(spark, races_path, "races").where(F.col("race_year") == season)
    p = processed_frames(RawFeeds(spark, raw_root))
    return wide_results(p["results"], races, p["circuits"], p["drivers"], p["constructor"])


# DuckDB statements over the raw feeds that state the same results.
RACE_RESULTS_KEEP_ORPHANS_SQL = r"""
SELECT ra.year AS race_year, ra.name AS race_name,
       CASE WHEN regexp_full_match(ra.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(ra.date AS TIMESTAMP) + CAST(ra.time AS INTERVAL) END AS race_date,
       c.location AS circuit_location,
       d.name.forename || ' ' || d.name.surname AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality, t.name AS team,
       r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position
FROM results r
LEFT JOIN races ra ON r.raceId = ra.raceId
LEFT JOIN circuits c ON ra.circuitId = c.circuitId
LEFT JOIN drivers d ON r.driverId = d.driverId
LEFT JOIN constructors t ON r.constructorId = t.constructorId
"""

ORPHAN_RESULTS_SQL = r"""
SELECT * FROM (
  SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id,
         r.constructorId AS constructor_id,
         ra.raceId IS NULL AS no_race,
         ra.raceId IS NOT NULL AND c.circuitId IS NULL AS no_circuit,
         d.driverId IS NULL AS no_driver,
         t.constructorId IS NULL AS no_constructor
  FROM results r
  LEFT JOIN races ra ON r.raceId = ra.raceId
  LEFT JOIN circuits c ON ra.circuitId = c.circuitId
  LEFT JOIN drivers d ON r.driverId = d.driverId
  LEFT JOIN constructors t ON r.constructorId = t.constructorId)
WHERE no_race OR no_circuit OR no_driver OR no_constructor
"""

SEASON_RESULTS_SLICE_SQL = r"""
SELECT ra.year AS race_year, ra.name AS race_name,
       CASE WHEN regexp_full_match(ra.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(ra.date AS TIMESTAMP) + CAST(ra.time AS INTERVAL) END AS race_date,
       c.location AS circuit_location,
       d.name.forename || ' ' || d.name.surname AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality, t.name AS team,
       r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position
FROM results r
JOIN races ra ON r.raceId = ra.raceId
JOIN circuits c ON ra.circuitId = c.circuitId
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors t ON r.constructorId = t.constructorId
WHERE ra.year = 2024
"""
