"""Matched and unmatched rows between feeds, and reference-integrity counts.

Semi and anti joins keep the left rows once however many matches there are
(never multiplying them) and need only the right side's key column, so the
right side is shuffled or broadcast as a bare key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.feeds import RawFeeds


def races_with_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Races with at least one result row, each once (left semi join)."""
    raw = RawFeeds(spark, raw_root)
    return (raw.races.join(raw.results.select("raceId"), "raceId", "left_semi")
            .select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "name"))


def races_without_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Races with no result row at all, such as scheduled races not yet run (left anti join)."""
    raw = RawFeeds(spark, raw_root)
    keys = raw.results.select("raceId").where(F.col("raceId").isNotNull())
    return (raw.races.join(keys, "raceId", "left_anti")
            .select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                    "name", "date"))


def circuits_used(spark: SparkSession, raw_root: str) -> DataFrame:
    """Circuits that host at least one race."""
    raw = RawFeeds(spark, raw_root)
    return (raw.circuits.join(raw.races.select("circuitId"), "circuitId", "left_semi")
            .select(F.col("circuitId").alias("circuit_id"), "name", "country"))


def circuits_unused(spark: SparkSession, raw_root: str) -> DataFrame:
    """Circuits that host no race."""
    raw = RawFeeds(spark, raw_root)
    return (raw.circuits.join(raw.races.select("circuitId"), "circuitId", "left_anti")
            .select(F.col("circuitId").alias("circuit_id"), "name", "country"))


def season_circuit_grid(spark: SparkSession, raw_root: str) -> DataFrame:
    """Race count for every (season, circuit) pair, zero where none was held.

    The grid is seasons x circuits by definition.  It is built without a
    Cartesian join: each circuit row expands over the calendar span of the
    races table (two scalar subqueries, evaluated once), the expansion is
    inner-joined with the seasons that actually occur, and the race counts
    are left-joined by (season, circuit).
    """
    raw = RawFeeds(spark, raw_root)
    races = raw.races.select(F.col("year").alias("race_year"), F.col("circuitId").alias("circuit_id"))
    first = races.select(F.min("race_year")).scalar()
    last = races.select(F.max("race_year")).scalar()
    seasons = races.select("race_year").distinct()
    grid = (raw.circuits.select(F.col("circuitId").alias("circuit_id"),
                                F.explode(F.sequence(first, last)).alias("race_year"))
            .join(seasons, "race_year"))
    counts = races.groupBy("race_year", "circuit_id").agg(F.count(F.lit(1)).alias("race_count"))
    return (grid.join(counts, ["race_year", "circuit_id"], "left")
            .select("race_year", "circuit_id",
                    F.coalesce("race_count", F.lit(0)).alias("race_count")))


# (feed, column, referenced feed, referenced column), in report order.
REFERENCES = [
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("races", "circuitId", "circuits", "circuitId"),
]


def reference_integrity_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows per fact feed whose race, driver, constructor or circuit reference is
    NULL or unresolved.  Each feed is scanned once: its reference columns are
    left-joined to the referenced key sets and counted in one aggregation."""
    raw = RawFeeds(spark, raw_root)
    parts = []
    for feed in dict.fromkeys(r[0] for r in REFERENCES):
        refs = [r for r in REFERENCES if r[0] == feed]
        df = raw.read(feed).select(*[r[1] for r in refs])
        for i, (_, column, target, key) in enumerate(refs):
            known = (raw.read(target).select(F.col(key).alias(column)).distinct()
                     .withColumn(f"_found{i}", F.lit(True)))
            df = df.join(known, column, "left")
        aggs = [F.count(F.lit(1)).alias("checked")]
        for i, (_, column, _, _) in enumerate(refs):
            aggs.append(F.count(F.when(F.col(column).isNull(), True)).alias(f"null{i}"))
            aggs.append(F.count(F.when(F.col(column).isNotNull() & F.col(f"_found{i}").isNull(),
                                       True)).alias(f"missing{i}"))
        counted = df.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(feed).alias("feed"), F.lit(column).alias("column"),
                     F.col("checked"), F.col(f"null{i}").alias("null_refs"),
                     F.col(f"missing{i}").alias("missing_refs"))
            for i, (_, column, _, _) in enumerate(refs)]))
        parts.append(counted.select(rows.alias("r")).select("r.*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# DuckDB statements over the raw feeds that state the same results.
RACES_WITH_RESULTS_SQL = r"""
SELECT raceId AS race_id, year AS race_year, name FROM races r
WHERE EXISTS (SELECT 1 FROM results x WHERE x.raceId = r.raceId)
"""

RACES_WITHOUT_RESULTS_SQL = r"""
SELECT raceId AS race_id, year AS race_year, name, date FROM races r
WHERE NOT EXISTS (SELECT 1 FROM results x WHERE x.raceId = r.raceId)
"""

CIRCUITS_USED_SQL = r"""
SELECT circuitId AS circuit_id, name, country FROM circuits c
WHERE EXISTS (SELECT 1 FROM races r WHERE r.circuitId = c.circuitId)
"""

CIRCUITS_UNUSED_SQL = r"""
SELECT circuitId AS circuit_id, name, country FROM circuits c
WHERE NOT EXISTS (SELECT 1 FROM races r WHERE r.circuitId = c.circuitId)
"""

SEASON_CIRCUIT_GRID_SQL = r"""
SELECT s.year AS race_year, c.circuitId AS circuit_id,
       (SELECT count(*) FROM races r WHERE r.year = s.year AND r.circuitId = c.circuitId)
         AS race_count
FROM (SELECT DISTINCT year FROM races) s CROSS JOIN circuits c
"""

REFERENCE_INTEGRITY_COUNTS_SQL = r"""
SELECT 'results' AS feed, 'raceId' AS "column", count(*) AS checked,
       count(*) FILTER (WHERE raceId IS NULL) AS null_refs,
       count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races)) AS missing_refs
FROM results
UNION ALL SELECT 'results', 'driverId', count(*), count(*) FILTER (WHERE driverId IS NULL),
       count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers)) FROM results
UNION ALL SELECT 'results', 'constructorId', count(*), count(*) FILTER (WHERE constructorId IS NULL),
       count(*) FILTER (WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT constructorId FROM constructors)) FROM results
UNION ALL SELECT 'qualifying', 'raceId', count(*), count(*) FILTER (WHERE raceId IS NULL),
       count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races)) FROM qualifying
UNION ALL SELECT 'qualifying', 'driverId', count(*), count(*) FILTER (WHERE driverId IS NULL),
       count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers)) FROM qualifying
UNION ALL SELECT 'qualifying', 'constructorId', count(*), count(*) FILTER (WHERE constructorId IS NULL),
       count(*) FILTER (WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT constructorId FROM constructors)) FROM qualifying
UNION ALL SELECT 'pit_stops', 'raceId', count(*), count(*) FILTER (WHERE raceId IS NULL),
       count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races)) FROM pit_stops
UNION ALL SELECT 'pit_stops', 'driverId', count(*), count(*) FILTER (WHERE driverId IS NULL),
       count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers)) FROM pit_stops
UNION ALL SELECT 'lap_times', 'raceId', count(*), count(*) FILTER (WHERE raceId IS NULL),
       count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races)) FROM lap_times
UNION ALL SELECT 'lap_times', 'driverId', count(*), count(*) FILTER (WHERE driverId IS NULL),
       count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers)) FROM lap_times
UNION ALL SELECT 'races', 'circuitId', count(*), count(*) FILTER (WHERE circuitId IS NULL),
       count(*) FILTER (WHERE circuitId IS NOT NULL AND circuitId NOT IN (SELECT circuitId FROM circuits)) FROM races
"""
