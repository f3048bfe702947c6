"""Season standings and championship views.

``driver_standings`` and ``constructor_standings`` rank the wide results
table exactly as it is written: grouped by names (namesakes merge, a team
change splits a driver), repeated and corrected rows all counted.  The
``*_by_id`` variants work from the deduplicated results feed and group by
ids instead.

Every ranking aggregates first (partial, map-side).  Ranks inside a season
then come from a histogram of its distinct (points, wins), so no task holds a
whole season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import full_name
from paddock.operators.dedup import distinct_rows
from paddock.operators.ranking import rank_by_value
from paddock.plans.results import read_final_results, write_race_results
from paddock.session import checkpoint_root, new_work_dir, stored
from paddock.sources import files
from paddock.sources.feeds import RawFeeds

def standings(final_results: DataFrame, keys: list[str]) -> DataFrame:
    """Total points and wins per ``keys`` (season first), ranked within the season."""
    totals = final_results.groupBy(*keys).agg(
        F.sum("points").alias("total_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"))
    return ranked_in_season(totals, "total_points")


def ranked_in_season(totals: DataFrame, points: str) -> DataFrame:
    """``totals`` with each row's ``rank`` in its season by ``points``, then wins;
    missing points come last."""
    totals = stored(totals, "season-totals").withColumn("_order", F.coalesce(points, F.lit(float("-inf"))))
    return (rank_by_value(totals, ["_order", "wins"], descending=True, name="rank", within=["race_year"])
            .select(*[c for c in totals.columns if c != "_order"], "rank"))


DRIVER_KEYS = ["race_year", "driver_name", "driver_nationality", "team"]
TEAM_KEYS = ["race_year", "team"]


def _presentation_standings(spark: SparkSession, raw_root: str, keys: list[str],
                            table: str) -> DataFrame:
    root = new_work_dir(spark, "presentation")
    final = read_final_results(spark, write_race_results(spark, raw_root, root))
    path = f"{root}/{table}"
    files.write_parquet(standings(final, keys), path)
    return files.read_parquet(spark, path)


def driver_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers ranked per season by points then wins, from the written wide results."""
    return _presentation_standings(spark, raw_root, DRIVER_KEYS, "driver_standings")


def constructor_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    """Teams ranked per season by points then wins, from the written wide results."""
    return _presentation_standings(spark, raw_root, TEAM_KEYS, "constructor_standings")


def seasonal_results(raw: RawFeeds, columns: list[str]) -> DataFrame:
    """Distinct result rows of known races, with ``race_year`` attached.

    The distinct covers whole feed rows (so two versions of one result both
    stay), then only ``columns`` are kept.
    """
    races = raw.races.select("raceId", F.col("year").alias("race_year"))
    return distinct_rows(raw.results_full).join(races, "raceId").select("race_year", *columns)


def standings_by_id(rows: DataFrame, key: str, with_starts: bool) -> DataFrame:
    """Points, wins (and starts) per (season, ``key``), ranked within the season."""
    aggs = [F.sum("points").alias("points"),
            F.count(F.when(F.col("position") == 1, True)).alias("wins")]
    if with_starts:
        aggs.append(F.countDistinct("raceId").alias("starts"))
    totals = rows.groupBy("race_year", key).agg(*aggs)
    return ranked_in_season(totals, "points")


def driver_standings_by_id(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers ranked per season by id across all their teams, from deduplicated results."""
    rows = seasonal_results(RawFeeds(spark, raw_root),
                            ["raceId", "driverId", "points", "position"])
    return (standings_by_id(rows, "driverId", with_starts=True)
            .select("race_year", F.col("driverId").alias("driver_id"), "points", "wins",
                    "starts", "rank"))


def constructor_standings_by_id(spark: SparkSession, raw_root: str) -> DataFrame:
    """Constructors ranked per season by id, from deduplicated results."""
    rows = seasonal_results(RawFeeds(spark, raw_root), ["constructorId", "points", "position"])
    return (standings_by_id(rows, "constructorId", with_starts=False)
            .select("race_year", F.col("constructorId").alias("constructor_id"), "points",
                    "wins", "rank"))


def driver_names(raw: RawFeeds) -> DataFrame:
    """(driverId, driver_name) with the full name as the drivers ingest builds it."""
    return raw.drivers.select("driverId", full_name("name").alias("driver_name"))


def season_champions(spark: SparkSession, raw_root: str) -> DataFrame:
    """The rank-1 drivers of every season (all of them on a tie)."""
    raw = RawFeeds(spark, raw_root)
    table = driver_standings_by_id(spark, raw_root).where(F.col("rank") == 1)
    names = driver_names(raw).withColumnRenamed("driverId", "driver_id")
    return table.join(names, "driver_id", "left").select(
        "race_year", "driver_id", "driver_name", "points", "wins")


def top_winners_all_time(spark: SparkSession, raw_root: str, top: int = 10) -> DataFrame:
    """The drivers with the most wins ever, ties at the cut all included."""
    raw = RawFeeds(spark, raw_root)
    wins = (distinct_rows(raw.results_full).where(F.col("position") == 1)
            .groupBy("driverId").agg(F.count(F.lit(1)).alias("wins")))
    ranked = rank_by_value(wins, "wins", descending=True, name="win_rank")
    return (ranked.where(F.col("win_rank") <= top)
            .join(driver_names(raw), "driverId", "left")
            .select(F.col("driverId").alias("driver_id"), "driver_name", "wins", "win_rank"))


def championship_progression(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each driver's cumulative points and championship standing after every race.

    The race order of a season is (date, raceId).  A driver's standing after
    race R is 1 + the number of drivers whose cumulative total then is
    strictly higher.  Each of a driver's races is an event pair in the
    season's timeline: +1 at the new total, -1 at the old one; the drivers
    above v after race R are the sum of event weights with race <= R and
    value > v.  That two-dimensional count is taken offline by halving the
    race sequence: an (earlier event, later query) pair is counted at the
    one bit level where their race indexes first differ (the event's bit 0,
    the query's 1), and events of the query's own race at a level of their
    own.  Every level is a running sum over a value-ordered histogram, so the
    work is the season's rows times the number of levels, with no table of
    all drivers after every race and no pairing of drivers.
    """
    raw = RawFeeds(spark, raw_root)
    races = raw.races.where(F.col("date").isNotNull()).select(
        "raceId", F.col("year").alias("race_year"), "date")
    seq = races.withColumn("seq", F.row_number().over(
        Window.partitionBy("race_year").orderBy("date", "raceId")))
    per_race = (distinct_rows(raw.results_full).join(seq, "raceId")
                .groupBy("race_year", "driverId", "raceId", "seq")
                .agg(F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0)))
                     .alias("race_points")))
    driver_order = Window.partitionBy("race_year", "driverId").orderBy("seq")
    steps = (per_race
             .withColumn("cum_points", F.sum("race_points").over(
                 driver_order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("prev_points", F.lag("cum_points").over(driver_order))
             .withColumn("t", F.col("seq") - 1))
    steps = _checkpointed(steps)
    levels = max(int(steps.agg(F.max("t")).first()[0] or 0).bit_length(), 1)
    # Level -1 pairs a race with itself; level L >= 0 pairs the halves of a block of 2^(L+1) races.
    level = F.explode(F.sequence(F.lit(-1), F.lit(levels - 1))).alias("level")
    bit = F.expr("shiftright(t, level) & 1")
    block = F.when(F.col("level") < 0, F.col("t")).otherwise(F.expr("shiftright(t, level + 1)"))
    moves = F.explode(F.array(
        F.struct(F.col("cum_points").alias("value"), F.lit(1).alias("weight")),
        F.struct(F.col("prev_points").alias("value"), F.lit(-1).alias("weight"))))
    events = (steps.select("race_year", "t", moves.alias("m"))
              .select("race_year", "t", "m.value", "m.weight").where(F.col("value").isNotNull())
              .select("race_year", "t", "value", "weight", level)
              .where((F.col("level") < 0) | (bit == 0))
              .groupBy("race_year", "level", block.alias("block"), "value")
              .agg(F.sum("weight").alias("weight"), F.lit(1).alias("kind")))
    queries = (steps.select("race_year", "driverId", "raceId", "t",
                            F.col("cum_points").alias("value"), level)
               .where((F.col("level") < 0) | (bit == 1))
               .withColumn("block", block))
    asked = (queries.select("race_year", "level", "block", "value").distinct()
             .withColumn("weight", F.lit(0).cast("bigint")).withColumn("kind", F.lit(0)))
    # Higher values first; at an equal value the query comes before the events.
    above = Window.partitionBy("race_year", "level", "block").orderBy(
        F.col("value").desc(), F.col("kind").asc()).rowsBetween(Window.unboundedPreceding, 0)
    counts = (events.unionByName(asked)
              .withColumn("ahead", F.sum("weight").over(above))
              .where(F.col("kind") == 0).drop("weight", "kind"))
    ahead = (queries.join(counts, ["race_year", "level", "block", "value"])
             .groupBy("race_year", "driverId", "raceId").agg(F.sum("ahead").alias("ahead")))
    return (steps.join(ahead, ["race_year", "driverId", "raceId"])
            .select("race_year", F.col("driverId").alias("driver_id"),
                    F.col("raceId").alias("race_id"), "race_points", "cum_points",
                    (F.col("ahead") + 1).cast("int").alias("standing")))


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def season_points_pivot(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per season, one row per driver with ``points_by_round``, a map from round to points.

    A whole-number round is written without leading zeros; any other round text
    is a key as it stands, and races without a round share the key ``unknown``.
    Points are NULL where none of the round's results has any.  A map holds the
    rounds that a driver entered, so its size does not depend on other seasons.
    """
    raw = RawFeeds(spark, raw_root)
    round_key = F.coalesce(F.expr("CAST(try_cast(round AS INT) AS STRING)"), "round", F.lit("unknown"))
    races = raw.races.select("raceId", F.col("year").alias("race_year"), round_key.alias("round"))
    per_round = (distinct_rows(raw.results_full).join(races, "raceId")
                 .groupBy("race_year", "driverId", "round").agg(F.sum(F.col("points").cast("double")).alias("points")))
    return (per_round.groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("round", "points")))).alias("points_by_round")))


def points_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    """Points and wins per season, season+team, season+nationality and overall,
    computed as one grouping-sets aggregation."""
    raw = RawFeeds(spark, raw_root)
    rows = (seasonal_results(raw, ["driverId", "constructorId", "points", "position"])
            .join(raw.constructors.select("constructorId", F.col("name").alias("team")),
                  "constructorId", "left")
            .join(raw.drivers.select("driverId", "nationality"), "driverId", "left"))
    grouped = rows.groupingSets(
        [["race_year"], ["race_year", "team"], ["race_year", "nationality"], []],
        "race_year", "team", "nationality")
    agg = grouped.agg(F.sum("points").alias("points"),
                      F.count(F.when(F.col("position") == 1, True)).alias("wins"),
                      F.grouping_id("race_year", "team", "nationality").alias("_gid"))
    level = (F.when(F.col("_gid") == 3, "season").when(F.col("_gid") == 1, "season_team")
             .when(F.col("_gid") == 2, "season_nationality").otherwise("all"))
    return agg.select(level.alias("level"), "race_year", "team", "nationality", "points", "wins")


# DuckDB statements over the raw feeds that state the same results.
DRIVER_STANDINGS_SQL = r"""
WITH w AS (
  SELECT ra.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name,
         d.nationality AS driver_nationality, t.name AS team, r.points, r.position
  FROM results r
  JOIN races ra ON r.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId
  JOIN drivers d ON r.driverId = d.driverId
  JOIN constructors t ON r.constructorId = t.constructorId),
s AS (SELECT race_year, driver_name, driver_nationality, team, sum(points) AS total_points,
             count(CASE WHEN position = 1 THEN 1 END) AS wins
      FROM w GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank
FROM s
"""

CONSTRUCTOR_STANDINGS_SQL = r"""
WITH w AS (
  SELECT ra.year AS race_year, t.name AS team, r.points, r.position
  FROM results r
  JOIN races ra ON r.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId
  JOIN drivers d ON r.driverId = d.driverId
  JOIN constructors t ON r.constructorId = t.constructorId),
s AS (SELECT race_year, team, sum(points) AS total_points,
             count(CASE WHEN position = 1 THEN 1 END) AS wins
      FROM w GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank
FROM s
"""

DRIVER_STANDINGS_BY_ID_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM results),
s AS (
  SELECT ra.year AS race_year, r.driverId AS driver_id, sum(r.points) AS points,
         count(CASE WHEN r.position = 1 THEN 1 END) AS wins,
         count(DISTINCT r.raceId) AS starts
  FROM r JOIN races ra ON r.raceId = ra.raceId
  GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY points DESC NULLS LAST, wins DESC) AS INT) AS rank
FROM s
"""

CONSTRUCTOR_STANDINGS_BY_ID_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM results),
s AS (
  SELECT ra.year AS race_year, r.constructorId AS constructor_id, sum(r.points) AS points,
         count(CASE WHEN r.position = 1 THEN 1 END) AS wins
  FROM r JOIN races ra ON r.raceId = ra.raceId
  GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY points DESC NULLS LAST, wins DESC) AS INT) AS rank
FROM s
"""

SEASON_CHAMPIONS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM results),
s AS (
  SELECT ra.year AS race_year, r.driverId AS driver_id, sum(r.points) AS points,
         count(CASE WHEN r.position = 1 THEN 1 END) AS wins
  FROM r JOIN races ra ON r.raceId = ra.raceId
  GROUP BY ALL),
k AS (SELECT *, rank() OVER (PARTITION BY race_year
                             ORDER BY points DESC NULLS LAST, wins DESC) AS rk FROM s)
SELECT k.race_year, k.driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       k.points, k.wins
FROM k LEFT JOIN drivers d ON k.driver_id = d.driverId
WHERE rk = 1
"""

TOP_WINNERS_ALL_TIME_SQL = r"""
WITH w AS (SELECT driverId, count(*) AS wins FROM (SELECT DISTINCT * FROM results)
           WHERE position = 1 GROUP BY driverId),
k AS (SELECT *, CAST(rank() OVER (ORDER BY wins DESC) AS INT) AS win_rank FROM w)
SELECT k.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       k.wins, k.win_rank
FROM k LEFT JOIN drivers d ON k.driverId = d.driverId
WHERE win_rank <= 10
"""

CHAMPIONSHIP_PROGRESSION_SQL = r"""
WITH ra AS (SELECT raceId, year AS race_year, date,
                   row_number() OVER (PARTITION BY year ORDER BY date, raceId) AS seq
            FROM races WHERE date IS NOT NULL),
pr AS (
  SELECT ra.race_year, r.driverId, r.raceId, ra.seq,
         sum(coalesce(CAST(r.points AS DOUBLE), 0)) AS race_points
  FROM (SELECT DISTINCT * FROM results) r JOIN ra ON r.raceId = ra.raceId
  GROUP BY ALL),
cp AS (SELECT *, sum(race_points) OVER (PARTITION BY race_year, driverId ORDER BY seq
                                        ROWS UNBOUNDED PRECEDING) AS cum_points FROM pr)
SELECT a.race_year, a.driverId AS driver_id, a.raceId AS race_id, a.race_points, a.cum_points,
       CAST(1 + (SELECT count(*) FROM (
            SELECT b.driverId, arg_max(b.cum_points, b.seq) AS c
            FROM cp b WHERE b.race_year = a.race_year AND b.seq <= a.seq
            GROUP BY b.driverId) x WHERE x.c > a.cum_points) AS INT) AS standing
FROM cp a
"""

POINTS_ROLLUP_SQL = r"""
WITH r AS (
  SELECT ra.year AS race_year, t.name AS team, d.nationality, x.points, x.position
  FROM (SELECT DISTINCT * FROM results) x
  JOIN races ra ON x.raceId = ra.raceId
  LEFT JOIN constructors t ON x.constructorId = t.constructorId
  LEFT JOIN drivers d ON x.driverId = d.driverId)
SELECT CASE grouping(race_year, team, nationality)
         WHEN 3 THEN 'season' WHEN 1 THEN 'season_team'
         WHEN 2 THEN 'season_nationality' ELSE 'all' END AS level,
       race_year, team, nationality, sum(points) AS points,
       count(CASE WHEN position = 1 THEN 1 END) AS wins
FROM r
GROUP BY GROUPING SETS ((race_year), (race_year, team), (race_year, nationality), ())
"""
