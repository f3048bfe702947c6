"""Career, season and circuit history built from the results feed.

Most jobs here start from ``known_results``: the results feed with exact
repeats removed, joined to its race for season, date and circuit.  All are
aggregations with partial (map-side) combining; windows only run over
already-aggregated rows or one driver's races.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import NO_VALUE, full_name
from paddock.operators.dedup import distinct_rows
from paddock.operators.ranking import rank_by_value
from paddock.sources.feeds import RawFeeds


def known_results(raw: RawFeeds, with_date: bool = False) -> DataFrame:
    """Distinct result rows of known races, with race_year, date and circuitId."""
    races = raw.races.select("raceId", F.col("year").alias("race_year"), "date",
                             F.col("circuitId").alias("race_circuit"))
    if with_date:
        races = races.where(F.col("date").isNotNull())
    return distinct_rows(raw.results_full).join(races, "raceId")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, True))


def trim_blanks(c: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def driver_career_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Starts, wins, podiums, poles, points and first/last season for every driver."""
    raw = RawFeeds(spark, raw_root)
    totals = known_results(raw).groupBy("driverId").agg(
        F.countDistinct("raceId").alias("starts"),
        _count_if(F.col("position") == 1).alias("wins"),
        _count_if(F.col("position").between(1, 3)).alias("podiums"),
        _count_if(F.col("grid") == 1).alias("poles"),
        F.sum("points").alias("points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"))
    zero = F.lit(0).cast("bigint")
    return (raw.drivers.select("driverId").join(totals, "driverId", "left")
            .select(F.col("driverId").alias("driver_id"),
                    *[F.coalesce(c, zero).alias(c) for c in ("starts", "wins", "podiums", "poles")],
                    "points", "first_season", "last_season"))


def constructor_career_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Entries, wins, one-two finishes, points and seasons for every constructor."""
    raw = RawFeeds(spark, raw_root)
    per_race = known_results(raw).groupBy("constructorId", "raceId", "race_year").agg(
        _count_if(F.col("position") == 1).alias("wins"),
        (F.max((F.col("position") == 1).cast("int")).eqNullSafe(1)
         & F.max((F.col("position") == 2).cast("int")).eqNullSafe(1)).alias("one_two"),
        F.sum("points").alias("points"))
    totals = per_race.groupBy("constructorId").agg(
        F.count(F.lit(1)).alias("races"), F.sum("wins").alias("wins"),
        _count_if(F.col("one_two")).alias("one_twos"), F.sum("points").alias("points"),
        F.countDistinct("race_year").alias("seasons"))
    zero = F.lit(0).cast("bigint")
    return (raw.constructors.select("constructorId").join(totals, "constructorId", "left")
            .select(F.col("constructorId").alias("constructor_id"),
                    F.coalesce("races", zero).alias("races"),
                    F.coalesce("wins", zero).alias("wins"),
                    F.coalesce("one_twos", zero).alias("one_twos"), "points",
                    F.coalesce("seasons", zero).alias("seasons")))


def race_podiums(spark: SparkSession, raw_root: str) -> DataFrame:
    """First, second and third of every race, with driver names and teams."""
    raw = RawFeeds(spark, raw_root)
    names = raw.drivers.select("driverId", full_name("name").alias("driver_name"))
    teams = raw.constructors.select("constructorId", F.col("name").alias("team"))
    return (known_results(raw).where(F.col("position").isin(1, 2, 3))
            .join(names, "driverId", "left").join(teams, "constructorId", "left")
            .select(F.col("raceId").alias("race_id"), "race_year", "position",
                    F.col("driverId").alias("driver_id"), "driver_name", "team"))


def youngest_winners(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every win with the winner's age in days on race day, ranked youngest first."""
    raw = RawFeeds(spark, raw_root)
    dob = raw.drivers.where(F.col("dob").isNotNull()).select("driverId", "dob")
    wins = (known_results(raw, with_date=True).where(F.col("position") == 1)
            .join(dob, "driverId")
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    F.datediff("date", "dob").alias("age_days")))
    return rank_by_value(wins, "age_days", descending=False, name="age_rank").select(
        "race_id", "driver_id", "age_days", "age_rank")


def points_streaks(spark: SparkSession, raw_root: str) -> DataFrame:
    """Longest run of consecutive scoring races per driver (gaps and islands)."""
    raw = RawFeeds(spark, raw_root)
    races = (known_results(raw, with_date=True)
             .groupBy("driverId", "raceId", "date")
             .agg(F.max(F.coalesce(F.col("points") > 0, F.lit(False))).alias("scored")))
    order = Window.partitionBy("driverId").orderBy("date", "raceId")
    numbered = races.withColumn("n", F.row_number().over(order))
    islands = (numbered.where("scored")
               .withColumn("island", F.col("n") - F.row_number().over(order))
               .groupBy("driverId", "island").agg(F.count(F.lit(1)).alias("run"))
               .groupBy("driverId").agg(F.max("run").alias("longest")))
    starts = races.groupBy("driverId").agg(F.count(F.lit(1)).alias("starts"))
    return (starts.join(islands, "driverId", "left")
            .select(F.col("driverId").alias("driver_id"),
                    F.coalesce("longest", F.lit(0)).cast("int").alias("longest"), "starts"))


def wins_by_nationality_decade(spark: SparkSession, raw_root: str) -> DataFrame:
    """Race wins and distinct winners per driver nationality and decade."""
    raw = RawFeeds(spark, raw_root)
    wins = (known_results(raw).where(F.col("position") == 1)
            .join(raw.drivers.select("driverId", "nationality"), "driverId"))
    return (wins.groupBy((F.floor(F.col("race_year") / 10) * 10).cast("int").alias("decade"),
                         "nationality")
            .agg(F.count(F.lit(1)).alias("wins"), F.countDistinct("driverId").alias("winners")))


def driver_circuit_wins(spark: SparkSession, raw_root: str) -> DataFrame:
    """Wins per driver per circuit, ranked within the circuit."""
    raw = RawFeeds(spark, raw_root)
    wins = (known_results(raw).where(F.col("position") == 1)
            .groupBy(F.col("race_circuit").alias("circuit_id"), F.col("driverId").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("wins")))
    return rank_by_value(wins, "wins", descending=True, name="circuit_rank", within=["circuit_id"]).select(
        *wins.columns, "circuit_rank")


def constructor_lineups(spark: SparkSession, raw_root: str) -> DataFrame:
    """The sorted driver ids each constructor ran per season, and its race count."""
    raw = RawFeeds(spark, raw_root)
    rows = raw.results.select("raceId", "driverId", "constructorId").join(
        raw.races.select("raceId", F.col("year").alias("race_year")), "raceId")
    lineup = rows.groupBy("race_year", "constructorId").agg(
        F.array_sort(F.collect_set("driverId")).alias("drivers"),
        F.countDistinct("raceId").alias("races"))
    return lineup.select("race_year", F.col("constructorId").alias("constructor_id"), "drivers",
                         F.size("drivers").alias("driver_count"), "races")


def teammate_head_to_head(spark: SparkSession, raw_root: str) -> DataFrame:
    """For each pair of teammates per season and constructor: shared races and how
    often the driver finished ahead (by finishing order; unclassified is behind).

    A driver's finishing order in a race is the smallest over all their rows
    there.  Rows are first reduced to one per (race, constructor, driver),
    so the self-join on (race, constructor) pairs entries of one line-up,
    and its output is exactly the teammate pairs the report is made of.
    """
    raw = RawFeeds(spark, raw_root)
    rows = known_results(raw)
    order = rows.groupBy("raceId", "driverId").agg(F.min("positionOrder").alias("po"))
    entries = (rows.select("race_year", "raceId", "constructorId", "driverId").distinct()
               .join(order, ["raceId", "driverId"]))
    mate = entries.select("raceId", "constructorId", F.col("driverId").alias("teammate_id"),
                          F.col("po").alias("mate_po"))
    pairs = (entries.join(mate, ["raceId", "constructorId"])
             .where(F.col("driverId") != F.col("teammate_id")))
    ahead = (F.col("po") < F.col("mate_po")) | (F.col("po").isNotNull() & F.col("mate_po").isNull())
    return (pairs.groupBy("race_year", "constructorId", "driverId", "teammate_id")
            .agg(F.count(F.lit(1)).alias("races"), _count_if(ahead).alias("ahead"))
            .select("race_year", F.col("constructorId").alias("constructor_id"),
                    F.col("driverId").alias("driver_id"), "teammate_id", "races", "ahead"))


def grid_vs_finish(spark: SparkSession, raw_root: str) -> DataFrame:
    """Average and best places gained from grid to finish per driver and season."""
    raw = RawFeeds(spark, raw_root)
    rows = (known_results(raw).where(F.col("position").isNotNull() & (F.col("grid") >= 1))
            .withColumn("gained", F.col("grid") - F.col("position")))
    return (rows.groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("classified"),
                 F.avg("gained").alias("avg_gained"), F.max("gained").alias("best_gain")))


def pole_conversion_by_circuit(spark: SparkSession, raw_root: str) -> DataFrame:
    """How often the driver starting first wins, per existing circuit."""
    raw = RawFeeds(spark, raw_root)
    poles = (known_results(raw).where(F.col("grid") == 1)
             .join(raw.circuits.select(F.col("circuitId").alias("race_circuit")), "race_circuit"))
    return (poles.groupBy(F.col("race_circuit").alias("circuit_id"))
            .agg(F.count(F.lit(1)).alias("poles"),
                 _count_if(F.col("position") == 1).alias("converted"))
            .withColumn("rate", F.col("converted") / F.col("poles")))


def constructor_reliability(spark: SparkSession, raw_root: str) -> DataFrame:
    """Share of unclassified entries per constructor and season."""
    raw = RawFeeds(spark, raw_root)
    return (known_results(raw)
            .groupBy("race_year", F.col("constructorId").alias("constructor_id"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 _count_if(F.col("position").isNull()).alias("retired"))
            .withColumn("rate", F.col("retired") / F.col("entries")))


def retirements_by_status(spark: SparkSession, raw_root: str) -> DataFrame:
    """Entries per season and status code, with their share of the season."""
    raw = RawFeeds(spark, raw_root)
    trimmed = trim_blanks(F.col("statusId"))
    status = F.when(trimmed != F.lit(NO_VALUE), trimmed)
    counts = (known_results(raw).groupBy("race_year", status.alias("status"))
              .agg(F.count(F.lit(1)).alias("entries")))
    season = Window.partitionBy("race_year")
    return counts.withColumn("share", F.col("entries") / F.sum("entries").over(season))


def season_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """One line per season: races, races with results, entrants, teams, winners, lap rows."""
    raw = RawFeeds(spark, raw_root)
    races = raw.races.select("raceId", F.col("year").alias("race_year"))
    held = races.groupBy("race_year").agg(F.count(F.lit(1)).alias("races"))
    raced = (raw.results.select("raceId", "driverId", "constructorId", "position")
             .join(races, "raceId")
             .groupBy("race_year")
             .agg(F.countDistinct("raceId").alias("raced"),
                  F.countDistinct("driverId").alias("drivers"),
                  F.countDistinct("constructorId").alias("constructors"),
                  F.countDistinct(F.when(F.col("position") == 1, F.col("driverId"))).alias("winners")))
    laps = (raw.lap_times.groupBy("raceId").agg(F.count(F.lit(1)).alias("n"))
            .join(races, "raceId").groupBy("race_year").agg(F.sum("n").alias("lap_rows")))
    zero = F.lit(0).cast("bigint")
    return (held.join(raced, "race_year", "left").join(laps, "race_year", "left")
            .select("race_year", "races",
                    *[F.coalesce(c, zero).alias(c)
                      for c in ("raced", "drivers", "constructors", "winners", "lap_rows")]))


def season_calendar(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each season's races in date order with sequence number and days since the previous race."""
    raw = RawFeeds(spark, raw_root)
    order = Window.partitionBy("year").orderBy("date", "raceId")
    return (raw.races.where(F.col("date").isNotNull())
            .select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                    F.row_number().over(order).cast("int").alias("seq"),
                    F.datediff("date", F.lag("date").over(order)).alias("days_since_prev")))


def namesake_drivers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Full names (trimmed, lower-cased) held by two or more driver ids."""
    raw = RawFeeds(spark, raw_root)
    key = F.concat(F.lower(trim_blanks(F.col("name.forename"))), F.lit(" "),
                   F.lower(trim_blanks(F.col("name.surname"))))
    return (raw.drivers.select(key.alias("full_name"), "driverId")
            .where(F.col("full_name").isNotNull())
            .groupBy("full_name").agg(F.countDistinct("driverId").alias("ids"))
            .where(F.col("ids") >= 2))


# DuckDB statements over the raw feeds that state the same results.
_KNOWN = """(SELECT x.*, ra.year AS race_year, ra.date, ra.circuitId AS race_circuit
             FROM (SELECT DISTINCT * FROM results) x JOIN races ra ON x.raceId = ra.raceId)"""

DRIVER_CAREER_SUMMARY_SQL = rf"""
WITH k AS {_KNOWN},
t AS (SELECT driverId, count(DISTINCT raceId) AS starts,
             count(*) FILTER (WHERE position = 1) AS wins,
             count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
             count(*) FILTER (WHERE grid = 1) AS poles,
             sum(points) AS points, min(race_year) AS first_season, max(race_year) AS last_season
      FROM k GROUP BY driverId)
SELECT d.driverId AS driver_id, coalesce(starts, 0), coalesce(wins, 0), coalesce(podiums, 0),
       coalesce(poles, 0), points, first_season, last_season
FROM drivers d LEFT JOIN t ON d.driverId = t.driverId
"""

CONSTRUCTOR_CAREER_SUMMARY_SQL = rf"""
WITH k AS {_KNOWN},
pr AS (SELECT constructorId, raceId, race_year,
              count(*) FILTER (WHERE position = 1) AS wins,
              bool_or(position = 1) AND bool_or(position = 2) AS one_two,
              sum(points) AS points
       FROM k GROUP BY ALL),
t AS (SELECT constructorId, count(*) AS races, sum(wins) AS wins,
             count(*) FILTER (WHERE one_two) AS one_twos, sum(points) AS points,
             count(DISTINCT race_year) AS seasons
      FROM pr GROUP BY constructorId)
SELECT c.constructorId AS constructor_id, coalesce(races, 0), coalesce(wins, 0),
       coalesce(one_twos, 0), points, coalesce(seasons, 0)
FROM constructors c LEFT JOIN t ON c.constructorId = t.constructorId
"""

RACE_PODIUMS_SQL = rf"""
WITH k AS {_KNOWN}
SELECT k.raceId AS race_id, k.race_year, k.position, k.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, t.name AS team
FROM k LEFT JOIN drivers d ON k.driverId = d.driverId
LEFT JOIN constructors t ON k.constructorId = t.constructorId
WHERE k.position IN (1, 2, 3)
"""

YOUNGEST_WINNERS_SQL = rf"""
WITH k AS {_KNOWN},
w AS (SELECT k.raceId AS race_id, k.driverId AS driver_id,
             CAST(k.date - d.dob AS INT) AS age_days
      FROM k JOIN drivers d ON k.driverId = d.driverId
      WHERE k.position = 1 AND k.date IS NOT NULL AND d.dob IS NOT NULL)
SELECT *, CAST(rank() OVER (ORDER BY age_days) AS INT) AS age_rank FROM w
"""

POINTS_STREAKS_SQL = rf"""
WITH k AS (SELECT * FROM {_KNOWN} WHERE date IS NOT NULL),
r AS (SELECT driverId, raceId, date, coalesce(bool_or(points > 0), false) AS scored
      FROM k GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY date, raceId) AS n FROM r),
i AS (SELECT driverId, n - row_number() OVER (PARTITION BY driverId ORDER BY date, raceId) AS island
      FROM n WHERE scored),
l AS (SELECT driverId, max(c) AS longest FROM (SELECT driverId, island, count(*) AS c
                                                FROM i GROUP BY ALL) GROUP BY driverId)
SELECT r.driverId AS driver_id, CAST(coalesce(l.longest, 0) AS INT) AS longest, count(*) AS starts
FROM r LEFT JOIN l ON r.driverId = l.driverId
GROUP BY r.driverId, l.longest
"""

WINS_BY_NATIONALITY_DECADE_SQL = rf"""
WITH k AS {_KNOWN}
SELECT CAST(floor(k.race_year / 10) * 10 AS INT) AS decade, d.nationality,
       count(*) AS wins, count(DISTINCT k.driverId) AS winners
FROM k JOIN drivers d ON k.driverId = d.driverId
WHERE k.position = 1
GROUP BY ALL
"""

DRIVER_CIRCUIT_WINS_SQL = rf"""
WITH k AS {_KNOWN},
w AS (SELECT race_circuit AS circuit_id, driverId AS driver_id, count(*) AS wins
      FROM k WHERE position = 1 GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY circuit_id ORDER BY wins DESC) AS INT) AS circuit_rank
FROM w
"""

CONSTRUCTOR_LINEUPS_SQL = r"""
SELECT ra.year AS race_year, r.constructorId AS constructor_id,
       list_sort(list(DISTINCT r.driverId)) AS drivers,
       CAST(count(DISTINCT r.driverId) AS INT) AS driver_count,
       count(DISTINCT r.raceId) AS races
FROM results r JOIN races ra ON r.raceId = ra.raceId
GROUP BY ALL
"""

TEAMMATE_HEAD_TO_HEAD_SQL = rf"""
WITH k AS {_KNOWN},
o AS (SELECT raceId, driverId, min(positionOrder) AS po FROM k GROUP BY ALL),
e AS (SELECT DISTINCT k.race_year, k.raceId, k.constructorId, k.driverId, o.po
      FROM k JOIN o ON k.raceId = o.raceId AND k.driverId = o.driverId)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_id,
       b.driverId AS teammate_id, count(*) AS races,
       count(*) FILTER (WHERE a.po < b.po OR (a.po IS NOT NULL AND b.po IS NULL)) AS ahead
FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
                  AND a.driverId <> b.driverId
GROUP BY ALL
"""

GRID_VS_FINISH_SQL = rf"""
WITH k AS {_KNOWN}
SELECT race_year, driverId AS driver_id, count(*) AS classified,
       avg(grid - position) AS avg_gained, max(grid - position) AS best_gain
FROM k WHERE position IS NOT NULL AND grid >= 1
GROUP BY ALL
"""

POLE_CONVERSION_BY_CIRCUIT_SQL = rf"""
WITH k AS {_KNOWN}
SELECT race_circuit AS circuit_id, count(*) AS poles,
       count(*) FILTER (WHERE position = 1) AS converted,
       count(*) FILTER (WHERE position = 1) / count(*) AS rate
FROM k JOIN circuits c ON k.race_circuit = c.circuitId
WHERE grid = 1
GROUP BY ALL
"""

CONSTRUCTOR_RELIABILITY_SQL = rf"""
WITH k AS {_KNOWN}
SELECT race_year, constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE position IS NULL) AS retired,
       count(*) FILTER (WHERE position IS NULL) / count(*) AS rate
FROM k GROUP BY ALL
"""

RETIREMENTS_BY_STATUS_SQL = rf"""
WITH k AS {_KNOWN},
s AS (SELECT race_year, regexp_replace(statusId, '^\s+|\s+$', '', 'g') AS t FROM k),
c AS (SELECT race_year, CASE WHEN t <> chr(92) || 'N' THEN t END AS status, count(*) AS entries
      FROM s GROUP BY ALL)
SELECT *, entries / sum(entries) OVER (PARTITION BY race_year) AS share FROM c
"""

SEASON_SUMMARY_SQL = r"""
WITH y AS (SELECT year AS race_year, count(*) AS races FROM races GROUP BY year),
r AS (SELECT ra.year AS race_year, count(DISTINCT x.raceId) AS raced,
             count(DISTINCT x.driverId) AS drivers, count(DISTINCT x.constructorId) AS constructors,
             count(DISTINCT CASE WHEN x.position = 1 THEN x.driverId END) AS winners
      FROM results x JOIN races ra ON x.raceId = ra.raceId GROUP BY ra.year),
l AS (SELECT ra.year AS race_year, count(*) AS lap_rows
      FROM lap_times x JOIN races ra ON x.raceId = ra.raceId GROUP BY ra.year)
SELECT y.race_year, y.races, coalesce(raced, 0), coalesce(drivers, 0), coalesce(constructors, 0),
       coalesce(winners, 0), coalesce(lap_rows, 0)
FROM y LEFT JOIN r ON y.race_year = r.race_year LEFT JOIN l ON y.race_year = l.race_year
"""

SEASON_CALENDAR_SQL = r"""
SELECT raceId AS race_id, year AS race_year,
       CAST(row_number() OVER w AS INT) AS seq,
       CAST(date - lag(date) OVER w AS INT) AS days_since_prev
FROM races WHERE date IS NOT NULL
WINDOW w AS (PARTITION BY year ORDER BY date, raceId)
"""

NAMESAKE_DRIVERS_SQL = r"""
SELECT full_name, count(DISTINCT driverId) AS ids FROM (
  SELECT lower(regexp_replace(name.forename, '^\s+|\s+$', '', 'g')) || ' ' ||
         lower(regexp_replace(name.surname, '^\s+|\s+$', '', 'g')) AS full_name, driverId
  FROM drivers)
WHERE full_name IS NOT NULL
GROUP BY full_name HAVING count(DISTINCT driverId) >= 2
"""
