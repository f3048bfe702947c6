"""What happened in a race, lap by lap: tyre wear, battles for a place, and a timeline of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import NO_VALUE
from paddock.operators.dedup import best_lap_times
from paddock.operators.running import (best_laps_in_chunks, consecutive_runs, exact_median, lasting_runs, latest_event,
                                       minimum_before, previous_value, running_sum)
from paddock.session import stored
from paddock.sources.feeds import RawFeeds


def compound_name(compound: Column | str = "compound") -> Column:
    """A tyre compound trimmed and in lower case; NULL for the no-value marker."""
    compound = F.col(compound) if isinstance(compound, str) else compound
    trimmed = F.regexp_replace(compound, r"^\s+|\s+$", "")
    return F.when(trimmed != NO_VALUE, F.lower(trimmed))


def sets_in_use(laps: DataFrame, tyre_sets: DataFrame) -> DataFrame:
    """``laps`` with the driver's latest tyre set as ``tyres`` (compound, age when
    fitted, first lap) and the set's best time as ``best_ms``; laps before the
    first known set drop out.

    Of several sets fitted on one lap, the one with the alphabetically smallest
    compound (unknown last), then the smallest age counts.
    """
    name = compound_name()
    fitted = (tyre_sets.groupBy("raceId", "driverId", F.col("firstLap").alias("lap"))
              .agg(F.min(F.struct(name.isNull().alias("unknown"), name.alias("compound"),
                                  F.coalesce("ageLaps", F.lit(0)).alias("age"),
                                  F.col("firstLap").alias("first_lap"))).alias("fitted")))
    return (latest_event(laps, fitted, ["raceId", "driverId"], "lap", "fitted", "tyres",
                         least=("milliseconds", "best_ms"))
            .where(F.col("tyres").isNotNull()))


def tyre_wear_curves(spark: SparkSession, raw_root: str) -> DataFrame:
    """The median time lost against a set's best lap, per compound and age of the set in laps."""
    raw = RawFeeds(spark, raw_root)
    timed = raw.lap_times.where(F.col("milliseconds").isNotNull())
    # Copies of a lap share its tyres and are dropped where the laps lie by then.
    laps = best_lap_times(sets_in_use(timed, raw.tyre_sets), keep=("tyres", "best_ms"))
    lost = laps.select(F.col("tyres.compound").alias("compound"),
                       (F.col("tyres.age").cast("bigint") + F.col("lap") - F.col("tyres.first_lap") + 1).alias("tyre_age"),
                       (F.col("milliseconds") - F.col("best_ms")).alias("loss"))
    return (exact_median(lost, ["compound", "tyre_age"], "loss", "median_loss_ms", count="laps")
            .select("compound", "tyre_age", "laps", "median_loss_ms"))


def close_battles(spark: SparkSession, raw_root: str, within_ms: int = 1000, least_laps: int = 3) -> DataFrame:
    """Stretches of at least ``least_laps`` laps that a driver spent within
    ``within_ms`` of the same car ahead, and whether the driver was ahead of it
    on the lap after.

    The order on a lap is that of running race time, then driver id.  Only a
    lap's field of cars is ever ordered in one place; stretches are found chunk
    by chunk.
    """
    laps = best_laps_in_chunks(RawFeeds(spark, raw_root).lap_times).withColumn(
        "milliseconds", F.col("milliseconds").cast("bigint"))
    elapsed = running_sum(laps, ["raceId", "driverId"], "lap", "milliseconds", "elapsed_ms", following="next_ms")
    order = Window.partitionBy("raceId", "lap").orderBy("elapsed_ms", "driverId")
    ahead_next = F.lag("next_ms").over(order)
    # On the lap after, both cars stand in the same order: time, then driver id.
    field = elapsed.select(
        "raceId", "driverId", "lap", F.lag("driverId").over(order).alias("aheadId"),
        (F.col("elapsed_ms") - F.lag("elapsed_ms").over(order)).alias("gap_ms"),
        F.coalesce((F.col("next_ms") < ahead_next)
                   | ((F.col("next_ms") == ahead_next) & (F.col("driverId") < F.lag("driverId").over(order))),
                   F.lit(False)).alias("passes"))
    pair = ["raceId", "driverId", "aheadId"]
    close = stored(lasting_runs(field.where(F.col("gap_ms") <= within_ms), pair, "lap", least_laps), "close-cars")
    return (consecutive_runs(close, pair, "lap", "run")
            .groupBy(*pair, "run")
            .agg(F.min("lap").alias("first_lap"), F.count(F.lit(1)).alias("laps"),
                 F.min("gap_ms").alias("min_gap_ms"), F.max_by("passes", "lap").alias("passed"))
            .where(F.col("laps") >= least_laps)
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    F.col("aheadId").alias("ahead_id"), "first_lap", "laps", "min_gap_ms", "passed"))


def race_timeline(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lead changes, new fastest laps, pit stops and retirements of all races, each once."""
    raw = RawFeeds(spark, raw_root)
    laps = raw.lap_times

    leaders = (laps.where(F.col("position") == 1).groupBy("raceId", "lap")
               .agg(F.min("driverId").alias("driverId")))
    lead = previous_value(leaders, ["raceId"], "lap", "driverId", "before").where(
        ~F.col("driverId").eqNullSafe(F.col("before")))

    quickest = (laps.where(F.col("milliseconds").isNotNull()).groupBy("raceId", "lap")
                .agg(F.min("milliseconds").alias("milliseconds")))
    records = (minimum_before(quickest, ["raceId"], "lap", "milliseconds", "before")
               .where(F.col("before").isNull() | (F.col("milliseconds") < F.col("before"))))
    fastest = laps.join(records.drop("before"), ["raceId", "lap", "milliseconds"])

    retired = raw.results.where((F.col("positionText") == "R") & F.col("raceId").isNotNull())
    parts = [(lead, "lap", "lead"), (fastest, "lap", "fastest"), (raw.pit_stops, "lap", "pit"),
             (retired, "laps", "retired")]
    events = None
    for rows, lap, event in parts:
        part = rows.select(F.col("raceId").alias("race_id"), F.col(lap).alias("lap"),
                           F.col("driverId").alias("driver_id"), F.lit(event).alias("event"))
        events = part if events is None else events.unionByName(part)
    return events.distinct()


TYRE_WEAR_CURVES_SQL = r"""
WITH laps AS (SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM lap_times
              WHERE milliseconds IS NOT NULL GROUP BY ALL),
named AS (SELECT raceId, driverId, firstLap, coalesce(ageLaps, 0) AS age,
                 nullif(lower(regexp_replace(compound, '^\s+|\s+$', '', 'g')), '\n') AS compound FROM tyre_sets),
fitted AS (SELECT * FROM named QUALIFY row_number() OVER (
               PARTITION BY raceId, driverId, firstLap ORDER BY compound NULLS LAST, age) = 1),
used AS (SELECT l.*, f.firstLap, f.compound, f.age, l.ms - min(l.ms) OVER (
                    PARTITION BY l.raceId, l.driverId, f.firstLap) AS loss
         FROM laps l ASOF JOIN fitted f
           ON l.raceId = f.raceId AND l.driverId = f.driverId AND l.lap >= f.firstLap)
SELECT compound, CAST(age + lap - firstLap + 1 AS BIGINT) AS tyre_age, count(*) AS laps,
       CAST(median(loss) AS DOUBLE) AS median_loss_ms
FROM used GROUP BY ALL
"""

CLOSE_BATTLES_SQL = r"""
WITH laps AS (SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM lap_times
              WHERE milliseconds IS NOT NULL GROUP BY ALL),
timed AS (SELECT *, CAST(sum(ms) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS BIGINT) AS elapsed FROM laps),
field AS (SELECT raceId, driverId, lap, row_number() OVER w AS place, lag(driverId) OVER w AS aheadId,
                 elapsed - lag(elapsed) OVER w AS gap
          FROM timed WINDOW w AS (PARTITION BY raceId, lap ORDER BY elapsed, driverId)),
close AS (SELECT *, lap - row_number() OVER (PARTITION BY raceId, driverId, aheadId ORDER BY lap) AS run
          FROM field WHERE gap <= 1000),
battles AS (SELECT raceId, driverId, aheadId, min(lap) AS first_lap, count(*) AS laps, min(gap) AS min_gap
            FROM close GROUP BY raceId, driverId, aheadId, run HAVING count(*) >= 3)
SELECT b.raceId AS race_id, b.driverId AS driver_id, b.aheadId AS ahead_id, b.first_lap, b.laps,
       b.min_gap AS min_gap_ms, coalesce(own.place < other.place, false) AS passed
FROM battles b
LEFT JOIN field own ON own.raceId = b.raceId AND own.driverId = b.driverId AND own.lap = b.first_lap + b.laps
LEFT JOIN field other ON other.raceId = b.raceId AND other.driverId = b.aheadId AND other.lap = b.first_lap + b.laps
"""

RACE_TIMELINE_SQL = r"""
WITH leaders AS (SELECT raceId, lap, min(driverId) AS driverId FROM lap_times WHERE position = 1 GROUP BY ALL),
changes AS (SELECT *, lag(driverId) OVER (PARTITION BY raceId ORDER BY lap) AS before FROM leaders),
records AS (SELECT l.raceId, l.lap, l.driverId FROM lap_times l WHERE l.milliseconds IS NOT NULL
            QUALIFY l.milliseconds = min(l.milliseconds) OVER (PARTITION BY l.raceId, l.lap)
                AND l.milliseconds < coalesce(min(l.milliseconds) OVER (
                    PARTITION BY l.raceId ORDER BY l.lap RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1e18))
SELECT raceId AS race_id, lap, driverId AS driver_id, 'lead' AS event FROM changes
WHERE driverId IS DISTINCT FROM before
UNION SELECT raceId, lap, driverId, 'fastest' FROM records
UNION SELECT raceId, lap, driverId, 'pit' FROM pit_stops
UNION SELECT raceId, laps, driverId, 'retired' FROM results WHERE positionText = 'R' AND raceId IS NOT NULL
"""
