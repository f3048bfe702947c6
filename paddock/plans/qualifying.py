"""Qualifying analytics: best valid session time, gap to pole, grid vs result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms
from paddock.operators.dedup import distinct_rows
from paddock.sources.feeds import RawFeeds


def session_times(raw: RawFeeds) -> DataFrame:
    """One row per valid session time: (raceId, driverId, session number 1-3, ms).
    A time beyond the range of INT milliseconds (24 days) is not valid."""
    quali = distinct_rows(raw.qualifying)
    sessions = F.explode(F.array(*[
        F.struct(F.lit(i).alias("session_no"), lap_time_ms(f"q{i}").try_cast("int").alias("ms"))
        for i in (1, 2, 3)]))
    return (quali.select("raceId", "driverId", sessions.alias("s"))
            .select("raceId", "driverId", "s.session_no", "s.ms")
            .where(F.col("ms").isNotNull()))


def best_times(raw: RawFeeds) -> DataFrame:
    """Per (race, driver): best valid time, the session it came from (the later on
    a tie) and how many sessions produced a valid time."""
    # Time and session packed into one non-negative BIGINT (ms * 4 + 3 - session),
    # so the minimum is a hash aggregation and a tie goes to the later session.
    packed = F.col("ms").cast("bigint") * 4 + (3 - F.col("session_no"))
    return (session_times(raw).groupBy("raceId", "driverId")
            .agg(F.min(packed).alias("b"),
                 F.countDistinct("session_no").cast("int").alias("sessions"))
            .select("raceId", "driverId", (F.col("b") / 4).cast("int").alias("best_ms"),
                    F.concat(F.lit("q"), (3 - F.col("b") % 4).cast("string")).alias("session"),
                    "sessions"))


def qualifying_best_times(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each driver's best valid qualifying time per race and its session."""
    return best_times(RawFeeds(spark, raw_root)).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "best_ms",
        "session", "sessions")


def qualifying_gap_to_pole(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each driver's deficit to the race's fastest qualifying time, in ms and percent."""
    best = best_times(RawFeeds(spark, raw_root))
    pole = best.groupBy("raceId").agg(F.min("best_ms").alias("pole_ms"))
    gap = F.col("best_ms") - F.col("pole_ms")
    return (best.join(pole, "raceId")
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "best_ms", gap.alias("gap_ms"),
                    F.try_divide(100.0 * gap, F.col("pole_ms")).alias("gap_pct")))


def qualifying_vs_race(spark: SparkSession, raw_root: str) -> DataFrame:
    """Qualifying position against finishing position for each race entry."""
    raw = RawFeeds(spark, raw_root)
    quali = distinct_rows(raw.qualifying).select(
        "raceId", "driverId", F.col("position").alias("quali_position"))
    finish = distinct_rows(raw.results_full).select(
        "raceId", "driverId", F.col("position").alias("finish_position"))
    return (quali.join(finish, ["raceId", "driverId"])
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "quali_position", "finish_position",
                    (F.col("quali_position") - F.col("finish_position")).alias("delta")))


# DuckDB statements over the raw feeds that state the same results.
_TIMES = r"""(SELECT raceId, driverId, s, ms FROM (
  SELECT raceId, driverId, unnest([1, 2, 3]) AS s, unnest([q1, q2, q3]) AS t
  FROM (SELECT DISTINCT * FROM qualifying)) x,
  LATERAL (SELECT CASE WHEN regexp_full_match(t, '([0-9]{1,3}):([0-9]{2})\.([0-9]{3})')
               THEN CAST(regexp_extract(t, '^([0-9]+)', 1) AS INT) * 60000
                  + CAST(regexp_extract(t, ':([0-9]{2})', 1) AS INT) * 1000
                  + CAST(regexp_extract(t, '\.([0-9]{3})', 1) AS INT) END AS ms)
  WHERE ms IS NOT NULL)"""

QUALIFYING_BEST_TIMES_SQL = rf"""
SELECT raceId AS race_id, driverId AS driver_id, min(ms) AS best_ms,
       'q' || CAST(arg_min(s, (ms, -s)) AS VARCHAR) AS session,
       CAST(count(DISTINCT s) AS INT) AS sessions
FROM {_TIMES} GROUP BY ALL
"""

QUALIFYING_GAP_TO_POLE_SQL = rf"""
WITH b AS (SELECT raceId, driverId, min(ms) AS best_ms FROM {_TIMES} GROUP BY ALL)
SELECT raceId AS race_id, driverId AS driver_id, best_ms,
       best_ms - min(best_ms) OVER (PARTITION BY raceId) AS gap_ms,
       100.0 * (best_ms - min(best_ms) OVER (PARTITION BY raceId))
             / min(best_ms) OVER (PARTITION BY raceId) AS gap_pct
FROM b
"""

QUALIFYING_VS_RACE_SQL = r"""
SELECT q.raceId AS race_id, q.driverId AS driver_id, q.position AS quali_position,
       r.position AS finish_position, q.position - r.position AS delta
FROM (SELECT DISTINCT * FROM qualifying) q
JOIN (SELECT DISTINCT * FROM results) r ON q.raceId = r.raceId AND q.driverId = r.driverId
"""
