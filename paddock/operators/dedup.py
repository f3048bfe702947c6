"""Deduplication of repeated feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal.  Partial aggregation
    collapses repeats before the shuffle, so heavily repeated rows cost one
    row per map task."""
    return df.distinct()


def reduce_laps(laps: DataFrame, race: str = "raceId", driver: str = "driverId",
                lap: str = "lap") -> DataFrame:
    """One row per (race, driver, lap).

    Where the rows of a key differ, milliseconds is the smallest non-NULL
    value and position and time come from a row carrying it; among such
    rows the most complete wins (non-NULL position, then non-NULL time, then
    the smallest of each), so the choice is deterministic.  When every
    milliseconds is NULL the same preference picks the row.  Arrival order never matters.  This is one hash
    aggregation with a struct minimum, so it combines map-side and never
    sorts a whole race.
    """
    best = F.min(F.struct(
        F.col("milliseconds").isNull().alias("_no_ms"),
        F.col("milliseconds").alias("milliseconds"),
        F.col("position").isNull().alias("_no_position"),
        F.col("position").alias("position"),
        F.col("time").isNull().alias("_no_time"),
        F.col("time").alias("time"),
    )).alias("_best")
    return (laps.groupBy(race, driver, lap).agg(best)
                .select(race, driver, lap, "_best.position", "_best.time", "_best.milliseconds"))


def best_lap_times(laps: DataFrame, race: str = "raceId", driver: str = "driverId",
                   lap: str = "lap", keep: tuple[str, ...] = ()) -> DataFrame:
    """(race, driver, lap, milliseconds) with each lap's smallest recorded time;
    laps without any time drop out.  ``keep`` names further columns, which must
    be alike in all copies of a lap.

    Equal to ``reduce_laps`` followed by dropping NULL times, for jobs that
    need only the time.  Hardly any laps repeat, so combining them before the
    shuffle would only fill a hash table with nearly every lap that a task
    reads.  The laps move first and are then sorted, which can spill.  Laps that
    already lie by their ``_chunk`` stay where they are.
    """
    chunk = [name for name in laps.columns if name == "_chunk"]
    copies = Window.partitionBy(race, driver, *chunk, lap).orderBy("milliseconds")
    return (laps.where(F.col("milliseconds").isNotNull()).select(race, driver, lap, "milliseconds", *chunk, *keep)
            .withColumn("_quicker", F.lag("milliseconds").over(copies))
            .where(F.col("_quicker").isNull()).drop("_quicker", *chunk))


def reduce_lap_positions(laps: DataFrame, race: str = "raceId", driver: str = "driverId",
                         lap: str = "lap") -> DataFrame:
    """(race, driver, lap, position, milliseconds) of the row ``reduce_laps``
    would choose, for jobs that do not need the time text.

    A lap's copies are sorted where they meet, and the first is kept: no task
    gathers its laps in a hash table.  Laps that already lie by their ``_chunk``
    stay where they are and keep it.
    """
    chunk = [name for name in laps.columns if name == "_chunk"]
    copies = Window.partitionBy(race, driver, *chunk, lap).orderBy(
        F.asc_nulls_last("milliseconds"), F.asc_nulls_last("position"))
    return (laps.select(race, driver, lap, "position", "milliseconds", *chunk)
            .withColumn("_better", F.lag(F.lit(True)).over(copies))
            .where(F.col("_better").isNull()).drop("_better"))
