"""Streaming jobs over arriving lap-time files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.operators.dedup import distinct_rows
from paddock.operators.running import best_laps_in_chunks
from paddock.plans.ingest import read_processed, shape_lap_times
from paddock.sources import feeds, files, tables
from paddock.streaming.common import (feed_stream_path, overwrite_each_batch, read_stream,
                                      run_to_end, work_paths)


def start_lap_times_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving lap-time row to the processed lap_times table.

    ``ingestion_dt`` is the instant of the micro-batch that wrote the row.
    The file sink's commit log and the checkpoint make the append exactly
    once across restarts.
    """
    laps = read_stream(spark, source, feeds.LAP_TIMES, max_files_per_trigger)
    return (shape_lap_times(laps).writeStream.format("parquet")
            .option("path", table).option("checkpointLocation", checkpoint)
            .trigger(availableNow=available_now).outputMode("append").start())


def stream_lap_times_ingest(spark: SparkSession, raw_root: str) -> DataFrame:
    """Run the lap-time ingest stream over everything delivered and read the table."""
    table, checkpoint = work_paths(spark, "stream-lap-ingest")
    run_to_end(start_lap_times_ingest(spark, feed_stream_path(raw_root, "lap_times"), table,
                                      checkpoint))
    return read_processed(spark, table, "lap_times")


def start_distinct_laps(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each distinct lap row once.

    The table itself remembers the rows written in any earlier micro-batch or
    run: each micro-batch appends only its rows that the table lacks.  So a
    replayed micro-batch adds nothing twice, and no state grows beside the table.
    """
    laps = read_stream(spark, source, feeds.LAP_TIMES, max_files_per_trigger)

    def write(batch: DataFrame, _epoch: int) -> None:
        session = batch.sparkSession
        new = (batch.subtract(files.read_parquet(session, table, feeds.LAP_TIMES))
               if tables.exists(session, table) else distinct_rows(batch))
        files.write_parquet(new, table, mode="append")

    return (laps.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_distinct_laps(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drop repeated lap rows from the lap stream before writing."""
    table, checkpoint = work_paths(spark, "stream-distinct-laps")
    run_to_end(start_distinct_laps(spark, feed_stream_path(raw_root, "lap_times"), table,
                                   checkpoint))
    return files.read_parquet(spark, table, feeds.LAP_TIMES)


def live_positions(laps: DataFrame) -> DataFrame:
    """Latest lap, running position on it and laps seen per (race, driver).

    Built from mergeable aggregates only (a struct maximum and a set of lap
    numbers), so late rows for earlier laps never displace a later lap and
    the result does not depend on micro-batch boundaries.
    """
    latest = F.max(F.struct(F.col("lap"), (-F.col("position")).alias("neg_position")))
    return (laps.where(F.col("position").isNotNull())
            .groupBy("raceId", "driverId")
            .agg(latest.alias("latest"), F.collect_set("lap").alias("laps"))
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    F.col("latest.lap").alias("last_lap"),
                    (-F.col("latest.neg_position")).alias("position"),
                    F.size("laps").cast("bigint").alias("laps_seen")))


def start_live_positions(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the live positions table from a lap-time file stream."""
    laps = read_stream(spark, source, feeds.LAP_TIMES, max_files_per_trigger)
    return (live_positions(laps).writeStream.outputMode("complete")
            .foreachBatch(overwrite_each_batch(table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_live_positions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Keep the live positions table up to date over the lap stream and read it."""
    table, checkpoint = work_paths(spark, "stream-live-positions")
    run_to_end(start_live_positions(spark, feed_stream_path(raw_root, "lap_times"), table,
                                    checkpoint))
    return files.read_parquet(spark, table)


ROLLING_SCHEMA = "race_id BIGINT, driver_id BIGINT, lap INT, rolling_ms DOUBLE, window_laps INT"
LAPS_SEEN = "raceId BIGINT, driverId BIGINT, lap INT, milliseconds INT"


def rolling_pace(laps: DataFrame, width: int = 5) -> DataFrame:
    """Mean of each lap's time with the driver's times on the ``width - 1``
    laps before it (those present); copies of a lap count with the fastest time.

    A driver's laps are averaged in chunks that repeat the few laps before
    their start, so a race of any length is spread over several tasks.
    """
    window = (Window.partitionBy("raceId", "driverId", "_chunk").orderBy("lap")
              .rangeBetween(1 - width, Window.currentRow))
    return (best_laps_in_chunks(laps, before=width - 1)
            .withColumn("rolling_ms", F.avg("milliseconds").over(window))
            .withColumn("window_laps", F.count(F.lit(1)).over(window).cast("int"))
            .where("_own")
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
                    "rolling_ms", "window_laps"))


def start_rolling_pace(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rolling five-lap mean pace per (race, driver, lap), kept current as laps arrive.

    Lap rows without a time are ignored; copies of a lap keep the fastest
    time.  Each micro-batch keeps its laps in a folder of its own beside the
    checkpoint's files, then rewrites the table from the laps of all of them.
    So a late lap updates every window that holds it, and a replayed batch
    writes the same folder and table.
    """
    laps = (read_stream(spark, source, feeds.LAP_TIMES, max_files_per_trigger)
            .where(F.col("milliseconds").isNotNull())
            .select("raceId", "driverId", "lap", "milliseconds"))
    seen = f"{checkpoint}/laps"

    def write(batch: DataFrame, epoch: int) -> None:
        files.write_parquet(batch, f"{seen}/batch={epoch}")
        every = files.read_parquet(batch.sparkSession, seen, LAPS_SEEN)
        files.write_parquet(rolling_pace(every), table)

    return (laps.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_rolling_pace(spark: SparkSession, raw_root: str) -> DataFrame:
    """Run the rolling-pace stream over everything delivered and read the table."""
    table, checkpoint = work_paths(spark, "stream-rolling-pace")
    run_to_end(start_rolling_pace(spark, feed_stream_path(raw_root, "lap_times"), table,
                                  checkpoint))
    return files.read_parquet(spark, table, ROLLING_SCHEMA)


# DuckDB statements over the raw feeds that state the same final results.
STREAM_DISTINCT_LAPS_SQL = "SELECT DISTINCT * FROM lap_times"

STREAM_LIVE_POSITIONS_SQL = r"""
SELECT raceId AS race_id, driverId AS driver_id, max(lap) AS last_lap,
       arg_min(position, (-lap, position)) AS position, count(DISTINCT lap) AS laps_seen
FROM lap_times WHERE position IS NOT NULL GROUP BY ALL
"""

STREAM_ROLLING_PACE_SQL = r"""
WITH l AS (SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM lap_times
           WHERE milliseconds IS NOT NULL GROUP BY ALL)
SELECT raceId AS race_id, driverId AS driver_id, lap,
       avg(ms) OVER w AS rolling_ms, CAST(count(ms) OVER w AS INT) AS window_laps
FROM l
WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
