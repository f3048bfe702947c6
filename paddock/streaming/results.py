"""Streaming jobs over arriving result and pit-stop rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.operators.ranking import rank_within
from paddock.sources import feeds, files
from paddock.sources.feeds import RawFeeds
from paddock.streaming.common import feed_stream_path, read_stream, run_to_end, work_paths

STANDINGS_SCHEMA = ("race_year INT, driver_id BIGINT, points DOUBLE, wins BIGINT, starts BIGINT, "
                    "rank INT")


def _rank_and_write(table: str):
    """foreachBatch writer: rank the complete season totals and replace the table."""
    def write(totals: DataFrame, _epoch: int) -> None:
        ranked = rank_within(totals, ["race_year"],
                             [F.col("points").desc_nulls_last(), F.col("wins").desc()])
        files.write_parquet(ranked.select("race_year", "driver_id", "points", "wins", "starts",
                                          F.col("rank").cast("int")), table)
    return write


def start_season_standings(spark: SparkSession, source: str, races: DataFrame, table: str,
                           checkpoint: str, max_files_per_trigger: int | None = None
                           ) -> StreamingQuery:
    """Driver standings by id, maintained while result rows arrive.

    Exact repeats are dropped against every row seen before (deduplication
    state), each row is joined to the static races table for its season
    (unknown races drop out), and season totals are kept as streaming
    aggregates; each micro-batch ranks the complete totals and rewrites the
    standings table.
    """
    rows = read_stream(spark, source, feeds.RESULTS_FULL, max_files_per_trigger)
    seasons = races.select("raceId", F.col("year").alias("race_year"))
    totals = (rows.dropDuplicates().join(seasons, "raceId")
              .groupBy("race_year", F.col("driverId").alias("driver_id"))
              .agg(F.sum("points").alias("points"),
                   F.count(F.when(F.col("position") == 1, True)).alias("wins"),
                   F.collect_set("raceId").alias("race_ids"))
              .select("race_year", "driver_id", "points", "wins",
                      F.size("race_ids").cast("bigint").alias("starts")))
    return (totals.writeStream.outputMode("complete").foreachBatch(_rank_and_write(table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_season_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    """Run the standings stream over every delivered result row and read the table."""
    table, checkpoint = work_paths(spark, "stream-standings")
    races = RawFeeds(spark, raw_root).races
    run_to_end(start_season_standings(spark, feed_stream_path(raw_root, "results"), races,
                                      table, checkpoint))
    return files.read_parquet(spark, table, STANDINGS_SCHEMA)


def pit_stop_counts(stops: DataFrame) -> DataFrame:
    """Per race: distinct (driver, stop) pairs, distinct drivers and total stop time,
    over distinct pit-stop rows."""
    return (stops.dropDuplicates().groupBy(F.col("raceId").alias("race_id"))
            .agg(F.collect_set(F.struct("driverId", "stop")).alias("pairs"),
                 F.collect_set("driverId").alias("driver_ids"),
                 F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"))
            .select("race_id", F.size("pairs").cast("bigint").alias("stops"),
                    F.size("driver_ids").cast("bigint").alias("drivers"), "total_ms"))


def start_pit_stop_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain per-race pit-stop counts from a pit-stop file stream."""
    stops = read_stream(spark, source, feeds.PIT_STOPS, max_files_per_trigger)
    return (pit_stop_counts(stops).writeStream.outputMode("complete")
            .foreachBatch(lambda batch, _epoch: files.write_parquet(batch, table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_pit_stop_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Run the pit-stop count stream over every delivered stop and read the table."""
    table, checkpoint = work_paths(spark, "stream-pit-counts")
    run_to_end(start_pit_stop_counts(spark, feed_stream_path(raw_root, "pit_stops"), table,
                                     checkpoint))
    return files.read_parquet(spark, table)


# DuckDB statements over the raw feeds that state the same final results.
STREAM_PIT_STOP_COUNTS_SQL = r"""
SELECT raceId AS race_id, count(DISTINCT (driverId, stop)) AS stops,
       count(DISTINCT driverId) AS drivers, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId
"""
