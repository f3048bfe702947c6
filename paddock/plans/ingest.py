"""The eight ingest jobs: raw feed -> processed Parquet table.

Each ingest keeps every row the reader yields (repeats and late rows
included), renames ids to snake_case, drops what the processed table does not
keep and stamps every row with the run instant ``ingestion_dt``.  Ingests are
map-only plans: scan, project, write, with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import audit_stamp, full_name, race_start
from paddock.session import new_work_dir
from paddock.sources import feeds, files

# Processed table schemas, in output order.  ``races`` is stored partitioned
# by ``race_year``; reading it back puts the partition column last, so reads
# go through these schemas and re-select the declared order.
PROCESSED = {
    "circuits": ("circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, "
                 "country STRING, lat DOUBLE, lng DOUBLE, alt INT, ingestion_dt TIMESTAMP, "
                 "data STRING"),
    "races": ("race_id BIGINT, race_year INT, round STRING, circuit_id BIGINT, name STRING, "
              "ingestion_dt TIMESTAMP, race_timestamp TIMESTAMP"),
    "constructor": ("constructor_id BIGINT, constructor_ref STRING, name STRING, "
                    "nationality STRING, ingestion_dt TIMESTAMP"),
    "drivers": ("driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, "
                "dob DATE, nationality STRING, ingestion_dt TIMESTAMP"),
    "results": ("result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
                "number INT, grid INT, position INT, position_text STRING, points FLOAT, "
                "laps INT, time STRING, milliseconds INT, fastest_lap INT, rank INT, "
                "fastest_lap_time STRING, fastest_lap_speed FLOAT, statusId STRING, "
                "ingestion_dt TIMESTAMP"),
    "pitstops": ("race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, "
                 "duration STRING, milliseconds INT, ingestion_dt TIMESTAMP"),
    "lap_times": ("race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, "
                  "milliseconds INT, ingestion_dt TIMESTAMP"),
    "qualifying": ("qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
                   "number INT, position INT, q1 STRING, q2 STRING, q3 STRING, "
                   "ingestion_dt TIMESTAMP"),
}


def shape_circuits(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """circuitId/circuitRef to snake_case, url dropped, constant ``data = 'Sample'``."""
    return raw.select(
        F.col("circuitId").alias("circuit_id"), F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country", "lat", "lng", "alt",
        audit_stamp(at).alias("ingestion_dt"), F.lit("Sample").alias("data"))


def shape_races(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Ids and season renamed; date and time become the UTC ``race_timestamp``."""
    return raw.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("circuitId").alias("circuit_id"), "name",
        audit_stamp(at).alias("ingestion_dt"),
        race_start("date", "time").alias("race_timestamp"))


def shape_constructors(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Ids renamed, url dropped; names kept exactly as delivered."""
    return raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"), "name", "nationality",
        audit_stamp(at).alias("ingestion_dt"))


def shape_drivers(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Ids renamed, the name struct flattened to "forename surname", url dropped."""
    return raw.select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"),
        "number", "code", full_name("name").alias("name"), "dob", "nationality",
        audit_stamp(at).alias("ingestion_dt"))


RESULT_RENAMES = {
    "resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
    "constructorId": "constructor_id", "positionText": "position_text",
    "fastestLap": "fastest_lap", "fastestLapTime": "fastest_lap_time",
    "fastestLapSpeed": "fastest_lap_speed",
}


def shape_results(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Declared columns only (no positionOrder), camelCase names to snake_case;
    ``statusId`` keeps its raw name."""
    declared = [f.name for f in feeds.declared_schema("results")]
    return (raw.select(*declared).withColumnsRenamed(RESULT_RENAMES)
               .withColumn("ingestion_dt", audit_stamp(at)))


def shape_pit_stops(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Race and driver ids renamed; stop and duration stay text."""
    return (raw.withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"})
               .select("race_id", "driver_id", "stop", "lap", "time", "duration",
                       "milliseconds", audit_stamp(at).alias("ingestion_dt")))


def shape_lap_times(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Race and driver ids renamed; every row kept, repeats and late rows included."""
    return (raw.withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"})
               .select("race_id", "driver_id", "lap", "position", "time", "milliseconds",
                       audit_stamp(at).alias("ingestion_dt")))


def shape_qualifying(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Four ids renamed; session times stay text (marker, empty and NULL distinct)."""
    return (raw.withColumnsRenamed({"qualifyId": "qualify_id", "raceId": "race_id",
                                    "driverId": "driver_id",
                                    "constructorId": "constructor_id"})
               .select("qualify_id", "race_id", "driver_id", "constructor_id", "number",
                       "position", "q1", "q2", "q3", audit_stamp(at).alias("ingestion_dt")))


@dataclass(frozen=True)
class Ingest:
    """One ingest: which feed, which processed table, how rows are shaped and written."""

    feed: str
    table: str
    shape: Callable[[DataFrame, dt.datetime | None], DataFrame]
    partition_by: tuple[str, ...] = ()
    mode: str = "overwrite"


INGESTS = (
    Ingest("circuits", "circuits", shape_circuits),
    Ingest("races", "races", shape_races, partition_by=("race_year",)),
    Ingest("constructors", "constructor", shape_constructors),
    Ingest("drivers", "drivers", shape_drivers),
    Ingest("results", "results", shape_results),
    Ingest("pit_stops", "pitstops", shape_pit_stops),
    Ingest("lap_times", "lap_times", shape_lap_times),
    # A second run fails unless overwrite is asked for.
    Ingest("qualifying", "qualifying", shape_qualifying, mode="errorifexists"),
)

BY_FEED = {job.feed: job for job in INGESTS}


def read_processed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a processed table back with its declared schema and column order."""
    schema = PROCESSED[table]
    columns = [c.split()[0] for c in schema.split(", ")]
    return files.read_parquet(spark, path, schema).select(*columns)


def run_ingest(spark: SparkSession, raw_root: str, feed: str, processed_root: str,
               layout: str = "parquet", at: dt.datetime | None = None,
               mode: str | None = None) -> str:
    """Read ``feed`` below ``raw_root``, shape it and write its processed table.

    A Parquet feed whose footer lacks a declared column or carries another
    type stops the ingest before anything is written.  Returns the path
    written.  ``mode`` overrides the ingest's write mode
    (pass ``"overwrite"`` to rerun the create-only qualifying ingest).
    """
    job = BY_FEED[feed]
    if layout == "parquet":
        feeds.require_declared_columns(spark, raw_root, feed)
    raw = feeds.read_feed(spark, raw_root, feed, layout)
    path = f"{processed_root.rstrip('/')}/{job.table}"
    files.write_parquet(job.shape(raw, at), path, mode=mode or job.mode,
                        partition_by=list(job.partition_by) or None)
    return path


def _ingest_and_read_back(spark: SparkSession, raw_root: str, feed: str) -> DataFrame:
    processed_root = new_work_dir(spark, f"ingest-{feed}")
    path = run_ingest(spark, raw_root, feed, processed_root)
    return read_processed(spark, path, BY_FEED[feed].table)


def ingest_circuits(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load the circuits feed into a fresh processed circuits table and read it back."""
    return _ingest_and_read_back(spark, raw_root, "circuits")


def ingest_races(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load races, build the UTC start instant, write partitioned by season, read back."""
    return _ingest_and_read_back(spark, raw_root, "races")


def ingest_constructors(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load the constructors feed into the processed constructor table and read it back."""
    return _ingest_and_read_back(spark, raw_root, "constructors")


def ingest_drivers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load drivers, flattening the name struct to one full-name string, and read back."""
    return _ingest_and_read_back(spark, raw_root, "drivers")


def ingest_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load results with snake_case names (undeclared fields ignored) and read back."""
    return _ingest_and_read_back(spark, raw_root, "results")


def ingest_pit_stops(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load pit stops into the processed pitstops table and read it back."""
    return _ingest_and_read_back(spark, raw_root, "pit_stops")


def ingest_lap_times(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load every lap-time file as one table into processed lap_times and read back."""
    return _ingest_and_read_back(spark, raw_root, "lap_times")


def ingest_qualifying(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load qualifying into a new processed table (refusing an existing one) and read back."""
    return _ingest_and_read_back(spark, raw_root, "qualifying")


def processed_frames(raw: feeds.RawFeeds, at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The processed shapes of all eight feeds, computed lazily without writing."""
    return {job.table: job.shape(raw.read(job.feed), at) for job in INGESTS}
