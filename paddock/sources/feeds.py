"""The eight raw racing feeds: declared schemas, delivery layouts and readers.

The declared schemas are the contract with the feed producer.  Ids are read
as 64-bit integers.  ``results`` also carries ``positionOrder``, which the
processed results table does not declare; jobs that need the full feed row
(deduplication, merges, teammate comparisons) read it with
``RESULTS_FULL``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock.sources import files

# Declared raw schemas, one DDL string per feed, columns in feed order.
CIRCUITS = ("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, "
            "country STRING, lat DOUBLE, lng DOUBLE, alt INT, url STRING")
RACES = ("raceId BIGINT, year INT, round STRING, circuitId BIGINT, name STRING, "
         "date DATE, time STRING, url STRING")
CONSTRUCTORS = ("constructorId BIGINT, constructorRef STRING, name STRING, "
                "nationality STRING, url STRING")
DRIVERS = ("driverId BIGINT, driverRef STRING, number INT, code STRING, "
           "name STRUCT<forename: STRING, surname: STRING>, dob DATE, "
           "nationality STRING, url STRING")
RESULTS = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
           "number INT, grid INT, position INT, positionText STRING, points FLOAT, "
           "laps INT, time STRING, milliseconds INT, fastestLap INT, rank INT, "
           "fastestLapTime STRING, fastestLapSpeed FLOAT, statusId STRING")
RESULTS_FULL = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
                "number INT, grid INT, position INT, positionText STRING, "
                "positionOrder INT, points FLOAT, laps INT, time STRING, "
                "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
                "fastestLapSpeed FLOAT, statusId STRING")
QUALIFYING = ("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
              "number INT, position INT, q1 STRING, q2 STRING, q3 STRING")
PIT_STOPS = ("raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, "
             "duration STRING, milliseconds INT")
LAP_TIMES = ("raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, "
             "milliseconds INT")

DECLARED = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS,
    "qualifying": QUALIFYING,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
}

FEED_NAMES = tuple(DECLARED)

# Timing-partner feeds that some analyses use; the batch run does not ingest them.
PARTNER_FEEDS = {
    "race_layouts": "raceId BIGINT, lengthKm DOUBLE",
    "tyre_sets": ("raceId BIGINT, driverId BIGINT, firstLap INT, compound STRING, ageLaps INT, "
                  "reason STRING"),
}


def declared_schema(feed: str) -> StructType:
    """The declared schema of ``feed`` as a StructType."""
    return StructType.fromDDL(DECLARED[feed])


@dataclass(frozen=True)
class Delivery:
    """Where and how a feed is delivered below a raw root."""

    relative_path: str
    fmt: str               # "csv", "json" or "parquet"
    header: bool = False   # CSV only
    multi_line: bool = False  # JSON only


# The original delivery: CSV and JSON files as the feed producer ships them.
TEXT_LAYOUT = {
    "circuits": Delivery("circuits.csv", "csv", header=True),
    "races": Delivery("races.csv", "csv", header=True),
    "constructors": Delivery("constructors.json", "json"),
    "drivers": Delivery("drivers.json", "json"),
    "results": Delivery("results.json", "json"),
    "pit_stops": Delivery("pit_stops.json", "json", multi_line=True),
    "lap_times": Delivery("lap_times", "csv"),
    "qualifying": Delivery("qualifying", "json", multi_line=True),
    "race_layouts": Delivery("race_layouts.csv", "csv", header=True),
    "tyre_sets": Delivery("tyre_sets.csv", "csv", header=True),
}

# One Parquet file (or folder) per feed, raw column names kept.
PARQUET_LAYOUT = {name: Delivery(f"{name}.parquet", "parquet") for name in (*FEED_NAMES, *PARTNER_FEEDS)}

LAYOUTS = {"text": TEXT_LAYOUT, "parquet": PARQUET_LAYOUT}


def feed_path(raw_root: str, feed: str, layout: str = "parquet") -> str:
    """Path of ``feed`` below ``raw_root`` in the given delivery layout."""
    return f"{raw_root.rstrip('/')}/{LAYOUTS[layout][feed].relative_path}"


def read_feed(spark: SparkSession, raw_root: str, feed: str, layout: str = "parquet",
              schema: str | StructType | None = None) -> DataFrame:
    """Read one raw feed with its declared schema (or ``schema`` if given)."""
    delivery = LAYOUTS[layout][feed]
    path = feed_path(raw_root, feed, layout)
    schema = schema if schema is not None else (DECLARED | PARTNER_FEEDS)[feed]
    if delivery.fmt == "csv":
        return files.read_csv(spark, path, schema, header=delivery.header)
    if delivery.fmt == "json":
        return files.read_json(spark, path, schema, multi_line=delivery.multi_line)
    return files.read_parquet(spark, path, schema)


class RawFeeds:
    """Lazy access to the raw feeds below one root.

    Each property reads its feed once per instance with the declared schema;
    reading is lazy, so unused feeds cost nothing and only the columns a plan
    uses are scanned.
    """

    def __init__(self, spark: SparkSession, raw_root: str, layout: str = "parquet"):
        self.spark = spark
        self.root = raw_root
        self.layout = layout

    def read(self, feed: str, schema: str | StructType | None = None) -> DataFrame:
        return read_feed(self.spark, self.root, feed, self.layout, schema)

    @cached_property
    def circuits(self) -> DataFrame:
        return self.read("circuits")

    @cached_property
    def races(self) -> DataFrame:
        return self.read("races")

    @cached_property
    def constructors(self) -> DataFrame:
        return self.read("constructors")

    @cached_property
    def drivers(self) -> DataFrame:
        return self.read("drivers")

    @cached_property
    def results(self) -> DataFrame:
        """Results with the declared columns (no ``positionOrder``)."""
        return self.read("results")

    @cached_property
    def results_full(self) -> DataFrame:
        """Results with every feed column, ``positionOrder`` included."""
        return self.read("results", RESULTS_FULL)

    @cached_property
    def qualifying(self) -> DataFrame:
        return self.read("qualifying")

    @cached_property
    def pit_stops(self) -> DataFrame:
        return self.read("pit_stops")

    @cached_property
    def lap_times(self) -> DataFrame:
        return self.read("lap_times")

    @cached_property
    def race_layouts(self) -> DataFrame:
        return self.read("race_layouts")

    @cached_property
    def tyre_sets(self) -> DataFrame:
        return self.read("tyre_sets")


def schema_report(declared: StructType, found: StructType, feed: str) -> list[tuple]:
    """(feed, column, declared_type, found_type, status) for the union of columns."""
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    have = {f.name: f.dataType.simpleString() for f in found.fields}
    out = []
    for name in [*want, *[n for n in have if n not in want]]:
        d, h = want.get(name), have.get(name)
        status = ("missing" if h is None else "undeclared" if d is None
                  else "ok" if d == h else "type_mismatch")
        out.append((feed, name, d, h, status))
    return out


def require_declared_columns(spark: SparkSession, raw_root: str, feed: str) -> None:
    """Stop an ingest whose Parquet feed lacks a declared column or has another type."""
    found = files.read_parquet(spark, feed_path(raw_root, feed, "parquet")).schema
    bad = [r for r in schema_report(declared_schema(feed), found, feed)
           if r[4] in ("missing", "type_mismatch")]
    if bad:
        raise ValueError(f"feed {feed} does not match its declared schema: {bad}")
