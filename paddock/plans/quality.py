"""Data-quality jobs over the raw feeds: validation with quarantine, exact
deduplication, conflicting versions of a key, column profiles and schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paddock.functions.columns import NO_VALUE
from paddock.operators.dedup import distinct_rows
from paddock.plans.ingest import shape_results
from paddock.session import new_work_dir
from paddock.sources import feeds, files
from paddock.sources.feeds import RawFeeds

# Validation rules, in the order they are checked; the first failure is the reason.
RULES = ("null_race", "unknown_race", "unknown_driver", "unknown_constructor", "null_points",
         "repeat")


def result_verdicts(raw: RawFeeds) -> DataFrame:
    """Every results row with the first rule it breaks (NULL when it passes).

    Identical rows are counted once per distinct row (a partial
    aggregation), checked once, and expanded back to one verdict per copy:
    of k copies, k - 1 are repeats.  A row repeated a million times is one
    aggregated row until the final expansion, never a sorted group.
    """
    rows = raw.results_full
    columns = rows.columns
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    races = raw.races.select("raceId").distinct().withColumn("_race", F.lit(True))
    drivers = raw.drivers.select("driverId").distinct().withColumn("_driver", F.lit(True))
    teams = raw.constructors.select("constructorId").distinct().withColumn("_team", F.lit(True))
    checked = (counted.join(races, "raceId", "left").join(drivers, "driverId", "left")
               .join(teams, "constructorId", "left"))
    base = (F.when(F.col("raceId").isNull(), "null_race")
            .when(F.col("_race").isNull(), "unknown_race")
            .when(F.col("_driver").isNull(), "unknown_driver")
            .when(F.col("_team").isNull(), "unknown_constructor")
            .when(F.col("points").isNull(), "null_points"))
    expanded = checked.select(*columns, base.alias("_base"),
                              F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    reason = F.coalesce(F.col("_base"), F.when(F.col("_copy") > 1, F.lit("repeat")))
    return expanded.select(*columns, reason.alias("reason"))


def validate_results_job(spark: SparkSession, raw_root: str, target_root: str) -> DataFrame:
    """Write passing rows to ``processed/results``, failing rows with their reason
    to ``quarantine/results`` and the number of rows per reason (NULL for
    passing rows) to ``quarantine/results_report``; return that report."""
    verdicts = result_verdicts(RawFeeds(spark, raw_root))
    target_root = target_root.rstrip("/")
    files.write_parquet(shape_results(verdicts.where(F.col("reason").isNull())),
                        f"{target_root}/processed/results")
    files.write_parquet(verdicts.where(F.col("reason").isNotNull()),
                        f"{target_root}/quarantine/results")
    passed = (files.read_parquet(spark, f"{target_root}/processed/results")
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(None).cast("string").alias("reason"), "rows"))
    failed = (files.read_parquet(spark, f"{target_root}/quarantine/results")
              .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))
    files.write_parquet(passed.unionByName(failed), f"{target_root}/quarantine/results_report")
    return files.read_parquet(spark, f"{target_root}/quarantine/results_report")


def validate_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """One verdict per results row: passing rows go to the processed table,
    failing ones to quarantine; both are read back as the verdict list."""
    target = new_work_dir(spark, "validate-results")
    validate_results_job(spark, raw_root, target)
    passed = (files.read_parquet(spark, f"{target}/processed/results")
              .select("result_id", "race_id", "driver_id", F.lit(True).alias("valid"),
                      F.lit(None).cast("string").alias("reason")))
    failed = (files.read_parquet(spark, f"{target}/quarantine/results")
              .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                      F.col("driverId").alias("driver_id"), F.lit(False).alias("valid"),
                      "reason"))
    return passed.unionByName(failed)


def distinct_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each distinct results row once, all feed columns with their raw names."""
    return distinct_rows(RawFeeds(spark, raw_root).results_full)


def result_key_conflicts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Result ids carrying two or more distinct versions of the row."""
    rows = RawFeeds(spark, raw_root).results_full
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy(F.col("resultId").alias("result_id"))
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("copies"),
                 F.min(F.col("points").cast("double")).alias("min_points"),
                 F.max(F.col("points").cast("double")).alias("max_points"))
            .where(F.col("versions") >= 2))


def feed_profile(df: DataFrame, feed: str) -> DataFrame:
    """Rows, NULLs, no-value markers, blanks and exact distinct values of every
    top-level column of ``df``, as one row per column, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        is_text = isinstance(field.dataType, StringType)
        aggs.append(F.count(F.when(c.isNull(), True)).alias(f"n{i}"))
        aggs.append(F.count(F.when(c == NO_VALUE, True)).alias(f"m{i}") if is_text
                    else F.lit(0).cast("bigint").alias(f"m{i}"))
        aggs.append(F.count(F.when(c.rlike(r"^\s*$"), True)).alias(f"b{i}")
                    if is_text else F.lit(0).cast("bigint").alias(f"b{i}"))
        aggs.append(F.countDistinct(c).alias(f"d{i}"))
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(feed).alias("feed"), F.lit(f.name).alias("column"), F.col("rows"),
                 F.col(f"n{i}").alias("nulls"), F.col(f"m{i}").alias("marker"),
                 F.col(f"b{i}").alias("blank"), F.col(f"d{i}").alias("distinct_values"))
        for i, f in enumerate(df.schema.fields)]))
    return one.select(rows.alias("r")).select("r.*")


def feed_null_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Column profile of every raw feed, as delivered (all columns, raw names)."""
    raw = RawFeeds(spark, raw_root)
    parts = [feed_profile(raw.read(feed, schema=_delivered_schema(spark, raw, feed)), feed)
             for feed in feeds.FEED_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _delivered_schema(spark: SparkSession, raw: RawFeeds, feed: str) -> StructType | None:
    """The schema a Parquet feed was written with (its footer), else the declared one."""
    if raw.layout != "parquet":
        return None
    return files.read_parquet(spark, feeds.feed_path(raw.root, feed, raw.layout)).schema


REPORT_SCHEMA = "feed STRING, column STRING, declared_type STRING, found_type STRING, status STRING"


def feed_schema_check(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each raw feed's columns and types against its declared schema.

    Only Parquet footers are read (no data); the report has one row per
    column, so it is built on the driver from the schemas.
    """
    raw = RawFeeds(spark, raw_root)
    rows = []
    for feed in feeds.FEED_NAMES:
        found = _delivered_schema(spark, raw, feed) or feeds.declared_schema(feed)
        rows.extend(feeds.schema_report(feeds.declared_schema(feed), found, feed))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# DuckDB statements over the raw feeds that state the same results.
DISTINCT_RESULTS_SQL = "SELECT DISTINCT * FROM results"

RESULT_KEY_CONFLICTS_SQL = r"""
SELECT resultId AS result_id, count(*) AS versions, sum(c) AS copies,
       min(CAST(points AS DOUBLE)) AS min_points, max(CAST(points AS DOUBLE)) AS max_points
FROM (SELECT *, count(*) AS c FROM results GROUP BY ALL)
GROUP BY resultId HAVING count(*) >= 2
"""

VALIDATE_RESULTS_SQL = r"""
WITH n AS (SELECT r.*, row_number() OVER (
    PARTITION BY resultId, raceId, driverId, constructorId, number, grid, position, positionText,
                 positionOrder, points, laps, time, milliseconds, fastestLap, rank,
                 fastestLapTime, fastestLapSpeed, statusId) AS copy
  FROM results r),
c AS (
  SELECT n.resultId, n.raceId, n.driverId,
         CASE WHEN n.raceId IS NULL THEN 'null_race'
              WHEN n.raceId NOT IN (SELECT raceId FROM races) THEN 'unknown_race'
              WHEN n.driverId NOT IN (SELECT driverId FROM drivers) THEN 'unknown_driver'
              WHEN n.constructorId NOT IN (SELECT constructorId FROM constructors)
                THEN 'unknown_constructor'
              WHEN n.points IS NULL THEN 'null_points'
              WHEN copy > 1 THEN 'repeat' END AS reason
  FROM n)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, reason IS NULL AS valid,
       reason
FROM c
"""


def _profile_sql() -> str:
    parts = []
    for feed in feeds.FEED_NAMES:
        ddl = feeds.RESULTS_FULL if feed == "results" else feeds.DECLARED[feed]
        columns = [c.split(" ", 1) for c in ddl.replace("STRUCT<forename: STRING, surname: STRING>",
                                                        "STRUCT").split(", ")]
        for name, kind in columns:
            text = kind == "STRING"
            marker = f"count(*) FILTER (WHERE {name} = chr(92) || 'N')" if text else "0"
            blank = (f"count(*) FILTER (WHERE regexp_full_match({name}, '\\s*'))" if text
                     else "0")
            parts.append(f"SELECT '{feed}' AS feed, '{name}' AS \"column\", count(*) AS rows, "
                         f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, {marker} AS marker, "
                         f"{blank} AS blank, count(DISTINCT {name}) AS distinct_values "
                         f"FROM {feed}")
    return "\nUNION ALL ".join(parts)


FEED_NULL_PROFILE_SQL = _profile_sql()
