"""The whole batch run: eight ingests, the wide results table, both standings.

Order: every ingest finishes before the wide results table is built from the
processed tables, and the wide table is written before the standings read
it.  Each table is written beside the old one and switched in when complete
(``paddock.sources.tables``), with a record of the inputs that it was built
from.  A resumed run keeps the tables whose inputs have not changed since and
rebuilds all others, so it finishes a stopped run, loads a changed delivery,
or both at once.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from paddock.plans.ingest import INGESTS, PROCESSED, Ingest, read_processed
from paddock.plans.results import wide_results
from paddock.plans.standings import DRIVER_KEYS, TEAM_KEYS, standings
from paddock.session import new_work_dir
from paddock.sources import feeds, files
from paddock.sources.tables import TableRun, build_of, exists, files_version

PRESENTATION = ("final_results", "driver_standings", "constructor_standings")
ALL_TABLES = tuple(job.table for job in INGESTS) + PRESENTATION


def table_path(target_root: str, table: str) -> str:
    """Where ``table`` lives below a target: processed/ or presentation/."""
    layer = "presentation" if table in PRESENTATION else "processed"
    return f"{target_root.rstrip('/')}/{layer}/{table}"


def _read_table(spark: SparkSession, target_root: str, table: str) -> DataFrame:
    path = table_path(target_root, table)
    if table in PROCESSED:
        return read_processed(spark, path, table)
    return files.read_parquet(spark, path)


def _run_together(tasks: dict[str, object], workers: int) -> None:
    """Run independent write jobs from a thread pool so Spark schedules them
    side by side; wait for all and raise the first failure."""
    if workers <= 1 or len(tasks) <= 1:
        for task in tasks.values():
            task()
        return
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(task) for task in tasks.values()]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error


def run_into(spark: SparkSession, raw_root: str, target_root: str, layout: str = "parquet",
             resume: bool = False, at: dt.datetime | None = None,
             parallel: int = 4, overwrite: bool = False) -> DataFrame:
    """Run the eleven jobs from ``raw_root`` into ``target_root``.

    With ``resume`` only missing tables and those older than their inputs are
    built: a processed table when the raw feed's files have changed, a
    published one when a table that it reads was built again.  Otherwise every
    table is written afresh.  An existing table of the
    create-only qualifying ingest then stops the run before anything is
    written, unless ``overwrite`` is set.  Independent jobs -- the
    eight ingests, then the two standings -- are submitted together from up
    to ``parallel`` threads, so small tables do not leave the cluster idle;
    a failure stops the run with its error once the jobs in flight end, and
    leaves the old version of every table that was not finished.
    Returns (table_name, row_count) read back from every written table.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    paths = {table: table_path(target_root, table) for table in ALL_TABLES}
    if not (resume or overwrite):
        for job in INGESTS:
            if job.mode == "errorifexists" and exists(spark, paths[job.table]):
                raise AnalysisException(
                    f"{paths[job.table]} already exists; nothing was written (overwrite=True replaces it)")

    with TableRun(spark, target_root) as run:
        def ingest(job: Ingest) -> None:
            if layout == "parquet":
                feeds.require_declared_columns(spark, raw_root, job.feed)
            version = {job.feed: files_version(spark, feeds.feed_path(raw_root, job.feed, layout))}
            if not resume or _older(spark, paths[job.table], version):
                raw = feeds.read_feed(spark, raw_root, job.feed, layout)
                run.replace(job.shape(raw, at), paths[job.table], version, list(job.partition_by))

        _run_together({job.table: (lambda job=job: ingest(job)) for job in INGESTS}, parallel)
        publish(spark, target_root, run, at, parallel, keep_current=resume)
    return table_counts(spark, target_root)


def _older(spark: SparkSession, path: str, inputs: dict[str, str]) -> bool:
    """Whether the table at ``path`` is missing or was built from other inputs."""
    built = build_of(spark, path)
    return built is None or built.inputs != inputs


def publish(spark: SparkSession, target_root: str, run: TableRun, at: dt.datetime,
            parallel: int = 4, keep_current: bool = False) -> None:
    """Build the wide results and both standings from the processed tables below ``target_root``.

    The raw feeds are not read.  With ``keep_current``, tables that are no
    older than what they were built from stay.
    """
    sources = ("results", "races", "circuits", "drivers", "constructor")
    inputs = {t: _build_id(spark, table_path(target_root, t)) for t in sources}
    final_path = table_path(target_root, "final_results")
    if not keep_current or _older(spark, final_path, inputs):
        p = {t: _read_table(spark, target_root, t) for t in sources}
        wide = wide_results(p["results"], p["races"], p["circuits"], p["drivers"],
                            p["constructor"]).withColumn("created_date", F.lit(at).cast("timestamp"))
        run.replace(wide, final_path, inputs)

    final = {"final_results": _build_id(spark, final_path)}
    _run_together({table: (lambda table=table, keys=keys: run.replace(
        standings(_read_table(spark, target_root, "final_results"), keys), table_path(target_root, table), final))
        for table, keys in (("driver_standings", DRIVER_KEYS), ("constructor_standings", TEAM_KEYS))
        if not keep_current or _older(spark, table_path(target_root, table), final)}, parallel)


def _build_id(spark: SparkSession, path: str) -> str:
    """The build of a table; for one that was written without a record, the version of its files."""
    built = build_of(spark, path)
    return built.build if built else files_version(spark, path)


def publish_processed(spark: SparkSession, target_root: str, at: dt.datetime | None = None) -> DataFrame:
    """Publish from the processed tables below ``target_root`` and compare the three tables by season."""
    with TableRun(spark, target_root) as run:
        publish(spark, target_root, run, at or dt.datetime.now(dt.timezone.utc))
    return season_reconciliation(*[_read_table(spark, target_root, t) for t in PRESENTATION])


def season_reconciliation(final: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Rows, points and wins of each season in the wide results and in both standings.

    Points and wins agree between the three unless a table is out of date.
    """
    results = final.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("result_rows"), F.sum("points").cast("double").alias("points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"))
    for table, name in ((drivers, "driver"), (teams, "team")):
        ranked = table.groupBy(F.col("race_year").alias("season")).agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), F.sum("total_points").alias(f"{name}_points"),
            F.sum("wins").alias(f"{name}_wins"))
        results = results.join(ranked, F.col("race_year").eqNullSafe(F.col("season")), "left").drop("season")
    return results


def table_counts(spark: SparkSession, target_root: str) -> DataFrame:
    """(table_name, row_count) of every written table, read back."""
    parts = [_read_table(spark, target_root, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in ALL_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_all_jobs(spark: SparkSession, raw_root: str) -> DataFrame:
    """Run every job from the raw feeds into a fresh target folder."""
    return run_into(spark, raw_root, new_work_dir(spark, "run"))


def resume_run(spark: SparkSession, raw_root: str, target_root: str) -> DataFrame:
    """Finish a run into ``target_root`` that stopped part-way, or bring it up to date with changed raw feeds."""
    return run_into(spark, raw_root, target_root, resume=True)


# DuckDB statement over the raw feeds of the row counts a clean run writes.
_WIDE = """results r JOIN races ra ON r.raceId = ra.raceId JOIN circuits c ON ra.circuitId = c.circuitId
           JOIN drivers d ON r.driverId = d.driverId
           JOIN constructors t ON r.constructorId = t.constructorId"""

RUN_ALL_JOBS_SQL = f"""
SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits
UNION ALL SELECT 'races', count(*) FROM races
UNION ALL SELECT 'constructor', count(*) FROM constructors
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'results', count(*) FROM results
UNION ALL SELECT 'pitstops', count(*) FROM pit_stops
UNION ALL SELECT 'lap_times', count(*) FROM lap_times
UNION ALL SELECT 'qualifying', count(*) FROM qualifying
UNION ALL SELECT 'final_results', count(*) FROM {_WIDE}
UNION ALL SELECT 'driver_standings', count(*) FROM (
    SELECT DISTINCT ra.year, d.name.forename || ' ' || d.name.surname, d.nationality, t.name
    FROM {_WIDE})
UNION ALL SELECT 'constructor_standings', count(*) FROM (SELECT DISTINCT ra.year, t.name FROM {_WIDE})
"""
