"""Replaced tables, refreshes, histories and the split of large partitions."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from paddock.operators.history import next_history
from paddock.plans import jobs, maintenance
from paddock.sources import files
from paddock.sources.feeds import FEED_NAMES
from paddock.sources.tables import TableRun, build_of


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    with TableRun(spark, str(tmp_path)) as run:
        run.replace(spark.range(5), path, {"feed": "v1"})
    first = build_of(spark, path)
    assert first.inputs == {"feed": "v1"}
    with pytest.raises(Exception, match="no more"), TableRun(spark, str(tmp_path)) as run:
        run.replace(spark.range(9).select(F.raise_error(F.lit("no more")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 5 and build_of(spark, path) == first
    with TableRun(spark, str(tmp_path)) as run:  # a new table may read the one that it replaces
        run.replace(spark.read.parquet(path).where("id > 2"), path)
    assert spark.read.parquet(path).count() == 2 and build_of(spark, path) != first
    assert os.listdir(tmp_path) == ["t"]


def test_refresh_rebuilds_only_what_is_older_than_its_inputs(spark, data_dir, tmp_path):
    raw, target = tmp_path / "raw", str(tmp_path / "target")
    raw.mkdir()
    for feed in FEED_NAMES:
        shutil.copyfile(f"{data_dir}/sf0.001/{feed}.parquet", raw / f"{feed}.parquet")

    def builds():
        return {t: build_of(spark, jobs.table_path(target, t)).build for t in jobs.ALL_TABLES}

    def rebuilt(before):
        return {t for t, b in builds().items() if b != before[t]}

    jobs.run_into(spark, str(raw), target)
    before = builds()
    jobs.resume_run(spark, str(raw), target)
    assert rebuilt(before) == set()

    laps = spark.read.parquet(f"{data_dir}/sf0.001/lap_times.parquet").limit(10).toPandas()
    laps.to_parquet(raw / "lap_times.parquet")
    counts = {r.table_name: r.row_count for r in jobs.resume_run(spark, str(raw), target).collect()}
    assert rebuilt(before) == {"lap_times"} and counts["lap_times"] == 10

    before = builds()
    shutil.rmtree(jobs.table_path(target, "circuits"))  # as a run stopped between two renames leaves it
    jobs.resume_run(spark, str(raw), target)
    assert rebuilt(before) == {"circuits", *jobs.PRESENTATION}


def test_published_tables_agree_by_season(spark, data_dir, tmp_path):
    target = str(tmp_path / "target")
    jobs.run_into(spark, f"{data_dir}/sf0.001", target)
    seasons = jobs.publish_processed(spark, target).collect()
    assert len(seasons) > 10
    for s in seasons:
        assert s.points == pytest.approx(s.driver_points) == pytest.approx(s.team_points)
        assert s.wins == s.driver_wins == s.team_wins


def test_history_keeps_every_version(spark, tmp_path):
    days = [dt.date(2024, 1, d) for d in range(1, 5)]
    deliveries = [[(1, "a", None), (2, "b", 1), (3, "c", 1)], [(1, "a", None), (2, "b", 2)], [(2, "b", 2), (3, "c", 1)]]
    path = str(tmp_path / "history")

    def load(rows, day):
        delivery = spark.createDataFrame(rows, "id int, name string, number int")
        return {tuple(r) for r in maintenance.load_history(spark, path, delivery, "id", day).collect()}

    for day, rows in zip(days, deliveries):
        got = load(rows, day)
        assert {r[:3] for r in got if r[4] is None} == set(rows)
    assert got == {(1, "a", None, days[0], days[2]), (2, "b", 1, days[0], days[1]), (2, "b", 2, days[1], None),
                   (3, "c", 1, days[0], days[1]), (3, "c", 1, days[2], None)}
    assert load(deliveries[2], days[3]) == got
    corrected = load([(2, "b", 2), (3, "x", 1)], days[2])  # a correction of the same day
    assert corrected == got - {(3, "c", 1, days[2], None)} | {(3, "x", 1, days[2], None)}
    assert load([], days[3]) >= {(2, "b", 2, days[1], days[3]), (3, "x", 1, days[2], days[3])}


def test_history_of_repeated_keys_keeps_one_current_version(spark):
    delivery = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a")], "id int, name string")
    empty = delivery.limit(0).selectExpr("*", "cast(null as date) valid_from", "cast(null as date) valid_to")
    assert [r["name"] for r in next_history(empty, delivery, "id", dt.date(2024, 1, 1)).collect()] == ["a"]


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 10 == 0, 2000 + F.col("id") % 7).otherwise(2024).cast("int").alias("season"),
        F.sha2(F.col("id").cast("string"), 256).alias("text"))
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "1m")
        files.write_parquet(rows, str(tmp_path / "t"), partition_by=["season"])
    finally:
        spark.conf.set(setting, before)
    assert len(glob.glob(f"{tmp_path}/t/season=2024/*.parquet")) > 3
    small = [len(glob.glob(f"{tmp_path}/t/season={2000 + i}/*.parquet")) for i in range(7)]
    assert sorted(small)[3] == 1  # unless it shares a shuffle partition with the large season
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000
